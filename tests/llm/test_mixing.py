"""Test that source mixing meets its target sizes and resamples documents as planned."""

import random
from collections import Counter
from itertools import cycle

import pytest

from spendloom.llm import mixing, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    write_corpus,
)


def redistribute_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_targets_match_iterative_redistribution_and_are_met_within_tolerance(
    spark, tmp_path
):
    rng = random.Random(12)
    doc_counts = {
        "": 20,
        "B": 6000,
        "a": 900,
        "b": 1100,
        "￿": 450,
        "\U0001f680": 800,
        None: 2000,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 9), source)
        for doc_id, source in enumerate(sources)
    ]
    rows.append((-1, None, "\U0001f681"))
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").split())
    targets = redistribute_targets(source_sizes)

    mixed_rows = queries.source_mix(spark, write_corpus(tmp_path, rows)).collect()
    assert len(mixed_rows) == len(rows)
    for row in mixed_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.08)


def test_resampling_matches_copy_counts_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "a b", ["web", "books", "spam"][doc_id % 3]) for doc_id in range(300)
    ]
    rows += [(*row, None) for row in edge_case_rows()]
    corpus_df = make_documents(spark, rows, ", source string")
    rates = mixing.compute_sampling_rates(
        corpus_df, {"web": 0.5, "books": 2.5, None: 150}, max_rate=4
    )
    planned_rows = mixing.with_copy_counts(corpus_df, rates).collect()
    mixed_df = mixing.resample_documents(corpus_df.repartition(5), rates)
    expected = [
        (row.doc_id, row.text) for row in planned_rows for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text"), expected)
    copy_counts = {(row.source, row.copies) for row in planned_rows if row.source}
    assert copy_counts == {
        ("web", 0),
        ("web", 1),
        ("books", 2),
        ("books", 3),
        ("spam", 0),
    }
    assert mixed_df.columns == corpus_df.columns and preserves_other_columns(mixed_df)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_sampling_rates(
            make_documents(spark, [], ", source string"), [1, -1]
        )
