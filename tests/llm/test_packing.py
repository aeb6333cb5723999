"""Packing uses best-fit placement and preserves all token IDs through a Parquet round trip."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spendloom.llm import packing, queries
from spendloom.llm.piece_model import load_model
from spendloom.llm.pieces import encode
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_rows, make_text, write_corpus

SCHEMA = "doc_id long, ids array<int>, shard string"


def read_written_segments(path, layout: packing.SequenceLayout) -> Counter:
    """Validate the written layout and count each (doc_id, offset, token IDs) segment."""
    segments = Counter()
    for batch in pq.read_table(path).to_batches():
        matrices = packing.as_matrices(batch, layout)
        for row, ids, positions, bounds in zip(batch.to_pylist(), *matrices):
            assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
            assert (ids[bounds[-1] :] == layout.pad_id).all() and not positions[
                bounds[-1] :
            ].any()
            for *key, start, end in zip(
                row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
            ):
                assert positions[start:end].tolist() == list(range(end - start))
                segments[*key, tuple(ids[start:end].tolist())] += 1
    return segments


def reference_segments(rows: list[tuple], length: int) -> Counter:
    return Counter(
        (doc_id, start, tuple(ids[start : start + length]))
        for doc_id, ids in rows
        for start in range(0, len(ids or ()), length)
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_chooses_tightest_bin(capacity):
    rng = random.Random(capacity)
    sizes = [rng.randint(1, capacity) for _ in range(600)]
    free_space = []
    for size, bin_index in zip(sizes, packing.best_fit(sizes, capacity)):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            free_space.append(capacity)
        assert free_space[bin_index] == min(candidates, default=capacity)
        free_space[bin_index] -= size


@pytest.mark.parametrize("vocabulary_size, pool_ids", [(2**16, 2**22), (2**20, 1)])
def test_parquet_round_trip_preserves_ids(
    spark, tmp_path, monkeypatch, vocabulary_size, pool_ids
):
    monkeypatch.setattr(packing, "POOL_IDS", pool_ids)
    rng = random.Random(13)
    layout = packing.SequenceLayout(16, vocabulary_size, pad_id=9)
    sizes = [0, 1, 15, 16, 17, 32, 1000, *(rng.randrange(40) for _ in range(200))]
    rows = [
        (n, rng.choices(range(vocabulary_size), k=size)) for n, size in enumerate(sizes)
    ]
    rows += [(None, [1, 2]), (-1, None), *[(-2, [3])] * 12_000]
    packed = packing.pack(create_small_dataframe(spark, rows, SCHEMA), layout, shards=3)
    written = packing.write_sequences(packed, str(tmp_path / "packed"))
    assert read_written_segments(tmp_path / "packed", layout) == reference_segments(
        rows, 16
    )
    assert written.count() == written.select("shard", "sequence").distinct().count()


def test_packing_is_dense_and_independent_of_partitioning(spark, tmp_path):
    rows = [(n, make_text(n, 5 + n * 37 % 400)) for n in range(300)] + edge_case_rows()
    output, model = tmp_path / "packed", load_model()
    written = queries.packed_sequences(spark, write_corpus(tmp_path, rows), str(output))
    encoded = encode(make_documents(spark, rows), model).collect()
    expected = [(row.doc_id, [*row.ids, model.end_id]) for row in encoded]
    assert read_written_segments(
        output, packing.SequenceLayout()
    ) == reference_segments(expected, 2048)
    assert written.count() * 2048 < 1.02 * sum(len(ids) for _, ids in expected)
    assert_same_rows(
        written, packing.pack_documents(make_documents(spark, rows[::-1]), model)
    )


def test_out_of_range_token_id_raises(spark):
    with pytest.raises(PySparkException, match="must lie between"):
        packing.pack(
            create_small_dataframe(spark, [(1, [2**16])], SCHEMA),
            packing.SequenceLayout(),
            1,
        ).collect()
