"""SimHash fingerprints and near-duplicate groups match brute-force reference implementations."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if
from xxhash import xxh64_intdigest

from spendloom.llm import neighbours, pigeonhole, queries
from spendloom.llm.simhash import drop_near_duplicates
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    min_component_ids,
    edge_case_rows,
    preserves_other_columns,
    make_text,
    write_corpus,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_distance(
    codes: list[int], distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(codes)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((codes[a] ^ codes[b]) % 2**64).bit_count() <= distance
    ]


def test_simhash_groups_match_brute_force(spark, tmp_path):
    texts = [f"{make_text(n % 8, 300)} {make_text(n, n // 8)}" for n in range(160)]
    texts += ["A b", "a\tB ", "É", "é", "a b c d e"]
    rows = [*enumerate(texts), *edge_case_rows()]
    ids = [row[0] for row in rows]
    codes = [reference_fingerprint(row[1]) for row in rows]
    groups = min_component_ids(ids, find_pairs_within_distance(codes, 4))
    expected = list(zip(ids, [f"{code:016x}" for code in codes], groups))
    assert_same_rows(
        queries.simhash_groups(spark, write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("distance, partitions", [(4, None), (0, None), (3, 2), (7, 5)])
def test_hamming_links_preserve_components_for_skewed_and_correlated_codes(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    rng = random.Random(distance)
    codes = [rng.getrandbits(rng.choice([20, 64])) for _ in range(400)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = sorted({code - 2**63 for code in codes})
    df = create_small_dataframe(spark, [[code] for code in codes], "node long")
    edges = pigeonhole.hamming_links(df, distance, partitions).collect()
    actual = min_component_ids(
        codes, [(codes.index(a), codes.index(b)) for a, b in edges]
    )
    assert actual == min_component_ids(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for code, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        totals = [costs[range(3), np.add(choice, 1), code].sum() for choice in valid]
        assert tuple(thresholds) == valid[np.argmin(totals)]


def test_correlated_bits_share_a_partition(spark):
    correlated_bits = list(range(1, 64, 5))
    mask = sum(1 << bit for bit in correlated_bits)
    codes = spark.range(3000).selectExpr(
        f"(xxhash64(id) & ~{mask}) | (id % 2 * {mask}) AS node"
    )
    count, correlation = pigeonhole.bit_correlation(codes)
    groups = pigeonhole.group_bits(correlation, 3)
    assert count == 3000 and sorted(sum(groups, [])) == list(range(64))
    assert any(set(correlated_bits) <= set(group) for group in groups)


def test_skewed_bucket_is_split_into_bounded_tiles_covering_all_pairs(spark):
    df = spark.range(20_000).selectExpr(
        "0L AS bucket", "id AS node", "id < 5000 AS member"
    )
    counts = [count_if(col("member") == is_member) for is_member in (True, False)]
    tiles = np.array(
        neighbours.partition_into_tiles(df).groupBy("tile").agg(*counts).collect()
    )[:, 1:]
    assert (
        tiles.max() < 1.5 * neighbours.TILE_ROWS
        and tiles.prod(axis=1).sum() == 5000 * 15_000
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(1, 200)
    edge_cases = edge_case_rows()
    corpus = make_documents(
        spark, [(7, text), (3, text + " "), (None, text), (5, "other"), *edge_cases]
    )
    deduplicated = drop_near_duplicates(corpus)
    expected = [
        (3, text + " "),
        (5, "other"),
        edge_cases[0],
        *edge_cases[3:6],
        *edge_cases[7:9],
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    assert deduplicated.columns == corpus.columns and preserves_other_columns(
        deduplicated
    )
