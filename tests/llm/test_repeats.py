"""Suffix arrays and substring deduplication match brute-force reference implementations."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from spendloom.llm import queries, repeats
from spendloom.llm.induced_sort import permuted_lcp, suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    make_text,
    write_corpus,
)


def reference_substring_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [doc[i : i + length] for i in range(len(doc) - length + 1)] for doc in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        duplicate_mask = np.zeros(len(content), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining))
    return results


@pytest.mark.parametrize("alphabet", [1, 2, 3, 257])
def test_suffix_array_and_lcp_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    for size in [*range(1, 40), 900]:
        symbols = [rng.randint(1, alphabet) for _ in range(size)] * rng.randint(
            1, 3
        ) + [0]
        text = np.array(symbols, np.uint16)
        suffixes = suffix_array(text)
        assert suffixes.tolist() == sorted(
            range(len(text)), key=lambda pos: symbols[pos:]
        )
        predecessors, lcp = permuted_lcp(text, suffixes)
        pairs = [
            [symbols[pos:], symbols[prev_pos:]]
            for pos, prev_pos in enumerate(predecessors)
        ]
        assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_removes_duplicate_substrings_at_production_length(spark, tmp_path):
    shared = make_text(1, 200).encode("ascii", "ignore").decode()
    texts = [
        f"<{shared[:400]}>",
        f"[{shared[:400]}]",
        f"({shared[500:899]})",
        shared[500:899],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 3000,
        f"é{shared[900:1299]}è",
        f"©{shared[900:1299]}ê",
    ]
    texts += [
        f"{make_text(2, 90)}|{make_text(3, 30)}|{make_text(2, 90)}",
        *[make_text(4, 300)] * 30,
    ]
    # These two would form a duplicate if matches could cross document boundaries.
    texts += [make_text(4, 300)[:250], make_text(4, 300)[250:500]]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = []
    for (doc_id, text), (spans, remaining) in zip(
        rows, reference_substring_dedup([row[1] for row in rows], 400)
    ):
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(
        queries.repeated_bytes(spark, write_corpus(tmp_path, rows)), expected
    )


def test_splitting_skewed_anchors_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 100)
    rng = random.Random(11)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(150)]
    cleaned = repeats.remove_duplicate_substrings(
        make_documents(spark, list(enumerate(texts))), 18
    ).cache()
    actual = [
        (list(map(tuple, row.removed)), row.kept)
        for row in cleaned.sort("doc_id").collect()
    ]
    assert actual == reference_substring_dedup(texts, 18)
    assert preserves_other_columns(cleaned)
