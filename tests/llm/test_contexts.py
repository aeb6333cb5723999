"""Test that seed extension finds a passage exactly when brute force does, using synthetic words."""

import random

import numpy as np
import pytest

from spendloom.llm.chaining import Alignment
from spendloom.llm.contexts import find_best_passages, find_first_passages, may_match
from tests.llm.test_passages import edit_distance

SEED, REACH, MIN_WORDS = [7, 8, 9], 30, 14


def extensions(target: list, source: list) -> list[tuple[int, int, int]]:
    endpoints = [
        (t, s)
        for t, a in enumerate(target, 1)
        for s, b in enumerate(source, 1)
        if a == b
    ]
    return [
        (t, s, edit_distance(target[:t], source[:s])) for t, s in [(0, 0), *endpoints]
    ]


def make_context(left: list, right: list) -> list:
    return (
        [0] * (REACH - len(left))
        + left[::-1]
        + SEED
        + right
        + [0] * (REACH - len(right))
    )


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.9, 1.0])
def test_prefilter_and_alignment_match_brute_force(similarity):
    rng = random.Random(1)
    targets = []
    sources = []
    expected = []
    vocabulary = [rng.randrange(1, 2**32) for _ in range(25)]
    for _ in range(600):
        source = [rng.choices(vocabulary, k=rng.randrange(14)) for _ in range(2)]
        target = [list(side) for side in source]
        for side in rng.choices(target, k=rng.randrange(12)):
            pos = rng.randrange(len(side) + 1)
            side[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        left, right = map(extensions, target, source)
        spans = [
            Alignment(-a, t + 3, -b, s + 3, d + e)
            for a, b, d in left
            for t, s, e in right
        ]
        spans = [
            span for span in spans if span.target_end - span.target_start >= MIN_WORDS
        ]
        expected.append(any(span.similarity >= similarity for span in spans))
        targets.append(make_context(*target))
        sources.append(make_context(*source))

    args = *np.array([targets, sources], np.uint32), len(SEED), MIN_WORDS, similarity
    found, passages = find_best_passages(*args)
    assert found.tolist() == expected and 0 < found.sum() < len(found)
    assert may_match(*args).diagonal()[found].all()
    for i in np.flatnonzero(found):
        span = Alignment(*passages[i, :4] + REACH, passages[i, 4])
        assert (
            edit_distance(targets[i][slice(*span[:2])], sources[i][slice(*span[2:4])])
            <= span.edits
        )
        assert (
            span.target_end - span.target_start >= MIN_WORDS
            and span.similarity >= similarity
        )


def test_batch_pruning_finds_same_first_source_as_exhaustive_search():
    rng = np.random.default_rng(2)
    contexts = rng.integers(1, 2**32, (5000, 2 * REACH + len(SEED)), np.uint32)
    contexts[:, REACH : REACH + 6] = [*SEED, 1, 2, 3]
    targets = np.arange(4988, 5000)
    match_params = (len(SEED), MIN_WORDS, 0.8)
    for target in np.repeat(targets[1:], 8):
        copy_mask = rng.random(contexts.shape[1]) < 0.55
        contexts[rng.integers(4988), copy_mask] = contexts[target, copy_mask]
    prev_words, expected = contexts[:, REACH - 1], []
    search_ranges = np.column_stack([targets, np.arange(12) * 380, np.full(12, 4988)])
    for target, low, high in search_ranges.tolist():
        found, passages = find_best_passages(
            contexts[[target] * high], contexts[:high], *match_params
        )
        sources = low + np.flatnonzero(
            (found & (prev_words[:high] != prev_words[target]))[low:]
        )
        expected += [[target, source, *passages[source]] for source in sources[:1]]
    assert (
        sorted(
            find_first_passages(
                contexts, search_ranges, np.arange(4988), prev_words, match_params
            )
        )
        == expected
    )
    assert 2 < len(expected) < len(targets)
