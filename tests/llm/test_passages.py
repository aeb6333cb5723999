"""Tests for anchor chaining, alignment and passage deduplication (first occurrence is kept)."""

import random
from collections import defaultdict

import pytest

from spendloom.llm.chaining import (
    GAP_COST,
    align,
    score_chains,
    build_chains,
    merge_seeds,
)
from spendloom.llm.passages import _tiles, find_passages, remove_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    random_words,
)


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(b):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(8, len(words) - 8)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_scores_match_quadratic_recurrence(seed):
    rng = random.Random(seed)
    anchors = merge_seeds(
        {(rng.randrange(400), rng.randrange(400)) for _ in range(80)}, 5
    )
    best_scores = []
    for t, s, length in anchors:
        gains = [
            score - GAP_COST * (t - prev.target + s - prev.source - 2 * prev.length)
            for prev, score in zip(anchors, best_scores)
            if prev.target + prev.length <= t and prev.source + prev.length <= s
        ]
        best_scores.append(length + max([0, *gains]))
    assert score_chains(anchors)[0] == pytest.approx(best_scores)
    assert sorted(
        anchor for chain in build_chains(anchors) for anchor in chain
    ) == sorted(anchors)


@pytest.mark.parametrize("seed", range(20))
def test_alignment_never_underestimates_edit_distance(seed):
    rng = random.Random(seed)
    source = rng.choices("abcde", k=150)
    target = apply_random_edits(rng, source, 3 * seed)
    positions = [(t, s) for t in range(len(target) - 4) for s in range(len(source) - 4)]
    seeds = [(t, s) for t, s in positions if target[t : t + 5] == source[s : s + 5]]
    for chain in build_chains(merge_seeds(seeds, 5)):
        for alignment in align(target, source, chain, 0.8):
            spans = target[slice(*alignment[:2])], source[slice(*alignment[2:4])]
            assert (
                edit_distance(*spans) <= alignment.edits and alignment.similarity >= 0.8
            )


@pytest.fixture(scope="module")
def planted(spark):
    """Return word lists indexed by doc_id, the detected passages and the deduplicated corpus."""
    rng = random.Random(5)
    exact, fuzzy, short, frequent, shadowed, a, b = (
        random_words(rng, n) for n in (50, 200, 49, 70, 52, 60, 60)
    )

    def pad(*parts: list[str]) -> list[str]:
        return [
            word for part in parts for word in random_words(rng, 30) + part
        ] + random_words(rng, 30)

    texts = [
        pad(exact),
        pad(exact),
        pad(fuzzy),
        pad(apply_random_edits(rng, fuzzy, 20)),
    ]
    texts += [pad(short), pad(short), pad(a, b), pad(b, a)]
    # Two earlier documents together contain every seed of a passage, but each match is too short.
    texts += [pad(shadowed[:40]), pad(shadowed[12:]), pad(shadowed), pad(shadowed)]
    texts += [["la"] * 900, ["la"] * 700, *(pad(frequent) for _ in range(200))]
    rows = [(n, ("\n" if n == 1 else " ").join(words)) for n, words in enumerate(texts)]
    corpus = make_documents(spark, rows + edge_case_rows())
    passages = find_passages(corpus)
    return texts, passages.collect(), remove_passages(corpus, passages).cache()


def test_duplicate_passages_are_attributed_to_first_occurrence(planted):
    texts, passages, _ = planted
    pairs = [
        (1, 0),
        (3, 2),
        (7, 6),
        (7, 6),
        (11, 10),
        *((n, 14) for n in range(15, 214)),
    ]
    assert (
        sorted((row.doc_id, row.source_id) for row in passages if row.doc_id != 13)
        == pairs
    )
    for row in passages:
        words = texts[row.doc_id][row.word_start : row.word_end]
        source = texts[row.source_id][row.source_word_start : row.source_word_end]
        similarity = 1 - edit_distance(words, source) / max(len(words), len(source))
        assert len(words) >= 50 and similarity + 1e-9 >= row.similarity >= 0.8


def test_removes_only_duplicate_passages(planted):
    texts, _, cleaned = planted
    remaining = {
        row.doc_id: row.text.split() for row in cleaned.filter("doc_id < 900").collect()
    }
    assert all(
        remaining[n] == texts[n][:30] + texts[n][-30:] for n in (1, 3, 11, 15, 213)
    )
    assert all(remaining[n] == texts[n] for n in (0, 2, 4, 5, 6, 8, 9, 10, 12, 14))
    edge_cases = cleaned.filter("doc_id > 900 OR doc_id IS NULL").select(
        "doc_id", "text", "removed"
    )
    assert_same_rows(edge_cases, [(*row, []) for row in edge_case_rows()])
    assert preserves_other_columns(cleaned)


def test_cleaned_documents_share_no_fifty_word_span(planted):
    doc_ids_by_ngram = defaultdict(set)
    for row in planted[2].filter("text IS NOT NULL").collect():
        words = row.text.split()
        for start in range(len(words) - 49):
            doc_ids_by_ngram[tuple(words[start : start + 50])].add(row.doc_id)
    assert max(map(len, doc_ids_by_ngram.values())) == 1


def test_finds_duplicate_despite_earlier_partial_match(spark):
    rng, texts = random.Random(6), []
    for prefix_length in [*range(20, 50)] * 2:
        passage = random_words(rng, 50)
        parts = passage[:prefix_length], passage, passage
        texts += [random_words(rng, 30) + part + random_words(rng, 9) for part in parts]
    passages = find_passages(
        make_documents(spark, list(enumerate(map(" ".join, texts))))
    )
    expected = [(n + 2, n + 1, 30, 80) for n in range(0, len(texts), 3)]
    assert_same_rows(
        passages.select("doc_id", "source_id", "word_start", "word_end"), expected
    )


def replace_words(rng: random.Random, words: list[str], positions) -> list[str]:
    """Return a copy with random words at the given positions. The edits are synthetic test data."""
    return [
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def find_passage_spans(spark, rng: random.Random, parts: list[list[str]]):
    """Embed each part in its own document at word offset 30 and return the duplicate spans."""
    texts = [
        " ".join(random_words(rng, 30) + part + random_words(rng, 30)) for part in parts
    ]
    passages = find_passages(make_documents(spark, list(enumerate(texts))))
    return passages.select("doc_id", "source_id", "word_start", "word_end")


@pytest.mark.parametrize("tile_holders", [4096, 8])
def test_finds_near_duplicate_despite_earlier_fragments(
    spark, monkeypatch, tile_holders
):
    monkeypatch.setattr(
        "spendloom.llm.passages.TILE_HOLDERS", tile_holders, raising=False
    )
    rng, parts, expected = random.Random(7), [], []
    for num_copies in (1, 3, 20):
        passage = random_words(rng, 52)
        parts += [passage[:40], passage[12:]] * num_copies + [
            passage,
            replace_words(rng, passage, {26}),
        ]
        expected.append((len(parts) - 1, len(parts) - 2, 30, 82))
    assert_same_rows(find_passage_spans(spark, rng, parts), expected)


def test_finds_short_passages_at_similarity_threshold(spark):
    rng, parts, expected = random.Random(8), [], []
    edits = [(n, rng.sample(range(1, n - 1), n // 5)) for n in [50, 60, 100] * 10]
    # The first case leaves no 5-gram intact; the second leaves only one run of over three words.
    edits += [(50, range(3, 50, 5)), (50, range(3, 40, 4))]
    for length, positions in edits:
        passage = random_words(rng, length)
        parts += [passage, replace_words(rng, passage, positions)]
        expected.append((len(parts) - 1, len(parts) - 2))
    below_threshold = random_words(rng, 50)
    parts += [below_threshold, replace_words(rng, below_threshold, range(4, 48, 4))]
    spans = find_passage_spans(spark, rng, parts).collect()
    assert sorted({row[:2] for row in spans}) == expected
    assert all(
        30 <= start <= end - 50 <= len(parts[n]) - 20 for n, _, start, end in spans
    )


def test_shuffles_common_phrase_once_per_document_and_skips_chance_matches(
    spark, monkeypatch
):
    captured = []
    monkeypatch.setattr(
        "spendloom.llm.passages._tiles", lambda df: captured.append(df) or _tiles(df)
    )
    rng = random.Random(9)
    phrase = random_words(rng, 30)
    chance_match = random_words(rng, 4)
    passage = phrase + random_words(rng, 20)
    parts = [phrase, *(replace_words(rng, phrase, {n % 30}) for n in range(300))]
    # Outside the common phrase, the edited copy has no bigram intact.
    parts += [
        passage,
        replace_words(rng, passage, range(30, 50, 2)),
        *[chance_match] * 50,
    ]
    assert_same_rows(find_passage_spans(spark, rng, parts), [(302, 301, 30, 80)])
    assert_same_rows(captured[0].select("doc_id"), [(n,) for n in range(303)])
