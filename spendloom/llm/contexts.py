"""Check batches of context pairs for a matching passage that spans their shared seed.

A context holds the 32-bit hashes of a seed's words and of an equal number of words on each side,
zero-padded past the ends of the text. A passage starts and ends on words that match in both texts.
Its score is its length minus the cost of its edits, and is non-negative if and only if the passage
meets the similarity threshold.

Pairs go through three filters, each more expensive and more precise than the last: an upper bound
based on which words occur in the source, which prunes hundreds of sources at a time; an edit
distance check over the range that bound allows; and the full alignment.
"""

from collections.abc import Iterator

import numpy as np

from spendloom.llm.batches import iter_chunks, run_starts

# Sources are indexed in a tree. Each node has a hash table of bitmasks with one bit per branch,
# sized at TABLE_SLOTS slots per source in a branch.
BRANCHING_FACTOR = 16
TABLE_SLOTS = 2**13
SOURCES_PER_TREE = BRANCHING_FACTOR**3
NODE_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 1024
_EPSILON = 1e-9
_INVALID_END_SCORE = np.int16(-(2**12))


def edit_cost(min_similarity: float) -> float:
    """Return the score penalty for one edit, measured in words."""
    return 1 / max(1 - min_similarity, _EPSILON)


def may_match(
    targets: np.ndarray,
    sources: np.ndarray,
    seed_length: int,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a targets-by-sources mask that is false only for pairs that cannot share a passage."""
    rows = np.arange(len(targets) + len(sources))
    params = (seed_length, min_words, min_similarity)
    queries = np.column_stack(
        np.broadcast_arrays(rows[len(sources) :], 0, len(sources))
    )
    contexts = np.vstack([sources, targets])
    unmatched = np.ones(len(targets), bool)
    is_candidate = np.zeros((len(targets), len(sources)), bool)
    for pairs in _iter_candidate_pairs(
        contexts, queries, rows[: len(sources)], unmatched, params
    ):
        is_candidate[pairs[:, 0], pairs[:, 1]] = True
    return is_candidate


def find_first_passages(
    contexts: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    prev_words: np.ndarray,
    params: tuple,
) -> Iterator[list[int]]:
    """Yield each matched target, its first matching source and their ``find_best_passages`` row.

    Targets and sources are row indices into ``contexts``. Each row of ``queries`` holds a target
    and the start and end of the range of ``sources`` to search. Pairs with the same nonzero
    ``prev_words`` value are skipped. ``params`` is ``(seed_length, min_words, min_similarity)``.
    """
    unmatched = np.ones(len(queries), bool)
    buffered = []

    def verify_candidates(pairs: np.ndarray) -> Iterator[list[int]]:
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        max_rank = 2
        while len(pairs := pairs[unmatched[pairs[:, 0]]]):
            in_batch = (
                np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
                < max_rank
            )
            batch = pairs[in_batch]
            pairs = pairs[~in_batch]
            max_rank = 8 * max_rank
            context_rows = np.column_stack(
                [queries[batch[:, 0], 0], sources[batch[:, 1]]]
            )
            pending = np.flatnonzero(
                _within_edit_budget(contexts, context_rows, batch[:, 2:], *params)
            )
            while len(pending := pending[unmatched[batch[pending, 0]]]):
                group_starts = run_starts(batch[pending, 0])[:PAIR_BATCH_SIZE]
                selected = pending[group_starts]
                pending = np.delete(pending, group_starts)
                found, passages = find_best_passages(
                    *contexts[context_rows[selected].T], *params
                )
                unmatched[batch[selected[found], 0]] = False
                yield from np.hstack([context_rows[selected], passages])[found].tolist()

    n_buffered = 0
    for pairs in _iter_candidate_pairs(contexts, queries, sources, unmatched, params):
        prev_word = prev_words[queries[pairs[:, 0], 0]]
        buffered.append(
            pairs[(prev_word != prev_words[sources[pairs[:, 1]]]) | (prev_word == 0)]
        )
        n_buffered += len(buffered[-1])
        if n_buffered >= 32 * PAIR_BATCH_SIZE:
            yield from verify_candidates(np.vstack(buffered))
            buffered, n_buffered = [], 0
    if n_buffered:
        yield from verify_candidates(np.vstack(buffered))


def find_best_passages(
    targets: np.ndarray,
    sources: np.ndarray,
    seed_length: int,
    min_words: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Align targets and sources row by row, returning a match mask and each pair's best passage.

    A passage row holds the target start and end, the source start and end, and the edit count.
    Positions are relative to the first word of the seed.
    """
    cost = edit_cost(min_similarity)
    n_pairs = len(targets)
    sides = (
        np.hstack(_split_contexts(contexts, seed_length))
        for contexts in (targets, sources)
    )
    found = np.zeros(n_pairs, bool)
    passages = np.zeros((n_pairs, 5), np.int64)
    left = np.arange(n_pairs)
    right = np.arange(n_pairs, 2 * n_pairs)
    for scores, shifts, edits in zip(*_score_extensions(*sides, cost)):
        lengths = np.arange(len(scores))
        min_right = np.maximum(min_words - seed_length - lengths, 0)
        suffix_max = np.maximum.accumulate(scores[::-1, n_pairs:])[::-1]
        totals = scores[:, :n_pairs] + suffix_max[min_right] + seed_length
        n_left = totals.argmax(axis=0)
        n_right = np.where(
            lengths[:, None] >= min_right[n_left], scores[:, n_pairs:], -np.inf
        ).argmax(axis=0)
        spans = (
            -n_left,
            seed_length + n_right,
            -n_left - shifts[n_left, left],
            seed_length + n_right + shifts[n_right, right],
        )
        is_new = ~found & (totals[n_left, left] >= -_EPSILON)
        passages[is_new] = np.column_stack(
            [*spans, edits[n_left, left] + edits[n_right, right]]
        )[is_new]
        found |= is_new
    return found, passages


def _split_contexts(
    contexts: np.ndarray, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words left and right of each seed, nearest first, with one column per context."""
    radius = (contexts.shape[1] - seed_length) // 2
    return contexts[:, :radius].T[::-1], contexts[:, radius + seed_length :].T


def _iter_candidate_pairs(
    contexts: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    unmatched: np.ndarray,
    params: tuple,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs for targets that are still unmatched, in source order per target.

    Each pair holds an index into ``queries``, an index into ``sources``, and the maximum extension
    lengths to the left and right of the seed.
    """
    for start in range(0, len(sources), SOURCES_PER_TREE):
        spans = np.clip(queries[:, 1:] - start, 0, SOURCES_PER_TREE)
        targets = np.flatnonzero(unmatched & (spans[:, 0] < spans[:, 1]))
        if not len(targets):
            continue
        source_ngrams = _hash_ngrams(
            contexts[sources[start : start + SOURCES_PER_TREE]], params[0]
        )
        for chunk in iter_chunks(targets, SOURCES_PER_TREE):
            target_ngrams = _hash_ngrams(contexts[queries[chunk, 0]], params[0])
            rows, nodes = _find_leaf_nodes(
                source_ngrams, target_ngrams, spans[chunk], params
            )
            table = _table(source_ngrams, 1, nodes)
            for idx in iter_chunks(np.arange(len(rows)), 8 * NODE_BATCH_SIZE):
                idx = idx[unmatched[chunk[rows[idx]]]]
                active = _branches_within(spans[chunk[rows[idx]]], nodes[idx], 1)
                bits = _lookup_branches(table, 1, nodes[idx], target_ngrams, rows[idx])
                for hits, columns, scores in _filter_branches(bits, active, params):
                    leaves = (
                        start
                        + nodes[idx[hits]] * BRANCHING_FACTOR
                        + columns % BRANCHING_FACTOR
                    )
                    max_lengths = _max_extension_lengths(scores, columns, *params[:2])
                    yield np.column_stack(
                        [chunk[rows[idx[hits]]], leaves, *max_lengths]
                    )


def _find_leaf_nodes(
    source_ngrams: np.ndarray,
    target_ngrams: np.ndarray,
    spans: np.ndarray,
    params: tuple,
) -> tuple:
    """Traverse the tree, returning parallel arrays of target rows and the leaf nodes they reach."""
    rows = np.arange(len(target_ngrams))
    nodes = np.zeros(len(target_ngrams), np.int64)
    for branch_size in (BRANCHING_FACTOR**2, BRANCHING_FACTOR):
        active = _branches_within(spans[rows], nodes, branch_size)
        rows_to_filter = np.flatnonzero(active.sum(axis=1) > 2)
        table = _table(source_ngrams, branch_size, nodes[rows_to_filter])
        for idx in iter_chunks(rows_to_filter, 8 * NODE_BATCH_SIZE):
            in_span, active[idx] = active[idx], False
            bits = _lookup_branches(
                table, branch_size, nodes[idx], target_ngrams, rows[idx]
            )
            for hits, columns, _ in _filter_branches(bits, in_span, params):
                active[idx[hits], columns % BRANCHING_FACTOR] = True
        idx, branches = np.nonzero(active)
        nodes = nodes[idx] * BRANCHING_FACTOR + branches
        order = np.argsort(nodes, kind="stable")
        rows, nodes = rows[idx[order]], nodes[order]
    return rows, nodes


def _filter_branches(
    bits: np.ndarray, active: np.ndarray, params: tuple
) -> Iterator[tuple]:
    """Yield the rows, score columns and score bounds of active branches that may contain a passage.

    Each row is prefiltered on the union of its active branches.
    """
    if not len(bits):
        return
    masks = np.packbits(active, axis=1, bitorder="little").view(np.uint16)
    in_any_branch = np.moveaxis(bits & masks[:, None, None] > 0, 0, -1).copy()
    scores = _score_bounds(
        np.packbits(in_any_branch, axis=-1, bitorder="little"), params[2]
    )
    is_candidate = _valid_end_mask(*scores, *params[:2]).any(axis=0)[: len(bits)]
    for rows in iter_chunks(np.flatnonzero(is_candidate), NODE_BATCH_SIZE):
        scores = _score_bounds(np.moveaxis(bits[rows], 0, -1), params[2])
        columns = np.flatnonzero(
            active[rows].ravel() & _valid_end_mask(*scores, *params[:2]).any(axis=0)
        )
        yield rows[columns // BRANCHING_FACTOR], columns, scores


def _branches_within(
    spans: np.ndarray, nodes: np.ndarray, branch_size: int
) -> np.ndarray:
    """Return a mask of each node's branches, of ``branch_size`` sources, that overlap its span."""
    starts = (nodes[:, None] * BRANCHING_FACTOR + np.arange(BRANCHING_FACTOR)).astype(
        np.int16
    ) * branch_size
    return (starts + branch_size > spans[:, :1]) & (starts < spans[:, 1:])


def _hash_ngrams(contexts: np.ndarray, seed_length: int) -> np.ndarray:
    """Return unigram and bigram hashes, indexed by context, n-gram order, side and seed distance.

    A bigram combines a word with its neighbor closer to the seed.
    """
    radius = (contexts.shape[1] - seed_length) // 2
    ngrams = np.empty((len(contexts), 2, 2, radius), np.uint32)
    unigrams, bigrams = ngrams[:, 0], ngrams[:, 1]
    unigrams[:, 0], unigrams[:, 1] = (
        side.T for side in _split_contexts(contexts, seed_length)
    )
    unigrams[:, 1] *= np.uint32(0xC2B2AE35)
    np.multiply(unigrams, np.uint32(0x9E3779B1), out=bigrams)
    bigrams[..., 1:] += unigrams[..., :-1] >> 5
    return ngrams


def _hash_slots(ngrams: np.ndarray, nodes: np.ndarray, branch_size: int) -> np.ndarray:
    slots = ngrams.reshape(len(nodes), -1) & np.uint32(branch_size * TABLE_SLOTS - 1)
    slots += (nodes[:, None] * branch_size * TABLE_SLOTS).astype(np.uint32)
    return slots.astype(np.intp).reshape(ngrams.shape)


def _table(
    ngrams: np.ndarray, branch_size: int, selected_nodes: np.ndarray
) -> np.ndarray:
    """Build the selected nodes' hash tables. Each slot is a bitmask of the branches that hit it."""
    nodes, branches = np.divmod(np.arange(len(ngrams)) // branch_size, BRANCHING_FACTOR)
    table = np.zeros(
        (selected_nodes.max(initial=-1) + 1) * branch_size * TABLE_SLOTS, np.uint16
    )
    for chunk in iter_chunks(
        np.flatnonzero(np.isin(nodes, selected_nodes)), 2 * BRANCHING_FACTOR**2
    ):
        for branch in np.unique(branches[chunk]).tolist():
            idx = chunk[branches[chunk] == branch]
            slots = _hash_slots(ngrams[idx], nodes[idx], branch_size).ravel()
            table[slots] = table.take(slots) | 1 << branch
    return table


def _lookup_branches(
    table: np.ndarray,
    branch_size: int,
    nodes: np.ndarray,
    ngrams: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return, for each row's n-grams, bitmasks of its node's branches that may contain them."""
    bits = np.empty((len(rows), *ngrams.shape[1:]), np.uint16)
    for idx in iter_chunks(np.arange(len(rows)), 64):
        query_ngrams = ngrams[rows[idx]]
        masks = table.take(_hash_slots(query_ngrams, nodes[idx], branch_size))
        masks[:, 0][query_ngrams[:, 0] == 0] = 0
        bits[idx] = masks
    return bits


def _integer_edit_cost(min_similarity: float, max_words: int) -> int:
    """Return the edit cost, rounded down and capped so that scores fit in 16 bits."""
    return min(int(edit_cost(min_similarity) + _EPSILON), max(2**12 // max_words, 1))


def _score_bounds(bits: np.ndarray, min_similarity: float) -> list[np.ndarray]:
    """Return upper bounds on extension scores, indexed by side, target word count and branch.

    A word missing from the branch counts as an edit and cannot end a passage. A missing bigram
    also counts as an edit, unless one was counted at the previous word.
    """
    radius = bits.shape[2]
    has_word, unedited = bits = (
        bits.swapaxes(1, 2).copy().reshape(2, radius, -1).view(np.uint8)
    )
    unedited[0] = has_word[0]
    for i in range(1, radius):
        unedited[i] = has_word[i] & (unedited[i] | ~unedited[i - 1])
    # An insertion between two words lengthens the source span, which offsets part of its cost.
    cost = np.int16(_integer_edit_cost(min_similarity, radius) - 1)
    scores = np.zeros((radius + 1, 8 * bits.shape[2]), np.int16)
    score = scores[0]
    for chunk in iter_chunks(np.arange(radius), 2**16 // len(score) + 1):
        missing, edited = np.unpackbits(
            ~bits[:, chunk], axis=2, bitorder="little"
        ).astype(np.int16)
        gains = 1 - missing - edited * cost
        for gain in gains:
            score = np.add(score, gain, out=gain)
        np.add(
            gains,
            missing * _INVALID_END_SCORE,
            out=scores[chunk[0] + 1 : chunk[-1] + 2],
        )
    return np.hsplit(scores, 2)


def _valid_end_mask(
    scores: np.ndarray, other_scores: np.ndarray, seed_length: int, min_words: int
) -> np.ndarray:
    """Return a mask of the feasible extension lengths on one side, given both sides' scores."""
    min_extension = min_words - seed_length
    min_score = -seed_length - other_scores[min_extension:].max(axis=0)
    is_valid = np.empty(scores.shape, bool)
    for n_words in range(min_extension):
        np.greater_equal(scores[n_words], min_score, out=is_valid[n_words])
        np.minimum(
            min_score,
            -seed_length - other_scores[min_extension - n_words - 1],
            out=min_score,
        )
    np.greater_equal(scores[min_extension:], min_score, out=is_valid[min_extension:])
    return is_valid


def _max_extension_lengths(
    scores: list, columns: np.ndarray, seed_length: int, min_words: int
) -> list[np.ndarray]:
    """Return the maximum feasible extension length on each side for the given score columns."""
    left, right = (side[:, columns].copy() for side in scores)
    lengths = np.arange(len(left), dtype=np.int16)[:, None]
    sides = (left, right), (right, left)
    return [
        (_valid_end_mask(*side, seed_length, min_words) * lengths).max(axis=0)
        for side in sides
    ]


def _within_edit_budget(
    contexts: np.ndarray,
    pairs: np.ndarray,
    max_lengths: np.ndarray,
    seed_length: int,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a mask that is false for row pairs needing too many edits within ``max_lengths``."""
    radius = (contexts.shape[1] - seed_length) // 2
    cost = _integer_edit_cost(min_similarity, 2 * radius)
    is_candidate = np.zeros(len(pairs), bool)
    max_span = np.minimum(max_lengths.sum(axis=1) + seed_length, radius)
    for chunk in iter_chunks(
        np.lexsort([max_lengths[:, 0], max_span // 16]), PAIR_BATCH_SIZE
    ):
        band = _band_width(int(max_span[chunk].max()), edit_cost(min_similarity))
        dtype = np.min_scalar_type(max(cost * (band + 1), radius + 3 * band))
        length_bonus = np.maximum(np.arange(-band, band + 1), 0).astype(dtype)[:, None]
        edit_cap = np.full((2 * band + 1, len(chunk)), band + 1, dtype)
        scores = np.full((2, radius + 1, len(chunk)), _INVALID_END_SCORE)
        scores[:, 0] = 0
        sides = zip(
            *(_split_contexts(contexts[rows], seed_length) for rows in pairs[chunk].T)
        )
        for score, (target, source), max_words in zip(
            scores, sides, max_lengths[chunk].max(axis=0)
        ):
            for n_words, row, mismatch in _edit_distance_rows(
                target[:max_words], source[: max_words + band], band, dtype
            ):
                penalties = np.minimum(
                    row, edit_cap
                ) * cost - length_bonus | -mismatch.astype(dtype)
                score[n_words] = n_words - np.minimum(
                    penalties.min(axis=0), -_INVALID_END_SCORE
                )
        is_candidate[chunk] = _valid_end_mask(*scores, seed_length, min_words).any(
            axis=0
        )
    return is_candidate


def _band_width(n_words: int, cost: float) -> int:
    """Return a band width that exceeds the edit budget for ``n_words`` target words."""
    return int(n_words / max(cost - 1, 1)) + 1


def _edit_distance_rows(
    target: np.ndarray, source: np.ndarray, band: int, dtype: np.dtype
) -> Iterator:
    """Yield each target prefix length, its banded edit distance row and last-word mismatch flags.

    Both arrays are indexed by diagonal, i.e. by the number of extra source words.
    """
    diagonals = np.arange(-band, band + 1)[:, None]
    source = np.pad(np.ascontiguousarray(source), ((band, band), (0, 0)))
    row = np.repeat(
        np.where(diagonals >= 0, diagonals, 2 * band).astype(dtype),
        target.shape[1],
        axis=1,
    )
    for n_words, word in enumerate(np.ascontiguousarray(target), 1):
        mismatch = (
            (source[n_words - 1 : n_words + 2 * band] != word) | (word == 0)
        ).view(np.uint8)
        prev_row, row = row, row + mismatch
        np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
        for power in range(band.bit_length()):
            step = 2**power
            np.minimum(row[step:], row[:-step] + step, out=row[step:])
        if row.min() > band:
            break
        yield n_words, row, mismatch


def _score_extensions(
    target: np.ndarray, source: np.ndarray, cost: float
) -> tuple[np.ndarray, ...]:
    """Return the best extension's score, extra source words and edit count per target length.

    Either span may be the longer one, so extensions are scored by both target and source length.
    """
    radius, n_extensions = target.shape
    band = _band_width(radius, cost)
    diagonals = np.arange(-band, band + 1, dtype=np.int16)[:, None]
    scores = np.full((2, radius + 1, n_extensions), -np.inf)
    scores[:, 0] = 0
    shifts, edits = np.zeros((2, *scores.shape), np.int16)
    dtype = np.min_scalar_type(radius + 3 * band)
    for n_words, row, mismatch in _edit_distance_rows(target, source, band, dtype):
        is_valid_end = (mismatch == 0) & (row <= band)
        columns = np.flatnonzero(is_valid_end.any(axis=0))
        gains = np.where(
            is_valid_end[:, columns], n_words - cost * row[:, columns], -np.inf
        )
        for span_idx, gain in enumerate((gains, gains + diagonals)):
            best = gain.argmax(axis=0)
            scores[span_idx, n_words, columns] = gain[best, np.arange(len(columns))]
            shifts[span_idx, n_words, columns], edits[span_idx, n_words, columns] = (
                best - band,
                row[best, columns],
            )
    return scores, shifts, edits
