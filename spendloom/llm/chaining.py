"""Chain the seed matches between two texts and align the texts along a chain.

Positions are word offsets. The target is the text searched for a passage, and the source is the
text it may have been copied from. See Abouelhoda and Ohlebusch, "Chaining algorithms for multiple
genome comparison", 2005, and Zhang et al., "A greedy algorithm for aligning DNA sequences", 2000.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

# Penalty for each word a chain skips in either text; a matched word scores 1.
GAP_COST = 0.05
# X-drop threshold: an extension stops once it falls below its best score by this many edit costs.
MAX_DROP_EDITS = 6


class Anchor(NamedTuple):
    """A run of words that matches exactly in both texts."""

    target: int
    source: int
    length: int


class Alignment(NamedTuple):
    """A target span, a source span and an upper bound on their word-level edit distance."""

    target_start: int
    target_end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        """Normalized edit similarity: ``1 - edits / length`` of the longer span."""
        max_length = max(
            self.target_end - self.target_start, self.source_end - self.source_start
        )
        return (max_length - self.edits) / max_length


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries. Entries can only increase."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the value at ``index`` if ``entry`` is greater."""
        index += 1
        while index < len(self._tree) and self._tree[index] < entry:
            self._tree[index] = entry
            index += index & -index

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum of the first ``count`` entries."""
        best = self._tree[0]
        while count:
            if self._tree[count] > best:
                best = self._tree[count]
            count &= count - 1
        return best


def merge_seeds(matches: Iterable[tuple[int, int]], seed_length: int) -> list[Anchor]:
    """Merge overlapping or adjacent ``(target, source)`` seed matches on the same diagonal."""
    anchors: list[Anchor] = []
    last_by_diagonal: dict[int, int] = {}
    for target, source in sorted(matches):
        idx = last_by_diagonal.get(target - source)
        if idx is not None and target <= anchors[idx].target + anchors[idx].length:
            target_start, source_start, _ = anchors[idx]
            anchors[idx] = Anchor(
                target_start, source_start, target + seed_length - target_start
            )
        else:
            last_by_diagonal[target - source] = len(anchors)
            anchors.append(Anchor(target, source, seed_length))
    return anchors


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and each anchor's predecessor.

    Anchors must be sorted by target position. The gap cost separates into one term for the earlier
    anchor and one for the later, so the best predecessor is a prefix maximum, indexed by source
    end, over the anchors that have already ended in the target.
    """
    if all(
        t + n <= nxt.target and s + n <= nxt.source
        for (t, s, n), nxt in pairwise(anchors)
    ):
        return _score_collinear_chains(anchors)
    source_ends = sorted({source + length for _, source, length in anchors})
    pending = sorted(
        ((a.target + a.length, idx) for idx, a in enumerate(anchors)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for target, source, length in anchors:
        while pending[-1][0] <= target:
            target_end, idx = pending.pop()
            source_end = anchors[idx].source + anchors[idx].length
            priority = scores[idx] + GAP_COST * (target_end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (priority, idx))
        priority, idx = tree.best(bisect_right(source_ends, source))
        gain = priority - GAP_COST * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def _score_collinear_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Fast path of ``score_chains`` for collinear, non-overlapping anchors, as in most copies."""
    scores, predecessors, priority = [], [], -math.inf
    for idx, (target, source, length) in enumerate(anchors):
        gain = priority - GAP_COST * (target + source)
        scores.append(length + max(gain, 0))
        predecessors.append(idx - 1 if gain > 0 else -1)
        priority = scores[idx] + GAP_COST * (target + source + 2 * length)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor]) -> list[list[Anchor]]:
    """Partition anchors sorted by target position into collinear chains, highest score first."""
    scores, predecessors = score_chains(anchors)
    chains, visited = [], set()
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        reversed_chain = []
        while idx >= 0 and idx not in visited:
            visited.add(idx)
            reversed_chain.append(anchors[idx])
            idx = predecessors[idx]
        if reversed_chain:
            chains.append(reversed_chain[::-1])
    return chains


def align(
    target: Sequence, source: Sequence, chain: Iterable[Anchor], min_similarity: float
) -> list[Alignment]:
    """Return the local alignments of two word lists along a chain that meet ``min_similarity``.

    Each anchor not yet covered is extended in both directions to maximize its score. Consecutive
    alignments are merged across their gap unless the similarity would fall below the threshold.
    """
    edit_cost = 1 / max(1 - min_similarity, 1e-9)
    alignments: list[Alignment] = []
    for t, s, length in chain:
        prev = alignments[-1] if alignments else Alignment(0, 0, 0, 0, 0)
        if (
            t + length <= prev.target_end
            or target[t : t + length] != source[s : s + length]
        ):
            continue
        left_contexts = (
            target[prev.target_end : t][::-1],
            source[prev.source_end : s][::-1],
        )
        left_t, left_s, left_edits = _extend_alignment(*left_contexts, 0, 0, edit_cost)
        end_t, end_s, edits = _extend_alignment(target, source, t, s, edit_cost)
        current = Alignment(t - left_t, end_t, s - left_s, end_s, left_edits + edits)

        gaps = (
            current.target_start - prev.target_end,
            current.source_start - prev.source_end,
        )
        overlap = max(0, -min(gaps))
        edits = prev.edits + max(gaps) + overlap + current.edits
        merged = Alignment(prev.target_start, end_t, prev.source_start, end_s, edits)
        if alignments and overlap < length and merged.similarity >= min_similarity:
            alignments[-1] = merged
        else:
            alignments.append(current)
    return alignments


def _extend_alignment(
    target: Sequence, source: Sequence, t: int, s: int, cost: float
) -> tuple[int, ...]:
    """Return the target end, source end and edit count of the best alignment from ``(t, s)``.

    The score is the number of target words covered minus the cost of the edits. For each edit
    count, only the furthest-reaching point on each diagonal is extended.
    """
    n, m = len(target), len(source)
    best, best_score = (t, s, 0), t
    frontier, edits = {s - t: t}, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diag, i in frontier.items():
            limit = min(n, m - diag)
            if i > limit:
                continue
            while i < limit and target[i] == source[i + diag]:
                i += 1
            score = i - cost * edits
            if score > best_score:
                best, best_score = (i, i + diag, edits), score
            if score > best_score - cost * MAX_DROP_EDITS:
                for next_diag, next_i in (
                    (diag - 1, i + 1),
                    (diag, i + 1),
                    (diag + 1, i),
                ):
                    if next_frontier.get(next_diag, -1) < next_i:
                        next_frontier[next_diag] = next_i
        edits += 1
        frontier = next_frontier if n - cost * edits > best_score else {}
    return best
