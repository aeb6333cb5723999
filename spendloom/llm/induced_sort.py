"""Build suffix arrays by induced sorting (SA-IS), and permuted longest-common-prefix (LCP) arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", DCC
2009, and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", CPM 2009.
A text is an array of unsigned symbols terminated by a unique 0 sentinel.
"""

import numpy as np

_EMPTY = -1
_MAX_SCAN_LENGTH = 2**15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induce(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    del order
    reduced_text = _rank_lms_substrings(text, lms_positions, lms_order)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        lms_order = suffix_array(reduced_text)
    return _induce(text, is_s_type, lms_positions[lms_order])


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order.

    When a suffix and its predecessor are preceded by the same symbol, the LCP is one less than
    at the previous position. Only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors]).astype(
        np.int32
    )
    positions = np.arange(len(text), dtype=np.int32)
    ends = positions.copy()
    ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return predecessors, np.maximum.accumulate(ends, out=ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The sentinel is S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at the ends of their buckets, then induce L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    n_s_type = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack([bucket_sizes - n_s_type, n_s_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    prev_symbols = np.roll(text, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    # Suffix 0 has no predecessor to induce, so 0 also marks the slots that a pass should skip.
    slots = is_s_slot.astype(np.int32) + _EMPTY
    symbols = text[lms_positions]
    cumulative_counts = np.cumsum(np.bincount(symbols, minlength=len(bucket_sizes)))
    slots[
        (bucket_ends - cumulative_counts)[symbols] + np.arange(len(lms_positions))
    ] = lms_positions
    _induce_pass(slots, bucket_ends - bucket_sizes, prev_symbols * ~prev_is_s_type)

    is_s_slot[0] = False
    slots[is_s_slot] = _EMPTY
    reversed_slots = slots[::-1].copy()
    _induce_pass(reversed_slots, len(text) - bucket_ends, prev_symbols * prev_is_s_type)
    return reversed_slots[::-1]


def _induce_pass(
    slots: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan the slots and append each suffix's predecessor to the bucket given by ``prev_symbols``.

    Induction never overwrites a filled slot, so all slots up to the next empty one can be
    processed as a single block.
    """
    cursor, scan_length = 0, 256
    indices = np.arange(_MAX_SCAN_LENGTH)
    while cursor < len(slots):
        block = slots[cursor : cursor + scan_length]
        min_index = block.argmin()
        if block[min_index] == _EMPTY:
            block = block[:min_index]
        cursor += len(block)
        scan_length = min(2 * len(block) + 1024, _MAX_SCAN_LENGTH)
        symbols = prev_symbols.take(block)
        (sources,) = symbols.nonzero()
        if count := len(sources):
            keys = symbols.take(sources) * np.int64(_MAX_SCAN_LENGTH) + sources
            keys.sort()
            symbols = keys // _MAX_SCAN_LENGTH
            sources = keys & (_MAX_SCAN_LENGTH - 1)
            group_starts = indices[:count].copy()
            group_starts[1:] *= symbols[1:] != symbols[:-1]
            targets = (
                bucket_heads.take(symbols)
                + indices[:count]
                - np.maximum.accumulate(group_starts)
            )
            slots[targets] = block.take(sources) - 1
            bucket_heads[symbols] = targets + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    starts = lms_positions[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lcp = _common_prefix_lengths(
        text, starts[same_length], starts[same_length + 1], lengths[same_length]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[0], is_new[same_length + 1] = False, lcp < lengths[same_length]
    ranks = np.empty(len(lms_order), np.uint16 if is_new.sum() < 2**16 else np.uint32)
    ranks[lms_order] = np.cumsum(is_new, dtype=ranks.dtype)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
):
    """Return the LCP length of each pair of distinct suffixes, capped at ``limits``."""
    padded = np.concatenate([text, np.zeros(8, text.dtype)])
    chunks = np.ndarray(len(text) + 1, "<u8", padded, strides=text.itemsize)
    symbols_per_chunk, offset = 8 // text.itemsize, 0
    lengths = limits.astype(np.int32)
    pending = np.arange(len(a), dtype=np.int32)
    while len(pending):
        diff_bits = chunks[offset:][a] ^ chunks[offset:][b]
        (mismatches,) = diff_bits.nonzero()
        lowest_set_bit = diff_bits[mismatches] & -diff_bits[mismatches]
        n_matching = np.bitwise_count(lowest_set_bit - np.uint64(1)) // (
            8 * text.itemsize
        )
        lengths[pending[mismatches]] = np.minimum(
            n_matching.astype(np.int32) + offset, limits[mismatches]
        )
        offset += symbols_per_chunk
        is_active = (diff_bits == 0) & (limits > offset)
        pending = pending[is_active]
        a = a[is_active]
        b = b[is_active]
        limits = limits[is_active]
    return lengths
