"""Find and remove exact and near-duplicate passages, keeping the copy with the lowest document id.

1. Extract seeds from each text: the minimizers of its five-word shingles.
2. Join every occurrence of a seed to its first occurrence, so a passage in a million documents
   produces a million matches rather than one per document pair.
3. Chain the matches of each document pair and align the words around each chain.

A seed may first occur in a document that contains only part of the passage, which masks the match
between two later documents. Where seeds are contested (shared three or more times), the steps are
repeated with every ``min_words`` window as a seed. This guarantees that no run of ``min_words``
words remains intact in two documents.

These passes remove most duplicates cheaply. In the remaining text, every shingle is a seed and is
compared with its earlier occurrences in order until one yields a passage or none remain. The
shingles are short enough that every passage contains an unedited one, which is enough to anchor an
alignment. Only candidate segments are shuffled with their words, and occurrences of a common
phrase are pruned in bulk. Neither optimization causes false negatives.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    iter_chunks,
    reduce_per_run,
    concat_ranges,
    run_starts,
    text_slices,
    rebatch_by_group,
    word_bounds,
)
from spendloom.llm.chaining import Alignment, align, build_chains, merge_seeds
from spendloom.llm.contexts import find_first_passages
from spendloom.llm.corpus import join_by_key, row_key, unique_column_name, text_or_empty
from spendloom.llm.hashing import SpanHasher, minimizer_runs, minimizers, row_hashes
from spendloom.llm.holders import (
    EXACT_RECORD_DTYPE,
    FAR,
    NEAR,
    OPEN,
    map_shared_seeds,
    build_records,
    choose_num_partitions,
)
from spendloom.llm.spans import replace_spans, with_span_group_ids
from spendloom.llm.stretches import find_candidate_segments
from spendloom.operators.frames import union_by_name
from spendloom.operators.joins import join_large_lookup, join_lookup
from spendloom.storage.scratch import materialize
from spendloom.storage.sizing import passing_shuffles, estimate_shuffle_partitions

BATCH_BYTES = 2**19
# Alignment fetches words in whole blocks, with at least one block of padding on each side.
BLOCK_WORDS = 64
# Segments with the same ``home`` are distributed to tasks in tiles of about TILE_HOLDERS per side.
# A long segment counts once per HOLDER_SHINGLES shingles.
TILE_HOLDERS = 16384
HOLDER_SHINGLES = 32
# Typical size of a word plus its separator. Only used to choose the partition count.
WORD_BYTES = 6
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("at", "i4"),
        ("source_id", "i8"),
        ("source_at", "i4"),
        ("contested", "?"),
    ]
)
_MATCHED_SCHEMA = "doc_id long, source_id long, anchors array<array<int>>, shared binary, contested binary"
_CONTEXT_SCHEMA = "home int, doc_id long, start int, is_target boolean, key binary, open binary, words binary"
_LOCATION_TYPE = "struct<doc_id: long, start: long, end: long>"
_EXCERPT_SCHEMA = (
    f"request struct<at: {_LOCATION_TYPE}, source: {_LOCATION_TYPE}, anchors: array<array<int>>, uses: long>,"
    " key binary, offset long, content binary"
)
_SPANS_SCHEMA = (
    "word_start int, word_end int,"
    " source_id long, source_word_start int, source_word_end int, similarity double"
)
_PASSAGE_SCHEMA = f"doc_id long, key binary, start int, end int, {_SPANS_SCHEMA}"


@dataclass(frozen=True)
class PassageConfig:
    """Passage matching settings. The first pass picks one seed per ``seed_window`` shingles."""

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    seed_window: int = 12

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + 2 * self.seed_window:
            raise ValueError("a passage must be long enough to hold two seeds")

    @property
    def min_chain_words(self) -> int:
        """Minimum chain length to align. The seeds of an exact duplicate always span this much."""
        return min(3 * self.seed_words, self.min_words - 2 * (self.seed_window - 1))

    @property
    def reach_words(self) -> int:
        """Maximum search length. Any longer passage contains a passage of at most this length."""
        return int(2 * self.min_words / self.min_similarity)

    @property
    def shingle_words(self) -> int:
        """Number of consecutive unedited words guaranteed in a passage, wherever its edits fall."""
        run_lengths = [self.seed_words]
        for n_words in range(self.min_words, 2 * self.reach_words):
            max_edits = int(n_words * (1 - self.min_similarity) + 1e-9)
            run_lengths.append(math.ceil((n_words - max_edits) / (max_edits + 1)))
        return min(run_lengths)

    @property
    def min_shingles(self) -> int:
        """Number of unedited shingles guaranteed in a passage, wherever its edits fall."""
        size = self.shingle_words
        edit_rate = 1 - self.min_similarity
        lengths = range(self.min_words, 4 * self.reach_words)
        return max(
            min(n + 1 - size * (int(n * edit_rate + 1e-9) + 1) for n in lengths), 1
        )


def find_passages(
    documents: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a ``source_id`` below its ``doc_id``.

    ``start`` and ``end`` are byte offsets and the other positions are word offsets; ends are
    exclusive. ``key`` identifies the row by its id and text. Words are compared exactly, ignoring
    the whitespace between them. A passage begins and ends with a word that matches its source.
    Passages within a document may overlap. Rows with the same id count as one document and are not
    compared with each other. Rows with a null id or a text that is too short are skipped.
    """
    is_eligible = isnotnull("doc_id") & (
        octet_length(text_or_empty()) >= 2 * rules.min_words - 1
    )
    texts = documents.where(is_eligible).select(
        col("doc_id").cast("long"),
        row_key().alias("key"),
        text_or_empty().alias("text"),
    )
    with passing_shuffles(documents.sparkSession):
        return _search_passages(texts, rules)


def _search_passages(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    n_words = (texts.select(F.sum(octet_length("text"))).first()[0] or 0) // WORD_BYTES
    num_partitions = choose_num_partitions(
        texts, 2 * n_words // (rules.seed_window + 1)
    )
    seed_fn = partial(_minimizer_seeds, rules)
    matches = _match_first_occurrences(
        texts.drop("key"), seed_fn, num_partitions, rules, rules.seed_words
    )
    passages = materialize(_align_chains(texts, matches, rules))

    markers = matches.where("shared IS NOT NULL").select(
        "doc_id", "shared", "contested"
    )
    markers = markers.join(_collect_covered_spans(passages), "doc_id", "left")
    marked_texts = join_large_lookup(texts.drop("key"), markers, ["doc_id"], bulky=True)
    seed_fn = partial(_window_seeds, rules)
    window_matches = _match_first_occurrences(
        marked_texts, seed_fn, num_partitions, rules, rules.min_words
    )
    if not window_matches.where("source_id IS NOT NULL").isEmpty():
        passages = passages.union(
            materialize(_align_chains(texts, window_matches, rules))
        )
    return passages.union(
        materialize(_find_remaining_passages(texts, passages, rules, n_words))
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text`` and record them in a ``removed`` column.

    ``removed`` holds one struct per group of overlapping passages, with its original ``start`` and
    ``end``, ``n_words`` and ``source_ids``. Texts without passages, including nulls, are unchanged
    and get an empty array.
    """
    merged_span = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("word_end") - F.min("word_start")).alias("n_words"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    spans = (
        with_span_group_ids(passages, ["key"])
        .groupBy("key", "run")
        .agg(merged_span.alias("cut"))
    )
    spans_col = unique_column_name(documents, "cuts")
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_list("cut")).alias(spans_col)
    )
    joined = join_by_key(documents, row_key(), spans_by_key, "left")
    text = replace_spans(col("text").cast("string"), col(spans_col))
    return joined.withColumns(
        {"text": text, "removed": coalesce(spans_col, array())}
    ).drop(spans_col)


def _match_first_occurrences(
    texts: DataFrame,
    seed_fn: Callable,
    num_partitions: int,
    rules: PassageConfig,
    length: int,
) -> DataFrame:
    """Match each ``length``-word seed shared by multiple documents to its first occurrence.

    Each row is either a chain of ``anchors`` with a ``source_id``, or the ``shared`` seed positions
    of a document that has ``contested`` seeds (those shared three or more times).
    """
    callbacks = _build_match_records, partial(
        _build_chain_and_marker_batches, rules, length, _fields(_MATCHED_SCHEMA)
    )
    return materialize(
        map_shared_seeds(
            texts,
            seed_fn,
            EXACT_RECORD_DTYPE,
            num_partitions,
            *callbacks,
            _MATCHED_SCHEMA,
        )
    )


def _align_chains(
    texts: DataFrame, matches: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Align the words around each chain and return the distinct passages."""
    chains = matches.where("source_id IS NOT NULL")
    chains = chains.select(
        _location_struct("doc_id", 0), _location_struct("source_id", 1), "anchors"
    )

    # Fetch target and source excerpts in one scan. Many chains may share a source excerpt.
    target_requests = chains.selectExpr("target AS at", "source", "anchors")
    source_requests = chains.groupBy(col("source").alias("at")).agg(
        count("*").alias("uses")
    )
    requests = union_by_name([target_requests, source_requests]).groupBy("at.doc_id")
    requests = requests.agg(
        collect_list(struct("at", "source", "anchors", "uses")).alias("wanted")
    )
    requested_texts = join_large_lookup(texts, requests, ["doc_id"], bulky=True)
    excerpts = materialize(
        requested_texts.mapInArrow(_extract_excerpts, _EXCERPT_SCHEMA)
    )
    excerpts = excerpts.select("request.*", "key", "offset", "content")
    sources = excerpts.where("uses > 0").selectExpr(
        "at AS source", "uses", "content AS original"
    )
    targets = excerpts.where("uses IS NULL").drop("uses")
    pairs = join_large_lookup(
        targets, sources.distinct(), ["source"], rows_per_key="uses"
    )
    return _map_rows(pairs, partial(_passage_rows, rules), _PASSAGE_SCHEMA).distinct()


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    spans = collect_set(struct("key", "word_start", "word_end"))
    return passages.groupBy("doc_id").agg(spans.alias("covered"))


def _find_remaining_passages(
    texts: DataFrame, passages: DataFrame, rules: PassageConfig, n_words: int
) -> DataFrame:
    """Find passages seeded by shingles that overlap no known passage, using the earliest source.

    Two texts that share a run of shingles are compared only at the start of the run, so a shingle
    preceded by the same word in all its occurrences can be skipped.
    """
    covered = _collect_covered_spans(passages)
    reach = rules.reach_words - rules.shingle_words
    marked_texts = join_lookup(texts, covered, ["doc_id"], "left")
    seed_fn = partial(_shingle_seeds, rules)
    segments = find_candidate_segments(
        marked_texts, seed_fn, n_words, reach, rules.min_shingles
    )
    requests = collect_list(struct("home", "start", "end", "is_target")).alias("wanted")
    requests = segments.groupBy("doc_id").agg(requests).join(covered, "doc_id", "left")
    contexts = join_large_lookup(texts, requests, ["doc_id"], bulky=True)
    contexts = materialize(
        contexts.mapInArrow(partial(_extract_contexts, rules), _CONTEXT_SCHEMA)
    )

    schema = (
        f"key binary, position int, source_position int, spans struct<{_SPANS_SCHEMA}>"
    )
    fields = _fields(schema)
    candidates = _tiles(contexts).mapInArrow(
        partial(_find_tile_passages, rules, fields), schema
    )
    earliest_match = F.min(struct("spans.source_id", "source_position", "spans"))[
        "spans"
    ]
    spans = candidates.groupBy("key", "position").agg(earliest_match.alias("spans"))
    spans = spans.groupBy("key").agg(collect_set("spans").alias("spans"))
    return _map_rows(
        join_lookup(texts, spans, ["key"]), _rows_with_byte_offsets, _PASSAGE_SCHEMA
    ).distinct()


def _tiles(segments: DataFrame) -> DataFrame:
    """Partition segments by ``home`` and tile, so each pair with a target is in exactly one tile.

    Targets and non-targets are hashed into separate strips. A tile compares two strips, one per
    side, or a single strip with itself.
    """
    weight = ceil(F.length("open") / HOLDER_SHINGLES) / TILE_HOLDERS
    grid_sizes = segments.groupBy("home").agg(
        ceil(F.sum(when(col("is_target"), weight).otherwise(0))).alias("height"),
        ceil(F.sum(when(~col("is_target"), weight).otherwise(0))).alias("width"),
    )
    grid_sizes = grid_sizes.where("greatest(height, width) > 1")
    salt = "xxhash64(doc_id, start)"
    strip = f"coalesce(if(is_target, pmod({salt}, height), height + pmod({salt}, width)), 0)"
    other_strips = "sequence(0, greatest(if(is_target, height + width, height), 1) - 1)"
    tiles = join_lookup(segments, grid_sizes, ["home"], "left")
    tiles = tiles.selectExpr(
        "*", f"{strip} AS strip", f"explode({other_strips}) AS other"
    ).selectExpr(
        *segments.columns,
        "shiftleft(least(strip, other), 32) + greatest(strip, other) AS tile",
        "strip > other AS side",
        "strip < other AS other_side",
    )
    num_partitions = estimate_shuffle_partitions(segments.sparkSession, segments)
    return tiles.repartition(num_partitions, "home", "tile").sortWithinPartitions(
        "home", "tile", "key"
    )


def _location_struct(id_column: str, side: int) -> Column:
    """Build a chain's ``target`` or ``source`` struct: the document id and padded word span."""
    first = col("anchors")[0]
    last = element_at("anchors", -1)
    start = greatest(floor(first[side] / BLOCK_WORDS) - 1, lit(0)) * BLOCK_WORDS
    end = (ceil((last[side] + last[2]) / BLOCK_WORDS) + 1) * BLOCK_WORDS
    location = struct(
        col(id_column).alias("doc_id"), start.alias("start"), end.alias("end")
    )
    return location.alias(("target", "source")[side])


def _fields(schema: str) -> pa.StructType:
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that converts a batch to row tuples."""
    fields = _fields(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                records = pa.array(func(batch.slice(start, 512)), fields)
                yield pa.RecordBatch.from_struct_array(records)

    return df.mapInArrow(map_batches, schema)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], BATCH_BYTES)
    )


def _hash_words(
    batches: Iterator[pa.RecordBatch], hasher: SpanHasher
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches with their word hashes and each row's offset into those hashes."""
    for batch in _split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, ends, word_offsets = word_bounds(data, offsets)
        yield batch, hasher.spans(data, starts, ends), word_offsets


def _minimizer_seeds(rules: PassageConfig, batches: Iterator) -> Iterator[tuple]:
    hasher = SpanHasher()
    for batch, words, word_offsets in _hash_words(batches, hasher):
        hashes = hasher.kmers(words, rules.seed_words)
        *_, positions = minimizer_runs(
            hashes, word_offsets, rules.seed_words, rules.seed_window
        )
        yield _build_seed_arrays(batch, word_offsets, positions, hashes[positions])


def _window_seeds(rules: PassageConfig, batches: Iterator) -> Iterator[tuple]:
    """Yield seeds for the ``min_words`` windows that may be undetected duplicates.

    A window qualifies if it overlaps no known passage, all its minimizers are shared, and at least
    one is shared three or more times.
    """
    hasher, size = SpanHasher(), rules.min_words
    runs_per_window = size - rules.seed_words - rules.seed_window + 2
    for batch, words, word_offsets in _hash_words(batches, hasher):
        is_shared, is_contested, is_covered = np.zeros((3, len(words)), bool)
        rows = batch.select(["shared", "contested", "covered"]).to_pylist()
        for start, stop, row in zip(
            word_offsets.tolist(), word_offsets[1:].tolist(), rows
        ):
            for mask, buffer in (
                (is_shared, row["shared"]),
                (is_contested, row["contested"]),
            ):
                positions = np.frombuffer(buffer, np.int32)
                mask[start:stop][positions[positions < stop - start]] = True
            for span in row["covered"] or ():
                is_covered[start:stop][span["word_start"] : span["word_end"]] = True
        seed_positions = minimizers(
            hasher.kmers(words, rules.seed_words), rules.seed_window
        )
        starts = concat_ranges(
            word_offsets[:-1], np.maximum(np.diff(word_offsets) - size + 1, 0)
        )
        starts = starts[
            ~_any_within(~is_shared[seed_positions], starts, runs_per_window)
        ]
        starts = starts[
            _any_within(is_contested[seed_positions], starts, runs_per_window)
        ]
        starts = starts[~_any_within(is_covered, starts, size)]
        yield _build_seed_arrays(
            batch, word_offsets, starts, hasher.spans(words, starts, starts + size)
        )


def _any_within(mask: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.cumulative_sum(mask, include_initial=True)
    return prefix_sums[starts + width] > prefix_sums[starts]


def _build_seed_arrays(
    batch: pa.RecordBatch,
    word_offsets: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    state=OPEN,
) -> tuple[np.ndarray, ...]:
    """Build ids, seeds and packed positions for ``map_shared_seeds`` from sorted word positions."""
    counts = np.diff(np.searchsorted(positions, word_offsets))
    packed_positions = (positions - np.repeat(word_offsets[:-1], counts)) << 2 | state
    return np.repeat(batch["doc_id"].to_numpy(), counts), seeds, packed_positions


def _build_match_records(
    held: np.ndarray, first: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    locations = held["doc_id"], held["place"] >> 2, first["doc_id"], first["place"] >> 2
    return build_records(_MATCH_DTYPE, *locations, counts > 2)


def _build_chain_and_marker_batches(
    rules: PassageConfig, length: int, fields: pa.StructType, matches: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rows in (_chain_rows(rules, length, matches), _marker_rows(matches)):
        while chunk := list(islice(rows, 512)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, fields))


def _marker_rows(matches: np.ndarray) -> Iterator[tuple]:
    matches = matches.compress(
        np.isin(matches["doc_id"], matches["doc_id"][matches["contested"]])
    )
    matches = matches.take(np.argsort(matches["doc_id"]))
    ids, positions, is_contested = (
        matches[name].copy() for name in ("doc_id", "at", "contested")
    )
    for start, end in pairwise([*run_starts(ids).tolist(), len(ids)]):
        doc_positions = positions[start:end]
        if len(doc_positions) > 1 and (doc_positions != doc_positions[0]).any():
            yield ids[start], None, None, doc_positions.tobytes(), doc_positions[
                is_contested[start:end]
            ].tobytes()


def _chain_rows(
    rules: PassageConfig, length: int, matches: np.ndarray
) -> Iterator[tuple]:
    matches = matches.compress(matches["doc_id"] != matches["source_id"])
    matches = matches.take(np.lexsort([matches["source_id"], matches["doc_id"]]))
    ids, positions, source_ids, source_positions, _ = (
        matches[name] for name in _MATCH_DTYPE.names
    )
    for start, end in pairwise([*run_starts(ids, source_ids).tolist(), len(ids)]):
        if end - start == 1 and length < rules.min_chain_words:
            continue
        seeds = zip(positions[start:end].tolist(), source_positions[start:end].tolist())
        removed_end = 0
        for chain in sorted(build_chains(merge_seeds(seeds, length))):
            chain_start = chain[0].target
            chain_end = chain[-1].target + chain[-1].length
            # In periodic text every window forms a chain. Skip those an earlier removal breaks up.
            if (
                chain_end - chain_start >= rules.min_chain_words
                and chain_end - length >= removed_end
            ):
                yield ids[start], source_ids[start], chain, None, None
                if length >= rules.min_words:
                    removed_end = max(removed_end, chain_start + chain[0].length)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, ends, word_offsets = word_bounds(data, offsets)
        requests = batch["wanted"].flatten()
        rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        word_starts, word_ends = (
            np.minimum(
                word_offsets[rows] + requests.field("at").field(name).to_numpy(),
                word_offsets[rows + 1],
            )
            for name in ("start", "end")
        )
        has_words = word_starts < word_ends
        rows, byte_starts, byte_ends = (
            rows[has_words],
            starts[word_starts[has_words]],
            ends[word_ends[has_words] - 1],
        )
        contents = map(
            data.tobytes().__getitem__,
            map(slice, byte_starts.tolist(), byte_ends.tolist()),
        )
        yield pa.record_batch(
            {
                "request": requests.filter(has_words),
                "key": batch["key"].take(rows),
                "offset": byte_starts - offsets[rows],
                "content": pa.array(contents, pa.binary()),
            }
        )


def _passage_rows(rules: PassageConfig, batch: pa.RecordBatch) -> Iterator[tuple]:
    data, offsets = flatten_bytes(batch["content"])
    starts, ends, word_offsets = word_bounds(data, offsets)
    anchors = flat_lists(batch["anchors"].flatten())[0].reshape(-1, 3)
    anchors = np.split(anchors, np.cumsum(batch["anchors"].value_lengths()))
    for i, row in enumerate(batch.drop_columns("anchors").to_pylist()):
        target = row["content"].split()
        source = row["original"].split()
        target_offset = row["at"]["start"]
        source_offset = row["source"]["start"]
        chain = anchors[i] - (target_offset, source_offset, 0)
        chain = chain[chain[:, 0] + chain[:, 2] <= len(target)].tolist()
        byte_shift = row["offset"] - offsets[i]
        for alignment in align(target, source, chain, rules.min_similarity):
            if alignment.target_end - alignment.target_start >= rules.min_words:
                yield (
                    row["at"]["doc_id"],
                    row["key"],
                    byte_shift + starts[word_offsets[i] + alignment.target_start],
                    byte_shift + ends[word_offsets[i] + alignment.target_end - 1],
                    target_offset + alignment.target_start,
                    target_offset + alignment.target_end,
                    row["source"]["doc_id"],
                    source_offset + alignment.source_start,
                    source_offset + alignment.source_end,
                    alignment.similarity,
                )


def _find_uncovered_shingles(
    batch: pa.RecordBatch, word_offsets: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return all shingle start positions and a per-word flag marking where uncovered ones start.

    A shingle is uncovered if it overlaps no passage. Its flag is 1, or 2 directly after a passage.
    """
    is_covered = np.zeros(word_offsets[-1], bool)
    uncovered_flags = np.zeros(word_offsets[-1], np.uint8)
    rows = np.flatnonzero(batch["covered"].is_valid())
    for offset, row in zip(
        word_offsets[rows], batch.select(["key", "covered"]).take(rows).to_pylist()
    ):
        for span in row["covered"]:
            if span["key"] == row["key"]:
                is_covered[offset + span["word_start"] : offset + span["word_end"]] = (
                    True
                )
    positions = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - size + 1, 0)
    )
    uncovered_flags[positions] = ~_any_within(is_covered, positions, size)
    uncovered_flags[1:] <<= is_covered[:-1]
    return positions, uncovered_flags


def _shingle_seeds(rules: PassageConfig, batches: Iterator) -> Iterator[tuple]:
    hasher = SpanHasher()
    size = rules.shingle_words
    reach = rules.reach_words
    for batch, words, word_offsets in _hash_words(batches, hasher):
        positions, uncovered_flags = _find_uncovered_shingles(batch, word_offsets, size)
        is_uncovered = uncovered_flags > 0
        state = np.full(len(words), FAR, np.uint8)
        boundaries = np.flatnonzero(is_uncovered[1:] != is_uncovered[:-1])
        for boundary in boundaries.tolist():
            state[max(boundary - reach, 0) : boundary + reach] = NEAR
        state[is_uncovered] = OPEN
        yield _build_seed_arrays(
            batch,
            word_offsets,
            positions,
            hasher.kmers(words, size)[positions],
            state[positions],
        )


def _extract_contexts(
    rules: PassageConfig, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Yield the ``wanted`` segments with surrounding word hashes and uncovered-shingle flags."""
    size = rules.shingle_words
    reach = rules.reach_words
    for batch, words, word_offsets in _hash_words(batches, SpanHasher()):
        _, uncovered_flags = _find_uncovered_shingles(batch, word_offsets, size)
        words = np.maximum(words >> np.uint64(32), 1).astype(np.uint32)
        words = np.insert(words, np.repeat(word_offsets, reach), 0)
        requests = batch["wanted"].flatten()
        rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        starts, ends = (
            word_offsets[rows] + requests.field(name).to_numpy()
            for name in ("start", "end")
        )
        counts = np.minimum(ends, word_offsets[rows + 1] - size + 1) - starts
        for chunk in iter_chunks(np.flatnonzero(counts > 0), 2048):
            chunk_starts = starts[chunk]
            chunk_counts = counts[chunk]
            widths = chunk_counts + 2 * reach - size - 1
            context_words = words[
                concat_ranges(chunk_starts + rows[chunk] * reach + size, widths)
            ]
            yield pa.record_batch(
                {
                    "home": requests.field("home").take(chunk),
                    "doc_id": batch["doc_id"].take(rows[chunk]),
                    "start": requests.field("start").take(chunk),
                    "is_target": requests.field("is_target").take(chunk),
                    "key": batch["key"].take(rows[chunk]),
                    "open": to_binary_array(
                        uncovered_flags[concat_ranges(chunk_starts, chunk_counts)],
                        lengths_to_offsets(chunk_counts),
                    ),
                    "words": to_binary_array(context_words, lengths_to_offsets(widths)),
                }
            )


def _find_tile_passages(
    rules: PassageConfig, fields: pa.StructType, batches: Iterator
) -> Iterator:
    for batch in rebatch_by_group(batches, ["home", "tile"], 16 * BATCH_BYTES):
        yield pa.RecordBatch.from_struct_array(
            pa.array(_first_passage_rows(rules, batch), fields)
        )


def _first_passage_rows(rules: PassageConfig, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each uncovered shingle's passage from its first matching source, given whole tiles."""
    size = rules.shingle_words
    keys = batch["key"].to_pylist()
    reach = rules.reach_words - size
    columns = "home", "tile", "doc_id", "start", "is_target", "side", "other_side"
    home_ids, tiles, ids, starts, is_target, *sides = (
        np.array(batch[name]) for name in columns
    )
    (data, offsets), (uncovered_flags, counts) = flatten_bytes(
        batch["words"]
    ), flatten_bytes(batch["open"])
    words = data.view(np.uint32)
    offsets = offsets[:-1] // 4
    counts = np.diff(counts)
    contexts = sliding_window_view(words, 2 * reach + size)
    positions, rows = concat_ranges(offsets, counts), np.repeat(
        np.arange(len(batch)), counts
    )
    prev_words = contexts[:, reach - 1].copy()
    prev_words[positions[uncovered_flags > 1]] = 0

    order = np.lexsort([positions + (starts - offsets)[rows], ids[rows]])
    positions, rows, is_uncovered = (
        positions[order],
        rows[order],
        uncovered_flags[order] > 0,
    )
    seeds = row_hashes(contexts[:, reach : reach + size], positions)
    group_keys, probe_keys = (
        seeds + row_hashes(np.column_stack([home_ids, tiles, side]), rows)
        for side in sides
    )
    targets = np.flatnonzero(is_uncovered & is_target[rows])
    queries, sources = _select_candidate_sources(
        contexts,
        positions,
        ids[rows],
        prev_words[positions],
        group_keys,
        targets,
        probe_keys,
    )
    limits = size, rules.min_words, rules.min_similarity
    offsets = offsets.tolist()
    starts = starts.tolist()
    ids = ids.tolist()
    for target_pos, source_pos, *passage in find_first_passages(
        contexts, queries, sources, prev_words, limits
    ):
        target = bisect_right(offsets, target_pos) - 1
        source = bisect_right(offsets, source_pos) - 1
        target_pos = target_pos - offsets[target] + starts[target]
        source_pos = source_pos - offsets[source] + starts[source]
        alignment = Alignment(*passage)
        source_span = (
            ids[source],
            source_pos + alignment.source_start,
            source_pos + alignment.source_end,
        )
        yield keys[target], target_pos, source_pos, (
            target_pos + alignment.target_start,
            target_pos + alignment.target_end,
            *source_span,
            alignment.similarity,
        )


def _select_candidate_sources(
    contexts: np.ndarray,
    positions: np.ndarray,
    ids: np.ndarray,
    prev_words: np.ndarray,
    groups: np.ndarray,
    targets: np.ndarray,
    probes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the queries and sources for ``find_first_passages`` from shingles sorted by doc id.

    A target's candidates are the earlier shingles in the group it probes. If the target follows
    that group's most common preceding word, candidates that also follow it are excluded. Identical
    sources are deduplicated, keeping the first.
    """
    n_shingles = len(positions)
    group_keys, groups = np.unique(groups, return_inverse=True)
    probe_groups = np.searchsorted(group_keys[:-1], probes[targets])
    has_group = group_keys[probe_groups] == probes[targets]
    targets = targets[has_group]
    probes = probe_groups[has_group]
    group_word_pairs, pair_counts = np.unique(
        groups << 32 | prev_words, return_counts=True
    )
    most_common_prev = np.zeros(len(group_keys), np.int64)
    np.maximum.at(
        most_common_prev,
        group_word_pairs >> 32,
        pair_counts << 32 | group_word_pairs.astype(np.uint32),
    )
    most_common_prev = most_common_prev.astype(np.uint32)

    uncommon_indices = np.flatnonzero(prev_words != most_common_prev[groups])
    postings = 2 * groups * n_shingles + np.arange(n_shingles)
    postings = np.sort(np.append(postings, postings[uncommon_indices] + n_shingles))
    target_list_ids = 2 * probes + (
        (prev_words[targets] == most_common_prev[probes]) & (prev_words[targets] > 0)
    )
    order = np.argsort(target_list_ids, kind="stable")
    targets = targets[order]
    target_list_ids = target_list_ids[order]
    target_cutoffs = np.searchsorted(ids, ids[targets])
    list_cutoffs = np.zeros(2 * len(group_keys), np.int64)
    np.maximum.at(list_cutoffs, target_list_ids, target_cutoffs)
    postings = postings[postings % n_shingles < list_cutoffs[postings // n_shingles]]
    list_ids, sources = np.divmod(postings, n_shingles)
    dedup_keys = row_hashes(contexts, positions[sources]).view(np.int64) + (
        list_ids << 32 | prev_words[sources]
    )
    postings = postings[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    low, high = np.searchsorted(
        postings,
        [target_list_ids * n_shingles, target_list_ids * n_shingles + target_cutoffs],
    )
    return (
        np.column_stack([positions[targets], low, high])[low < high],
        positions[postings % n_shingles],
    )


def _rows_with_byte_offsets(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert each text's word ``spans`` to passage rows with start and end byte offsets."""
    for chunk in _split_batches([batch]):
        data, offsets = flatten_bytes(chunk["text"])
        starts, ends, word_offsets = word_bounds(data, offsets)
        for i, row in enumerate(chunk.select(["doc_id", "key", "spans"]).to_pylist()):
            for span in row["spans"]:
                start = starts[word_offsets[i] + span["word_start"]] - offsets[i]
                end = ends[word_offsets[i] + span["word_end"] - 1] - offsets[i]
                yield row["doc_id"], row["key"], start, end, *span.values()
