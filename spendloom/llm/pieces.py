"""SentencePiece BPE encoding and decoding, using a prefix table to encode.

A BPE encoding can be verified locally: a token sequence is the encoding of its text if and only if
every adjacent pair is the encoding of its own concatenated text. Each prefix of a text therefore
has a unique last token: the vocabulary match ending there that is compatible with the last token
of the preceding prefix. A single Aho-Corasick pass fills this table, and backtracking through it
recovers the token ids.
"""

import codecs
import math
import sys
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    replace,
    when,
)

from spendloom.llm.batches import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from spendloom.llm.corpus import unique_column_name, text_or_empty
from spendloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

BATCH_BYTES = 4 * 2**20
REMEMBERED_STRETCHES = 2**19
PAIR_CACHE_SIZE = 2**18
LOCKSTEP_DEPTH = 48
NO_PIECE = -1
# Texts and pieces use a plain space instead of SPACE_MARK, so it is safe as a segment delimiter.
BOUNDARY_MARK = SPACE_MARK


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add a column of token ``ids``, without BOS or EOS. Empty text gives an empty array."""
    get_encoder = _broadcast_encoder(documents, model)

    @arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return get_encoder().encode_all(batches)

    return documents.withColumn("ids", piece_ids(_normalize_text(model)))


def encode_as_bytes(
    documents: DataFrame, model: PieceModel, id_dtype: str
) -> DataFrame:
    """Like ``encode``, but pack ``ids`` into a binary column of NumPy ``id_dtype`` integers."""
    get_encoder = _broadcast_encoder(documents, model)

    @arrow_udf("binary")
    def piece_id_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in map(flat_lists, get_encoder().encode_all(batches)):
            yield to_binary_array(ids.astype(id_dtype), offsets)

    return documents.withColumn("ids", piece_id_bytes(_normalize_text(model)))


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each list of ``ids`` into a ``decoded`` text column.

    A null list is treated as empty. Control ids produce no text, and each invalid UTF-8 byte is
    replaced with U+FFFD. A null or out-of-vocabulary id raises an error.
    """

    @arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in batches:
            for chunk in bounded_slices(flat_lists(ids)[1], BATCH_BYTES // 4):
                yield decoder.decode(ids[chunk])

    return rows.withColumn("decoded", piece_text(col("ids").cast("array<int>")))


def round_trip(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode in one UDF to avoid sending the ids to the JVM and back in between."""
    get_encoder = _broadcast_encoder(documents, model)

    @arrow_udf("ids array<int>, decoded string")
    def piece_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in get_encoder().encode_all(batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    temp_col = unique_column_name(documents, "round_trip")
    result = documents.withColumn(temp_col, piece_round_trip(_normalize_text(model)))
    return result.withColumns(
        {name: col(temp_col)[name] for name in ("ids", "decoded")}
    ).drop(temp_col)


def _normalize_text(model: PieceModel) -> Column:
    text = replace(make_valid_utf8(text_or_empty()), lit(SPACE_MARK), lit(" "))
    if not model.adds_space:
        return text
    return when(text_or_empty() == "", "").otherwise(concat(lit(" "), text))


def _broadcast_encoder(rows: DataFrame, model: PieceModel) -> Callable[[], "Encoder"]:
    """Return a getter for a per-worker encoder, cached in the broadcast value across tasks."""
    broadcast = rows.sparkSession.sparkContext.broadcast({"model": vars(model)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(PieceModel(**broadcast.value["model"]))
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes normalized texts, splitting where no piece can cross and caching each segment."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        vocab = {
            piece: token_id for token_id, (piece, kind) in entries if kind == NORMAL
        }
        byte_ids = {
            _parse_byte_piece(piece): token_id
            for token_id, (piece, kind) in entries
            if kind == BYTE
        }
        self._pieces, self._merges = model.pieces, cache(self._merges)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._compatible)
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in vocab.items()
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._lengths = np.array([*map(len, model.pieces), 1])
        self._character_ids = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, token_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = token_id
            else:
                self._automaton.add_word(piece, token_id)
        self._automaton.make_automaton()

        # Never split before a UTF-8 continuation byte or inside a byte pair found in any piece.
        data, offsets = flatten_bytes(pa.array(list(vocab), pa.string()))
        interior = np.delete(np.arange(len(data)), offsets[:-1])
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = self._joined[
            data[interior - 1], data[interior]
        ] = True
        self._forget()

    def encode_all(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield token id lists for all texts, encoding a few megabytes at a time."""
        for texts in batches:
            for chunk in text_slices(texts, BATCH_BYTES):
                yield self.encode(texts[chunk])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        if len(self._seen) > REMEMBERED_STRETCHES:
            self._forget()
        cache_indices = (
            pc.index_in(segments.dictionary, self._seen).fill_null(-1).to_numpy().copy()
        )
        uncached = segments.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(len(uncached))
        self._seen = pa.concat_arrays([self._seen, uncached])
        self._encoded = pa.concat_arrays(
            [self._encoded, self._encode_stretches(uncached)]
        )

        encoded = self._encoded.take(cache_indices).take(segments.indices)
        list_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(list_offsets, encoded.values)

    def last_tokens(self, text: str) -> np.ndarray:
        """Build the prefix table: the last token id of the prefix ending at each character.

        ``text`` must start with ``BOUNDARY_MARK``. Each later occurrence starts a new prefix.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        last_ids = self._character_ids[code_points].astype(np.int64)
        matches = self._automaton.iter(text) if self._automaton else ()
        ends, token_ids = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        boundaries = np.flatnonzero(code_points == ord(BOUNDARY_MARK))
        depths = np.minimum(
            concat_ranges(0, np.diff(boundaries, append=len(text))), LOCKSTEP_DEPTH
        )
        depths = depths.astype(np.uint8)[ends]
        level_offsets = lengths_to_offsets(
            np.bincount(depths, minlength=LOCKSTEP_DEPTH + 1)
        )
        *shallow_levels, deep_matches = np.split(
            np.argsort(depths, kind="stable"), level_offsets[1:-1]
        )
        prev_ends = ends - self._lengths[token_ids]
        vocab_size = len(self._pieces)

        # Equal-length prefixes are independent, so vectorize them. The few long ones run serially.
        for level in shallow_levels:
            pairs = pa.array(
                last_ids[prev_ends[level]] * vocab_size + token_ids[level]
            ).dictionary_encode()
            is_compatible = map(self._compatible, pairs.dictionary.to_numpy().tolist())
            accepted = level[np.fromiter(is_compatible, bool)[pairs.indices.to_numpy()]]
            last_ids[ends[accepted]] = token_ids[accepted]
        for match in deep_matches:
            if self._compatible(
                last_ids.item(prev_ends[match]) * vocab_size + token_ids.item(match)
            ):
                last_ids[ends[match]] = token_ids[match]
        return last_ids.astype(np.int32)

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        """Encode segments by building one prefix table and backtracking from all ends at once."""
        texts = segments.cast(pa.string())
        last_ids = self.last_tokens(
            BOUNDARY_MARK + BOUNDARY_MARK.join(texts.to_numpy(zero_copy_only=False))
        )
        boundaries = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        is_token_end = np.zeros(len(last_ids), bool)
        positions = boundaries[1:] - 1
        starts = boundaries[:-1]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
        ends = np.flatnonzero(is_token_end)

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte ids.
        data, _ = flatten_bytes(segments)
        byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_unknown = last_ids[ends] == NO_PIECE
        counts = np.ones(len(ends), np.int64)
        char_indices = ends[is_unknown] - np.searchsorted(boundaries, ends[is_unknown])
        counts[is_unknown] = byte_starts[char_indices + 1] - byte_starts[char_indices]
        ids = np.repeat(last_ids[ends], counts)
        fallback_bytes = data[
            concat_ranges(byte_starts[char_indices], counts[is_unknown])
        ]
        ids[ids == NO_PIECE] = self._byte_ids[fallback_bytes]
        list_offsets = lengths_to_offsets(counts)[np.searchsorted(ends, boundaries)]
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)

    def _forget(self) -> None:
        self._seen, self._encoded = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _compatible(self, packed_pair: int) -> bool:
        """Check whether two tokens, packed into one integer, are the encoding of their joined text.

        Replays each token's merges, highest score first and leftmost on ties, to check whether a
        merge across the token boundary would ever take priority.
        """
        left_id = packed_pair // len(self._pieces)
        right_piece = self._pieces[packed_pair % len(self._pieces)]
        right_states = self._merges(right_piece)
        if left_id == NO_PIECE or right_states[-1][1] != right_piece:
            return right_states[-1][1] == right_piece
        left_states = self._merges(self._pieces[left_id])
        get_score = self._scores.get
        no_merge = -math.inf
        i = j = 0
        while True:
            left_score, _, tail = left_states[i]
            right_score, head, _ = right_states[j]
            cross_score = get_score(tail + head, no_merge)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if right_score > left_score:
                j += 1
            elif left_score > no_merge:
                i += 1
            else:
                return True

    def _merges(self, token: str) -> tuple[tuple[float, str, str], ...]:
        """Return (next merge score, first symbol, last symbol) for each BPE state of a token."""
        symbols, states = list(token), []
        while True:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            states.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return tuple(states)
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class Decoder:
    """Decodes lists of token ids into text."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            return {CONTROL: "", UNKNOWN: model.unknown_text}.get(kind, piece).encode()

        self._table = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.binary()
        )
        kinds = np.array(model.kinds)
        self._is_control = kinds == CONTROL
        has_leading_space = np.array([piece.startswith(" ") for piece in model.pieces])
        self._has_added_space = has_leading_space & (kinds == NORMAL) & model.adds_space
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids, offsets = flat_lists(id_lists)
        data, byte_offsets = flatten_bytes(self._table.take(ids))
        control_positions = np.flatnonzero(self._is_control[ids])

        # A character cannot span a control id or the end of a list, so decode each part separately.
        boundaries = np.union1d(offsets, control_positions)
        parts = to_binary_array(data, byte_offsets[boundaries]).to_pylist()
        parts = pa.array(
            [part.decode("utf-8", "replace_each_byte") for part in parts], pa.string()
        )
        list_offsets = pa.array(np.searchsorted(boundaries, offsets), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(list_offsets, parts), "")

        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        has_added_space = first_positions < offsets[1:]
        has_added_space[has_added_space] = self._has_added_space[
            ids[first_positions[has_added_space]]
        ]
        return pc.if_else(
            has_added_space, pc.utf8_replace_slice(texts, 0, 1, ""), texts
        )


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)
