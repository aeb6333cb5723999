"""Read the vocabulary and settings of a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece types and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _END_ID, _UNKNOWN_TEXT = (
    3,
    24,
    35,
    42,
    44,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and types indexed by token id, with ``SPACE_MARK`` replaced by a space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool = True
    end_id: int | None = 2
    unknown_text: str = " ⁇ "


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. The model must be BPE with byte fallback and no text
    normalization. Other models raise ``ValueError`` rather than produce incorrect encodings.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass the path of a SentencePiece model or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model_fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value))
        for field_number, value in model_fields
        if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(model_fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    unsupported = {
        "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezed spaces": normalizer.get(_SQUEEZE_SPACES, 1),
        "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"cannot use {path}: it has {', '.join(reasons)}")
    eos_id = trainer.get(_END_ID, PieceModel.end_id)
    return PieceModel(
        pieces=tuple(
            entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ),
        scores=tuple(entry.get(_SCORE, 0.0) for entry in entries),
        kinds=kinds,
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        end_id=eos_id if eos_id < len(entries) else None,
        unknown_text=trainer.get(
            _UNKNOWN_TEXT, PieceModel.unknown_text.encode()
        ).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
        value, offset = message[offset : offset + size], offset + size
        yield field_number, struct.unpack("<f", value)[0] if wire_type == 5 else value
