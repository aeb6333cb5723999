"""Encoding and decoding agree with the sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from spendloom.llm import pieces, queries
from spendloom.llm.piece_model import (
    BYTE,
    DEFAULT_MODEL,
    NORMAL,
    PieceModel,
    load_model,
)
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    read_sample_column,
)


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    rng, model = random.Random(1), load_model()

    def make_fragment() -> str:
        run = rng.choice(" ▁a=-.\n😀\0ß") * rng.randrange(70)
        return rng.choice([rng.choice(model.pieces), run, chr(rng.randrange(0xD000))])

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randrange(9))))
        for n in range(2000)
    ]
    rows += [*edge_case_rows(), (0, "ab" * 100_000)]
    result = pieces.round_trip(make_documents(spark, rows), model)
    expected_ids = [library.encode(text or "") for _, text in rows]
    expected = [
        (*row, ids, library.decode(ids)) for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(result.select("doc_id", "text", "ids", "decoded"), expected)
    assert preserves_other_columns(result)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    special_ids = [
        0,
        1,
        2,
        35,
        28705,
        259,
        3 + 0xE4,
        3 + 0xB8,
        3 + 0xAD,
        3 + 0xC3,
        3 + 0xED,
    ]
    sequences = [
        [
            rng.choice([*special_ids, rng.randrange(32000)])
            for _ in range(rng.randrange(8))
        ]
        for _ in range(3000)
    ]
    df = create_small_dataframe(
        spark, [[ids] for ids in [*sequences, None]], "ids array<long>"
    )
    expected = [(ids, library.decode(ids)) for ids in sequences] + [(None, "")]
    assert_same_rows(pieces.decode(df, load_model()), expected)


@pytest.mark.parametrize("ids", [[32000], [-1], [None]])
def test_out_of_vocabulary_id_raises(ids):
    with pytest.raises(pa.ArrowException):
        pieces.Decoder(load_model()).decode(pa.array([ids], pa.list_(pa.int32())))


@pytest.mark.parametrize("seed", range(10))
def test_prefix_table_matches_greedy_merging_for_random_scores(seed, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_STRETCHES", 20)
    rng = random.Random(seed)
    random_pieces = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    scores = {piece: float(rng.randrange(4)) for piece in ["a", "b", *random_pieces]}
    vocab = (*scores, *(f"<0x{byte:02X}>" for byte in range(256)))
    piece_types = (NORMAL,) * len(scores) + (BYTE,) * 256
    encoder = pieces.Encoder(
        PieceModel(vocab, (*scores.values(), *[0.0] * 256), piece_types)
    )

    def merge_greedily(parts: list[str]) -> list[str]:
        pairs = enumerate(map("".join, zip(parts, parts[1:])))
        candidates = [
            (-scores[pair], pos, pair) for pos, pair in pairs if pair in scores
        ]
        if not candidates:
            return parts
        _, pos, pair = min(candidates)
        return merge_greedily([*parts[:pos], pair, *parts[pos + 2 :]])

    for _ in range(5):
        texts = ["".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(15)]
        actual = [
            [vocab[n] for n in ids]
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [merge_greedily(list(text)) for text in texts]


def test_rejects_model_with_normalization(model_path, tmp_path):
    collapse_whitespace_spec = bytes([0x1A, 2, 0x20, 1])
    (tmp_path / "other.model").write_bytes(
        model_path.read_bytes() + collapse_whitespace_spec
    )
    with pytest.raises(ValueError, match="squeezed spaces"):
        load_model(str(tmp_path / "other.model"))


def test_sample_token_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_column(sample_dir, "documents", "text").items():
        ids = library.encode(text or "")
        payloads = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (doc_id, len(ids), *[sha256(p.encode()).hexdigest() for p in payloads])
        )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)
