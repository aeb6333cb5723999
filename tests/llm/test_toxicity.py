"""The GRU computes correct gradients and detects toxic words at any position in a document."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import gru, queries, toxicity
from spendloom.llm.hashing import SpanHasher
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    random_words,
    read_sample_column,
    make_text,
    write_corpus,
)

# Synthetic placeholders for real insults.
INSULTS = ["xarghwix", "xarghyew", "xarghjoq", "xarghoth", "whuxley", "qyxxish"]


def make_labelled_texts(count: int) -> tuple[list[tuple], list[tuple]]:
    rng, rows = random.Random(9), []
    for doc_id in range(count):
        words = random_words(rng, rng.randint(20, 150))
        for insult in rng.choices(INSULTS, k=3 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(count)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    inputs = gru.build_inputs(pa.array([make_text(1, 70), "a b", ""]), SpanHasher())
    vocabularies = np.unique(inputs.word_hashes), np.unique(inputs.gram_hashes)
    network = gru.Network.initial(*vocabularies, rng, np.float64)
    for weights in (network.words, network.grams, network.heads):
        weights += rng.normal(size=weights.shape)
    logit_grads = rng.normal(size=len(inputs.windows))
    embedding_rows = dict(zip(("words", "grams"), network.rows(inputs)))
    for name, gradient in network.gradients(inputs, logit_grads).items():
        weights = getattr(network, name)
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = logit_grads @ network.logits(inputs)
        weights -= 2 * perturbation
        loss_minus = logit_grads @ network.logits(inputs)
        weights += perturbation
        predicted = (gradient * perturbation[embedding_rows.get(name, ...)]).sum()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(predicted, rel=1e-4), name


@pytest.mark.parametrize("count", [1, 31, 32, 33, 60, 61, 1000])
def test_windows_overlap_and_cover_every_word(count):
    inputs = gru.build_inputs(
        pa.array([" ".join(map(str, range(count)))]), SpanHasher()
    )
    assert set(range(count)) <= set(inputs.windows.ravel())
    assert all(set(a) & set(b) for a, b in zip(inputs.windows, inputs.windows[1:]))


def test_detects_insults_at_end_of_long_text_and_with_unseen_spellings(spark):
    rows, label_rows = make_labelled_texts(400)
    labels = create_small_dataframe(
        spark, [*label_rows, (901, 1, None)], "doc_id long, quality int, toxic int"
    )
    network = toxicity.train_toxicity_model(
        make_documents(spark, rows + edge_case_rows()), labels
    )
    toxic_rows = [
        (1, f"{make_text(1, 30_000)} WHUXLEY, Qyxxish!"),
        (2, f"{make_text(2, 20)} xarghwixes {make_text(3, 9)} xarghjoqing"),
    ]
    scored = toxicity.score_toxicity(
        make_documents(spark, toxic_rows + edge_case_rows()), network
    ).cache()
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(
        toxic_rows + edge_case_rows()
    )
    assert_same_rows(scored.filter("score >= 0.5").select("doc_id", "text"), toxic_rows)
    assert preserves_other_columns(scored)


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    rows, label_rows = make_labelled_texts(60)
    flipped = [
        (n, 1, toxic ^ (crc32(str(n).encode()) % 5 == 0)) for n, _, toxic in label_rows
    ]
    first_dir = write_corpus(tmp_path_factory.mktemp("first"), rows, label_rows)
    second_dir = write_corpus(tmp_path_factory.mktemp("second"), rows[::-1], flipped)
    assert_same_rows(
        queries.toxicity_scores(spark, first_dir),
        queries.toxicity_scores(spark, second_dir),
    )


def test_accuracy_on_held_out_split(spark, sample_dir):
    labels = read_sample_column(sample_dir, "labels", "toxic")
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                row.predicted
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.1 and true_positive_rate > 0.6
