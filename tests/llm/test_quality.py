"""Text statistics are exact, and rule learning recovers the rules that generated the labels."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from spendloom.definitions import sql_definition
from spendloom.llm import quality, queries
from spendloom.llm.corpus import read_table
from spendloom.llm.decision_list import learn_decision_list
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    make_text,
    write_corpus,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_hand_computed_values(spark):
    half_repeated = f"{make_text(1, 13)} {make_text(2, 26)} {make_text(1, 13)}"
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "<é>\n<é>\n<é> \n\U0001f680 #": (4, 12, 7, 1, 0, True),
        half_repeated: (52, len(half_repeated) - 51, 0, 0, 26, False),
    }
    statistics = quality.text_statistics(make_documents(spark, list(enumerate(cases))))
    expected = [(doc_id, *counts) for doc_id, counts in enumerate(cases.values())]
    assert_same_rows(statistics.select("doc_id", *BASE_COLUMNS), expected)


@pytest.mark.parametrize("data", ["random", "sample"])
def test_statistics_match_their_sql_definition(spark, tmp_path, request, data):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("ab#é  \n\t\r", k=rng.randrange(400))) for _ in range(300)
    ]
    data_dir = write_corpus(tmp_path, [*enumerate(texts), *edge_case_rows()[:6]])
    data_dir = request.getfixturevalue("sample_dir") if data == "sample" else data_dir
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).to_view(
            "documents"
        )
        expected = connection.sql(sql_definition("quality_statistics")).fetchall()
    assert_same_rows(
        queries.quality_verdicts(spark, data_dir).select("doc_id", *BASE_COLUMNS),
        expected,
    )


def test_recovers_true_conjunctions_despite_label_noise(spark):
    rng, rows = random.Random(8), []
    for _ in range(4000):
        x, y, z = rng.random(), rng.random(), rng.random()
        true_label = (x > 0.6 and y <= 0.4) or z <= 0.1
        rows.append((x, y, z, true_label, true_label != (rng.random() < 0.03)))
    schema = "x double, y double, z double, truth boolean, bad boolean"
    model = learn_decision_list(
        create_small_dataframe(spark, rows[:3000], schema), ["x", "y", "z"]
    )
    rule_conditions = [
        {(cond.feature, cond.above) for cond in rule} for rule in model.rules
    ]
    assert {("x", True), ("y", False)} in rule_conditions and {
        ("z", False)
    } in rule_conditions
    held_out = create_small_dataframe(spark, rows[3000:], schema)
    assert held_out.filter(model.rejected_by().isNotNull() != col("truth")).count() < 20


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    corpus = read_table(spark, sample_dir, "documents")
    evaluated = quality.evaluate_quality(
        corpus, labels.filter("doc_id % 3 != 0")
    ).filter("NOT base_failed")
    held_out = evaluated.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    pass_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.4


def test_filter_drops_documents_failing_thresholds_or_rules(spark):
    clean = [(n, make_text(n, 60 + n)) for n in range(20)]
    spam = [(n, make_text(n, 40 + n).replace(" ", "$$ ")) for n in range(20, 40)]
    label_rows = [(n, int(n < 20)) for n in range(0, 40, 2)] + [
        (1, None),
        (None, 0),
        (0, 1),
    ]
    labels = create_small_dataframe(spark, label_rows, "doc_id long, quality int")
    corpus = make_documents(spark, clean + spam + edge_case_rows())
    filtered = quality.drop_low_quality(corpus, labels)
    assert_same_rows(filtered.select("doc_id", "text"), clean + edge_case_rows()[4:9])
    assert filtered.columns == corpus.columns and preserves_other_columns(filtered)
