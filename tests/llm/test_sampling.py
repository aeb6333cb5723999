"""Models are fitted on bounded samples and applied without shuffling document text."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from spendloom.llm.corpus import hash_sample, read_table
from spendloom.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    sample_labelled_rows,
)


@pytest.mark.parametrize("count, size", [(0, 5), (3, 5), (50_000, 1), (50_000, 300)])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, count, size):
    df = spark.range(count, numPartitions=7)
    hash_col = xxhash64("id")
    assert hash_sample(df, hash_col, size).collect() == df.orderBy(hash_col).take(size)


def test_unmatched_labels_do_not_count_toward_sample_size(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    sample = sample_labelled_rows(spark.range(30).toDF("doc_id"), labels, 20).collect()
    assert len(sample) == 20
    assert all(row.doc_id < 30 and row.bad == (row.doc_id % 2 == 0) for row in sample)


def test_quality_filter_matches_evaluation_without_shuffle(spark, sample_dir, capsys):
    documents, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    colliding_columns = {
        name: lit(name) for name in ("row", "bad", "kept", "words", "n_words")
    }
    documents = documents.withColumns(colliding_columns)
    evaluated = evaluate_quality(documents, labels, max_examples=300).collect()
    assert any(row.rejected_by and not row.base_failed for row in evaluated)

    filtered = drop_low_quality(documents, labels, max_examples=300)
    filtered.explain()
    assert "Exchange" not in capsys.readouterr().out
    ids = {row.doc_id for row in evaluated if row.kept}
    assert sorted(filtered.collect()) == sorted(
        row for row in documents.collect() if row.doc_id in ids
    )
