"""Every stage takes effect, and empty tables pass through every stage and query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from spendloom.llm import queries
from spendloom.llm.piece_model import load_model
from spendloom.llm.pieces import decode
from spendloom.storage.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_other_columns,
    make_text,
    write_corpus,
)

QUERIES = [
    queries.token_digests,
    queries.personal_data_spans,
    queries.shared_passages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.source_mix,
    queries.packed_sequences,
    queries.embedding_groups,
    corpus_pipeline.run,
]


def test_output_tokens_reflect_all_stages(spark, tmp_path):
    rows = [(n, make_text(n, 80), "a" if n < 4 else "b") for n in range(40)]
    # The email address is synthetic.
    rows += [
        (40, f"{make_text(40, 80)} ann@mail.example", "a"),
        (41, make_text(0, 80) + "\n", "a"),
    ]
    rows += [(n, make_text(n, n).replace(" ", "## "), "a") for n in range(60, 80)]
    rows += [(42, "too short", "a"), (43, None, None)]
    labels = [(n, int(n < 40), 0) for n in (*range(20), *range(60, 72))]
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels))
    result = decode(tokens, load_model()).collect()

    minority_rows = [(n, make_text(n, 80)) for n in range(4)] + [
        (40, f"{make_text(40, 80)} [EMAIL]")
    ]
    actual = [(row.doc_id, row.decoded) for row in result if row.source == "a"]
    assert sorted(actual) == sorted(minority_rows * 3)
    majority_ids = [row.doc_id for row in result if row.source != "a"]
    assert 18 < len(majority_ids) == len(set(majority_ids)) < 36


def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, capsys
):
    data_dir = write_corpus(tmp_path, [])
    docs = input_docs = make_documents(spark, edge_case_rows(), ", source string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        result.explain()
        assert "Python" not in capsys.readouterr().out, name
        docs = materialize(result)
        assert docs.dtypes == input_docs.dtypes and preserves_other_columns(docs), name
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir).sort("doc_id").collect()
    assert [row.doc_id for row in tokens] == [None, 905, 906, 906]


@pytest.fixture(scope="module")
def results_of_nothing(spark, tmp_path_factory):
    """Run all queries on an empty corpus concurrently, since small Spark jobs mostly wait."""
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), [])
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            fn: pool.submit(lambda query: query(spark, data_dir).collect(), fn)
            for fn in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(results_of_nothing, query):
    assert results_of_nothing[query].result() == []
