"""Test that every job with a SQL definition returns exactly the same result as that SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendloom import jobs
from spendloom.definitions import list_definition_names, sql_definition
from tests.compare import assert_matches_sql

SQL_DEFINED_JOBS = [name for name in jobs.__all__ if name in list_definition_names()]


@pytest.fixture(scope="module")
def comparisons(request, spark, hostile_dir, empty_dir):
    """Run the selected comparisons concurrently, since small Spark jobs spend most time waiting."""
    data_dirs = {"hostile": hostile_dir, "empty": empty_dir}
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = request.getfixturevalue("sample_dir")

    def compare_to_sql(data: str, name: str) -> None:
        assert (
            data in data_dirs
        ), "set TEST_DATA_DIR to the folder that holds the samples"
        result_df = getattr(jobs, name)(spark, data_dirs[data])
        assert_matches_sql(result_df, sql_definition(name), data_dirs[data])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(compare_to_sql, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
@pytest.mark.parametrize("data", ["hostile", "empty", "sample"])
def test_job_matches_sql_definition(comparisons, data, name):
    comparisons[data, name].result()
