"""Check that every analysis and job with a reference SQL query matches its columns, types and rows exactly."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from inkmeter import catalog
from inkmeter.sqltext import load_sql, sql_files
from tests.compare import assert_matches_sql

QUERIES = {**catalog.get_analyses(), **catalog.jobs()}
QUERY_NAMES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data, awkward_data, no_data):
    """Compare the selected queries on sample, edge-case and empty tables, running concurrently to use all cores."""
    thread_local = threading.local()

    def init_session() -> None:
        thread_local.spark = spark.newSession()

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](thread_local.spark, data_dir), data_dir, load_sql(name)
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_result_equals_sql
    ]
    pool = ThreadPoolExecutor(6, initializer=init_session)
    yield {
        name: [
            pool.submit(compare, name, data_dir)
            for data_dir in (medium_data, awkward_data, no_data)
        ]
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_result_equals_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()
