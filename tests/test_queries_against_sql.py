"""Compare each query's results with its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from panelrates.queries.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder):
    """Run the selected comparisons in a thread pool, since a single query on small tables leaves most cores idle."""
    folders = {"generated": sample_folder, "awkward": awkward_folder}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, folders[tables]), REFERENCE_SQL[name], folders[tables]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_query_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.name].result()
