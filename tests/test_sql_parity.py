"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.cli import discover_queries
from tests.support import assert_same_rows, run_sql


def get_query_sql(query):
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(
    scope="module", params=["tiny_dir", "odd_dir"], ids=["sample", "awkward"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, many_partitions):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    }

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(get_query_sql(QUERIES_WITH_SQL[name]), data_dir)
    )
