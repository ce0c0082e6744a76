"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from dailylake.queries import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
# These queries report on schemas and benchmark runs, so they return rows even for empty tables.
NEVER_EMPTY_QUERIES = {"schema_conformity", "skew_mitigation_benchmark"}


def check(spark, name: str, tables: str, data_dir: str) -> None:
    result = QUERIES[name](spark.newSession(), data_dir)
    if tables == "empty":
        assert bool(result.collect()) == (name in NEVER_EMPTY_QUERIES)
    else:
        assert_matches_sql(result, SQL_BY_QUERY[name], data_dir)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected tests' checks concurrently, as one query on small tables leaves cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            name = test.callspec.params["name"]
            tables = test.callspec.params.get("tables", "empty")
            data_dir = request.getfixturevalue(f"{tables}_dir")
            futures[name, tables] = pool.submit(check, spark, name, tables, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(checks, name):
    checks[name, "empty"].result()
