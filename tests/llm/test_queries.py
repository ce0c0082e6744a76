"""Tests for all corpus queries on edge-case and empty tables, and against any reference SQL."""

import pytest

from dailylake.llm import queries
from dailylake.llm.__main__ import main
from tests.comparing import assert_matches_sql, assert_rows, connect, fetch_rows

SQL_BY_QUERY = {
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.quality_ledger: queries.BASE_MEASUREMENTS_SQL,
    queries.license_labels: queries.LICENSE_MENTIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    with connect(data_dir) as connection:
        sql_columns = connection.sql(SQL_BY_QUERY[query]).columns
    assert_matches_sql(
        query(spark, data_dir).select(*sql_columns), SQL_BY_QUERY[query], data_dir
    )


@pytest.mark.parametrize("query", queries.QUERIES)
def test_returns_one_row_per_input_row_for_edge_case_and_empty_tables(
    spark, query, odd_corpus, write_corpus
):
    sql_fragment = (
        "page_id FROM pages" if query is queries.page_texts else "doc_id FROM documents"
    )
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, write_corpus())
    assert_rows(
        [row[:1] for row in result_df.collect()],
        fetch_rows(odd_corpus, f"SELECT {sql_fragment}"),
    )
    assert empty_df.dtypes == result_df.dtypes
    assert empty_df.collect() == []


def test_cli_runs_query_and_writes_output(spark, odd_corpus, tmp_path):
    main(
        ["license_labels", "--input", odd_corpus, "--output", str(tmp_path / "result")]
    )
    output_df = spark.read.parquet(str(tmp_path / "result")).filter("score > 0")
    assert_rows(output_df.select("doc_id", "labels"), [(0, "cc-by,reserved")])
