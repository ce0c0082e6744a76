"""Tests for the data quality gate on DataFrames and staged partitions."""

import pytest

from dailylake.operators.quality import QualityError, gate
from dailylake.plans import daily
from tests.lakes import MONDAY, TUESDAY, WEDNESDAY, make_totals_df

VALID_ROW = ("tools", 2, 3.5, MONDAY)
NULL_KEY_ROW = (None, 9, 1.0, MONDAY)


def test_validate_reports_status_and_metrics_per_partition(spark, lake):
    rows = (
        VALID_ROW,
        ("", 1, None, MONDAY),
        ("NULL", 1, 0.0, MONDAY),
        (*NULL_KEY_ROW[:3], TUESDAY),
    )
    lake.staging.replace(make_totals_df(spark, *rows))
    outcomes = daily.validate(lake, [MONDAY, TUESDAY, WEDNESDAY])
    assert [
        (outcome.status, outcome.n_rows, outcome.null_rate) for outcome in outcomes
    ] == [
        ("passed", 3, 0.0),
        ("null rate", 1, 1.0),
        ("zero rows", 0, None),
    ]


def test_gate_rejects_missing_columns(spark):
    with pytest.raises(QualityError, match="missing columns: cnt, total"):
        gate(make_totals_df(spark).drop("total", "cnt"))


def test_null_rate_threshold_is_inclusive(spark, lake):
    lake.staging.replace(make_totals_df(spark, VALID_ROW, NULL_KEY_ROW))
    assert daily.validate(lake, [MONDAY], max_null_rate=0.5)[0].status == "passed"
    assert daily.validate(lake, [MONDAY], max_null_rate=0.49)[0].status == "null rate"


def test_partition_fails_if_any_file_is_missing_columns(spark, lake):
    lake.staging.replace(make_totals_df(spark, VALID_ROW))
    category_only_df = make_totals_df(spark, VALID_ROW).select("category").coalesce(1)
    category_only_df.write.mode("append").parquet(lake.staging.folder(MONDAY))
    (outcome,) = daily.publish(lake, [MONDAY])
    assert (outcome.status, outcome.detail) == ("missing columns", "cnt, total")
    assert lake.curated.partitions() == []


def test_column_type_mismatch_fails_only_its_partition(spark, lake):
    lake.staging.replace(make_totals_df(spark, VALID_ROW))
    wrong_type_df = make_totals_df(spark, VALID_ROW).selectExpr(
        "category", "string(cnt) AS cnt", "total"
    )
    wrong_type_df.write.parquet(lake.staging.folder(TUESDAY))
    outcomes = daily.publish(lake, [MONDAY, TUESDAY])
    assert [outcome.status for outcome in outcomes] == ["published", "unreadable"]
    assert "[cnt]" in outcomes[1].detail
    assert lake.curated.partitions() == [MONDAY]


def test_missing_column_fails_only_its_partition(spark, lake):
    lake.staging.replace(make_totals_df(spark, VALID_ROW, ("free", 1, None, WEDNESDAY)))
    make_totals_df(spark, VALID_ROW).select("category", "cnt").write.parquet(
        lake.staging.folder(TUESDAY)
    )
    outcomes = daily.publish(lake, [MONDAY, TUESDAY, WEDNESDAY])
    assert [outcome.status for outcome in outcomes] == [
        "published",
        "missing columns",
        "published",
    ]
    assert outcomes[1].detail == "total"
    assert lake.curated.partitions() == [MONDAY, WEDNESDAY]
