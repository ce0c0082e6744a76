"""Validation of table schemas against the schemas the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake.schemas import BOOLEAN, STRING, build_schema
from dailylake.session import create_small_dataframe

_REPORT_SCHEMA = build_schema(
    table_name=STRING,
    column_name=STRING,
    expected_type=STRING,
    actual_type=STRING,
    status=STRING,
    table_passes=BOOLEAN,
)


def schema_report(
    spark: SparkSession,
    expected: Mapping[str, StructType],
    actual: Mapping[str, StructType],
) -> DataFrame:
    """Compare schemas, returning one row for each expected or actual column of each table.

    A table passes unless a column is missing or has the wrong type. Column order, nullability
    and extra columns do not cause a failure.
    """
    rows = []
    for table, schema in expected.items():
        expected_types = _type_names(schema)
        actual_types = _type_names(actual[table])
        table_passes = expected_types.items() <= actual_types.items()
        for column in expected_types | actual_types:
            types = expected_types.get(column), actual_types.get(column)
            rows.append((table, column, *types, _column_status(*types), table_passes))
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def _type_names(schema: StructType) -> dict[str, str]:
    """Map each column to its SQL type name, normalizing timestamp_ntz to timestamp."""
    type_names = {field.name: field.dataType.simpleString() for field in schema}
    return {
        column: type_name.removesuffix("_ntz")
        for column, type_name in type_names.items()
    }


def _column_status(expected_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if expected_type is None:
        return "extra"
    return "ok" if expected_type == actual_type else "wrong type"
