"""Explicit schemas for the lake. Avoiding inference prevents schema drift between days."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampNTZType()


def build_schema(
    base: Iterable[StructField] = (), /, **column_types: DataType
) -> StructType:
    """Build a schema by appending nullable columns to ``base`` in the given order."""
    new_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType([*base, *new_fields])


# Raw CSV columns; the logical date comes from the partition directory name.
EVENT_SCHEMA = build_schema(event_id=STRING, category=STRING, amount=DOUBLE)
DATED_EVENT_SCHEMA = build_schema(
    dt=DATE, event_id=STRING, category=STRING, amount=DOUBLE
)
FILE_EVENT_SCHEMA = build_schema(
    dt=DATE, file_name=STRING, event_id=STRING, category=STRING, amount=DOUBLE
)
DELIVERED_EVENT_SCHEMA = build_schema(
    EVENT_SCHEMA, dt=DATE, file_name=STRING, landed_at=TIMESTAMP
)
UPLOAD_SCHEMA = build_schema(
    upload_id=BIGINT, dt=DATE, file_name=STRING, uploaded_at=TIMESTAMP, csv_text=STRING
)
MALFORMED_LINE_SCHEMA = build_schema(
    dt=DATE, file_name=STRING, line_no=INT, reason=STRING, raw_line=STRING
)
FILE_HEADER_SCHEMA = build_schema(
    dt=DATE, file_name=STRING, status=STRING, n_columns=INT, missing_names=STRING
)

# Shared by the staging and curated tables.
TOTALS_SCHEMA = build_schema(category=STRING, cnt=BIGINT, total=DOUBLE, run_date=STRING)

LAKE_OBJECT_SCHEMA = build_schema(
    object_path=STRING, size_bytes=BIGINT, updated_at=TIMESTAMP
)
LOG_LINE_SCHEMA = build_schema(log_name=STRING, line_no=INT, json_line=STRING)
JOB_ATTEMPT_SCHEMA = build_schema(
    attempt_id=BIGINT,
    dataset=STRING,
    run_date=STRING,
    step_name=STRING,
    try_number=INT,
    outcome=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    log_line=STRING,
)
