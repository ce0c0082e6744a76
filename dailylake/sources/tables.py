"""Readers for a folder of exported tables, each stored as ``NAME.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake import schemas
from dailylake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema

TABLE_SCHEMAS = {
    "raw_events": schemas.DELIVERED_EVENT_SCHEMA,
    "event_files": schemas.UPLOAD_SCHEMA,
    "staged_agg": schemas.TOTALS_SCHEMA,
    "curated_agg": schemas.TOTALS_SCHEMA,
    "publish_markers": build_schema(run_date=STRING, marked_at=TIMESTAMP),
    "shop_events": schemas.DELIVERED_EVENT_SCHEMA,
    "shop_agg": build_schema(schemas.TOTALS_SCHEMA, file_name=STRING),
    "shop_markers": build_schema(run_date=STRING, marked_at=TIMESTAMP),
    "categories": build_schema(category=STRING, dept_id=BIGINT, display_name=STRING),
    "departments": build_schema(dept_id=BIGINT, dept_name=STRING),
    "lake_objects": schemas.LAKE_OBJECT_SCHEMA,
    "job_attempts": schemas.JOB_ATTEMPT_SCHEMA,
    "event_log_lines": schemas.LOG_LINE_SCHEMA,
    "documents": build_schema(doc_id=BIGINT, text=STRING),
    "events": build_schema(
        event_id=BIGINT, ts=TIMESTAMP, event_type=STRING, value=DOUBLE
    ),
    "lineitem": build_schema(
        l_orderkey=BIGINT,
        l_linenumber=INT,
        l_partkey=BIGINT,
        l_suppkey=BIGINT,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
        l_tax=DOUBLE,
        l_returnflag=STRING,
        l_linestatus=STRING,
        l_shipdate=TIMESTAMP,
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with a fixed schema; raise on missing columns rather than read them as null."""
    if missing_columns := sorted(
        set(schema.names).difference(spark.read.parquet(path).columns)
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return spark.read.schema(schema).parquet(path)
