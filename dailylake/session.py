"""SparkSession defaults and helpers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Performance tuning only: no job depends on these for correctness or safe overwrites.
DEFAULT_SETTINGS = {
    _ADVISORY_PARTITION_SIZE_KEY: "256m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
}
# Most jobs in local mode are short, so startup overhead dominates.
_LOCAL_SETTINGS = {
    _ADVISORY_PARTITION_SIZE_KEY: "32m",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Values from ``spark-submit`` or ``settings`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return start_session(
        app_name, {**_LOCAL_SETTINGS, **parallelism, **(settings or {})}
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of the block, then restore the previous values.

    Settings are session-wide, so give each thread its own session with ``spark.newSession()``.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_label(spark: SparkSession, label: str) -> Iterator[None]:
    """Label jobs started in the block so their tasks can be identified in the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(label)
    sc.addJobTag(label)
    try:
        yield
    finally:
        sc.removeJobTag(label)
        sc.setJobDescription(previous_description)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots, or the shuffle partition count under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return spark.sparkContext.defaultParallelism


def file_writing_settings(task_bytes: int | None = None) -> dict[str, str]:
    """Return AQE settings that balance post-shuffle partitions and keep all cores busy.

    Each task handles up to roughly ``task_bytes`` (default: the session's advisory partition size).
    Opening a small file costs more than writing it, so even small writes benefit from parallelism.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return (
        {**settings, _ADVISORY_PARTITION_SIZE_KEY: str(task_bytes)}
        if task_bytes
        else settings
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
