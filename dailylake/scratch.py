"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept here outlives the loss of any executor. Each application makes one subfolder
with a random name, and only that subfolder is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dailylake.filesystem import Folder
from dailylake.session import scoped_settings

_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_session_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to avoid recomputation and truncate lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    with scoped_settings(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


_session_scratch_dirs: dict[tuple[str, str], str] = {}


def _get_session_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _session_scratch_dirs:
        name = f"dailylake-{uuid.uuid4().hex}"
        Folder(spark, checkpoint_dir).make_temporary(name)
        _session_scratch_dirs[cache_key] = f"{checkpoint_dir}/{name}"
    return _session_scratch_dirs[cache_key]
