"""Restore lake partitions from exported tables, e.g. from a backup or during a migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailylake.functions.dates import distinct_dates
from dailylake.operators.joins import lookup_join
from dailylake.operators.quality import require_columns
from dailylake.scratch import materialize
from dailylake.session import get_task_slots
from dailylake.sources.lake import Lake


def restore_staging(lake: Lake, staged_df: DataFrame) -> None:
    """Write exported staging rows to their partitions unchanged."""
    lake.staging.replace(require_columns(staged_df))


def restore_curated(lake: Lake, curated_df: DataFrame, markers: DataFrame) -> None:
    """Restore the curated partitions and write success markers for the dates in ``markers``."""
    lake.curated.replace(require_columns(curated_df))
    lake.curated.mark(distinct_dates(markers, "run_date"))


def restore_curated_files(
    lake: Lake, curated_df: DataFrame, markers: DataFrame
) -> None:
    """Like :func:`restore_curated`, but write one file per date and ``file_name``."""
    file_number = F.row_number().over(
        Window.partitionBy("run_date").orderBy("file_name")
    )
    files = curated_df.select("run_date", "file_name").distinct()
    files = materialize(files.withColumn("number", file_number))
    # Each task writes one file per date, so assign files of the same date to different tasks.
    n_tasks = max(
        files.agg(F.max("number")).first()[0] or 0, get_task_slots(lake.spark)
    )
    partition_id = F.pmod(
        F.hash("run_date").cast("long") + F.col("number"), F.lit(n_tasks)
    ).cast("int")
    numbered_df = lookup_join(
        require_columns(curated_df), files, ["run_date", "file_name"]
    )
    lake.curated.replace(
        numbered_df.repartitionById(n_tasks, partition_id), balance=False
    )
    lake.curated.mark(distinct_dates(markers, "run_date"))
