"""Lake-wide audits based on an object listing of paths, sizes and modification times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.filesystem import MIB
from dailylake.functions.numbers import ceil_div
from dailylake.functions.text import is_hidden
from dailylake.operators.joins import lookup_join
from dailylake.scratch import materialize
from dailylake.sources.lake import Lake
from dailylake.sources.objects import list_objects
from dailylake.sources.partitioned import MARKER

KEEP = "keep"

_PARTITION_FILE_PATTERN = r"\A(?:raw/[^/]+/dt|(?:staging|curated)/[^/]+/run_date)=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+\z"
_HIDDEN_FOLDER_PATTERN = r"\A(?:staging|curated)/(?s:.*/)?[_.][^/]*/"
_PARTITION_KEYS = ["dataset", "run_date"]


def list_lake(lake: Lake) -> DataFrame:
    """List the files in all three lake layers, for object stores that provide no inventory."""
    objects = list_objects(
        lake.spark, lake.root, ["raw", "staging", "curated"], depth=3
    )
    return materialize(objects.filter(~F.col("is_folder")).drop("is_folder"))


def partition_files(objects: DataFrame) -> DataFrame:
    """Return objects directly under a date partition, adding layer, dataset, run_date and name."""
    segments = F.split("object_path", "/")
    return objects.filter(
        F.col("object_path").rlike(_PARTITION_FILE_PATTERN)
    ).withColumns(
        {
            "layer": F.get(segments, 0),
            "dataset": F.get(segments, 1),
            "run_date": F.substring_index(F.get(segments, 2), "=", -1),
            "name": F.get(segments, 3),
        }
    )


def dates_to_run(objects: DataFrame) -> DataFrame:
    """Find dates with raw input that are unpublished or received late input after publishing."""
    is_input = _is_data_file("raw")
    dates = (
        partition_files(objects)
        .filter(is_input | _is_marker())
        .groupBy(*_PARTITION_KEYS)
        .agg(
            *_file_count_and_size(is_input),
            _latest_updated_at(is_input).alias("newest_input_at"),
            _latest_updated_at(_is_marker()).alias("marked_at"),
        )
    )
    reason = F.when(F.col("marked_at").isNull(), "unpublished").when(
        F.col("marked_at") < F.col("newest_input_at"), "late input"
    )
    metric_columns = dates.drop(*_PARTITION_KEYS).columns
    return dates.filter(reason.isNotNull()).select(
        *_PARTITION_KEYS, reason.alias("reason"), *metric_columns
    )


def missing_input(objects: DataFrame) -> DataFrame:
    """Find date ranges with no raw files between each dataset's first and last input dates."""
    day = F.col("run_date").try_cast("date").alias("day")
    days = (
        partition_files(objects)
        .filter(_is_data_file("raw"))
        .select("dataset", day)
        .dropna()
    )
    # Each dataset has at most one row per calendar day, so the window partitions stay small.
    previous_day = F.lag("day").over(Window.partitionBy("dataset").orderBy("day"))
    gaps = days.distinct().select(
        "dataset",
        F.date_add(previous_day, 1).alias("first_date"),
        F.date_sub("day", 1).alias("last_date"),
        (F.datediff("day", previous_day) - 1).alias("n_days"),
    )
    return gaps.filter(F.col("n_days") > 0)


def marker_findings(objects: DataFrame) -> DataFrame:
    """Check that each curated partition's data files are consistent with its success marker."""
    is_data = _is_data_file("curated")
    marked_at = _latest_updated_at(_is_marker())
    finding = (
        F.when(marked_at.isNull(), "unmarked")
        .when(F.count_if(is_data) == 0, "marked but empty")
        .when(_latest_updated_at(is_data) > marked_at, "changed after marker")
        .otherwise("sound")
    )
    return (
        partition_files(objects)
        .filter(is_data | _is_marker())
        .groupBy(*_PARTITION_KEYS)
        .agg(
            *_file_count_and_size(is_data),
            marked_at.alias("marked_at"),
            finding.alias("finding"),
        )
    )


def file_size_advice(
    objects: DataFrame, least_bytes: int = 128 * MIB, most_bytes: int = 256 * MIB
) -> DataFrame:
    """Recommend whether to merge, split or keep the files of each staging and curated partition."""
    size = F.col("size_bytes")
    n_bytes = F.col("n_bytes")
    partitions = (
        partition_files(objects)
        .filter(_is_data_file("staging", "curated"))
        .groupBy("layer", *_PARTITION_KEYS)
        .agg(
            F.count("*").alias("n_files"),
            F.sum(size).alias("n_bytes"),
            F.count_if(size < least_bytes).alias("n_small"),
            F.count_if(size > most_bytes).alias("n_large"),
        )
    )
    action = choose_compaction_action(F.col("n_large") > 0, least_bytes)
    target_files = F.greatest(F.lit(1), ceil_div(n_bytes, most_bytes))
    return partitions.withColumns({"target_files": target_files, "advice": action})


def choose_compaction_action(has_large_file: Column, least_bytes: int) -> Column:
    """Return 'merge', 'split' or 'keep' for a partition. Requires columns n_files and n_bytes."""
    max_files = F.greatest(F.lit(1), ceil_div(F.col("n_bytes"), least_bytes))
    has_too_many_files = F.col("n_files") > max_files
    return (
        F.when(has_too_many_files, "merge")
        .when(has_large_file, "split")
        .otherwise(KEEP)
    )


def removable_objects(objects: DataFrame, grace_hours: int = 24) -> DataFrame:
    """List orphaned files from aborted writes and staging copies of published dates.

    Nothing is deleted. Objects modified within ``grace_hours`` of the listing's latest timestamp
    are excluded because they may belong to a running job.
    """
    files = partition_files(objects)
    is_staged = F.col("layer") == "staging"
    is_published = F.bool_or(_is_data_file("curated")) & (
        _latest_updated_at(_is_marker()) >= _latest_updated_at(is_staged)
    )
    published = files.groupBy(*_PARTITION_KEYS).agg(is_published.alias("is_published"))
    published = materialize(published.filter("is_published").select(*_PARTITION_KEYS))
    staged_copies = lookup_join(
        files.filter(is_staged & ~is_hidden("dataset")), published, _PARTITION_KEYS
    )
    orphaned_files = objects.filter(F.col("object_path").rlike(_HIDDEN_FOLDER_PATTERN))
    candidates = orphaned_files.withColumn("reason", F.lit("leftover")).union(
        staged_copies.select(*objects.columns, F.lit("published"))
    )
    cutoff = objects.agg(
        F.max("updated_at") - F.make_dt_interval(hours=F.lit(grace_hours))
    )
    expired = candidates.filter(F.col("updated_at") <= cutoff.scalar())
    return expired.select("object_path", "size_bytes", "reason")


def _is_data_file(*layers: str) -> Column:
    return F.col("layer").isin(*layers) & ~is_hidden("name")


def _is_marker() -> Column:
    return (F.col("layer") == "curated") & (F.col("name") == MARKER)


def _latest_updated_at(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("updated_at")))


def _file_count_and_size(condition: Column) -> list[Column]:
    return [
        F.count_if(condition).alias("n_files"),
        F.sum(F.when(condition, F.col("size_bytes")).otherwise(0)).alias("n_bytes"),
    ]
