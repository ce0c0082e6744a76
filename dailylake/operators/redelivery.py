"""Group raw files that share events to assess the impact of a replay or correction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailylake.operators.components import MAX_TASK_EDGES, component_labels
from dailylake.operators.joins import lookup_join
from dailylake.scratch import materialize
from dailylake.task_sizing import MAX_TASK_KEYS, aggregate_in_bounded_tasks

_DATE_LENGTH = len("YYYY-MM-DD")


def group_files_by_shared_ids(
    events: DataFrame,
    placeholder_above: int = 20,
    max_task_edges: int = MAX_TASK_EDGES,
    max_task_keys: int = MAX_TASK_KEYS,
) -> DataFrame:
    """Return each file with its group's minimum (dt, file_name), file count and date count.

    Groups are the connected components of files that share event IDs. An ID found in more than
    ``placeholder_above`` files, such as 'unknown', is treated as a placeholder and ignored.
    """
    # Build a node ID with the same sort order as (dt, file_name).
    node = F.concat(F.col("dt").cast("string"), "file_name").alias("node")
    edges = aggregate_in_bounded_tasks(
        events.select("event_id", node),
        lambda df: build_shared_id_edges(df, placeholder_above).distinct(),
        max_task_keys,
    )
    labels = component_labels(edges, max_task_edges)
    files = (
        events.select("dt", "file_name")
        .distinct()
        .select(node)
        .join(labels, "node", "left")
    )
    files = materialize(
        files.select("node", F.coalesce("label", "node").alias("label"))
    )
    groups = files.groupBy("label").agg(
        F.min("node").alias("least"),
        F.count("*").alias("n_files"),
        F.count_distinct(_extract_date("node")).alias("n_dates"),
    )
    return lookup_join(files, groups, ["label"]).select(
        _extract_date("node").alias("dt"),
        _extract_file_name("node").alias("file_name"),
        _extract_date("least").alias("group_dt"),
        _extract_file_name("least").alias("group_file"),
        "n_files",
        "n_dates",
    )


def build_shared_id_edges(df: DataFrame, placeholder_above: int) -> DataFrame:
    """Link the files of each non-placeholder ID to their minimum node, avoiding pairwise edges.

    One file over the threshold is enough to identify a placeholder. Spark applies the rank filter
    in each task before the shuffle, so no single task receives all of a placeholder's files.
    """
    id_files = df.filter(F.col("event_id").isNotNull()).distinct()
    id_window = Window.partitionBy("event_id")
    running_window = id_window.orderBy("node").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = id_files.withColumns(
        {
            "rank": F.row_number().over(running_window),
            "least": F.first("node").over(running_window),
        }
    )
    return (
        ranked.filter(F.col("rank").between(2, placeholder_above + 1))
        .withColumn("n_holders", F.max("rank").over(id_window))
        .filter(F.col("n_holders") <= placeholder_above)
        .select("node", "least")
    )


def _extract_date(node_column: str) -> Column:
    return F.substring(node_column, 1, _DATE_LENGTH).cast("date")


def _extract_file_name(node_column: str) -> Column:
    return F.substr(node_column, F.lit(_DATE_LENGTH + 1))
