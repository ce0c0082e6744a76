"""Maximum-weight paths in many DAGs whose nodes are numbered in topological order.

Relaxing edges with joins takes one Spark job per edge of the longest chain. Since parents have
smaller ids, a single pass in node order gives the same result. Nearly all graphs are small and
are aggregated as one array in the JVM. Larger graphs are processed in waves (batches of
consecutive nodes), keeping only the results that later waves reference (the frontier).
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dailylake.operators.joins import lookup_join
from dailylake.operators.running import MAX_GROUP_ROWS
from dailylake.schemas import BIGINT, INT, STRING, build_schema
from dailylake.scratch import materialize, new_scratch_path
from dailylake.session import create_small_dataframe
from dailylake.sources.partitioned import PartitionedTable

# Pickle the task function by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PATH_SCHEMA = build_schema(
    graph=STRING, node=INT, weight=BIGINT, parent=INT, path_weight=BIGINT, length=INT
)
_ARROW_PATH_TYPE = pa.struct(
    zip(
        _PATH_SCHEMA.names,
        (pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32()),
    )
)
_NODE_KEYS = ["graph", "node"]
# A parent's path, ordered so that the highest weight, then the smallest id, compares greatest.
_CANDIDATE_SCHEMA = build_schema(weight=BIGINT, rank=BIGINT, node=INT, length=INT)
_FRONTIER_SCHEMA = build_schema(
    graph=STRING, node=INT, weight=BIGINT, length=INT, last_wave=BIGINT
)
# The array aggregation scans all earlier nodes for each node, so its cost is quadratic.
_MAX_FOLDED_NODES = 256


def find_heaviest_paths(
    nodes: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find the maximum-weight path ending at each node, given graph, node, weight and parents.

    The result has graph, node, weight, the ``parent`` on that path (ties go to the smallest id),
    its ``path_weight`` and its ``length`` in nodes. Parents that have no row, or whose id is not
    smaller than the node's, are ignored.
    """
    nodes = materialize(nodes)
    graph_sizes = nodes.groupBy("graph").count()
    large_graphs = graph_sizes.filter(
        F.col("count") > min(max_group_rows, _MAX_FOLDED_NODES)
    )
    if large_graphs.isEmpty():
        return _compute_paths_with_aggregate(nodes)
    joined = lookup_join(nodes, materialize(large_graphs), ["graph"], "left")
    large_graph_paths = _compute_paths_in_waves(
        joined.filter(F.isnotnull("count")).drop("count"), max_group_rows
    )
    return _compute_paths_with_aggregate(joined.filter(F.isnull("count"))).unionByName(
        large_graph_paths
    )


def _compute_paths_with_aggregate(nodes: DataFrame) -> DataFrame:
    def select_best_path(best: Column, path: Column) -> Column:
        candidate = F.struct(
            path.path_weight, -path.node.cast("long"), path.node, path.length
        )
        return F.greatest(best, candidate.cast(_CANDIDATE_SCHEMA))

    def append_node_path(paths: Column, node: Column) -> Column:
        def extend_path(best: Column) -> Column:
            weight = F.zeroifnull(best.weight) + node.weight
            length = F.zeroifnull(best.length) + 1
            path = F.struct(
                F.col("graph"), node.node, node.weight, best.node, weight, length
            )
            return F.array_append(paths, path.cast(_PATH_SCHEMA))

        parent_paths = F.filter(
            paths, lambda path: F.array_contains(node.parents, path.node)
        )
        return F.aggregate(
            parent_paths,
            F.lit(None).cast(_CANDIDATE_SCHEMA),
            select_best_path,
            extend_path,
        )

    node_list = F.collect_list(F.struct("node", "weight", "parents"))
    graphs = nodes.groupBy("graph").agg(F.sort_array(node_list).alias("nodes"))
    return graphs.select(
        F.inline(
            F.aggregate(
                "nodes", F.array().cast(ArrayType(_PATH_SCHEMA)), append_node_path
            )
        )
    )


def _compute_paths_in_waves(nodes: DataFrame, wave_size: int) -> DataFrame:
    waves = _partition_into_waves(nodes, wave_size)
    spark = nodes.sparkSession
    schema = build_schema(_PATH_SCHEMA, wave=BIGINT)
    paths_table = PartitionedTable(
        spark, new_scratch_path(spark, "paths"), schema, "wave"
    )
    frontier = create_small_dataframe(spark, [], _FRONTIER_SCHEMA)
    for wave in sorted(map(int, waves.partitions())):
        wave_nodes = waves.read([str(wave)])
        parent_keys = wave_nodes.select(
            "graph", F.explode("parents").alias("node")
        ).distinct()
        parent_paths = frontier.join(parent_keys, _NODE_KEYS, "left_semi")
        paths = _compute_paths_with_arrow(
            wave_nodes.unionByName(parent_paths, allowMissingColumns=True)
        )
        paths_table.replace(paths.withColumn("wave", F.lit(wave)), balance=False)
        wave_paths = paths_table.read([str(wave)]).withColumn(
            "weight", F.col("path_weight")
        )
        new_entries = wave_paths.join(
            wave_nodes.select(*_NODE_KEYS, "last_wave"), _NODE_KEYS
        ).select(*_FRONTIER_SCHEMA.names)
        frontier = materialize(
            frontier.union(new_entries).filter(F.col("last_wave") > wave)
        )
    return paths_table.read().drop("wave")


def _partition_into_waves(nodes: DataFrame, wave_size: int) -> PartitionedTable:
    """Partition each graph into waves of fewer than ``2 * wave_size`` consecutive nodes.

    Each node also gets ``last_wave``, the last wave that references it as a parent.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("node") / wave_size))
    running_count = F.sum("count").over(Window.partitionBy("graph").orderBy("block"))
    blocks = nodes.groupBy("graph", "block").count()
    blocks = blocks.select(
        "graph", "block", F.floor((running_count - 1) / wave_size).alias("wave")
    )
    nodes_with_wave = nodes.join(blocks, ["graph", "block"]).drop("block")
    parent_refs = nodes_with_wave.select(
        "graph", F.explode("parents").alias("node"), "wave"
    )
    last_waves = parent_refs.groupBy(*_NODE_KEYS).agg(F.max("wave").alias("last_wave"))
    df = nodes_with_wave.join(last_waves, _NODE_KEYS, "left")
    spark = nodes.sparkSession
    table = PartitionedTable(spark, new_scratch_path(spark, "waves"), df.schema, "wave")
    table.replace(df)
    return table


def _compute_paths_with_arrow(nodes: DataFrame) -> DataFrame:
    """Compute a wave's paths. Rows with a ``length`` are earlier results and are not re-emitted."""
    ordered = nodes.repartition("graph").sortWithinPartitions("graph", "node")
    ordered = ordered.select("graph", "node", "weight", "parents", "length")
    return ordered.mapInArrow(_compute_path_batches, _PATH_SCHEMA)


def _compute_path_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_graph, paths = None, {}
    for batch in batches:
        output_rows = []
        for graph, node, weight, parents, length in zip(*batch.to_pydict().values()):
            if graph != current_graph:
                current_graph, paths = graph, {}
            if length is not None:
                paths[node] = weight, length
                continue
            candidates = (node_id for node_id in parents or () if node_id in paths)
            parent = max(
                candidates,
                key=lambda node_id: (paths[node_id][0], -node_id),
                default=None,
            )
            prefix_weight, prefix_length = paths.get(parent, (0, 0))
            paths[node] = prefix_weight + weight, prefix_length + 1
            output_rows.append((graph, node, weight, parent, *paths[node]))
        yield pa.RecordBatch.from_struct_array(pa.array(output_rows, _ARROW_PATH_TYPE))
