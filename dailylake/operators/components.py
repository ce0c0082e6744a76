"""Connected components of a graph with string or numeric node ids.

Label propagation takes one Spark job per edge of the longest chain. This module uses randomized
contraction instead: every node merges into the neighbour with the smallest hash, which removes
at least a quarter of the nodes on average for any graph (Bögeholz et al., "In-database connected
component analysis", 2020). Contraction repeats until the remaining edges fit in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.operators.joins import lookup_join
from dailylake.schemas import build_schema
from dailylake.scratch import materialize

# Pickle the task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TASK_EDGES = 500_000


def component_labels(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each connected ``node`` of a two-column edge list with its component's ``label``.

    The label is the id of an arbitrary node in the component.
    """
    remaining = _deduplicate_edges(edges)
    mappings = []
    while remaining.count() > max_task_edges:
        mappings.append(_select_representatives(remaining, seed=len(mappings)))
        remaining = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(remaining, "one", mappings[-1]), "other", mappings[-1]
            )
        )
    label_schema = build_schema(
        node=remaining.schema[0].dataType, label=remaining.schema[0].dataType
    )
    labels = materialize(
        remaining.coalesce(1).mapInArrow(_label_local_components, label_schema)
    )
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "label", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    src = F.least(*edges.columns).alias("one")
    dst = F.greatest(*edges.columns).alias("other")
    return materialize(
        edges.select(src, dst).filter(F.col("one") != F.col("other")).distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("name")
        )
        for column in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array(*edges.columns)), F.least(*endpoints)
    ).toDF("node", "offer")
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["name"].alias("label"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        node_ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
        src, dst = (
            pc.index_in(column, node_ids).to_numpy() for column in edges.columns
        )
        labels = node_ids.take(_find_component_roots(src, dst, len(node_ids)))
        yield pa.record_batch([node_ids, labels], ["node", "label"])


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
