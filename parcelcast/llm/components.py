"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from parcelcast.runtime import materialize, ship_library

EDGES_PER_TASK = 500_000


def connected_components(
    adjacency: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``parent``). Root nodes have no output row.

    ``adjacency`` has a ``node`` column and a ``neighbours`` array. Before every shuffle, each task contracts
    its edges into stars in batches of ``links_per_task``. This preserves connectivity and reduces a dense
    component to about one edge per node. Every step is checkpointed.
    """
    ship_library(adjacency.sparkSession)
    contract = partial(_contract_edges, limit=links_per_task)
    edges = materialize(
        adjacency.select("node", "neighbours").mapInArrow(
            contract, "node long, parent long"
        )
    )
    while True:
        repartitioned = edges.repartition(edges.count() // links_per_task + 1)
        adjacency_lists = repartitioned.select(
            "node", array("parent").alias("neighbours")
        )
        edges = materialize(
            adjacency_lists.mapInArrow(contract, "node long, parent long")
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node and its other parents to the node's minimum parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    rewired = edges.join(_get_min_parents(edges), "node").select(
        child.alias("node"), col("smallest").alias("parent")
    )
    return rewired.distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate first: Spark only splits a skewed join if both sides come directly from a shuffle.
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return node_stats.filter((col("is_child") == 1) & (col("links") > 1)).count() == 0


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["neighbours"]))
        buffer.append(
            np.stack([nodes.to_numpy(), batch["neighbours"].flatten().to_numpy()])
        )
        num_buffered += len(nodes)
        while num_buffered >= limit:
            edges, remaining = np.hsplit(np.hstack(buffer), [limit])
            buffer = [remaining]
            num_buffered = num_buffered - limit
            yield _build_star_edges(edges)
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
