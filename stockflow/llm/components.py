"""Connected components of a large graph, computed by star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.workspace import IterationTable

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, parent long"


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges so each node points to the minimum of its local component."""
    if not (
        edge_arrays := [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    ):
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_child = nodes != nodes[root]
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select("node", F.lit(1).alias("parents")).union(
        edges.select("parent", F.lit(0))
    )
    is_inner = (F.max("parents") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each edge at its smallest grandparent, if any, halving the length of long paths."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    # The rebalance hint lets Spark split join partitions that are skewed by a high-degree parent.
    return edges.join(grandparents.hint("rebalance"), "parent", "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has the integer columns `one` and `other`. Each iteration independently contracts
    partitions of about `edges_per_task` edges, then joins the results. The edge count never grows.
    Each iteration is written to shared storage, so losing an executor costs at most one iteration.
    """
    table = IterationTable("components")
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "parent"
    )
    edges = table.advance(input_edges.select(*endpoints))
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        edges = table.advance(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, _EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _compress_paths(edges)
