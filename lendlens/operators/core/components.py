"""Connected components of a graph given as a table of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.operators.core.joins import lookup
from lendlens.runtime import materialize

EDGES_PER_TASK = 1_000_000


def update_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find roots after adding edges. A node's root is the smallest index in its component."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = update_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_roots(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each ``node`` to its component's ``root``: contract each partition, then recurse on the linking edges."""
    edges = materialize(edges)
    num_partitions = math.ceil(2 * edges.count() / edges_per_task)
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_find_local_roots, "node long, root long")
        )
    symmetric_edges = edges.union(edges.select("dst", "src"))
    # Range partitioning co-locates a node's edges but still splits a high-degree node across tasks.
    local_roots = symmetric_edges.repartitionByRange(
        num_partitions, "src", "dst"
    ).mapInArrow(_find_local_roots, "node long, root long")
    local_roots = materialize(local_roots)
    parents = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    )
    cross_edges = local_roots.join(parents, "node").where(
        F.col("root") != F.col("parent")
    )
    parent_roots = _find_roots(
        cross_edges.select("root", "parent").toDF("src", "dst").distinct(),
        edges_per_task,
    )
    resolved = lookup(
        parents, parent_roots.withColumnRenamed("node", "parent"), ["parent"]
    )
    return materialize(
        resolved.select("node", F.coalesce("root", "parent").alias("root"))
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of the ``(src, dst)`` edges with the smallest node of its ``component``.

    Nodes are ordered by hash during contraction. This shrinks even a long chain by a constant factor
    per iteration, so the iteration count is logarithmic rather than proportional to the graph's diameter.
    """
    edges = materialize(
        edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    )
    # xxhash64 is one-to-one on a single long, so node hashes cannot collide.
    roots = _find_roots(
        edges.select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")),
        edges_per_task,
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    members = materialize(
        nodes.withColumn("node", F.xxhash64("id")).join(roots, "node")
    )
    component_ids = members.groupBy("root").agg(F.min("id").alias("component"))
    return lookup(members, component_ids, ["root"]).select(
        F.col("id").alias("node"), "component"
    )
