"""Graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint
from arrearflow.tasks import map_batches

# Number of edges a task merges in memory at a time.
EDGES_PER_MERGE = 1_000_000


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal node by following `target` pointers.

    `pointers` has one row per node. The result gives each node a `status`: `resolved` with the
    `end` of its chain and the `hops` to it, `broken` if the chain leads to an unknown node, or
    `loop` if it enters a cycle. Pointer jumping doubles the distance covered in each iteration.
    """
    is_terminal = F.col("target").isNull()
    chains = pointers.select(
        "node",
        F.coalesce("target", "node").alias("end"),
        F.when(is_terminal, 0).otherwise(1).cast("bigint").alias("hops"),
        F.when(is_terminal, "resolved").alias("status"),
    )
    is_pending = F.col("status").isNull()
    prev_pending_count = None
    pending_count = chains.where(is_pending).count()
    # Each iteration finalises at least one node while acyclic chains remain. The rest are loops.
    while pending_count and pending_count != prev_pending_count:
        chains = checkpoint(_jump_pointers(chains))
        prev_pending_count = pending_count
        pending_count = chains.where(is_pending).count()
    is_resolved = F.col("status") == "resolved"
    return chains.select(
        "node",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(is_resolved, F.col("end")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def find_connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Find the connected components of the graph given by the two-column edge list `edges`.

    The result maps each `node` to `root`, the minimum node of its component. Roots get no row.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Between iterations each task also merges its
    local edges, which saves iterations and never increases the edge count.
    """
    stars = _merge_within_partitions(_orient_edges(edges), edges_per_merge)
    while not _has_converged(stars):
        stars = _merge_within_partitions(
            _small_star(checkpoint(_large_star(stars))), edges_per_merge
        )
    return stars


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of `roots`, which maps each index to its component's minimum index."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Extend each pending chain with the chain that starts at its current end node."""
    successors = chains.select(
        F.col("node").alias("end"), F.struct("end", "hops", "status").alias("onward")
    )
    extended = join_lookup(
        chains.where(F.col("status").isNull()), successors, "end", "left"
    ).select(
        "node",
        "onward.end",
        (F.col("hops") + F.col("onward.hops")).alias("hops"),
        F.when(F.isnull("onward"), "broken")
        .otherwise(F.col("onward.status"))
        .alias("status"),
    )
    completed = chains.where(F.col("status").isNotNull())
    return completed.unionByName(extended).hint("rebalance", "node")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return directed.where(F.col("node") != F.col("root")).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its smaller endpoint, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_roots = _get_min_roots(edges)
    return _orient_edges(
        join_lookup(edges, min_roots, "node").select("root", "least").union(min_roots)
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _merge_within_partitions(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    """Point nodes directly at their local component's minimum, one bounded edge chunk at a time.

    Small partitions are coalesced into full chunks first, since larger chunks merge more edges.
    """

    def merge_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in table.columns)
        roots = merge_components(np.arange(len(nodes)), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        stars = pa.table(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=table.schema
        )
        return stars.to_batches()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_merge:
                yield from merge_chunk(chunk)
                chunk = []
        if chunk:
            yield from merge_chunk(chunk)

    edges = checkpoint(edges)
    num_partitions = edges.count() // edges_per_merge + 1
    return checkpoint(
        edges.coalesce(num_partitions).transform(
            map_batches, merge_partition, edges.schema
        )
    )
