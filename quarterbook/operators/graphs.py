"""Connected components and pointer chain resolution in a logarithmic number of iterations."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from quarterbook.operators.sizing import materialize
from quarterbook.operators.skew import skew_join

# Number of edges that a task contracts at once, using about 100 MB of working memory.
EDGES_PER_CONTRACTION = 1_000_000

# An odd multiplier permutes the 64-bit integers, giving the nodes pseudorandom ranks without collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _contract_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within `edges`."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = endpoints.view(np.uint64) * np.uint64(pow(_HASH_MULTIPLIER, seed, 2**64))
    _, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    a, b = np.split(node_indices, 2)
    root = np.arange(len(first_indices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints[first_indices]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= limit:
            yield _contract_edges(pa.Table.from_batches(buffer), seed)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _contract_edges(pa.Table.from_batches(buffer), seed)


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Label each `node` of the undirected bigint edges `a`, `b` with a representative node as its `component`.

    Each task contracts its edges to one root per local component. A node seen by several tasks links
    their roots, and those links form the next, smaller graph. Roots are chosen in a new pseudorandom
    order on every iteration, so long chains of ascending IDs shrink as fast as any other.
    Iteration stops once the edge count fits a single contraction.
    """
    parents_by_level = []
    for level in count(1):
        edges = materialize(edges.select("a", "b"))
        contract = partial(_contract_partition, seed=level, limit=edges_per_contraction)
        if edges.count() <= edges_per_contraction:
            break
        clustered_edges = edges.hint("rebalance", "a").sortWithinPartitions("a")
        roots = materialize(
            clustered_edges.mapInArrow(contract, "node bigint, root bigint")
        )
        parents = materialize(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        parents_by_level.append(parents)
        root_links = roots.join(parents, "node").filter(col("root") != col("component"))
        edges = root_links.select(
            col("component").alias("a"), col("root").alias("b")
        ).distinct()

    labels = materialize(
        edges.coalesce(1)
        .mapInArrow(contract, "node bigint, root bigint")
        .toDF("node", "component")
    )
    for parents in reversed(parents_by_level):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined_df = skew_join(parents, parent_labels, ["component"], "left")
        labels = materialize(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `next` pointer to find its terminal node, `last`, and the number of `hops`.

    Both are null if the path reaches a cycle. Pointer jumping doubles the distance covered on every iteration.
    Any path implies paths of all shorter lengths, so if an iteration resolves none, only cyclic paths remain.
    """
    paths = materialize(
        pointers.selectExpr(
            "node", "next", "next AS last", "bigint(1) AS hops", "false AS ended"
        )
    )
    unresolved_count = None
    while unresolved_count != 0:
        successors = paths.select(
            col("node").alias("last"), struct("last", "hops", "ended").alias("onward")
        )
        extended_paths = skew_join(
            paths.filter("NOT ended"), successors, ["last"], "left"
        ).selectExpr(
            "node",
            "next",
            "coalesce(onward.last, last) AS last",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = materialize(paths.filter("ended").unionByName(extended_paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node", "next", "if(ended, last, NULL) AS last", "if(ended, hops, NULL) AS hops"
    )
