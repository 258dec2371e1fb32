"""Connected components by iterative local contraction.

Each iteration range-partitions the edges and merges connected nodes within each partition. Nodes that appear in
multiple partitions link the local components, and those links form the much smaller graph for the next iteration.
Representatives are re-randomised each iteration, so even a long chain shrinks geometrically (Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). Range partitioning spreads
a high-degree node's edges across tasks, and the partition count grows with the graph, so task size stays bounded.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_summary
from ledgerspark.sources.scratch import checkpoint

MAX_TASK_EDGES = 4_000_000
MIN_TASK_EDGES = 20_000


def edges_by_shared_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the smallest node with the same key, avoiding an all-pairs join."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("hub"), F.max(node_col).alias("last"))
        .filter("hub < last")
    )
    return join_summary(df, hubs, keys, "inner").selectExpr(
        f"{node_col} AS source", "hub AS target"
    )


def connected_components(
    edges: DataFrame, min_task_edges: int = MIN_TASK_EDGES
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the ID of a representative node.

    `edges` has two non-null bigint columns. Nodes that have only self-loops are omitted.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    remaining_edges = checkpoint(
        edges.toDF("source", "target").filter("source <> target")
    )
    edge_count = remaining_edges.count()
    levels = []
    for seed in count():
        num_partitions = max(
            1,
            min(parallelism, edge_count // min_task_edges),
            math.ceil(2 * edge_count / MAX_TASK_EDGES),
        )
        level = checkpoint(
            _contract_edges(
                remaining_edges,
                max(num_partitions, parallelism) if seed == 0 else num_partitions,
                seed,
            )
        )
        levels.append(level.select("node", "component"))
        remaining_edges = level.selectExpr(
            "component AS source", "explode(tied) AS target"
        )
        edge_count = remaining_edges.count()
        if edge_count == 0:
            break
        remaining_edges = remaining_edges.distinct()

    labels = levels.pop()
    while levels:
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        labels = join_summary(levels.pop(), parent_labels, ["component"])
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node's representative as `component` and its other roots (at most one per partition) as `tied`."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    local_roots = (
        bidirectional_edges.repartitionByRange(num_partitions, "source", "target")
        .selectExpr(
            "*",
            f"xxhash64(source, {seed}) AS source_draw",
            f"xxhash64(target, {seed}) AS target_draw",
        )
        .mapInArrow(_make_partition_merger(), "node bigint, root bigint")
    )
    roots = local_roots.groupBy("node").agg(
        F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("component"),
        F.collect_set("root").alias("roots"),
    )
    return roots.selectExpr(
        "node", "component", "array_remove(roots, component) AS tied"
    )


def _make_partition_merger():
    """Return the partition merge function, nested so it is pickled by value and executors don't need this package."""

    def merge_partition(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        source, target, source_hash, target_hash = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([source_hash, target_hash])[first_indices], kind="stable"
        )
        nodes = nodes[hash_order]
        left, right = np.split(np.argsort(hash_order)[endpoint_indices], 2)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return merge_partition
