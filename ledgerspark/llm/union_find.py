"""Distributed union-find using only DataFrame operations.

Each node's parent is its smallest neighbour. Each iteration redirects a node's parent edge to its grandparent (path
compression) and replaces the endpoints of every other edge with their parents (union). The edge count never
increases, and even a long chain converges in a few iterations (Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components", 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stage_table
from ledgerspark.operators.joins import join_summary


def union_find(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the smallest node ID it is connected to.

    `edges` has two bigint columns. Self-loops and edges with a null endpoint are ignored. Root nodes are omitted from
    the result: a node with no row is its own component label.
    """
    oriented_edges = _orient_edges(edges)
    while True:
        oriented_edges = stage_table(_relink_to_parents(oriented_edges), "union-find")
        if _is_star_forest(oriented_edges):
            return oriented_edges.selectExpr("high AS node", "low AS component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    return valid_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    with_parents = join_summary(edges, parents.toDF("high", "high_parent"), ["high"])
    with_parents = join_summary(
        with_parents, parents.toDF("low", "low_parent"), ["low"]
    )
    return _orient_edges(
        with_parents.selectExpr(
            "IF(low = high_parent, high, high_parent)", "coalesce(low_parent, low)"
        )
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_parent"), F.count("*").alias("neighbours")
    )
    return nodes.filter("has_parent AND neighbours > 1").count() == 0
