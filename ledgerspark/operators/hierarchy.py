"""Operators for trees stored as materialised paths. Subtree queries run as equi-joins costing O(rows * depth)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.operators.joins import join_summary, anti_join


def filter_without_children(
    df: DataFrame, tree_keys: Sequence[str], path_col: str
) -> DataFrame:
    """Return rows with no direct children in their tree, including rows with a null path."""
    parents = df.select(*tree_keys, paths.parent(path_col).alias(path_col))
    return anti_join(df, parents, [*tree_keys, path_col])


def filter_without_descendants(
    df: DataFrame, tree_keys: Sequence[str], path_col: str
) -> DataFrame:
    """Return rows with no descendants at any depth. Descendants count even if intermediate nodes are missing."""
    ancestors = df.select(
        *tree_keys,
        F.explode(paths.ancestor_paths(paths.parent(path_col))).alias(path_col)
    )
    return anti_join(df, ancestors, [*tree_keys, path_col])


def join_subtree_members(
    roots: DataFrame,
    df: DataFrame,
    tree_keys: Sequence[str],
    id_col: str,
    path_col: str,
) -> DataFrame:
    """Join each subtree root, as `head_id`, to the rows at or below its path."""
    members = df.select(
        *tree_keys, id_col, F.explode(paths.ancestor_paths(path_col)).alias(path_col)
    )
    root_paths = roots.select(*tree_keys, F.col(id_col).alias("head_id"), path_col)
    return join_summary(members, root_paths, [*tree_keys, path_col], "inner").select(
        "head_id", id_col
    )


def sum_descendants(
    df: DataFrame, tree_keys: Sequence[str], path_col: str, **amounts: Column
) -> DataFrame:
    """Sum `amounts` over the strict descendants of each path that has any.

    Siblings are pre-aggregated before exploding to their ancestors, which avoids most of the row fan-out.
    """
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    sibling_totals = df.groupBy(*tree_keys, paths.parent(path_col).alias(path_col)).agg(
        *sums
    )
    ancestor_amounts = sibling_totals.select(
        *tree_keys, F.explode(paths.ancestor_paths(path_col)).alias(path_col), *amounts
    )
    return ancestor_amounts.groupBy(*tree_keys, path_col).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
