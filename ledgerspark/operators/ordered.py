"""Skew-aware ranks and running aggregates.

A window function sorts each group in a single task, so these operators compute group sizes first. Regular groups
use a plain window. A hot group, one above the hot group threshold, is range-partitioned into slices:
each slice runs its own window and then merges in the aggregate of the preceding slices.

The input is read more than once, so checkpoint it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_summary
from ledgerspark.operators.layout import get_hot_group_threshold
from ledgerspark.sources.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the minimum of the preceding values."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the preceding maximum. For a struct starting with the sort key, this is the previous row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group; they are null for a group's first row.

    Ties in `order_by` are broken arbitrarily. If `keys` is empty, all rows form one group.
    """

    def aggregate_regular_groups(regular_df: DataFrame) -> DataFrame:
        return _add_preceding(regular_df, keys, order_by, aggregates)

    return _apply_by_group_size(
        df,
        keys,
        aggregate_regular_groups,
        lambda hot_df: _add_preceding_in_slices(hot_df, keys, order_by, aggregates),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_preceding_aggregates(
        df, keys, order_by, **{output_col: running_sum(F.lit(1))}
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based rank within each group. As in SQL `RANK`, ties share a rank and leave a gap.

    `order_by` takes expressions without a sort direction; they sort ascending with nulls first.
    """
    sort_keys = {
        f"_sort_{index}": expression for index, expression in enumerate(order_by)
    }

    def rank_regular_groups(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*keys).orderBy(*sort_keys)).cast("bigint"),
        )

    def rank_hot_groups(hot_df: DataFrame) -> DataFrame:
        # Count ties first: range partitioning cannot split them, and they may make up most of the group.
        tie_counts = hot_df.groupBy(*keys, *sort_keys).agg(F.count("*").alias("_ties"))
        preceding_counts = _add_preceding_in_slices(
            tie_counts, keys, list(sort_keys), {output_col: running_sum("_ties")}
        )
        ranks = preceding_counts.select(
            *keys, *sort_keys, (F.coalesce(output_col, F.lit(0)) + 1).alias(output_col)
        )
        return join_summary(
            hot_df, ranks, [*keys, *sort_keys], "inner", nulls_match=True
        )

    return _apply_by_group_size(
        df.withColumns(sort_keys), keys, rank_regular_groups, rank_hot_groups
    ).drop(*sort_keys)


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not keys:
        return transform_hot(df)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    max_size, total_rows = group_sizes.agg(F.max("_size"), F.sum("_size")).collect()[0]
    threshold = get_hot_group_threshold(df, total_rows or 0)
    if (max_size or 0) <= threshold:
        return transform_regular(df)
    # There are fewer hot groups than shuffle partitions, which bounds the size of this broadcast.
    hot_keys = F.broadcast(
        checkpoint(group_sizes.filter(F.col("_size") > threshold).select(*keys))
    )
    regular_df = join_summary(df, hot_keys, keys, "left_anti", nulls_match=True)
    hot_df = join_summary(df, hot_keys, keys, "left_semi", nulls_match=True)
    return transform_regular(regular_df).unionByName(transform_hot(hot_df))


def _add_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _add_preceding_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to keep them identical for both downstream reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    slices = checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    partial_aggregates = _add_preceding(slices, slice_keys, order_by, aggregates)

    # One row per (hot group, slice) pair: at most twice the number of shuffle partitions.
    slice_totals = slices.groupBy(*slice_keys).agg(
        *[
            agg.aggregate(agg.value).alias(f"_carry_{name}")
            for name, agg in aggregates.items()
        ]
    )
    carry_aggregates = {
        f"_carry_{name}": RunningAggregate(f"_carry_{name}", agg.aggregate, agg.merge)
        for name, agg in aggregates.items()
    }
    preceding_totals = F.broadcast(
        _add_preceding(slice_totals, keys, ["_slice"], carry_aggregates)
    )

    merged_cols = {
        name: agg.merge(F.col(f"_carry_{name}"), F.col(name))
        for name, agg in aggregates.items()
    }
    joined = join_summary(
        partial_aggregates, preceding_totals, slice_keys, "inner", nulls_match=True
    )
    return joined.withColumns(merged_cols).drop("_slice", *carry_aggregates)
