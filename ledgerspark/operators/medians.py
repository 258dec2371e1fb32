"""Exact medians from value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its `frequency` and an `is_median` flag.

    For an even number of values, the median is the lower middle one. Intended for discrete values, such as days
    or rates with 4 decimal places: only a group's distinct values are sorted, regardless of its row count.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median = (2 * running_count >= total_count) & (
        2 * (running_count - F.col("frequency")) < total_count
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumn("is_median", is_median)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the lower `median` and the `row_count` of each group."""
    return (
        value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("is_median"), F.col(value_col))).alias("median"),
            F.sum("frequency").alias("row_count"),
        )
    )
