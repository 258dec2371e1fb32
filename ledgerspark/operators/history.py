"""Point-in-time lookups on history tables that avoid range joins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import timestamp_ntz_literal
from ledgerspark.operators.ordered import running_max, with_preceding_aggregates


def get_latest_as_of(
    history: DataFrame,
    key: str,
    timestamp_col: str,
    rank_col: str,
    value_cols: Sequence[str],
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Return the highest-ranked row per key at or before each of a few timestamps (`as_of`).

    `rank_col` must be unique within a key. The history is first aggregated map-side to the top row per interval
    between timestamps, so keys with very long histories do not cause skew.
    """
    cutoffs = [timestamp_ntz_literal(ts) for ts in sorted(set(as_of_times))]
    first_cutoff_index = F.coalesce(
        *[
            F.when(F.col(timestamp_col) <= cutoff, index)
            for index, cutoff in enumerate(cutoffs)
        ]
    )
    top_per_interval = (
        history.filter(F.isnotnull(key) & (F.col(timestamp_col) <= cutoffs[-1]))
        .groupBy(
            key,
            (
                first_cutoff_index.alias("_from")
                if len(cutoffs) > 1
                else F.lit(0).alias("_from")
            ),
        )
        .agg(
            F.max(rank_col).alias(rank_col),
            *[F.max_by(name, rank_col).alias(name) for name in value_cols],
        )
    )
    if len(cutoffs) == 1:
        return top_per_interval.select(
            key, cutoffs[0].alias("as_of"), rank_col, *value_cols
        )
    window = Window.partitionBy(key).orderBy("_from")
    return (
        top_per_interval.withColumn(
            "_leads", F.col(rank_col) == F.max(rank_col).over(window)
        )
        .filter("_leads")
        .withColumn(
            "_span", F.lead("_from", default=len(cutoffs)).over(window) - F.col("_from")
        )
        .withColumn(
            "as_of", F.explode(F.slice(F.array(*cutoffs), F.col("_from") + 1, "_span"))
        )
        .select(key, "as_of", rank_col, *value_cols)
    )


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Join each row to the latest change for its key at or before the row's timestamp.

    Rows and changes are unioned into one timeline per key and forward-filled to avoid a range join. A key may have
    only one change per timestamp; rows before the first change get nulls.
    """
    value_cols = [name for name in changes.columns if name not in (key, timestamp_col)]
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        changes.select(
            key,
            timestamp_col,
            F.lit(False).alias("_is_row"),
            F.struct(timestamp_col, *value_cols).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    filled = with_preceding_aggregates(
        timeline, [key], [timestamp_col, "_is_row"], _latest=running_max("_change")
    )
    return filled.filter("_is_row").select(
        *df.columns, *[f"_latest.{name}" for name in value_cols]
    )
