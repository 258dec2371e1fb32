"""Skew-aware joins that spread a hot key across many tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and in an outer join
only on the preserved side. These operators ensure the former and salt hot keys on the non-preserved side. An input is
broadcast only after a size check, usually by Spark itself, and is shuffled otherwise.
"""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.layout import (
    can_be_skewed,
    get_hot_group_threshold,
    get_shuffle_partitions,
)
from ledgerspark.sources.scratch import checkpoint

MAX_BROADCAST_KEYS = 2_000_000
# Number of equal-width buckets used to profile a batch's ids, and maximum number of id ranges pushed down to a scan.
ID_STRETCHES, MAX_ID_RANGES = 1024, 16
_TEMPLATE_COPIES = 8
# The low bits of an id give its bit offset within a 64-bit word.
_PLACE_BITS, _LAST_PLACE = 6, 63


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a DataFrame to an aggregate on its grouping keys.

    By default, Spark runs the final aggregation and the join in one stage and cannot split its skewed partitions.
    Joining on `greatest(key, key)` hides the aggregate's partitioning, which costs an extra shuffle of the
    small side but enables skew join optimization. Broadcast joins are unaffected.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    value_cols = [name for name in summary.columns if name not in aliases]
    aliased = summary.selectExpr(
        *[f"greatest({key}, {key}) AS {alias}" for key, alias in aliases.items()],
        *value_cols,
    )
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in aliases.items())
    )
    return df.join(aliased, condition, how).drop(*aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `other`, which may contain duplicate keys."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys do not occur in `other`. Null keys never match."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_anti")


def make_key_filter(batch: DataFrame, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a much larger table to the keys in `batch`.

    Batch statistics are computed once, and skipped if the table is too small to benefit. The first key must be an id.
    It is pushed down to the table scan as several ranges, so an outlier id does not widen the scan. Small key sets are
    broadcast to avoid shuffling the table.
    """
    batch_keys = batch.select(*keys).filter(F.isnotnull(keys[0]))

    @cache
    def compute_key_stats() -> tuple[int, Column]:
        count, min_id, max_id = batch_keys.agg(
            F.count("*"), F.min(keys[0]), F.max(keys[0])
        ).first()
        ranges = (
            _compute_id_ranges(
                batch_keys, keys[0], (max_id - min_id) // ID_STRETCHES + 1
            )
            if count
            else []
        )
        return count, reduce(
            lambda acc, bounds: acc | F.col(keys[0]).between(*bounds),
            ranges,
            F.lit(False),
        )

    def filter_table(table: DataFrame) -> DataFrame:
        if not can_be_skewed(table):
            return semi_join(table, batch_keys, keys)
        count, in_ranges = compute_key_stats()
        if count > MAX_BROADCAST_KEYS:
            return semi_join(table.filter(in_ranges), batch_keys, keys)
        return join_summary(
            table.filter(in_ranges), F.broadcast(batch_keys), keys, "left_semi"
        )

    return filter_table


class IdBitmapFilter:
    """A variant of `make_key_filter` for a single integer key that can also select rows not in the batch.

    Ids are packed into a bitmap, 64 consecutive ids per row, so a batch of many millions can still be broadcast and the
    table is not shuffled. Falls back to a regular join if the ids are too sparse.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._ids = batch.select(key).filter(F.isnotnull(key))
        self._key = key
        self._measuring = Lock()

    def rows_inside(self, table: DataFrame) -> DataFrame:
        """Return the rows whose id is in the batch, pushing the id ranges down to the table scan."""
        if not can_be_skewed(table):
            return semi_join(table, self._ids, [self._key])
        with self._measuring:
            bitmap, in_ranges = self._measured
        return self._join(table.filter(in_ranges), bitmap, "left_semi")

    def rows_outside(self, table: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the batch, including those with a null key."""
        if not can_be_skewed(table):
            return anti_join(table, self._ids, [self._key])
        with self._measuring:
            bitmap, _ = self._measured
        return self._join(table, bitmap, "left_anti")

    def _join(self, table: DataFrame, bitmap: DataFrame | None, how: str) -> DataFrame:
        if bitmap is None:
            return join_summary(table, self._ids.distinct(), [self._key], how)
        word, bit = self._word_and_bit()
        return table.join(
            F.broadcast(bitmap),
            (word == bitmap["_word"]) & (bit.bitwiseAND(bitmap["_bits"]) != 0),
            how,
        )

    def _word_and_bit(self) -> tuple[Column, Column]:
        return F.shiftright(self._key, _PLACE_BITS), F.expr(
            f"shiftleft(1L, int({self._key} & {_LAST_PLACE}))"
        )

    @cached_property
    def _measured(self) -> tuple[DataFrame | None, Column]:
        """The id bitmap (None if too large to broadcast) and a range predicate covering all ids."""
        word, bit = self._word_and_bit()
        bitmap = checkpoint(
            self._ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        )
        count, min_word, max_word = bitmap.agg(
            F.count("*"), F.min("_word"), F.max("_word")
        ).first()
        in_ranges = F.lit(False)
        for low, high in (
            _compute_id_ranges(
                bitmap, "_word", (max_word - min_word) // ID_STRETCHES + 1
            )
            if count
            else []
        ):
            in_ranges |= F.col(self._key).between(
                low << _PLACE_BITS, high << _PLACE_BITS | _LAST_PLACE
            )
        return bitmap if count <= MAX_BROADCAST_KEYS else None, in_ranges


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Left join two DataFrames, salting keys that have too many *right-side* rows for one task.

    Hot keys are detected first, from `key_counts` (key and right-side row count) if provided. Their right-side rows are
    salted with a hash of the non-string columns, and their left-side rows are replicated for each salt value. Without
    hot keys, this is a plain left join.
    """
    hot_keys, num_salts = (
        _find_hot_keys(right, key, key_counts) if can_be_skewed(right) else ([], 1)
    )
    if not hot_keys:
        return left.join(right, key, "left")
    salts_per_key = F.when(F.col(key).isin(hot_keys), num_salts).otherwise(1)
    hash_cols = [name for name, dtype in right.dtypes if dtype != "string"]
    salted = right.withColumns(
        {"_salt": F.pmod(F.hash(*hash_cols), salts_per_key), "_found": F.lit(True)}
    )
    replicated = left.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return (
        replicated.join(salted, [key, "_salt"], "left")
        .filter((salts_per_key == 1) | F.col("_found"))
        .drop("_salt", "_found")
    )


def cross_join_template(owners: DataFrame, template: DataFrame) -> DataFrame:
    """Cross join owners with a report template, which is usually small enough for Spark to broadcast."""
    replicated = template.withColumn(
        "_copy", F.explode(F.lit(list(range(_TEMPLATE_COPIES))))
    )
    salted = owners.withColumn(
        "_copy", F.pmod(F.hash(*owners.columns), F.lit(_TEMPLATE_COPIES))
    )
    return salted.join(replicated, "_copy").drop("_copy")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _compute_id_ranges(
    df: DataFrame, key: str, bucket_width: int
) -> list[tuple[int, int]]:
    """Return up to `MAX_ID_RANGES` ranges that cover all ids and exclude the widest gaps between them."""
    buckets = df.groupBy(F.expr(f"{key} div {bucket_width}")).agg(
        F.min(key), F.max(key)
    )
    bucket_ranges = sorted(row[1:] for row in buckets.collect())
    gaps = sorted(
        (
            (low - high, high, low)
            for (_, high), (low, _) in zip(bucket_ranges, bucket_ranges[1:])
        ),
        reverse=True,
    )
    inner_bounds = [
        bound
        for width, *bounds in gaps[: MAX_ID_RANGES - 1]
        if width > 1
        for bound in bounds
    ]
    bounds = sorted([bucket_ranges[0][0], *inner_bounds, bucket_ranges[-1][1]])
    return list(zip(bounds[::2], bounds[1::2]))


def _find_hot_keys(
    df: DataFrame, key: str, key_counts: DataFrame | None
) -> tuple[list, int]:
    """Return the keys above the hot group threshold and the number of salt values to use for the largest."""
    key_counts = (df.groupBy(key).count() if key_counts is None else key_counts).toDF(
        key, "count"
    )
    threshold = get_hot_group_threshold(df, df.count())
    hot_key_counts = key_counts.filter(
        F.isnotnull(key) & (F.col("count") > threshold)
    ).collect()
    max_count = max((count for _, count in hot_key_counts), default=0)
    return [value for value, _ in hot_key_counts], min(
        4 * max_count // threshold, get_shuffle_partitions(df)
    )
