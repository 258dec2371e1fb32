"""Serialise groups of rows as ordered JSON arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Concatenate elements into chunks of about this size first, so a task never holds a whole group as separate objects.
CHUNK_BYTES = 1 << 20
# Maximum size of a single value on the JVM, in bytes.
LONGEST_VALUE = 2**31 - 16


def aggregate_json_arrays(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    element: Column,
    groups: DataFrame | None = None,
    together: Column | None = None,
    **sums: Column,
) -> DataFrame:
    """Return exactly one row per group, with its elements as the JSON array `data` and their `element_count`.

    `element` is a struct whose null fields are omitted. `order_by` sorts ascending with nulls first; ties are broken
    by the JSON string, so the output is byte-for-byte deterministic. Each entry in `sums` is summed into its own
    column. Keys in `groups` that have no rows get null `data`. `together` is a partitioning expression over the keys:
    groups with the same value are built in the same partition and can therefore share a file.

    Rows are shuffled once and ordered by Spark's external sort before the array is assembled. The query fails if a
    group exceeds the maximum size of a single value.
    """
    sort_keys = [f"_sort_{index}" for index in range(len(order_by))]
    json_rows = df.select(
        *keys,
        *[expression.alias(name) for name, expression in zip(sort_keys, order_by)],
        F.to_json(element, {"ignoreNullFields": "true"}).alias("_json"),
        *[amount.alias(name) for name, amount in sums.items()],
    )
    if groups is not None:
        json_rows = json_rows.unionByName(
            groups.select(*keys), allowMissingColumns=True
        )
    if together is not None:
        json_rows = json_rows.withColumn("_together", together).repartition("_together")
        keys = ["_together", *keys]

    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_keys, "_json")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    error_message = "a report is too large for one JSON value; take it as rows (settlement_report_rows, thin_cap_lines)"
    chunk_id = F.expr(
        f"IF(_end > {LONGEST_VALUE}, raise_error('{error_message}'), _end div {CHUNK_BYTES}) AS _chunk"
    )
    totals = [F.sum(name).alias(name) for name in sums]
    return (
        json_rows.withColumn(
            "_end", F.sum(F.octet_length("_json") + 1).over(cumulative_window)
        )
        .groupBy(*keys, chunk_id)
        .agg(
            _concat_json_elements("_end").alias("_json"),
            F.count("_json").alias("_count"),
            *totals,
        )
        .groupBy(*keys)
        .agg(
            F.concat(F.lit("["), _concat_json_elements("_chunk"), F.lit("]")).alias(
                "data"
            ),
            F.sum("_count").alias("element_count"),
            *totals,
        )
    )


def _concat_json_elements(order_by: str) -> Column:
    return F.expr(f"listagg(_json, ',') WITHIN GROUP (ORDER BY {order_by})")
