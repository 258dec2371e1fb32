"""Streaming aggregation of stored settlement reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import format_year_month
from ledgerspark.functions.money import total_if
from ledgerspark.plans.settlements.items import (
    FIELDS,
    SNAPSHOT_KEYS,
    get_normalized_items,
    parse_item_elements,
    item_type,
)
from ledgerspark.session import run_concurrently
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import Table
from ledgerspark.streaming.runtime import AVAILABLE_NOW, Pace, start_foreach_batch


def start_settlement_totals(
    reports: DataFrame, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate each snapshot's distinct items into the `totals` table and append malformed input to `quarantine`.

    Items are deduplicated across batches by a SHA-256 digest of their normalized fields, using 32 bytes of state
    each. Rejected rows bypass the state store so that bad input cannot grow it, at the cost of parsing each batch's
    JSON twice. A malformed report that is resent in a later batch is quarantined again.
    """
    spark = reports.sparkSession
    totals_table = Table(spark, f"{output}/totals", format_year_month("create_date"))
    quarantine_table = Table(spark, f"{output}/quarantine")
    items = get_normalized_items(reports).select(
        *SNAPSHOT_KEYS,
        F.expr(f"unhex(sha2(to_json(struct({', '.join(FIELDS)})), 256)) AS digest"),
        item_type().alias("item_type"),
        "do_rozliczenia_pln",
    )
    sum_exprs = [
        total_if(F.col("item_type") == type_name, "do_rozliczenia_pln").alias(
            f"{type_name}_pln"
        )
        for type_name in ("receivable", "payable")
    ]
    totals = (
        items.dropDuplicates([*SNAPSHOT_KEYS, "digest"])
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.count("*").alias("item_count"), *sum_exprs)
    )
    malformed = (
        parse_item_elements(reports)
        .filter("reason IS NOT NULL")
        .select("report_data_id", "element_index", "reason")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        rejected = (
            batch_df.filter("reason IS NOT NULL").select(*malformed.columns).distinct()
        )
        snapshots = batch_df.filter("reason IS NULL").select(*totals.columns)
        run_concurrently(
            spark,
            lambda: totals_table.upsert(snapshots, SNAPSHOT_KEYS),
            lambda: quarantine_table.append(batch_id, rejected),
        )

    return start_foreach_batch(
        totals.unionByName(malformed, allowMissingColumns=True),
        write_batch,
        output,
        pace,
        mode="update",
    )
