"""Balance analysis and consistency checks for settlement items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import TOTAL_TYPE, prorate, total, total_if
from ledgerspark.operators.joins import join_summary
from ledgerspark.operators.ordered import running_max, with_preceding_aggregates
from ledgerspark.plans.settlements.items import (
    FIELDS,
    PAYABLE,
    RECEIVABLE,
    SNAPSHOT_KEYS,
    SOURCE_REPORT_IDS,
    get_distinct_normalized_items,
    get_normalized_items,
    item_type,
    get_latest_reports,
    filter_snapshot_reports,
)
from ledgerspark.sources.schemas import ITEM_DOCUMENTS, to_column_name
from ledgerspark.sources.scratch import checkpoint

# Inclusive upper bound of each ageing bucket, in days overdue.
AGEING_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "over 90"

# Expressions that evaluate to zero when an item's amounts reconcile.
BALANCE_GAPS = {
    "outstanding": "kwota_faktury - kwota_rozliczona - do_rozliczenia",
    "ledger": "saldo_rozrachunku - saldo_konta",
    "stated_difference": "saldo_rozrachunku - saldo_konta - difference",
}


def find_conflicts(reports: DataFrame) -> DataFrame:
    """Find item ids with multiple versions in a snapshot, listing the source reports and the fields that differ."""
    report_flags = [
        F.expr(f"bool_or(report_id = {code}) AS in_{code}")
        for code in SOURCE_REPORT_IDS
    ]
    versions = checkpoint(
        get_normalized_items(reports)
        .filter("id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEYS, *FIELDS)
        .agg(*report_flags)
    )
    # Comparing all fields is costly, so it is done only for the few ids that have more than one version.
    conflicting_ids = versions.groupBy(*SNAPSHOT_KEYS, "id").count().filter("count > 1")
    report_ids_sql = ", ".join(
        f"IF(bool_or(in_{code}), {code}, NULL)" for code in sorted(SOURCE_REPORT_IDS)
    )
    differing_fields_sql = ", ".join(
        f"IF(min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{key}', NULL)"
        for key, name in ((key, to_column_name(key)) for key in ITEM_DOCUMENTS.fields)
    )
    return (
        join_summary(versions, conflicting_ids, [*SNAPSHOT_KEYS, "id"], "left_semi")
        .groupBy(*SNAPSHOT_KEYS, F.col("id").alias("item_id"))
        .agg(
            F.count("*").alias("version_count"),
            F.expr(f"array_compact(array({report_ids_sql})) AS report_ids"),
            F.expr(f"array_compact(array({differing_fields_sql})) AS differing_fields"),
        )
    )


def check_balances(reports: DataFrame) -> DataFrame:
    """Recompute the balances that the report passes through, returning one row per distinct item and failed check."""
    gap_exprs = [
        f"CAST({gap} AS {TOTAL_TYPE}) AS {name}" for name, gap in BALANCE_GAPS.items()
    ]
    item_gaps = get_distinct_normalized_items(reports).selectExpr(
        *SNAPSHOT_KEYS, "id AS item_id", *gap_exprs
    )
    # Spark pushes this filter below the deduplication, so only the few unbalanced items are shuffled.
    unbalanced_items = item_gaps.filter(
        " OR ".join(f"{name} <> 0" for name in BALANCE_GAPS)
    )
    return unbalanced_items.unpivot(
        [*SNAPSHOT_KEYS, "item_id"], list(BALANCE_GAPS), "check_name", "gap"
    ).filter("gap <> 0")


def ageing_bucket(days_late: Column) -> Column:
    """Map days overdue to an ageing bucket name."""
    bucket = F.when(F.isnull(days_late), "unknown")
    for name, max_days in AGEING_BUCKETS.items():
        bucket = bucket.when(days_late <= max_days, name)
    return bucket.otherwise(OLDEST_BUCKET).alias("bucket")


def ageing(reports: DataFrame) -> DataFrame:
    """Aggregate each snapshot's open items by type and ageing bucket, using the stored days overdue."""
    return (
        get_distinct_normalized_items(reports)
        .filter("do_rozliczenia_pln <> 0")
        .groupBy(
            *SNAPSHOT_KEYS,
            item_type().alias("item_type"),
            ageing_bucket(F.col("zwloka")),
        )
        .agg(
            F.count("*").alias("item_count"),
            total("do_rozliczenia_pln").alias("outstanding_pln"),
        )
    )


def estimate_loss_allowance(reports: DataFrame) -> DataFrame:
    """Estimate the loss allowance for each ageing bucket of a tenant's latest receivables.

    An *exposure* is the outstanding amount for one item id in one snapshot. It is doubtful if that id is in the oldest
    bucket in the same or a later snapshot. Each bucket's doubtful share across all earlier snapshots is applied to its
    current balance. Without history, the oldest bucket gets a full allowance and the others get null.
    """
    exposures = checkpoint(
        get_distinct_normalized_items(reports)
        .filter(
            f"typ_rozrachunku = '{RECEIVABLE}' AND id IS NOT NULL AND zwloka IS NOT NULL AND do_rozliczenia_pln > 0"
        )
        .groupBy(*SNAPSHOT_KEYS, "id")
        .agg(
            F.sum("do_rozliczenia_pln").alias("amount"), ageing_bucket(F.max("zwloka"))
        )
    )
    snapshot_ts = F.col("create_date")
    is_oldest_bucket = F.col("bucket") == OLDEST_BUCKET
    last_overdue = (
        exposures.filter(is_oldest_bucket)
        .groupBy("tenant_id", "id")
        .agg(F.max(snapshot_ts).alias("last_overdue"))
    )
    latest_snapshots = (
        filter_snapshot_reports(reports)
        .groupBy("tenant_id")
        .agg(F.max(snapshot_ts).alias("latest"))
    )
    is_historical = snapshot_ts < F.col("latest")
    historical_estimate = prorate("outstanding_pln", "doubtful_pln", "observed_pln")
    allowance = F.coalesce(
        historical_estimate, F.when(is_oldest_bucket, F.col("outstanding_pln"))
    )
    return (
        join_summary(
            join_summary(exposures, last_overdue, ["tenant_id", "id"]),
            latest_snapshots,
            ["tenant_id"],
        )
        .groupBy("tenant_id", "bucket")
        .agg(
            total_if(~is_historical, "amount").alias("outstanding_pln"),
            total_if(is_historical, "amount").alias("observed_pln"),
            total_if(
                is_historical & (snapshot_ts <= F.col("last_overdue")), "amount"
            ).alias("doubtful_pln"),
        )
        .filter("outstanding_pln > 0")
        .withColumn("allowance_pln", allowance)
    )


def compute_net_positions(reports: DataFrame) -> DataFrame:
    """Compute the net position and available set-off per counterparty and currency in each tenant's latest snapshot."""
    settlement_type = F.col("typ_rozrachunku")
    return (
        get_distinct_normalized_items(get_latest_reports(reports))
        .filter(settlement_type.isin(RECEIVABLE, PAYABLE))
        .filter("do_rozliczenia <> 0 AND kontrahent <> ''")
        .groupBy(
            "tenant_id",
            F.expr("kontrahent AS counterparty"),
            F.expr("coalesce(do_rozliczenia_waluta, '') AS currency"),
        )
        .agg(
            total_if(settlement_type == RECEIVABLE, "do_rozliczenia").alias(
                "receivable"
            ),
            total_if(settlement_type == PAYABLE, "do_rozliczenia").alias("payable"),
        )
        .selectExpr(
            "*",
            "receivable - payable AS net",
            "greatest(least(receivable, payable), 0) AS set_off",
        )
    )


def top_overdue_debtors(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the largest overdue debtors in each tenant's latest snapshot, with their share of the overdue total."""
    debts = checkpoint(
        get_distinct_normalized_items(get_latest_reports(reports))
        .filter(
            f"typ_rozrachunku = '{RECEIVABLE}' AND zwloka > 0 AND do_rozliczenia_pln > 0 AND kontrahent <> ''"
        )
        .groupBy("tenant_id", F.col("kontrahent").alias("counterparty"))
        .agg(
            total("do_rozliczenia_pln").alias("overdue_pln"),
            F.count("*").alias("item_count"),
            F.max("zwloka").alias("max_days_late"),
        )
    )
    # Spark applies the rank limit before the shuffle, so a large tenant cannot overload a single task.
    rank = F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(F.desc("overdue_pln"), "counterparty")
    )
    top_debtors = debts.withColumn("place", rank).filter(F.col("place") <= top_n)
    tenant_totals = debts.groupBy("tenant_id").agg(
        F.sum("overdue_pln").alias("all_overdue")
    )
    return top_debtors.join(tenant_totals, "tenant_id").selectExpr(
        "tenant_id",
        "place",
        "counterparty",
        "overdue_pln",
        "item_count",
        "max_days_late",
        "double(overdue_pln) / double(all_overdue) AS overdue_share",
    )


def diff_snapshots(reports: DataFrame) -> DataFrame:
    """Find item ids that were added, removed or changed in amount between a tenant's consecutive snapshots.

    Each item is joined to two comparisons, as the new side of one and the old side of the next, so the reports
    are parsed only once.
    """
    snapshots = checkpoint(
        filter_snapshot_reports(reports).select(*SNAPSHOT_KEYS).distinct()
    )
    comparisons = with_preceding_aggregates(
        snapshots,
        ["tenant_id"],
        ["create_date"],
        previous_date=running_max("create_date"),
    )
    comparison_sides = comparisons.filter("previous_date IS NOT NULL").selectExpr(
        "*", "stack(2, create_date, true, previous_date, false) AS (stored_on, is_new)"
    )
    items = get_distinct_normalized_items(reports).filter("id IS NOT NULL")
    amounts = items.selectExpr(
        "tenant_id",
        "create_date AS stored_on",
        "id AS item_id",
        "coalesce(do_rozliczenia_pln, 0) AS pln",
    )
    return (
        join_summary(amounts, comparison_sides, ["tenant_id", "stored_on"], "inner")
        .groupBy(*SNAPSHOT_KEYS, "item_id", "previous_date")
        .agg(
            F.expr(
                f"CAST(sum(pln) FILTER (WHERE NOT is_new) AS {TOTAL_TYPE}) AS old_pln"
            ),
            F.expr(f"CAST(sum(pln) FILTER (WHERE is_new) AS {TOTAL_TYPE}) AS new_pln"),
        )
        .filter("old_pln IS DISTINCT FROM new_pln")
        .selectExpr(
            *SNAPSHOT_KEYS,
            "item_id",
            "previous_date",
            "IF(old_pln IS NULL, 'added', IF(new_pln IS NULL, 'removed', 'changed')) AS change_type",
            "old_pln",
            "new_pln",
        )
    )
