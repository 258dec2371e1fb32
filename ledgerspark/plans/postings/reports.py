"""Aggregate reports over the postings. Each report joins only the lookups it needs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import truncate_to_month
from ledgerspark.functions.money import zero_if_null, total, total_if
from ledgerspark.functions.text import normalize_text, empty_if_null
from ledgerspark.plans.postings import export
from ledgerspark.plans.postings.combinations import with_lookups
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.sources.books import Books


def build_purchase_documents(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Build one document header per line and document key, with one nested entry per account.

    Postings are aggregated by account before nesting, so the array size is bounded by the chart of accounts.
    """
    postings = with_lookups(
        export.build_routed_postings(books, rules), books, "creditor"
    ).withColumns(export.header_fields(rules))
    entries = postings.groupBy(
        "line_id", export.document_key().alias("document_key"), "account"
    ).agg(_posting_count(), total("net").alias("net"), _vat_total(rules))
    return entries.groupBy("line_id", "document_key").agg(
        F.sum("posting_count").alias("posting_count"),
        total("net").alias("net_total"),
        total("vat_total").alias("vat_total"),
        F.sort_array(F.collect_list(F.struct("account", "net"))).alias("entries"),
    )


def vat_register_monthly(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate the purchase VAT register by month and rate. Refunds reduce the totals."""
    register = export.build_routed_postings(books, rules).withColumns(
        export.vat_register_fields(rules)
    )
    return (
        register.filter("vat_date IS NOT NULL")
        .groupBy(
            truncate_to_month("vat_date").alias("vat_month"),
            normalize_text("vat_rate_code").alias("rate_code"),
        )
        .agg(
            _posting_count(),
            _line_count(),
            total("net").alias("net_total"),
            total("vat").alias("vat_total"),
        )
        .withColumn("gross_total", F.col("net_total") + F.col("vat_total"))
    )


def build_account_turnover_ledger(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly debit and credit turnover per account, with opening and closing balances."""
    monthly_totals = (
        _get_dated_postings(books, rules)
        .groupBy(
            empty_if_null(normalize_text("account")).alias("account"), _record_month()
        )
        .agg(
            _posting_count(),
            total_if(F.col("side") == export.DEBIT, "amount").alias("debit"),
            total_if(F.col("side") == export.CREDIT, "amount").alias("credit"),
        )
    )
    turnover = F.col("debit") - F.col("credit")
    closing_balance = F.sum(turnover).over(
        Window.partitionBy("account").orderBy("record_month")
    )
    return monthly_totals.select(
        "account",
        "record_month",
        "posting_count",
        (closing_balance - turnover).alias("opening_balance"),
        "debit",
        "credit",
        closing_balance.alias("closing_balance"),
    )


def compute_cost_dimension_totals(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Sum business costs by cost centre, country and month, with all subtotals; `total_level` 7 is the grand total.

    Postings are pre-aggregated to the finest grain because the cube expands each input row into eight.
    """
    costs = with_lookups(
        export.build_routed_postings(books, rules).filter(export.is_business(rules)),
        books,
        "cost_center",
        "country",
    )
    base_totals = costs.groupBy("cost_center", "country", _record_month()).agg(
        _posting_count(), total("net").alias("net")
    )
    dimensions = ["cost_center", "country", "record_month"]
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("posting_count").alias("posting_count"),
        total("net").alias("net_total"),
    )
    return cube.select("total_level", *dimensions, "posting_count", "net_total")


def compute_reinvoice_totals(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate costs flagged for re-invoicing by customer, project and month."""
    postings = with_lookups(_get_dated_postings(books, rules), books, "customer")
    reinvoiced = postings.filter("is_reinvoiced AND customer IS NOT NULL")
    return reinvoiced.groupBy(
        "customer",
        empty_if_null(normalize_text("project_name")).alias("project"),
        _record_month(),
    ).agg(_line_count(), total("net").alias("net_total"), _vat_total(rules))


def compute_vehicle_costs(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate costs per vehicle and year, pivoted by quarter. Plate matching ignores case, spaces and hyphens."""
    normalized_plate = F.translate(
        F.lower(export.dimension_fields(rules)["vehicle_plate"]), " -", ""
    )
    quarterly_totals = [
        total_if(F.quarter("payment_date") == quarter, "net").alias(f"q{quarter}")
        for quarter in range(1, 5)
    ]
    return (
        with_lookups(_get_dated_postings(books, rules), books, "vehicle")
        .withColumn("plate", normalized_plate)
        .filter("plate <> ''")
        .groupBy("plate", F.year("payment_date").alias("record_year"))
        .agg(_line_count(), *quarterly_totals, total("net").alias("net_total"))
    )


def deferred_cost_schedule(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly additions, releases and closing balances per deferred account, filling gaps between active months."""
    movements = F.stack(
        F.lit(2),
        truncate_to_month("payment_date"),
        F.lit(False),
        truncate_to_month("release_date"),
        F.lit(True),
    ).alias("active_month", "is_release")
    monthly_totals = (
        export.get_deferred_costs(books, rules)
        .select(normalize_text("account").alias("account"), "net", movements)
        .filter("active_month IS NOT NULL")
        .groupBy("account", "active_month")
        .agg(
            total_if(~F.col("is_release"), "net").alias("added"),
            total_if(F.col("is_release"), "net").alias("released"),
        )
    )
    account_window = Window.partitionBy("account").orderBy("active_month")
    balances = monthly_totals.withColumns(
        {
            "closing_balance": F.sum(F.col("added") - F.col("released")).over(
                account_window
            ),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("active_month").over(account_window), -1),
                "active_month",
            ),
        }
    )
    is_active = F.col("schedule_month") == F.col("active_month")
    month_sequence = F.expr("sequence(active_month, quiet_until, interval 1 month)")
    return balances.withColumn("schedule_month", F.explode(month_sequence)).select(
        "account",
        "schedule_month",
        *[
            zero_if_null(F.when(is_active, F.col(name))).alias(name)
            for name in ("added", "released")
        ],
        "closing_balance",
    )


def _get_dated_postings(books: Books, rules: PostingRules) -> DataFrame:
    return export.build_routed_postings(books, rules).filter("payment_date IS NOT NULL")


def _record_month() -> Column:
    return truncate_to_month("payment_date").alias("record_month")


def _posting_count() -> Column:
    return F.count("*").alias("posting_count")


def _line_count() -> Column:
    return F.count_distinct("line_id").alias("line_count")


def _vat_total(rules: PostingRules) -> Column:
    return total(export.vat_register_fields(rules)["vat_amount"]).alias("vat_total")
