"""Invoice reconciliation and currency revaluation of settlement items using bank statement data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerspark.functions.text import (
    normalize_text,
    normalize_label,
    has_text,
    empty_if_null,
)
from ledgerspark.operators.joins import join_summary
from ledgerspark.plans.bank.rates import compute_daily_rates
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.plans.settlements.items import (
    PAYABLE,
    SNAPSHOT_KEYS,
    get_distinct_normalized_items,
    item_type,
    get_latest_reports,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint


def get_latest_payables(books: Books) -> DataFrame:
    """Return the distinct payables in each tenant's latest snapshot, with normalized text."""
    return get_distinct_normalized_items(get_latest_reports(books.reports)).filter(
        F.col("typ_rozrachunku") == PAYABLE
    )


def reconcile_payables_with_bank(books: Books) -> DataFrame:
    """Reconcile each payable invoice with the statement lines whose accountant notes reference its number."""
    join_keys = ["document", "currency"]
    invoice_totals = (
        get_latest_payables(books)
        .filter("numer <> ''")
        .groupBy(
            "tenant_id",
            F.col("numer").alias("document"),
            empty_if_null("waluta_faktury").alias("currency"),
        )
        .agg(total("kwota_faktury").alias("invoiced"))
    )
    notes = books.accountant_notes.filter(has_text("document_number"))
    invoice_refs = notes.select(
        "line_id", normalize_text("document_number").alias("document")
    ).distinct()
    payment_totals = (
        books.lines.withColumn(
            "currency", empty_if_null(normalize_text("original_currency"))
        )
        .join(invoice_refs, "line_id")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("line_count"),
            total("original_currency_amount").alias("paid"),
        )
    )
    outcome_sql = """CASE WHEN line_count IS NULL THEN 'unmatched'
                      WHEN paid = invoiced THEN 'paid' WHEN paid < invoiced THEN 'short' ELSE 'over' END"""
    return join_summary(invoice_totals, payment_totals, join_keys).withColumns(
        {
            "line_count": F.coalesce("line_count", F.lit(0)),
            "paid": zero_if_null("paid"),
            "outcome": F.expr(outcome_sql),
        }
    )


def revalue_open_items(books: Books, rules: PostingRules = STANDARD_RULES) -> DataFrame:
    """Revalue open foreign-currency items at the snapshot date's rate and compare with their book value.

    The daily rates have no gaps, so the as-of lookup becomes an equi-join once the snapshot date is capped
    at the currency's last rate date.
    """
    positions = (
        get_distinct_normalized_items(books.reports)
        .withColumns(
            {"item_type": item_type(), "currency": F.col("do_rozliczenia_waluta")}
        )
        .filter("item_type <> 'other' AND do_rozliczenia <> 0")
        .filter(~F.col("currency").isin("", normalize_label(rules.home_currency)))
        .groupBy(*SNAPSHOT_KEYS, "item_type", "currency")
        .agg(
            total("do_rozliczenia").alias("outstanding"),
            total("do_rozliczenia_pln").alias("booked_pln"),
        )
    )
    rates = checkpoint(
        compute_daily_rates(books.lines, rules).select("currency", "rate_date", "rate")
    )
    last_rate_dates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("last_day")
    )
    rate_date = F.least(F.to_date("create_date"), "last_day")
    dated_positions = join_summary(positions, last_rate_dates, ["currency"]).withColumn(
        "rate_date", rate_date
    )
    return (
        join_summary(dated_positions, rates, ["currency", "rate_date"])
        .drop("last_day", "rate_date")
        .withColumn(
            "revalued_pln", (F.col("outstanding") * F.col("rate")).cast(TOTAL_TYPE)
        )
        .withColumn("difference_pln", F.col("revalued_pln") - F.col("booked_pln"))
    )
