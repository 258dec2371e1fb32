"""Approximate aggregates using fixed-size sketches, which merge map-side regardless of key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import format_year_month
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.functions.text import normalize_text, null_if_blank
from ledgerspark.sources.books import Books

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error below 0.02%, at 99% confidence.
KLL_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_creditor_month_sketches(books: Books) -> DataFrame:
    """Return the annotated payment count and mergeable HLL sketches of invoices and employees per creditor and month."""
    notes = books.accountant_notes.filter("creditor_id IS NOT NULL").select(
        "line_id", "creditor_id", "document_number"
    )
    return (
        books.lines.filter("payment_date IS NOT NULL")
        .join(notes, "line_id")
        .groupBy("creditor_id", format_year_month("payment_date").alias("period"))
        .agg(
            F.count("*").alias("pair_count"),
            F.hll_sketch_agg(
                normalize_text(null_if_blank("document_number")), HLL_PRECISION
            ).alias("documents"),
            F.hll_sketch_agg(
                normalize_text(null_if_blank("account_number")), HLL_PRECISION
            ).alias("employees"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and employees per creditor, for each month and across all months (period 'all')."""
    all_periods = sketches.groupBy("creditor_id", F.lit("all").alias("period")).agg(
        F.sum("pair_count").alias("pair_count"),
        F.hll_union_agg("documents").alias("documents"),
        F.hll_union_agg("employees").alias("employees"),
    )
    return sketches.unionByName(all_periods).select(
        "creditor_id",
        "period",
        "pair_count",
        F.hll_sketch_estimate("documents").alias("document_count"),
        F.hll_sketch_estimate("employees").alias("employee_count"),
    )


def estimate_expense_quantiles(splits: DataFrame) -> DataFrame:
    """Estimate split amount quantiles per cost account. Sketches hold integer cents, so each is an observed amount."""
    cents = (F.col("position_amount") * 100).cast("bigint")
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, double({quantile})) * 0.01 AS {MONEY_TYPE}) AS {name}"
        for name, quantile in QUANTILES.items()
    ]
    return (
        splits.filter("cost_account_id IS NOT NULL AND position_amount > 0")
        .groupBy("cost_account_id")
        .agg(
            F.count("*").alias("split_count"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
        .selectExpr("cost_account_id", "split_count", *quantile_exprs)
    )
