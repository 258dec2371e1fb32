"""Bank statement analysis: private spending, missing annotations, duplicate payments and audit sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import truncate_to_month
from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total, total_if
from ledgerspark.functions.text import (
    normalize_text,
    has_text,
    matches_label,
    empty_if_null,
)
from ledgerspark.operators.joins import semi_join, join_summary
from ledgerspark.operators.ordered import running_sum, with_preceding_aggregates
from ledgerspark.plans.postings.combinations import with_lookups
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.sources.books import Books


def first_imports(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by bank transaction, keeping the lowest `line_id` and summing `copies`.

    Transactions are keyed by `external_id`; lines with a null key are never merged. The result can be unioned
    with new lines and passed in again for incremental deduplication.
    """
    columns = [name for name in lines.columns if name != "copies"]
    by_transaction = lines.groupBy(
        "external_id", F.expr("IF(external_id IS NULL, line_id, NULL) AS lone_line")
    )
    first_values = [
        F.min_by(name, "line_id").alias(name)
        for name in columns
        if name != "external_id"
    ]
    return by_transaction.agg(*first_values, F.sum("copies").alias("copies")).select(
        *columns, "copies"
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate spending and refunds by day and original currency. Supports batch and streaming input."""
    amount = F.col("amount")
    return (
        lines.filter("payment_date IS NOT NULL")
        .groupBy(
            F.to_date("payment_date").alias("payment_day"),
            empty_if_null(normalize_text("original_currency")).alias("currency"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total_if(amount > 0, amount).alias("spent"),
            total_if(amount < 0, -amount).alias("refunded"),
        )
    )


def compute_private_balances(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Compute each employee's monthly private spending and running balance owed, counting each line once."""
    notes = with_lookups(books.key_account_notes, books, "expenditure_type")
    private_notes = notes.filter(
        matches_label("expenditure_type", *rules.private_types)
    )
    lines = books.lines.filter(
        "payment_date IS NOT NULL AND amount IS NOT NULL"
    ).filter(has_text("account_number"))
    return (
        semi_join(lines, private_notes, ["external_id"])
        .groupBy(
            normalize_text("account_number").alias("employee"),
            truncate_to_month("payment_date").alias("payment_month"),
        )
        .agg(F.count("*").alias("line_count"), total("amount").alias("private_amount"))
        .withColumn(
            "running_amount",
            F.sum("private_amount").over(
                Window.partitionBy("employee").orderBy("payment_month")
            ),
        )
    )


def compute_annotation_backlog(books: Books) -> DataFrame:
    """Count the lines per employee that are missing a key-account note, splits or an accountant note."""
    annotations = {
        "key_account": (books.key_account_notes, "external_id"),
        "splits": (books.splits, "line_id"),
        "accountant": (books.accountant_notes, "line_id"),
    }
    lines = books.lines
    for kind, (annotation_df, join_key) in annotations.items():
        lines = join_summary(
            lines,
            annotation_df.groupBy(join_key).agg(F.count("*").alias(kind)),
            [join_key],
        )
    is_incomplete = F.expr(" OR ".join(f"{kind} IS NULL" for kind in annotations))
    return lines.groupBy(
        empty_if_null(normalize_text("account_number")).alias("employee")
    ).agg(
        F.count("*").alias("line_count"),
        *[F.count_if(F.isnull(kind)).alias(f"no_{kind}") for kind in annotations],
        F.count_if(is_incomplete).alias("incomplete_count"),
        total_if(is_incomplete, F.abs("amount")).alias("incomplete_amount"),
        F.min(F.when(is_incomplete, F.col("payment_date"))).alias("oldest_incomplete"),
    )


def find_duplicate_invoice_payments(books: Books) -> DataFrame:
    """Find invoices paid by multiple bank transactions of the same amount. Re-imported transactions count once."""
    notes = books.accountant_notes.filter(
        F.isnotnull("creditor_id") & has_text("document_number")
    )
    invoices = notes.select(
        "line_id", "creditor_id", normalize_text("document_number").alias("document")
    )
    return (
        books.lines.filter("external_id IS NOT NULL AND original_currency_amount > 0")
        .withColumns(
            {
                "currency": empty_if_null(normalize_text("original_currency")),
                "paid_amount": F.col("original_currency_amount"),
            }
        )
        .join(invoices, "line_id")
        .groupBy("creditor_id", "document", "currency", "paid_amount")
        .agg(
            F.count_distinct("external_id").alias("payment_count"),
            F.min("payment_date").alias("first_paid"),
            F.max("payment_date").alias("last_paid"),
        )
        .filter("payment_count > 1")
        .withColumn(
            "overpaid",
            (F.col("paid_amount") * (F.col("payment_count") - 1)).cast(TOTAL_TYPE),
        )
    )


def audit_sample(
    lines: DataFrame, interval: Decimal = Decimal("50000.00")
) -> DataFrame:
    """Select a monetary-unit sample: lines where the running total by `line_id` reaches a multiple of `interval`.

    Lines with larger absolute amounts are more likely to be selected. The sample is deterministic.
    """
    nonzero_lines = lines.filter("amount <> 0").select("line_id", "amount")
    return (
        with_preceding_aggregates(
            nonzero_lines, [], ["line_id"], before=running_sum(F.abs("amount"))
        )
        .withColumns(
            {
                "before": zero_if_null("before"),
                "running_total": zero_if_null("before") + F.abs("amount"),
            }
        )
        .selectExpr(
            "line_id",
            "amount",
            "running_total",
            f"running_total div {interval:f} - before div {interval:f} AS hit_count",
        )
        .filter("hit_count > 0")
    )


def find_frequent_descriptions(
    lines: DataFrame, min_support: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return exact counts of normalized descriptions whose share of non-blank descriptions exceeds `min_support`."""
    described_lines = lines.filter(has_text("description"))
    counts = described_lines.groupBy(
        normalize_text("description").alias("description")
    ).agg(F.count("*").alias("line_count"))
    return counts.filter(
        F.col("line_count")
        > described_lines.select(F.count("*") * F.lit(min_support)).scalar()
    )
