"""Allocate payments across their cost splits and extract the included VAT."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    allocate,
    implied_rate,
    included_tax,
    share_of,
)
from ledgerspark.functions.text import normalize_text, normalize_label
from ledgerspark.operators.joins import IdBitmapFilter, join_summary
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.operators.ordered import with_row_number
from ledgerspark.plans.postings.combinations import (
    annotate_lines,
    build_range_partitioned_combinations,
    has_skewed_lines,
    get_line_totals,
    with_lookups,
    with_splits,
)
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint

EXPORT_ORDER = ["line_id", "document_date"]
# Include split columns so that a line with many splits can span several range partitions.
RANGE_KEYS = [*EXPORT_ORDER, "position_amount", "cost_account_id"]


def compute_split_totals(splits: DataFrame) -> DataFrame:
    """Sum each line's splits as `document_amount`."""
    splits_by_line = splits.filter("line_id IS NOT NULL").groupBy("line_id")
    return splits_by_line.agg(F.sum("position_amount").alias("document_amount"))


def compute_split_shares(splits: DataFrame) -> DataFrame:
    """Add the line total and each split's `share` of that total.

    Uses a join rather than a window, which would put all of a line's splits in one task.
    """
    return join_summary(splits, compute_split_totals(splits), ["line_id"]).withColumns(
        {
            "document_amount": F.col("document_amount").cast(TOTAL_TYPE),
            "share": share_of("position_amount", "document_amount"),
        }
    )


def find_zero_total_lines(books: Books) -> DataFrame:
    """Return lines that cannot be posted because their splits sum to zero, with a `reason` column."""
    # Spark cannot estimate how few lines match, so a regular join would shuffle all lines.
    zero_total_filter = IdBitmapFilter(
        get_line_totals(books).filter("document_amount = 0"), "line_id"
    )
    return zero_total_filter.rows_inside(books.lines).withColumn(
        "reason", F.lit("splits_total_zero")
    )


def allocate_payments(
    books: Books, rules: PostingRules = STANDARD_RULES, in_ranges: bool = False
) -> DataFrame:
    """Allocate a share of the payment to each combination of every postable line.

    `payment_amount` is in `payment_currency` and `book_amount` in the home currency. The accountant's amounts
    take precedence over the bank's. Splits are rounded independently, so a line's total may be off by a cent.

    `in_ranges` range-partitions the rows by `EXPORT_ORDER` before amounts are computed. Sorting the final
    postings then needs no extra shuffle and no recomputation to sample range boundaries. If no lines are
    skewed, the same shuffle co-locates each line with its splits and notes, and no line spans two partitions.
    """
    is_postable = F.expr("document_amount IS DISTINCT FROM 0")
    if rules.fail_on_zero:
        is_postable = F.when(is_postable, True).otherwise(
            _raise_posting_error("its splits total zero")
        )
    if in_ranges and not has_skewed_lines(books):
        combinations = build_range_partitioned_combinations(books).filter(is_postable)
    else:
        lines = annotate_lines(books, get_line_totals(books).drop("split_count"))
        combinations = with_splits(lines.filter(is_postable), books)
        if in_ranges:
            combinations = combinations.repartitionByRange(*RANGE_KEYS)

    share = F.col("share")
    original_amount = F.coalesce(
        "amount_in_original_currency", "original_currency_amount"
    )
    is_foreign = normalize_text(
        F.coalesce("noted_currency", "bank_currency")
    ) != normalize_label(rules.home_currency)
    home_amount = F.coalesce(
        F.when(is_foreign, F.coalesce("amount_in_pln", "bank_amount")), original_amount
    )
    amount_columns = {
        "payment_amount": allocate(original_amount, share),
        "payment_currency": F.nvl2(
            "amount_in_original_currency", "noted_currency", "bank_currency"
        ),
        "book_amount": allocate(home_amount, share),
    }
    rate_candidates = ["exchange_rate", implied_rate("book_amount", "payment_amount")]
    if rules.fail_on_zero:
        rate_candidates.append(
            F.when(
                F.col("payment_amount") == 0,
                _raise_posting_error("a zero payment has no stated rate"),
            )
        )
    return (
        combinations.withColumn(
            "share",
            F.coalesce(share_of("position_amount", "document_amount"), F.lit(1)),
        )
        .withColumns(amount_columns)
        .withColumn("fx_rate", F.coalesce(*rate_candidates))
    )


def allocate_payments_with_vat(
    books: Books, rules: PostingRules = STANDARD_RULES, in_ranges: bool = False
) -> DataFrame:
    """Run `allocate_payments` and add the included `vat` and the remaining `net` amount.

    VAT uses a separate base: if the accountant gave no PLN amount, it falls back to the split total, in
    whichever currency the splits were entered. A rate code with no configured percentage yields zero VAT.
    """
    percents_by_code = {
        normalize_label(code): Decimal(percent)
        for code, percent in rules.vat_percents.items()
    }
    percent = F.create_map(
        *[F.lit(item) for entry in percents_by_code.items() for item in entry]
    )[normalize_text("vat_rate")]
    gross = allocate(
        F.coalesce("amount_in_pln", "document_amount", "bank_amount"), F.col("share")
    )
    vat = F.nvl2("vat_percent", included_tax(gross, F.col("vat_percent")), F.lit(0))
    return (
        with_lookups(allocate_payments(books, rules, in_ranges), books, "vat_rate")
        .withColumn("vat_percent", percent)
        .withColumn("vat", vat)
        .withColumn("net", (F.col("book_amount") - F.col("vat")).cast(MONEY_TYPE))
    )


def balanced_allocation(books: Books) -> DataFrame:
    """Allocate each bank amount across its splits by the largest remainder method, preserving the exact total.

    Each split's quota is rounded down. The remaining cents go to the largest remainders, with ties broken by
    the larger split, then the lower cost account ID. All arithmetic uses whole cents.
    """
    splits = books.splits.filter("position_amount IS NOT NULL")
    payments = books.lines.filter("amount IS NOT NULL").select("line_id", "amount")
    lines = payments.join(
        compute_split_totals(splits).filter("document_amount <> 0"), "line_id"
    )
    quotas = checkpoint(
        repartition_small_input(
            join_summary(splits, lines, ["line_id"], "inner"),
            "line_id",
            "position_amount",
        )
        .selectExpr(
            "*",
            "CAST(abs(document_amount) * 100 AS decimal(28,0)) AS divisor",
            """CAST(IF(document_amount < 0, -amount, amount) * 100 AS decimal(18,0))
               * CAST(position_amount * 100 AS decimal(18,0)) AS dividend""",
        )
        .selectExpr("*", "pmod(dividend, divisor) AS remainder")
        .selectExpr(
            "line_id",
            "cost_account_id",
            "position_amount",
            "amount",
            "remainder",
            "CAST((dividend - remainder) / divisor AS decimal(32,0)) AS cents",
            # Tie-breaker that lets identical splits span partitions; it does not matter which gets the extra cent.
            "monotonically_increasing_id() AS serial",
        )
    )
    remaining_cents = quotas.groupBy("line_id").agg(
        (F.max("amount") * 100 - F.sum("cents")).alias("left_over")
    )
    sort_keys = [
        F.desc("remainder"),
        F.desc("position_amount"),
        "cost_account_id",
        "serial",
    ]
    ranked_splits = join_summary(
        with_row_number(quotas, ["line_id"], sort_keys, "place"),
        remaining_cents,
        ["line_id"],
        "inner",
    )
    return ranked_splits.selectExpr(
        "line_id",
        "cost_account_id",
        "position_amount",
        f"CAST((cents + IF(place <= left_over, 1, 0)) * 0.01 AS {TOTAL_TYPE}) AS allocated",
    )


def _raise_posting_error(reason: str) -> Column:
    return F.raise_error(
        F.format_string(f"statement line %d cannot be posted: {reason}", "line_id")
    )
