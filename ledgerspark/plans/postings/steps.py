"""Views showing the inputs and outputs of each posting export rule, for tracing how a value is derived.

The views apply the same expressions as the export to full tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import day_serial
from ledgerspark.functions.money import (
    MONEY_TYPE,
    format_decimal_comma,
    implied_rate,
    format_decimal_point,
)
from ledgerspark.functions.text import cut, normalize_text
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.postings import allocation, export
from ledgerspark.plans.postings.combinations import (
    LOOKUP_VALUES,
    annotate_lines,
    build_combinations,
    with_lookups,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dates and amounts of all statement lines, pruning the text columns."""
    return Books(spark, data_dir).lines.select(
        "line_id", "payment_date", "amount", "original_currency_amount"
    )


def join_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to its splits and notes, returning one row per combination."""
    return build_combinations(Books(spark, data_dir)).select(
        "line_id",
        "cost_account_id",
        "position_amount",
        "dimension_accountant_id",
        "expenditure_type_id",
    )


def join_star_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all lookup values for each combination."""
    books = Books(spark, data_dir)
    return with_lookups(build_combinations(books), books, *LOOKUP_VALUES).select(
        "line_id", *LOOKUP_VALUES
    )


def agg_document_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the split amounts for each line."""
    totals = allocation.compute_split_totals(Books(spark, data_dir).splits)
    return totals.selectExpr(
        "line_id", "CAST(document_amount AS decimal(38,2)) AS document_amount"
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination's allocation share, defaulting to 1 when there is no split share."""
    return allocation.allocate_payments(Books(spark, data_dir)).select(
        "line_id", "position_amount", "share"
    )


def compare_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the accountant and bank currencies match, ignoring case and trailing spaces."""
    same_currency = (
        normalize_text("noted_currency") == normalize_text("bank_currency")
    ).alias("same_currency")
    return annotate_lines(Books(spark, data_dir)).select(
        "line_id", "noted_currency", "bank_currency", same_currency
    )


def allocate_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accountant and bank original-currency amounts, and the payment allocated to each split."""
    return allocation.allocate_payments(Books(spark, data_dir)).select(
        "line_id",
        "amount_in_original_currency",
        "original_currency_amount",
        "payment_amount",
        "payment_currency",
    )


def book_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's home-currency book amount and its candidate source amounts."""
    return allocation.allocate_payments(Books(spark, data_dir)).select(
        "line_id",
        "noted_currency",
        "bank_currency",
        "amount_in_pln",
        "bank_amount",
        "book_amount",
    )


def implied_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated exchange rate, the two amounts used to derive a fallback rate, and the posted rate."""
    return allocation.allocate_payments(Books(spark, data_dir)).select(
        "line_id", "exchange_rate", "book_amount", "payment_amount", "fx_rate"
    )


def money_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each accountant note's PLN amount and rate from its other two values, using ledger rounding."""
    return Books(spark, data_dir).accountant_notes.select(
        "dimension_accountant_id",
        (F.col("amount_in_original_currency") * F.col("exchange_rate"))
        .cast(MONEY_TYPE)
        .alias("pln_at_stated_rate"),
        implied_rate("amount_in_pln", "amount_in_original_currency").alias(
            "rate_of_stated_amounts"
        ),
    )


def math_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each line's split total (a VAT base) and its booked bank amount."""
    books = Books(spark, data_dir)
    lines_with_totals = books.lines.join(
        allocation.compute_split_totals(books.splits), "line_id"
    )
    return lines_with_totals.selectExpr(
        "line_id", "CAST(document_amount - amount AS decimal(38,2)) AS gap"
    ).selectExpr(
        "*",
        "-gap AS correction",
        "abs(gap) AS size",
        "CAST(abs(gap) % 1 AS decimal(3,2)) AS odd_cents",
    )


def vat_from_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's VAT with its rate code and the three candidate base amounts."""
    return allocation.allocate_payments_with_vat(Books(spark, data_dir)).selectExpr(
        "line_id",
        "vat_rate",
        "amount_in_pln",
        "CAST(document_amount AS decimal(38,2)) AS document_amount",
        "bank_amount",
        "vat",
    )


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each split's book amount into VAT and net."""
    return allocation.allocate_payments_with_vat(Books(spark, data_dir)).select(
        "line_id", "book_amount", "vat", "net"
    )


def route_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination's branches, with the expenditure type and deferred account used for routing."""
    books = Books(spark, data_dir)
    return export.with_branch(build_combinations(books), books).select(
        "line_id", "expenditure_type", "deferred_account", "branch"
    )


def union_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and sum book amounts by line and branch (deferred or cost)."""
    per_branch = export.build_routed_postings(Books(spark, data_dir)).groupBy(
        "line_id", "branch"
    )
    return per_branch.agg(
        F.count("*").alias("posting_count"),
        F.sum("book_amount").cast("decimal(38,2)").alias("book_total"),
    )


def posting_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's target account with its split's deferred and cost accounts."""
    return export.build_routed_postings(Books(spark, data_dir)).select(
        "line_id",
        "branch",
        "expenditure_type",
        "deferred_account",
        "cost_account",
        "account",
    )


def debit_credit_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posting's signed net to a debit or credit side and an absolute amount."""
    return export.build_routed_postings(Books(spark, data_dir)).select(
        "line_id", "net", "side", "amount"
    )


def vat_register_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's VAT fields, with the expenditure type and rate code that may suppress them."""
    vat_fields = export.vat_register_fields()
    postings = export.build_routed_postings(Books(spark, data_dir)).withColumns(
        vat_fields
    )
    return postings.select("line_id", "expenditure_type", "vat_rate", *vat_fields)


def payment_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's payment fields with the unformatted source amounts."""
    payment_fields = export.payment_fields()
    postings = export.build_routed_postings(Books(spark, data_dir)).withColumns(
        payment_fields
    )
    return postings.select("line_id", "payment_amount", "book_amount", *payment_fields)


def resolve_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's counterparty to either its creditor or its employee."""
    return _load_line_headers(spark, data_dir).select(
        "line_id",
        "expenditure_type",
        "creditor",
        "account_number",
        "party_class",
        "party_code",
        "employee_tag",
    )


def text_first_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document numbers from each line's two notes and the one selected for the export."""
    return _load_line_headers(spark, data_dir).select(
        "line_id", "noted_document", "number_of_document", "document_number"
    )


def text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplementary number, concatenated from the document number (if any) and the line ID."""
    return _load_line_headers(spark, data_dir).select(
        "line_id", "document_number", "supplementary_number"
    )


def posting_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document key with its component columns."""
    key_columns = [
        "document_number",
        "supplementary_number",
        "party_code",
        "document_date",
    ]
    return _load_line_headers(spark, data_dir).select(
        "line_id", *key_columns, export.document_key().alias("document_key")
    )


def date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotated line's document and VAT dates, which default to its payment date."""
    return annotate_lines(Books(spark, data_dir)).select(
        "line_id", "payment_date", "document_date", export.vat_date().alias("vat_date")
    )


def date_day_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment date to the ledger system's serial day number."""
    return Books(spark, data_dir).lines.select(
        "line_id", "payment_date", day_serial(F.col("payment_date")).alias("day_serial")
    )


def text_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptions both in full and truncated to the ledger system's field widths."""
    return annotate_lines(Books(spark, data_dir)).select(
        "line_id",
        "bank_description",
        export.payment_description().alias("payment_description"),
        "posting_description",
        cut("posting_description", export.DESCRIPTION_WIDTH).alias(
            "fitted_posting_description"
        ),
    )


def text_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bank amount in the ledger system's decimal-point and decimal-comma formats."""
    return Books(spark, data_dir).lines.select(
        "line_id",
        "amount",
        format_decimal_point("amount").alias("with_point"),
        format_decimal_comma("amount").alias("with_comma"),
    )


def null_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key-account note's manually entered plate, its lookup fallback, and the posted plate."""
    return _load_note_dimensions(spark, data_dir).select(
        "external_id", "vehicle_plate_number", "vehicle", "vehicle_plate"
    )


def null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key-account note's posted vehicle type, mapping the "no selection" sentinel to null."""
    return _load_note_dimensions(spark, data_dir).select(
        "external_id", "vehicle_type_id", "vehicle_type"
    )


def flag_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each key-account note's re-invoicing flag to the exported string."""
    return _load_note_dimensions(spark, data_dir).select(
        "external_id", "is_reinvoiced", "reinvoiced"
    )


def project_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's constant columns and those that duplicate another column."""
    return export.postings(Books(spark, data_dir)).select(
        "line_id",
        "record_class",
        "analytic_class",
        "record_date",
        "receipt_date",
        "operation_date",
        "additional_amount",
        "analytic_description",
    )


def sort_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postings in export order, by line and document date; ties get the same rank."""
    postings = export.build_routed_postings(Books(spark, data_dir)).select(
        "line_id", "document_date", "account", "amount"
    )
    return with_rank(
        checkpoint(postings), [], [F.col("line_id"), F.col("document_date")], "place"
    )


def _load_line_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    books = Books(spark, data_dir)
    lines = with_lookups(annotate_lines(books), books, "expenditure_type", "creditor")
    return lines.withColumns(export.header_fields())


def _load_note_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    books = Books(spark, data_dir)
    notes = with_lookups(books.key_account_notes, books, "vehicle", "vehicle_type")
    return notes.withColumns(export.dimension_fields())
