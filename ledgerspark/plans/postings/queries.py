"""Posting queries that read a directory of input tables and apply the standard rules."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.postings import allocation, export, reports
from ledgerspark.plans.postings.combinations import (
    LOOKUP_VALUES,
    build_combinations,
    with_lookups,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def split_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each cost split with its line total and its share of that total."""
    return allocation.compute_split_shares(Books(spark, input_dir).splits)


def allocated_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each split's allocated amount in the payment and home currencies, with the exchange rate."""
    return allocation.allocate_payments(Books(spark, input_dir)).select(
        "line_id",
        "position_amount",
        "payment_amount",
        "payment_currency",
        "book_amount",
        "fx_rate",
    )


def balanced_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each bank amount across its splits so that the allocations sum exactly to that amount."""
    return allocation.balanced_allocation(Books(spark, input_dir))


def vat_register_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each split's VAT and net amounts, with its VAT register fields."""
    books = Books(spark, input_dir)
    register_fields = export.vat_register_fields()
    entries = with_lookups(
        allocation.allocate_payments_with_vat(books), books, "expenditure_type"
    ).withColumns(register_fields)
    return entries.select("line_id", "book_amount", "vat", "net", *register_fields)


def routed_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the branch, account and side to which each split is posted."""
    return export.build_routed_postings(Books(spark, input_dir)).select(
        "line_id", "branch", "account", "side", "book_amount", "net", "amount"
    )


def posting_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document numbers, date, party, description and key of every combination, postable or not."""
    books = Books(spark, input_dir)
    header_fields = export.header_fields()
    headers = with_lookups(
        build_combinations(books), books, "expenditure_type", "creditor"
    ).withColumns(header_fields)
    return headers.select(
        "line_id", *header_fields, export.document_key().alias("document_key")
    )


def posting_payment_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each split's payment fields, formatted for the ledger system."""
    payment_fields = export.payment_fields()
    return (
        allocation.allocate_payments(Books(spark, input_dir))
        .withColumns(payment_fields)
        .select("line_id", *payment_fields)
    )


def posting_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the accounts, creditor and analytic dimensions of every combination, postable or not."""
    books = Books(spark, input_dir)
    enriched_df = with_lookups(
        build_combinations(books),
        books,
        *[kind for kind in LOOKUP_VALUES if kind != "vat_rate"]
    )
    return enriched_df.withColumns(export.dimension_fields()).selectExpr(
        "line_id",
        "cost_account",
        "deferred_account",
        "expenditure_type",
        "creditor AS creditor_number",
        "cost_center",
        "project",
        "country",
        "customer",
        "comment",
        "reinvoiced",
        "vehicle_type",
        "vehicle_plate",
        "people",
    )


def deferred_second_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the /RMK postings that release deferred costs to their cost accounts when due."""
    return export.build_release_postings(Books(spark, input_dir))


def purchase_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group postings into purchase documents with nested account entries."""
    return reports.build_purchase_documents(Books(spark, input_dir))


def vat_register_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate purchase VAT by month and rate for the tax return."""
    return reports.vat_register_monthly(Books(spark, input_dir))


def account_turnover_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly turnover and running balance of each account with postings."""
    return reports.build_account_turnover_ledger(Books(spark, input_dir))


def cost_dimension_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate business costs by cost centre, country and month, including all subtotals."""
    return reports.compute_cost_dimension_totals(Books(spark, input_dir))


def reinvoice_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate costs marked for re-invoicing by customer, project and month."""
    return reports.compute_reinvoice_totals(Books(spark, input_dir))


def vehicle_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate vehicle costs by quarter and normalised licence plate."""
    return reports.compute_vehicle_costs(Books(spark, input_dir))


def deferred_cost_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly roll-forward schedule of deferred costs."""
    return reports.deferred_cost_schedule(Books(spark, input_dir))
