"""Bank statement queries, each computed from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.bank import cases, jobs, rates, sketches, statements
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def employee_private_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return private spending by employee and month, with the running amount to recover."""
    return statements.compute_private_balances(Books(spark, input_dir))


def duplicate_invoice_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return invoices that were paid more than once."""
    return statements.find_duplicate_invoice_payments(Books(spark, input_dir))


def annotation_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the backlog of lines missing notes or splits, by employee."""
    return statements.compute_annotation_backlog(Books(spark, input_dir))


def audit_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic monetary unit sample with a sampling interval of 50,000.00."""
    return statements.audit_sample(Books(spark, input_dir).lines)


def frequent_payment_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return descriptions found on more than 0.1% of lines, as candidates for automatic posting rules."""
    return statements.find_frequent_descriptions(Books(spark, input_dir).lines)


def daily_fx_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily exchange rates implied by payments, with gaps forward-filled."""
    return rates.compute_daily_rates(Books(spark, input_dir).lines)


def fx_rate_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return foreign currency payments whose rate deviates from the monthly median by more than 10%."""
    return rates.find_rate_outliers(Books(spark, input_dir).lines)


def linked_payment_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the purchase case that each statement line belongs to."""
    return cases.linked_payment_groups(Books(spark, input_dir))


def approx_distinct_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store monthly sketches per creditor, and estimate distinct invoices and employees from them."""
    sketch_table = jobs.store_creditor_sketches(
        Books(spark, input_dir), new_scratch_path(spark, "creditor-sketches")
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


def approx_expense_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of split amounts per cost account."""
    return sketches.estimate_expense_quantiles(Books(spark, input_dir).splits)
