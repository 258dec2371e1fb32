"""Correct postings that the ledger system has booked and cannot overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.plans.postings.export import EXPORT_COLUMNS, postings
from ledgerspark.plans.postings.rules import INPUT_TABLES, STANDARD_RULES, PostingRules
from ledgerspark.sources.books import Books
from ledgerspark.sources.tables import Table

NEGATED_ON_REVERSAL = ("amount", "additional_amount", "vat_net", "vat_amount")


def book_postings(
    books: Books, output_dir: str, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Write postings to the `booked` table under `output_dir` and return it. An existing table is never modified."""
    books.check(INPUT_TABLES)
    booked_table = Table(books.spark, f"{output_dir}/booked")
    if not booked_table.exists():
        booked_table.replace(
            postings(books, rules, by_line=True).select(*EXPORT_COLUMNS)
        )
    return booked_table.read()


def issue_corrections(
    books: Books, output_dir: str, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Overwrite the `corrections` table with journal entries that reconcile booked postings to the current ones.

    `books` must contain exactly the lines of the booked period.
    """
    books.check(INPUT_TABLES)
    entries = build_correction_journal(
        Table(books.spark, f"{output_dir}/booked").read(),
        postings(books, rules, by_line=True),
    )
    return Table(books.spark, f"{output_dir}/corrections").replace(entries).read()


def build_correction_journal(booked_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Build a 'reversal' `entry` for each booked posting no longer expected, and a 'rebooking' for each missing one.

    Postings are compared exactly on all export columns, and duplicates count. A reversal keeps the original side
    and negates the amounts.
    """
    signed_postings = booked_df.selectExpr(*EXPORT_COLUMNS, "-1 AS copies").union(
        expected_df.selectExpr(*EXPORT_COLUMNS, "1")
    )
    count_diffs = (
        signed_postings.groupBy(*EXPORT_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )
    entry_types = F.expr(
        "array_repeat(IF(copies < 0, 'reversal', 'rebooking'), int(abs(copies)))"
    )
    return (
        count_diffs.withColumn("entry", F.explode(entry_types))
        .withColumns(
            {
                name: F.expr(f"IF(copies < 0, -{name}, {name})")
                for name in NEGATED_ON_REVERSAL
            }
        )
        .select("entry", *EXPORT_COLUMNS)
    )
