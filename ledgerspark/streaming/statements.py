"""Streaming jobs for bank statement lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.layout import get_shuffle_partitions
from ledgerspark.plans.bank.statements import daily_totals, first_imports
from ledgerspark.plans.postings.allocation import find_zero_total_lines
from ledgerspark.plans.postings.combinations import filter_books_by_lines
from ledgerspark.plans.postings.export import postings
from ledgerspark.plans.postings.rules import INPUT_TABLES, STANDARD_RULES, PostingRules
from ledgerspark.session import run_concurrently
from ledgerspark.sources.books import Books
from ledgerspark.sources.tables import Table, id_range_partition
from ledgerspark.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    merge_batch_idempotently,
    start,
    start_foreach_batch,
)

MIN_SALT_BUCKETS = 4
PAIR_SCHEMA = (
    "dimension_accountant_id bigint, line_id bigint, document_number string, "
    "payment_date timestamp_ntz, amount decimal(18,2), days_to_pay int"
)


def start_posting_export(
    lines: DataFrame,
    books: Books,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    rules: PostingRules = STANDARD_RULES,
) -> StreamingQuery:
    """Append postings for incoming lines to the `postings` table, and unpostable lines to `quarantine`.

    Splits, notes and lookups are read from `books` at processing time. Each batch is written under its batch id,
    so replays are idempotent.
    """
    books.with_tables(bank_statement_details=lines).check(INPUT_TABLES)
    postings_table = Table(books.spark, f"{output}/postings")
    quarantine_table = Table(books.spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_books = filter_books_by_lines(books.reopened(), batch_df)
        run_concurrently(
            books.spark,
            lambda: postings_table.append(
                batch_id, postings(batch_books, rules, by_line=True)
            ),
            lambda: quarantine_table.append(
                batch_id, find_zero_total_lines(batch_books)
            ),
        )

    return start_foreach_batch(lines, write_batch, output, pace)


def start_deduplication(
    lines: DataFrame, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate lines into the `transactions` table, with one row per bank transaction and a count of its `copies`.

    This uses a merge rather than a filter because the line with the lowest id must be kept even if it arrives last.
    """
    transactions_table = Table(
        lines.sparkSession,
        f"{output}/transactions",
        id_range_partition("coalesce(external_id, line_id)"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        imported_lines = batch_df.selectExpr(
            "line_id",
            "external_id",
            "payment_date",
            "account_number",
            "amount",
            "1L AS copies",
        )
        merge_batch_idempotently(
            transactions_table, batch_id, imported_lines, first_imports
        )

    return start_foreach_batch(lines, merge_batch, output, pace)


def start_daily_totals(
    lines: DataFrame, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert spending and refunds by day and currency into `daily_totals`. Late lines count toward their payment day."""
    totals_table = Table(
        lines.sparkSession, f"{output}/daily_totals", F.year("payment_day")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        totals_table.upsert(batch_df, ["payment_day", "currency"])

    return start_foreach_batch(
        daily_totals(lines), upsert_batch, output, pace, mode="update"
    )


def start_note_matching(
    lines: DataFrame,
    notes: DataFrame,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    salts: int | None = None,
) -> StreamingQuery:
    """Join accountant notes to their lines, in either arrival order, and append the pairs. See `read_matched_notes`.

    The join key is salted: a line's notes are distributed over `salts` state keys, and the line is replicated to each.
    The default, the square root of the state partition count, balances skew against replication. The salt count is
    persisted on the first run and cannot be changed.
    """
    settings_table = Table(lines.sparkSession, f"{output}/settings")
    salts = _load_or_init_salt_count(
        settings_table, salts, pace.state_partitions or get_shuffle_partitions(lines)
    )
    salted_lines = lines.selectExpr(
        "line_id",
        "payment_date",
        "amount",
        f"explode(sequence(0, {salts - 1})) AS salt",
    )
    salted_notes = notes.selectExpr(
        "line_id",
        "dimension_accountant_id",
        "document_number",
        "invoice_issue_date",
        f"pmod(hash(dimension_accountant_id), {salts}) AS salt",
    )
    pairs = salted_notes.join(salted_lines, ["line_id", "salt"]).selectExpr(
        "dimension_accountant_id",
        "line_id",
        "document_number",
        "payment_date",
        "amount",
        "datediff(date(payment_date), date(invoice_issue_date)) AS days_to_pay",
    )
    writer = pairs.writeStream.format("parquet").option("path", f"{output}/pairs")
    return start(lines.sparkSession, writer, output, pace)


def read_matched_notes(spark: SparkSession, output: str) -> DataFrame:
    """Read the note-line pairs that `start_note_matching` has committed so far."""
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{output}/pairs")


def _load_or_init_salt_count(
    settings_table: Table, requested_salts: int | None, num_partitions: int
) -> int:
    if not settings_table.exists():
        initial_salts = requested_salts or max(
            MIN_SALT_BUCKETS, math.isqrt(num_partitions)
        )
        settings_table.replace(
            settings_table.spark.range(0, 0, 1, 1), progress={"salts": initial_salts}
        )
    salts = settings_table.progress()["salts"]
    if requested_salts not in (None, salts):
        raise ValueError(
            f"this stream's state is spread over {salts} salts, which cannot be changed"
        )
    return salts
