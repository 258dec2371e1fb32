"""Jobs that write thin-capitalisation reports, the typed trial balance and mapping history."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import format_year_month
from ledgerspark.operators.documents import raise_on_rejects, select_rejects
from ledgerspark.plans.ledger import balances, mappings, review, thin_cap
from ledgerspark.plans.ledger.chart import filter_books_by_tenant
from ledgerspark.plans.ledger.rules import INPUT_TABLES, STANDARD_RULES, ThinCapRules
from ledgerspark.session import run_concurrently
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import (
    BALANCE_DOCUMENTS,
    MAPPING_DOCUMENTS,
    DocumentFormat,
)
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import PARQUET_LONG_ROWS, Table, id_range_partition


def run_thin_cap_report(
    books: Books,
    output_dir: str,
    as_of: datetime,
    tenant_id: int | None = None,
    rules: ThinCapRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Build and write the report at `as_of` for one or all tenants, and return the stored rows.

    Under `output_dir`, the `reports/<as_of>` table holds one report per tenant; only this run's tenants are
    overwritten. `positions` holds the latest run's totals by account and node, and `quarantine` holds the required
    documents and elements it could not parse. If `strict` is set, any rejected record fails the job instead.
    """
    books.check(INPUT_TABLES)
    spark, as_of_dates = books.spark, [as_of]
    if tenant_id is not None:
        books = filter_books_by_tenant(books, tenant_id)
    effective_versions = checkpoint(
        mappings.get_leaf_versions(books, as_of_dates, rules)
    )
    mapping_elements, balance_elements = run_concurrently(
        spark,
        lambda: checkpoint(mappings.parse_version_elements(effective_versions, books)),
        lambda: checkpoint(
            balances.parse_balance_elements_at(books, as_of_dates, effective_versions)
        ),
    )
    rejects = (
        _build_quarantine_rows(mapping_elements, MAPPING_DOCUMENTS)
        .union(_build_quarantine_rows(balance_elements, BALANCE_DOCUMENTS))
        .distinct()
    )
    if strict:
        raise_on_rejects(rejects)

    links = effective_versions.join(
        mappings.links(mapping_elements, rules.template_reports), "map_entry_id"
    )
    position_totals = thin_cap.sum_positions(
        links, balances.sum_side_balances(balance_elements), books.tree_nodes
    )
    positions, _ = run_concurrently(
        spark,
        lambda: _stage_positions(position_totals, output_dir),
        lambda: Table(spark, f"{output_dir}/quarantine").replace(rejects),
    )
    json_reports = thin_cap.build_json_reports(
        thin_cap.report_lines(positions, books, as_of_dates, rules), rules
    )
    reports_table = get_reports_table(spark, output_dir, as_of)
    if tenant_id is None:
        return reports_table.refresh(json_reports).read()
    tenant_keys = spark.range(1).select(
        F.lit(tenant_id).cast("bigint").alias("tenant_id")
    )
    return (
        reports_table.refresh(json_reports, tenant_keys)
        .read(reports_table.parts_of(tenant_keys))
        .filter(F.col("tenant_id") == tenant_id)
    )


def get_reports_table(spark: SparkSession, output_dir: str, as_of: datetime) -> Table:
    """Return the reports table that `run_thin_cap_report` writes for `as_of`."""
    path = f"{output_dir}/reports/{as_of.isoformat().replace(':', '')}"
    return Table(
        spark,
        path,
        id_range_partition("tenant_id", width=thin_cap.TENANTS_PER_FILE),
        PARQUET_LONG_ROWS,
    )


def stage_positions(
    books: Books, output_dir: str, as_of: datetime, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Overwrite the `positions` table under `output_dir` with totals by account and node, and return them."""
    books.check(INPUT_TABLES)
    return _stage_positions(thin_cap.positions(books, [as_of], rules), output_dir)


def backfill_thin_cap(
    books: Books,
    output_dir: str,
    days: Sequence[date],
    redo: bool = False,
    days_per_commit: int = 12,
    rules: ThinCapRules = STANDARD_RULES,
) -> Table:
    """Backfill the `history` table with all tenants' report lines as of 00:00 on each day, partitioned by day.

    Completed days are skipped unless `redo` is set, and partitions outside `days` are unchanged. Each batch of
    days shares one scan of the input; a smaller `days_per_commit` loses less work if the job is interrupted.
    """
    books.check(INPUT_TABLES)
    history = Table(books.spark, f"{output_dir}/history", F.to_date("as_of"))
    completed = {} if redo else history.progress()
    pending_dates = sorted(
        {
            datetime.combine(day, time())
            for day in days
            if f"{day:%Y-%m-%d}" not in completed
        }
    )
    for start in range(0, len(pending_dates), days_per_commit):
        batch_dates = pending_dates[start : start + days_per_commit]
        partitions = [f"{as_of:%Y-%m-%d}" for as_of in batch_dates]
        positions = checkpoint(thin_cap.positions(books, batch_dates, rules))
        lines = thin_cap.rank_report_lines(
            thin_cap.report_lines(positions, books, batch_dates, rules)
        )
        history.replace(
            history.clustered(lines),
            partitions,
            progress=dict.fromkeys(partitions, "finished"),
        )
    return history


def load_trial_balance(
    books: Books, output_dir: str, months: Sequence[str] | None = None
) -> Table:
    """Parse balance documents into the `trial_balance` table, optionally limited to `months` (yyyy-MM).

    Invalid elements and rows with a missing or malformed document go to `quarantine`. Both tables are partitioned
    by month, and loading specific months leaves the other partitions unchanged.
    """
    books.check(["accounts", "trial_balance_amounts", "amount_payloads"])
    month = format_year_month("create_date")
    balance_rows = balances.get_dated_balances(books)
    if months is None:
        elements = checkpoint(balances.parse_all_balance_elements(books))
    else:
        balance_rows = balance_rows.filter(month.isin(list(months)))
        elements = checkpoint(
            balances.parse_balance_elements(balance_rows, books.balance_documents)
        )
    unmatched_rows = balance_rows.join(
        books.balance_documents, "amount_payload_id", "left_anti"
    )
    unmatched_rejects = unmatched_rows.withColumn("reason", F.lit("missing_document"))
    rejects = select_rejects(elements, balance_rows.columns).unionByName(
        unmatched_rejects, allowMissingColumns=True
    )

    def write_table(name: str, df: DataFrame) -> Table:
        table = Table(books.spark, f"{output_dir}/{name}", month)
        return table.replace(table.clustered(df), months)

    trial_balance, _ = run_concurrently(
        books.spark,
        lambda: write_table(
            "trial_balance", balances.sum_by_account(elements, books.accounts)
        ),
        lambda: write_table("quarantine", rejects),
    )
    return trial_balance


def store_mapping_history(books: Books, output_dir: str) -> DataFrame:
    """Overwrite the `mapping_history` table under `output_dir` with version validity intervals, and return them."""
    books.check(["trial_balance_map_entries"])
    intervals = mappings.compute_validity_intervals(books.mapping_versions)
    return Table(books.spark, f"{output_dir}/mapping_history").replace(intervals).read()


def run_input_checks(books: Books, output_dir: str) -> DataFrame:
    """Write data quality issues in the report inputs to the `findings` table under `output_dir`, and return them."""
    books.check(name for name in INPUT_TABLES if name != "tree_nodes")
    return (
        Table(books.spark, f"{output_dir}/findings")
        .replace(review.check_ledger_inputs(books))
        .read()
    )


def _stage_positions(positions: DataFrame, output_dir: str) -> DataFrame:
    return (
        Table(positions.sparkSession, f"{output_dir}/positions")
        .replace(positions)
        .read()
    )


def _build_quarantine_rows(
    elements: DataFrame, doc_format: DocumentFormat
) -> DataFrame:
    with_source = elements.withColumns(
        {"source_table": F.lit(doc_format.table), "row_id": F.col(doc_format.id_column)}
    )
    return select_rejects(with_source, ["source_table", "row_id"])
