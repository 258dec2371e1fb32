"""Jobs that write settlement items and reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import timestamp_ntz_literal, format_year_month
from ledgerspark.operators.documents import good, raise_on_rejects, select_rejects
from ledgerspark.plans.settlements.items import (
    parse_item_elements,
    filter_snapshot_reports,
    filter_source_reports,
)
from ledgerspark.plans.settlements.report import has_skewed_runs, build_json_reports
from ledgerspark.session import run_concurrently
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import PARQUET_LONG_ROWS, Table, id_range_partition

INPUT_TABLES = ("report_data",)
WATERMARK_KEY = "last_report_data_id"

# Item state columns, in the order they are compared to select the latest record.
_STATE_COLUMNS = [
    "last_seen",
    "report_data_id",
    "outstanding_pln",
    "days_late",
    "invoice_number",
]


def load_items(books: Books, output: str) -> DataFrame:
    """Parse all source reports into the `items` table, writing malformed records to `quarantine`."""
    books.check(INPUT_TABLES)
    elements = checkpoint(parse_item_elements(books.reports))
    items_table, _ = run_concurrently(
        books.spark,
        lambda: Table(books.spark, f"{output}/items").replace(good(elements)),
        lambda: Table(books.spark, f"{output}/quarantine").replace(
            select_rejects(elements, ["report_data_id"])
        ),
    )
    return items_table.read()


def run_settlement_report(
    books: Books,
    output: str,
    create_date: datetime | None = None,
    tenant_id: int | None = None,
    language: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge the source reports for `create_date`, or for each timestamp if omitted, and return the stored result.

    A run is keyed by timestamp only. `tenant_id` and `language` are accepted because callers pass them to every
    report, but are ignored: tenants that share a timestamp are merged (`build_tenant_reports` keeps them separate).
    A timestamp with no source reports produces a report with null data. Reports are written to the `reports` table
    and malformed input to `quarantine`; running for one timestamp overwrites only that timestamp's rows. With
    `strict`, malformed input fails the job before anything is written.
    """
    books.check(INPUT_TABLES)
    spark = books.spark
    run_filter = (
        F.isnotnull("create_date")
        if create_date is None
        else F.col("create_date") == timestamp_ntz_literal(create_date)
    )
    source_reports = filter_source_reports(books.reports).filter(run_filter)
    runs = (
        source_reports
        if create_date is None
        else spark.range(1).select(
            timestamp_ntz_literal(create_date).alias("create_date")
        )
    )
    elements = checkpoint(parse_item_elements(source_reports))
    rejects = select_rejects(elements, ["create_date", "report_data_id"])
    if strict:
        raise_on_rejects(rejects)

    refresh_scope = None if create_date is None else runs
    items, keys = good(elements), ["create_date"]
    reports_table = Table(
        spark, f"{output}/reports", format_year_month("create_date"), PARQUET_LONG_ROWS
    )
    run_concurrently(
        spark,
        lambda: reports_table.refresh(
            build_json_reports(
                runs, items, keys, by_run=not has_skewed_runs(items, keys)
            ),
            refresh_scope,
        ),
        lambda: Table(
            spark, f"{output}/quarantine", format_year_month("create_date")
        ).refresh(rejects, refresh_scope),
    )
    return reports_table.read().filter(run_filter)


def item_states(books: Books, output: str) -> Table:
    """Return the table of latest item states that `merge_item_states` maintains under `output`."""
    return Table(
        books.spark, f"{output}/item_states", id_range_partition("tenant_id", width=64)
    )


def merge_item_states(
    books: Books, output: str, batches: int = 1, through: int | None = None
) -> Table:
    """Upsert item states from the reports after the watermark, up to and including the id `through`.

    The reports are split into `batches` id ranges. Each batch commits its last id as the watermark, from which a
    restart resumes. The record with the latest timestamp is kept, so a late-arriving report cannot overwrite a newer
    one. The merge is idempotent and independent of batch boundaries.
    """
    books.check(INPUT_TABLES)
    table = item_states(books, output)
    pending_reports = _filter_by_id_range(
        books.reports, table.progress().get(WATERMARK_KEY), through
    )
    min_id, max_id = pending_reports.agg(
        F.min("report_data_id"), F.max("report_data_id")
    ).collect()[0]
    if min_id is None:
        return (
            table
            if table.exists()
            else table.merge(_states(pending_reports), _upsert_states)
        )
    for end_id in sorted(
        {
            min_id + (max_id - min_id) * batch_number // batches
            for batch_number in range(1, batches + 1)
        }
    ):
        batch = _filter_by_id_range(
            books.reports, table.progress().get(WATERMARK_KEY), end_id
        )
        table.merge(_states(batch), _upsert_states, {WATERMARK_KEY: end_id})
    return table


def _filter_by_id_range(
    reports: DataFrame, after: int | None, through: int | None
) -> DataFrame:
    if after is not None:
        reports = reports.filter(F.col("report_data_id") > after)
    return (
        reports
        if through is None
        else reports.filter(F.col("report_data_id") <= through)
    )


def _states(reports: DataFrame) -> DataFrame:
    items = good(parse_item_elements(filter_snapshot_reports(reports))).filter(
        "id IS NOT NULL"
    )
    return _latest(
        items.selectExpr(
            "tenant_id",
            "id AS item_id",
            "create_date AS first_seen",
            "create_date AS last_seen",
            "report_data_id",
            "do_rozliczenia_pln AS outstanding_pln",
            "zwloka AS days_late",
            "numer AS invoice_number",
        )
    )


def _upsert_states(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _latest(stored.unionByName(arrived))


def _latest(states: DataFrame) -> DataFrame:
    per_item = states.groupBy("tenant_id", "item_id")
    merged = per_item.agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct(*_STATE_COLUMNS)).alias("state"),
    )
    return merged.select("tenant_id", "item_id", "first_seen", "state.*")
