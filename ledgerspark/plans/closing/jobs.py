"""Run the three report jobs as a restartable month-end close and publish finished reports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import format_year_month
from ledgerspark.functions.money import TOTAL_TYPE, total
from ledgerspark.operators.joins import union_all
from ledgerspark.plans.ledger import thin_cap
from ledgerspark.plans.ledger.jobs import run_thin_cap_report
from ledgerspark.plans.ledger.rules import INPUT_TABLES as LEDGER_TABLES
from ledgerspark.plans.ledger.rules import ThinCapRules
from ledgerspark.plans.postings.jobs import run_export
from ledgerspark.plans.postings.rules import PostingRules
from ledgerspark.plans.settlements.jobs import run_settlement_report
from ledgerspark.plans.settlements.report import build_tenant_reports
from ledgerspark.session import run_concurrently
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import PARQUET_LONG_ROWS, Table

REPORT_UPSERT_KEY = ["tenant_id", "report_id", "create_date"]


class MonthEndClose:
    """Month-end close for one closing date. Each job writes to its own folder under `<output>/<closing date>`.

    A job is finished once its control totals, computed by reading back its output, are committed to the
    `control_totals` table. A restart skips finished jobs. The last job's commit marks the close complete.
    """

    def __init__(
        self,
        books: Books,
        output: str,
        closing_date: datetime,
        posting_rules: PostingRules = PostingRules(),
        thin_cap_rules: ThinCapRules = ThinCapRules(),
    ):
        self.books = books
        self.posting_rules = posting_rules
        self.thin_cap_rules = thin_cap_rules
        self.closing_date = closing_date
        self.folder = f"{output}/{closing_date:%Y-%m-%d}"
        self.control_totals = Table(books.spark, f"{self.folder}/control_totals")
        self._jobs: dict[str, Callable[[str], DataFrame]] = {
            "bank_posting_export": self._export_postings,
            "settlement_report": self._report_settlements,
            "thin_cap_report": self._report_thin_cap,
        }

    def finished_jobs(self) -> list[str]:
        """Return the names of finished jobs, which a rerun skips."""
        return list(self.control_totals.folders())

    def is_complete(self) -> bool:
        """Return whether all three outputs are written and ready for downstream use."""
        return self.control_totals.progress().get("complete", False)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run pending jobs in order, through `stop_after` if given, and return the control totals so far."""
        job_names = list(self._jobs)
        selected_jobs = (
            job_names
            if stop_after is None
            else job_names[: job_names.index(stop_after) + 1]
        )
        self.books.check(schemas.TABLE_SCHEMAS)
        for name in [
            name for name in selected_jobs if name not in self.finished_jobs()
        ]:
            job_totals = self._jobs[name](f"{self.folder}/{name}").select(
                F.lit(name).alias("job_name"), "*"
            )
            self.control_totals.put(
                name,
                job_totals,
                {"complete": {name, *self.finished_jobs()} == set(job_names)},
            )
        return self.control_totals.read()

    def _export_postings(self, output: str) -> DataFrame:
        postings = run_export(self.books, output, self.posting_rules)
        return _compute_control_totals(
            postings, F.count_distinct("line_id"), F.col("amount")
        )

    def _report_settlements(self, output: str) -> DataFrame:
        reports = with_json_totals(run_settlement_report(self.books, output))
        return _compute_control_totals(reports, F.sum("item_count"), F.col("total"))

    def _report_thin_cap(self, output: str) -> DataFrame:
        reports = run_thin_cap_report(
            self.books, output, self.closing_date, rules=self.thin_cap_rules
        )
        return _compute_control_totals(
            reports, F.sum("line_count"), F.col("value_total")
        )


def open_report_store(spark: SparkSession, path: str) -> Table:
    """Open the table of published JSON reports, partitioned by the month of `create_date`."""
    return Table(spark, path, format_year_month("create_date"), PARQUET_LONG_ROWS)


def publish_reports(
    books: Books, path: str, as_of: datetime, rules: ThinCapRules = ThinCapRules()
) -> Table:
    """Upsert each tenant's settlement report for every snapshot and its thin-capitalisation report for `as_of`.

    The upsert is idempotent and commits all reports atomically. Existing reports with other keys are preserved.
    """
    books.check(["report_data", *LEDGER_TABLES])

    def build_thin_cap_reports() -> DataFrame:
        lines = thin_cap.report_lines(
            checkpoint(thin_cap.positions(books, [as_of], rules)), books, [as_of], rules
        )
        return thin_cap.build_json_reports(lines, rules).withColumnRenamed(
            "as_of", "create_date"
        )

    report_dfs = run_concurrently(
        books.spark, lambda: build_tenant_reports(books.reports), build_thin_cap_reports
    )
    reports = union_all([df.select(*REPORT_UPSERT_KEY, "data") for df in report_dfs])
    return open_report_store(books.spark, path).upsert(reports, REPORT_UPSERT_KEY)


def summarize_published_reports(store: Table) -> DataFrame:
    """Return each published report's element count and total, parsed from its JSON."""
    return with_json_totals(store.read()).select(
        *REPORT_UPSERT_KEY, "element_count", "total"
    )


def with_json_totals(reports: DataFrame) -> DataFrame:
    """Parse `data` and add `element_count` and `total`, the sum of outstanding PLN amounts or report line values."""
    elements_sql = f"coalesce(from_json(data, 'array<struct<DoRozliczeniaPLN: {TOTAL_TYPE}, Value: {TOTAL_TYPE}>>'), array())"
    merge_sql = "(subtotal, element) -> subtotal + coalesce(element.DoRozliczeniaPLN, element.Value, 0)"
    return reports.withColumn("elements", F.expr(elements_sql)).selectExpr(
        *reports.columns,
        "bigint(size(elements)) AS element_count",
        f"aggregate(elements, CAST(0 AS {TOTAL_TYPE}), {merge_sql}) AS total",
    )


def _compute_control_totals(
    output_df: DataFrame, unit_count: Column, amount: Column
) -> DataFrame:
    return output_df.agg(
        F.count("*").alias("row_count"),
        F.coalesce(unit_count, F.lit(0)).alias("unit_count"),
        total(amount).alias("control_total"),
    )
