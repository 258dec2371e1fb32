"""Individual stages of the settlement report, exposed for tracing an item through the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.documents import good
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.settlements import report
from ledgerspark.plans.settlements.items import distinct_items, parse_item_elements
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint


def distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate items within each `create_date` and count the occurrences of each."""
    timestamped_reports = Books(spark, input_dir).reports.filter(
        "create_date IS NOT NULL"
    )
    return distinct_items(
        good(parse_item_elements(timestamped_reports)), ["create_date"]
    )


def sort_mixed_direction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank items within each `create_date` by id descending, then by symbol."""
    items = checkpoint(
        distinct_rows(spark, input_dir).select("create_date", "id", "symbol")
    )
    return with_rank(items, ["create_date"], report.report_sort_keys(), "place")


def report_envelope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each snapshot's report type code and JSON payload. The payload is null if there are no items."""
    return report.build_tenant_reports(Books(spark, input_dir).reports)
