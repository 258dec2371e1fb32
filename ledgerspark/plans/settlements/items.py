"""Parse settlement items from the stored receivable, payable and overdue reports.

A *snapshot* is the set of reports with the same tenant and timestamp. The same item usually appears in several of
them, sometimes with different spelling, so most results use *distinct items*: items deduplicated on all fields
after text normalization. Columns keep the Polish names of the item fields:

    typ_rozrachunku  receivable or payable     numer             invoice number
    symbol           counterparty code         kontrahent        counterparty name
    data_faktury     issue date                termin_platnosci  due date
    data_rozliczenia settlement date           zwloka            days overdue
    kwota_faktury    invoiced amount           waluta_faktury    invoice currency
    kwota_rozliczona paid amount               do_rozliczenia    outstanding amount (_waluta: currency, _pln: in PLN)
    saldo_rozrachunku item balance             saldo_konta       ledger balance
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.documents import good, read_elements
from ledgerspark.operators.joins import make_key_filter
from ledgerspark.sources.schemas import ITEM_DOCUMENTS, TEXT

# Report type codes: receivables, payables and overdue items are merged into the settlement report.
SOURCE_REPORT_IDS = (10, 11, 12)
SETTLEMENT_REPORT_ID = 9

# Normalized values of typ_rozrachunku.
RECEIVABLE = "należność"
PAYABLE = "zobowiązanie"

SNAPSHOT_KEYS = ["tenant_id", "create_date"]
FIELDS = list(ITEM_DOCUMENTS.columns)
TEXT_FIELDS = [
    name for name, data_type in ITEM_DOCUMENTS.columns.items() if data_type == TEXT
]


def filter_source_reports(reports: DataFrame) -> DataFrame:
    """Filter to the report types that contain settlement items."""
    return reports.filter(F.col("report_id").isin(*SOURCE_REPORT_IDS))


def filter_snapshot_reports(reports: DataFrame) -> DataFrame:
    """Filter to source reports with non-null snapshot keys."""
    return filter_source_reports(reports).filter(
        "tenant_id IS NOT NULL AND create_date IS NOT NULL"
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the reports in each tenant's latest snapshot, even if it has no items, without parsing any report."""
    snapshot_reports = filter_snapshot_reports(reports)
    latest_snapshots = snapshot_reports.groupBy("tenant_id").agg(
        F.max("create_date").alias("create_date")
    )
    return make_key_filter(latest_snapshots, *SNAPSHOT_KEYS)(snapshot_reports)


def parse_item_elements(reports: DataFrame) -> DataFrame:
    """Parse the source reports into typed elements, including malformed ones."""
    return read_elements(filter_source_reports(reports), ITEM_DOCUMENTS)


def normalize_text_fields(items: DataFrame) -> DataFrame:
    """Normalize every text field of the items."""
    return items.withColumns({name: normalize_text(name) for name in TEXT_FIELDS})


def get_normalized_items(reports: DataFrame) -> DataFrame:
    """Return the items of every snapshot with normalized text, including duplicates."""
    return normalize_text_fields(
        good(parse_item_elements(filter_snapshot_reports(reports)))
    )


def get_distinct_normalized_items(reports: DataFrame) -> DataFrame:
    """Return the distinct items of every snapshot, with normalized text."""
    return get_normalized_items(reports).selectExpr(*SNAPSHOT_KEYS, *FIELDS).distinct()


def distinct_items(items: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Deduplicate items within each group, keeping the spelling that sorts first and the row count as `copies`."""
    numeric_fields = [name for name in FIELDS if name not in TEXT_FIELDS]
    normalized_text_cols = [
        normalize_text(name).alias(f"folded_{name}") for name in TEXT_FIELDS
    ]
    # Choosing a spelling forces a sort-based aggregation, which is fastest with the id as the leading key.
    groups = items.groupBy(
        *reversed(numeric_fields), *group_keys, *normalized_text_cols
    )
    deduplicated = groups.agg(
        F.min(F.struct(*TEXT_FIELDS)).alias("spelling"), F.count("*").alias("copies")
    )
    fields = [f"spelling.{name}" if name in TEXT_FIELDS else name for name in FIELDS]
    return deduplicated.selectExpr(*group_keys, "copies", *fields)


def item_type() -> Column:
    """Classify normalized items as 'receivable', 'payable' or 'other'."""
    settlement_type = F.col("typ_rozrachunku")
    return (
        F.when(settlement_type == RECEIVABLE, "receivable")
        .when(settlement_type == PAYABLE, "payable")
        .otherwise("other")
    )
