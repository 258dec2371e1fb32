"""Standalone JSON parsing stages for tracing a parsed value back to its raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.documents import explode_elements, good, read_elements
from ledgerspark.plans.documents.audit import json_type
from ledgerspark.plans.ledger.mappings import parse_mapping_elements
from ledgerspark.plans.ledger.rules import STANDARD_RULES
from ledgerspark.plans.settlements.items import TEXT_FIELDS, parse_item_elements
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS


def json_explode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the JSON type and key count of each element in the stored reports, regardless of report type."""
    elements = explode_elements(Books(spark, input_dir).reports).filter(
        "element IS NOT NULL"
    )
    return elements.selectExpr(
        "report_data_id",
        f"{json_type('element')} AS json_type",
        "coalesce(array_size(map_keys(try_cast(element AS map<string,variant>))), 0) AS key_count",
    )


def json_scalar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the text fields of all settlement elements, including invalid ones to help identify rejects."""
    elements = parse_item_elements(Books(spark, input_dir).reports).filter(
        "element_index IS NOT NULL"
    )
    return elements.select("report_data_id", *TEXT_FIELDS)


def cast_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each mapping element's integer fields and whether they all passed strict casting."""
    elements = parse_mapping_elements(Books(spark, input_dir).mapping_documents).filter(
        "element_index IS NOT NULL"
    )
    return elements.selectExpr(
        "map_entry_id", "report_id", "value", "reason IS NULL AS is_readable"
    )


def json_typed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid turnover and balance rows from all balance documents, including unused documents."""
    return good(
        read_elements(Books(spark, input_dir).balance_documents, BALANCE_DOCUMENTS)
    )


def filter_json_field(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid mapping elements whose report ID (JSON number or string) is a thin-capitalisation template."""
    elements = good(parse_mapping_elements(Books(spark, input_dir).mapping_documents))
    return elements.filter(F.col("report_id").isin(*STANDARD_RULES.template_reports))
