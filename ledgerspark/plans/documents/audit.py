"""Detect malformed JSON documents and keys outside the expected schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import total_if
from ledgerspark.operators import flat_json
from ledgerspark.operators.documents import explode_elements, read_elements
from ledgerspark.operators.joins import make_key_filter, union_all
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.plans.settlements.items import filter_source_reports
from ledgerspark.session import run_concurrently
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import (
    BALANCE_DOCUMENTS,
    ITEM_DOCUMENTS,
    MAPPING_DOCUMENTS,
    DocumentFormat,
)
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import PARQUET_LONG_ROWS, Table

LAYOUTS = (ITEM_DOCUMENTS, MAPPING_DOCUMENTS, BALANCE_DOCUMENTS)


def find_failing_documents(books: Books) -> DataFrame:
    """Return documents that are malformed or contain invalid elements, with their element counts and raw JSON."""
    checks = [
        partial(_find_failing_for_layout, _select_documents(books, layout), layout)
        for layout in LAYOUTS
    ]
    return union_all(run_concurrently(books.spark, *checks))


def quarantine_failing_documents(books: Books, output: str) -> DataFrame:
    """Overwrite the `quarantine` table under `output` with the failing documents and return them."""
    books.check(layout.table for layout in LAYOUTS)
    quarantine = Table(
        books.spark, f"{output}/quarantine", file_format=PARQUET_LONG_ROWS
    )
    return quarantine.replace(find_failing_documents(books)).read()


def profile_json_keys(books: Books) -> DataFrame:
    """Count occurrences of each JSON key by value type and flag whether the key is in the expected schema."""
    return union_all(
        [
            _profile_keys_for_layout(_select_documents(books, layout), layout)
            for layout in LAYOUTS
        ]
    )


def repeated_keys(books: Books) -> DataFrame:
    """Find source reports with duplicate JSON keys; return the keys, affected element count and valid item totals."""
    # The variant parser rejects duplicate keys, so only documents that fail to parse need to be checked.
    unparsed_reports = repartition_small_input(
        filter_source_reports(books.reports), "report_data_id"
    ).selectExpr(
        "report_data_id",
        "explode(IF(try_parse_json(data_json) IS NULL, array(data_json), NULL)) AS data_json",
    )
    elements_sql = flat_json.extract_elements_sql("data_json", object_is_element=False)
    keys_sql = f"transform({elements_sql}, entry -> sort_array(map_keys({flat_json.members('entry')})))"
    duplicates_sql = f"transform({keys_sql}, own -> filter(own, (key, place) -> key = get(own, place - 1)))"
    affected_reports = (
        unparsed_reports.selectExpr(
            "*",
            f"explode(array(filter({duplicates_sql}, twice -> size(twice) > 0))) AS repeats",
        )
        .filter("size(repeats) > 0")
        .selectExpr(
            "report_data_id",
            "bigint(size(repeats)) AS affected_count",
            "sort_array(array_distinct(flatten(repeats))) AS repeated_keys",
            "data_json",
        )
    )
    is_valid = F.isnull("reason")
    return (
        read_elements(affected_reports, ITEM_DOCUMENTS)
        .groupBy("report_data_id", "affected_count", "repeated_keys")
        .agg(
            F.count_if(is_valid).alias("item_count"),
            total_if(is_valid, "do_rozliczenia_pln").alias("outstanding_pln"),
        )
    )


def json_type(variant_col: str) -> str:
    """Return a SQL expression for the JSON type of a variant column."""
    return f"""decode(left(schema_of_variant({variant_col}), 4),
        'STRI', 'string', 'BOOL', 'boolean', 'VOID', 'null', 'OBJE', 'object', 'ARRA', 'array', 'number')"""


def _select_documents(books: Books, layout: DocumentFormat) -> DataFrame:
    source_df = (
        filter_source_reports(books.reports)
        if layout is ITEM_DOCUMENTS
        else books.table(layout.table)
    )
    return source_df.selectExpr(f"{layout.id_column} AS row_id", "data_json")


def _find_failing_for_layout(documents: DataFrame, layout: DocumentFormat) -> DataFrame:
    counts = (
        read_elements(documents, layout)
        .groupBy("row_id")
        .agg(
            F.count("element_index").alias("elements"),
            F.count("reason").alias("faults"),
        )
    )
    failures = checkpoint(counts.filter("faults > 0"))
    return failures.join(
        make_key_filter(failures, "row_id")(documents), "row_id"
    ).selectExpr(
        f"'{layout.table}' AS source_table",
        "row_id",
        "IF(elements = 0, 'broken', 'bad_elements') AS problem",
        "least(faults, elements) AS bad_count",
        "greatest(elements - faults, 0) AS good_count",
        "data_json",
    )


def _profile_keys_for_layout(documents: DataFrame, layout: DocumentFormat) -> DataFrame:
    members = explode_elements(documents, layout.object_is_element).selectExpr(
        "row_id",
        "explode(try_cast(element AS map<string,variant>)) AS (json_key, member)",
    )
    return (
        members.groupBy(
            F.lit(layout.table).alias("source_table"),
            "json_key",
            F.expr(f"{json_type('member')} AS json_type"),
        )
        .agg(
            F.count("*").alias("element_count"),
            F.count_distinct("row_id").alias("document_count"),
        )
        .withColumn("is_known", F.col("json_key").isin(*layout.fields))
    )
