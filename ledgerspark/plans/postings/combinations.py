"""Join statement lines to their splits, notes and lookup values.

A *combination* is a line with one of its splits, one of its accountant notes and one of its key-account
notes. Missing splits or notes produce nulls, and multiple matches fan out.

The join keys are line ID, then external ID, then line ID again. Joining notes and splits in one stage would save
a shuffle of the lines, but Spark can split a skewed key only in the first join after a shuffle. Splits are joined
last so that the rows they fan out are never shuffled.

This suits reports, which read few columns. Jobs that need every column co-locate each line's rows in a single shuffle
instead (see `build_range_partitioned_combinations`), unless any line is skewed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import (
    IdBitmapFilter,
    skew_aware_left_join,
    join_summary,
    union_all,
)
from ledgerspark.operators.layout import (
    can_be_skewed,
    get_hot_group_threshold,
    repartition_small_input,
)
from ledgerspark.session import run_concurrently
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint

# Maps each lookup kind to its value column in `lookups`. Cost types and projects have only IDs.
LOOKUP_VALUES = {
    "cost_account": "lookup_text",
    "deferred_account": "lookup_text",
    "expenditure_type": "lookup_text",
    "vat_rate": "lookup_text",
    "vehicle": "lookup_text",
    "vehicle_type": "lookup_text",
    "cost_center": "external_id",
    "country": "external_id",
    "customer": "external_id",
    "creditor": "creditor_number",
}

# Avoid column name collisions between lines, notes and postings.
_LINE_COLUMN_RENAMES = {
    "description": "bank_description",
    "amount": "bank_amount",
    "original_currency": "bank_currency",
}
_NOTE_COLUMN_RENAMES = {
    "document_number": "noted_document",
    "vat_date": "noted_vat_date",
    "original_currency": "noted_currency",
}
# Columns that are not included in postings.
_NON_POSTING_COLUMNS = (
    "external_id",
    "currency",
    "status",
    "cost_type_id",
    "project_id",
    "dimension_accountant_id",
)
# Lines plus splits per partition, sized so a task's two sorts (grouped lines and postings) fit in memory at once.
_ROWS_PER_RANGE = 100_000


def annotate_lines(books: Books, line_aggregates: DataFrame | None = None) -> DataFrame:
    """Join lines to their notes and add `document_date`: the invoice date, falling back to the payment date.

    `line_aggregates` must have at most one row per line. It is joined while lines are already partitioned by ID.
    """
    lines = books.lines.withColumnsRenamed(_LINE_COLUMN_RENAMES)
    notes = books.accountant_notes.withColumnsRenamed(_NOTE_COLUMN_RENAMES)
    # A large notes table uses a shuffle join, which already repartitions the lines.
    lines_with_notes = skew_aware_left_join(
        lines if can_be_skewed(notes) else repartition_small_input(lines, "line_id"),
        notes,
        "line_id",
    )
    if line_aggregates is not None:
        lines_with_notes = join_summary(lines_with_notes, line_aggregates, ["line_id"])
    annotated_lines = skew_aware_left_join(
        lines_with_notes, books.key_account_notes, "external_id"
    )
    return annotated_lines.withColumn("document_date", _document_date())


def get_line_totals(books: Books) -> DataFrame:
    """Return each line's `split_count` and split total (`document_amount`), computed only once for large inputs."""
    return books.derived(_compute_line_totals)


def with_splits(lines: DataFrame, books: Books) -> DataFrame:
    """Left join annotated lines to their splits, repeating each line once per split."""
    return skew_aware_left_join(
        lines,
        books.splits,
        "line_id",
        get_line_totals(books).select("line_id", "split_count"),
    )


def build_combinations(books: Books) -> DataFrame:
    """Build every combination of splits and notes for each line."""
    return with_splits(annotate_lines(books), books)


def has_skewed_lines(books: Books) -> bool:
    """Return whether any line has so many splits or notes that they must be distributed across several tasks."""
    return books.derived(_detect_skewed_lines)


def build_range_partitioned_combinations(books: Books) -> DataFrame:
    """Build all combinations with their `document_amount` and lookup values, for books without skewed lines.

    One range shuffle on line ID co-locates lines, notes and splits, and rows fan out only afterwards. No joins remain,
    so each task outputs complete lines for a contiguous ID range, which can be written without repartitioning.
    """

    def resolve_lookups(df: DataFrame, keep_ids: bool = False) -> DataFrame:
        kinds = [kind for kind in LOOKUP_VALUES if f"{kind}_id" in df.columns]
        return with_lookups(df, books, *kinds).drop(
            *[f"{kind}_id" for kind in kinds if not keep_ids]
        )

    def nest_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            "line_id",
            F.struct(*df.drop("line_id", *_NON_POSTING_COLUMNS).columns).alias(
                struct_name
            ),
        )

    # Avoid a broadcast through the driver: notes grow with the lines and are far larger in memory than on disk.
    key_account_notes = resolve_lookups(books.key_account_notes).hint("merge")
    nested_df = nest_columns(
        books.lines.withColumnsRenamed(_LINE_COLUMN_RENAMES).join(
            key_account_notes, "external_id", "left"
        ),
        "line",
    )
    for details in (
        nest_columns(
            resolve_lookups(
                books.accountant_notes.withColumnsRenamed(_NOTE_COLUMN_RENAMES)
            ),
            "note",
        ),
        nest_columns(resolve_lookups(books.splits, keep_ids=True), "split"),
    ):
        nested_df = nested_df.unionByName(
            details.filter("line_id IS NOT NULL"), allowMissingColumns=True
        )

    grouped_lines = (
        _repartition_by_line_range(nested_df, books)
        .groupBy("line_id")
        .agg(
            *[
                F.collect_list(name).alias(f"{name}s")
                for name in ("line", "note", "split")
            ],
            F.when(F.count("line") > 0, F.sum("split.position_amount")).alias(
                "document_amount"
            ),
        )
    )
    return (
        grouped_lines.select("*", F.inline("lines"))
        .select("*", F.inline_outer("notes"))
        .select("*", F.inline_outer("splits"))
        .drop("lines", "notes", "splits")
        .withColumn("document_date", _document_date())
    )


def union_code_lists(**code_lists: DataFrame) -> DataFrame:
    """Union separate code list tables, keyed by lookup kind, into a single `lookups` table.

    The first column of each table is the ID. For kinds in `LOOKUP_VALUES`, the second column is the value.
    """

    def to_lookup_schema(kind: str, code_list: DataFrame) -> DataFrame:
        source_columns = {"lookup_id": code_list[0], "kind": F.lit(kind)}
        if kind in LOOKUP_VALUES:
            source_columns[LOOKUP_VALUES[kind]] = code_list[1]
        schema_fields = schemas.TABLE_SCHEMAS["lookups"].items()
        return code_list.select(
            *[
                source_columns.get(name, F.lit(None)).cast(data_type).alias(name)
                for name, data_type in schema_fields
            ]
        )

    return union_all(
        [to_lookup_schema(kind, code_list) for kind, code_list in code_lists.items()]
    )


def with_lookups(df: DataFrame, books: Books, *kinds: str) -> DataFrame:
    """For each kind, look up `<kind>_id` and add its value as `<kind>`, unless that column already exists."""
    lookups = books.lookups
    for kind in [kind for kind in kinds if kind not in df.columns]:
        code_list = lookups.filter(f"kind = '{kind}'")
        lookup_df = code_list.selectExpr(
            f"lookup_id AS {kind}_id", f"{LOOKUP_VALUES[kind]} AS {kind}"
        )
        df = df.join(lookup_df, f"{kind}_id", "left")
    return df


def filter_books_by_lines(books: Books, lines: DataFrame) -> Books:
    """Filter the books to the given lines, checkpointing their splits and notes so the sources are read only once."""
    filter_by_line_id = IdBitmapFilter(lines, "line_id").rows_inside
    filter_by_external_id = IdBitmapFilter(lines, "external_id").rows_inside
    splits, accountant_notes, key_account_notes = run_concurrently(
        books.spark,
        lambda: checkpoint(filter_by_line_id(books.splits)),
        lambda: checkpoint(filter_by_line_id(books.accountant_notes)),
        lambda: checkpoint(filter_by_external_id(books.key_account_notes)),
    )
    return books.with_tables(
        bank_statement_details=lines,
        dimensions_controlling=splits,
        dimensions_accountant=accountant_notes,
        dimensions_key_account=key_account_notes,
    )


def _document_date() -> Column:
    return F.coalesce("invoice_issue_date", "payment_date")


def _repartition_by_line_range(df: DataFrame, books: Books) -> DataFrame:
    line_ids = books.lines.select("line_id").union(books.splits.select("line_id"))
    if not can_be_skewed(line_ids):
        return df.repartitionByRange("line_id")
    parallelism = books.spark.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(parallelism, math.ceil(line_ids.count() / _ROWS_PER_RANGE)), "line_id"
    )


def _detect_skewed_lines(books: Books) -> bool:
    def has_hot_keys(
        details: DataFrame, key: str, key_counts: DataFrame | None = None
    ) -> bool:
        key_counts = (
            details.groupBy(key).count() if key_counts is None else key_counts
        ).toDF(key, "count")
        hot_keys = key_counts.filter(
            F.isnotnull(key) & (F.col("count") > get_hot_group_threshold(details, 0))
        )
        return can_be_skewed(details) and hot_keys.count() > 0

    return (
        has_hot_keys(
            books.splits,
            "line_id",
            get_line_totals(books).select("line_id", "split_count"),
        )
        or has_hot_keys(books.accountant_notes, "line_id")
        or has_hot_keys(books.key_account_notes, "external_id")
    )


def _compute_line_totals(books: Books) -> DataFrame:
    splits_by_line = books.splits.filter("line_id IS NOT NULL").groupBy("line_id")
    totals = splits_by_line.agg(
        F.count("*").alias("split_count"),
        F.sum("position_amount").alias("document_amount"),
    )
    return checkpoint(totals) if can_be_skewed(books.splits) else totals
