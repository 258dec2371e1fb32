"""Versioned mappings from each account's debit and credit balances to report nodes.

An account's *effective* version at a timestamp is the highest version ID created at or before that time. Because
versions can be backdated, it does not necessarily have the latest `create_date`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import timestamp_ntz_literal
from ledgerspark.functions.text import matches_label
from ledgerspark.operators.documents import good, read_elements
from ledgerspark.operators.history import get_latest_as_of
from ledgerspark.operators.joins import make_key_filter
from ledgerspark.operators.ordered import running_min, with_preceding_aggregates
from ledgerspark.plans.ledger.chart import leaf_accounts
from ledgerspark.plans.ledger.rules import SIDE_NAMES, STANDARD_RULES, ThinCapRules
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import MAPPING_DOCUMENTS
from ledgerspark.sources.scratch import checkpoint


def filter_dated_versions(versions: DataFrame) -> DataFrame:
    """Drop versions with a null account ID or timestamp, since they can never take effect."""
    return versions.filter("account_id IS NOT NULL AND create_date IS NOT NULL")


def get_current_versions(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's effective version and version count at `as_of`, flagging backdated versions."""
    return (
        filter_dated_versions(versions)
        .filter(F.col("create_date") <= timestamp_ntz_literal(as_of))
        .groupBy("account_id")
        .agg(
            F.max("map_version_id").alias("map_version_id"),
            F.max_by("map_entry_id", "map_version_id").alias("map_entry_id"),
            F.max_by("create_date", "map_version_id").alias("create_date"),
            F.max("create_date").alias("latest_create_date"),
            F.count("*").alias("version_count"),
        )
        .withColumn("is_backdated", F.col("create_date") < F.col("latest_create_date"))
    )


def get_effective_versions(
    versions: DataFrame, as_of_dates: Sequence[datetime]
) -> DataFrame:
    """Return each account's effective version and its document ID for each as-of date (`as_of`)."""
    return get_latest_as_of(
        versions,
        "account_id",
        "create_date",
        "map_version_id",
        ["map_entry_id"],
        as_of_dates,
    )


def compute_validity_intervals(versions: DataFrame) -> DataFrame:
    """Compute each version's validity interval, which ends at the earliest creation time of any higher version.

    Versions that never take effect are dropped.
    """
    dated_versions = filter_dated_versions(versions).withColumnRenamed(
        "create_date", "valid_from"
    )
    intervals = with_preceding_aggregates(
        dated_versions,
        ["account_id"],
        [F.desc("map_version_id")],
        valid_to=running_min("valid_from"),
    )
    return intervals.filter("valid_to IS NULL OR valid_to > valid_from")


def parse_mapping_elements(documents: DataFrame) -> DataFrame:
    """Parse mapping documents into typed elements, including invalid ones."""
    return read_elements(documents, MAPPING_DOCUMENTS)


def parse_version_elements(versions: DataFrame, books: Books) -> DataFrame:
    """Parse only the mapping documents referenced by `versions`, once each."""
    return parse_mapping_elements(
        make_key_filter(versions, "map_entry_id")(books.mapping_documents)
    )


def side_from_name(name: str) -> Column:
    """Convert a column of mapping element names to the debit or credit side, or null for unrecognised names."""
    return F.coalesce(
        *[
            F.when(matches_label(name, label), side)
            for label, side in SIDE_NAMES.items()
        ]
    )


def links(elements: DataFrame, report_ids: Sequence[int] | None = None) -> DataFrame:
    """Convert valid elements to links from `side` to `tree_node_id`, optionally filtered to `report_ids`.

    Duplicates are preserved.
    """
    valid_elements = (
        good(elements)
        if report_ids is None
        else good(elements).filter(F.col("report_id").isin(*report_ids))
    )
    decoded = valid_elements.withColumns(
        {"tree_node_id": F.col("value").cast("bigint"), "side": side_from_name("name")}
    )
    return decoded.drop("name", "value")


def get_leaf_versions(
    books: Books, as_of_dates: Sequence[datetime], rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Join leaf accounts to their effective mapping version for each as-of date."""
    return leaf_accounts(books.accounts, rules).join(
        get_effective_versions(books.mapping_versions, as_of_dates), "account_id"
    )


def with_links(
    versions: DataFrame, books: Books, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Join checkpointed mapping versions to their report node links."""
    return versions.join(
        links(parse_version_elements(versions, books), rules.template_reports),
        "map_entry_id",
    )


def get_account_links(
    books: Books, as_of_dates: Sequence[datetime], rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return the leaf accounts' report node links for each as-of date.

    There is no fallback to an earlier version when the effective one is invalid.
    """
    return with_links(
        checkpoint(get_leaf_versions(books, as_of_dates, rules)), books, rules
    )
