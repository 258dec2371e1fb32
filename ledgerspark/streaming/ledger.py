"""Streaming jobs for mapping versions and trial balance rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import format_year_month
from ledgerspark.functions.money import total
from ledgerspark.operators.history import join_as_of
from ledgerspark.operators.joins import join_summary, make_key_filter
from ledgerspark.plans.ledger.balances import parse_balance_elements, sum_side_balances
from ledgerspark.plans.ledger.chart import leaf_accounts
from ledgerspark.plans.ledger.mappings import (
    filter_dated_versions,
    parse_version_elements,
    links,
    compute_validity_intervals,
)
from ledgerspark.plans.ledger.rules import (
    CREDIT,
    DEBIT,
    INPUT_TABLES,
    STANDARD_RULES,
    ThinCapRules,
)
from ledgerspark.plans.ledger.thin_cap import get_template_nodes
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint, materialize_sorted_by_id
from ledgerspark.sources.tables import Table, id_range_partition
from ledgerspark.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    merge_batch_idempotently,
    start_foreach_batch,
)

_NODE_LISTS = {"debit_nodes": DEBIT, "credit_nodes": CREDIT}


def start_current_mappings(
    versions: DataFrame,
    books: Books,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    rules: ThinCapRules = STANDARD_RULES,
) -> StreamingQuery:
    """Maintain the `current_mappings` table with each account's highest mapping version and its report nodes.

    A late-arriving lower version only increments the version count. Mapping documents are read from `books`.
    """
    books.check(["map_entries"])
    mappings_table = Table(
        books.spark, f"{output}/current_mappings", id_range_partition("account_id")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_links = links(
            parse_version_elements(batch_df, books.reopened()), rules.template_reports
        )
        node_lists = report_links.groupBy("map_entry_id").agg(
            *[
                F.expr(
                    f"sort_array(collect_set(tree_node_id) FILTER (WHERE side = '{side}')) AS {name}"
                )
                for name, side in _NODE_LISTS.items()
            ]
        )
        parsed_versions = join_summary(
            filter_dated_versions(batch_df), node_lists, ["map_entry_id"]
        ).selectExpr(
            "account_id",
            "map_version_id",
            "create_date",
            "1L AS version_count",
            *[f"coalesce({name}, array()) AS {name}" for name in _NODE_LISTS],
        )
        merge_batch_idempotently(
            mappings_table, batch_id, parsed_versions, _get_latest_versions
        )

    return start_foreach_batch(versions, merge_batch, output, pace)


def start_thin_cap_totals(
    balances: DataFrame,
    books: Books,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    rules: ThinCapRules = STANDARD_RULES,
) -> StreamingQuery:
    """Maintain the `node_totals` table of negated balances by tenant, timestamp and report node.

    Each row is joined to the mapping in effect at its timestamp, however late it arrives. Charts of accounts and
    mappings are resolved once at startup and materialized sorted by id, so each batch reads only the id ranges it needs.
    """
    books.with_tables(trial_balance_amounts=balances).check(INPUT_TABLES)
    totals_table = Table(
        books.spark, f"{output}/node_totals", format_year_month("create_date")
    )
    leaf_history = compute_validity_intervals(books.mapping_versions).join(
        leaf_accounts(books.accounts, rules), "account_id"
    )
    mapping_changes = leaf_history.selectExpr(
        "account_id", "valid_from AS as_of", "tenant_id", "map_entry_id"
    )
    mapping_changes = materialize_sorted_by_id(mapping_changes, "account_id")
    report_links = links(
        parse_version_elements(mapping_changes, books), rules.template_reports
    )
    template_links = report_links.join(
        get_template_nodes(books.tree_nodes, rules), "tree_node_id", "left_semi"
    )
    node_links = materialize_sorted_by_id(template_links, "map_entry_id")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_rows = batch_df.filter(
            "account_id IS NOT NULL AND create_date IS NOT NULL"
        )
        side_balances = checkpoint(
            sum_side_balances(
                parse_balance_elements(valid_rows, books.reopened().balance_documents)
            )
        )
        mapped = checkpoint(
            join_as_of(
                side_balances,
                make_key_filter(side_balances, "account_id")(mapping_changes),
                "account_id",
                "as_of",
            )
        )
        amounts = mapped.join(
            make_key_filter(mapped, "map_entry_id")(node_links),
            ["map_entry_id", "side"],
        ).selectExpr(
            "tenant_id", "as_of AS create_date", "tree_node_id", "-balance AS balance"
        )
        merge_batch_idempotently(
            totals_table,
            batch_id,
            _sum_balances_by_node(amounts),
            _sum_balances_by_node,
        )

    return start_foreach_batch(balances, merge_batch, output, pace)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("account_id").agg(
        F.max("map_version_id").alias("map_version_id"),
        F.max_by("create_date", "map_version_id").alias("create_date"),
        F.sum("version_count").alias("version_count"),
        *[F.max_by(name, "map_version_id").alias(name) for name in _NODE_LISTS],
    )


def _sum_balances_by_node(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("tenant_id", "create_date", "tree_node_id").agg(
        total("balance").alias("balance")
    )
