"""Individual stages of the thin-capitalisation report, for tracing a figure back to accounts and documents.

Each view uses the same operators as the report and covers all tenants.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.dates import month_ends
from ledgerspark.functions.money import TOTAL_TYPE
from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.documents import good, read_elements
from ledgerspark.operators.envelopes import aggregate_json_arrays
from ledgerspark.operators.hierarchy import (
    join_subtree_members,
    filter_without_children,
)
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.ledger import balances, chart, jobs, mappings, thin_cap
from ledgerspark.plans.ledger.rules import STANDARD_RULES, YEAR, YEAR_END, ThinCapRules
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS
from ledgerspark.sources.scratch import new_scratch_path, checkpoint


def filter_tenant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's profit-and-loss accounts with the raw `account_type` value."""
    return chart.get_profit_and_loss_accounts(Books(spark, data_dir).accounts).select(
        "account_id", "tenant_id", "account_type"
    )


def path_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's parent path."""
    parent = paths.parent(paths.valid_path_or_null("node")).alias("parent_node")
    return Books(spark, data_dir).accounts.select("account_id", "node", parent)


def path_is_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top-level accounts in each chart of accounts."""
    is_top_level = paths.is_top_level(paths.valid_path_or_null("node")).alias(
        "is_top_level"
    )
    return Books(spark, data_dir).accounts.select("account_id", "node", is_top_level)


def path_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each account's path into sortable numeric segments and format them back into a string."""
    segments_df = Books(spark, data_dir).accounts.select(
        "account_id", paths.steps(paths.valid_path_or_null("node")).alias("steps")
    )
    return segments_df.withColumn("path", paths.from_steps("steps"))


def tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts of any type that have no direct child in their tenant's chart of accounts."""
    leaves_df = filter_without_children(
        chart.get_chart_accounts(Books(spark, data_dir).accounts), ["tenant_id"], "path"
    )
    return leaves_df.select("account_id", "tenant_id", "account_type", "node")


def join_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each top-level account to the accounts in its subtree. If several share a path, the lowest ID is the root."""
    accounts_df = chart.get_chart_accounts(Books(spark, data_dir).accounts)
    top_level_df = accounts_df.filter(paths.is_top_level("path"))
    roots_df = top_level_df.groupBy("tenant_id", "path").agg(
        F.min("account_id").alias("account_id")
    )
    return join_subtree_members(
        roots_df, accounts_df, ["tenant_id"], "account_id", "path"
    )


def sort_depth_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tenant's accounts in report order: depth-first by path, then by name."""
    accounts_df = chart.get_chart_accounts(Books(spark, data_dir).accounts)
    ranked_df = with_rank(
        accounts_df,
        ["tenant_id"],
        [paths.steps("path"), normalize_text("account_name")],
        "place",
    )
    return ranked_df.select("tenant_id", "account_id", "node", "account_name", "place")


def json_ordered_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's chart of accounts as a JSON array in depth-first order, for display beside its report."""
    account_struct = F.expr(
        "struct(node AS Node, symbol AS Account, account_name AS Name)"
    )
    return aggregate_json_arrays(
        chart.get_chart_accounts(Books(spark, data_dir).accounts),
        ["tenant_id"],
        [paths.steps("path")],
        account_struct,
    )


def agg_independent_max(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each account's highest mapping version and latest mapping date, which may come from different rows."""
    current_df = mappings.get_current_versions(
        Books(spark, data_dir).mapping_versions, as_of
    )
    return current_df.select("account_id", "map_version_id", "latest_create_date")


def asof_latest_version(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each account's effective mapping version at every month-end."""
    return mappings.get_effective_versions(
        Books(spark, data_dir).mapping_versions, month_ends(year)
    )


def join_inner_chain(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Join each leaf account to the raw JSON of its effective mapping."""
    books = Books(spark, data_dir)
    joined_df = mappings.get_leaf_versions(books, [as_of]).join(
        books.mapping_documents, "map_entry_id"
    )
    return joined_df.select("account_id", "symbol", "map_version_id", "data_json")


def project_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping element's name and the debit or credit side derived from it."""
    elements_df = good(
        mappings.parse_mapping_elements(Books(spark, data_dir).mapping_documents)
    )
    return elements_df.select(
        "map_entry_id", "name", mappings.side_from_name("name").alias("side")
    )


def decode_account_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the links in every mapping document, without filtering by effective version or report."""
    return mappings.links(
        mappings.parse_mapping_elements(Books(spark, data_dir).mapping_documents)
    )


def filter_include_exclude(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the effective links to nodes in the template's reports, omitting excluded nodes."""
    books = Books(spark, data_dir)
    links_df = mappings.get_account_links(books, [as_of])
    template_links_df = links_df.join(
        thin_cap.get_template_nodes(books.tree_nodes), "tree_node_id", "left_semi"
    )
    return template_links_df.select("account_id", "tree_node_id", "side")


def path_is_descendant(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Flag the effective links whose node is in the calculation subtree of total financing costs."""
    books = Books(spark, data_dir)
    nodes_df = books.tree_nodes.select(
        "tree_node_id", paths.valid_path_or_null("report_node").alias("path")
    )
    costs_path = (
        nodes_df.filter(F.col("tree_node_id") == STANDARD_RULES.financing_costs_node)
        .select("path")
        .scalar()
    )
    flagged_df = nodes_df.select(
        "tree_node_id",
        paths.is_in_subtree("path", costs_path)
        .eqNullSafe(True)
        .alias("is_financing_cost"),
    )
    return (
        mappings.get_account_links(books, [as_of])
        .join(flagged_df, "tree_node_id")
        .select("account_id", *flagged_df.columns)
    )


def scan_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the balance rows whose timestamp exactly matches `as_of`."""
    return balances.stamped(Books(spark, data_dir).balances, [as_of])


def join_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each account's turnovers and balances from the snapshot at exactly `as_of`."""
    elements_df = balances.parse_balance_elements(
        scan_snapshot(spark, data_dir, as_of), Books(spark, data_dir).balance_documents
    )
    return good(elements_df).select("account_id", *BALANCE_DOCUMENTS.columns)


def unpivot_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every balance document into debit and credit rows, including zero balances."""
    figures_df = good(
        read_elements(Books(spark, data_dir).balance_documents, BALANCE_DOCUMENTS)
    )
    return balances.unpivot_by_side(figures_df, ["amount_payload_id"])


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable (non-zero, non-null) balances across all snapshots."""
    return balances.get_side_balances(
        balances.parse_all_balance_elements(Books(spark, data_dir))
    )


def join_account_side(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Join each effective link to the balance for its account and side."""
    books = Books(spark, data_dir)
    link_balances_df = thin_cap.join_link_balances(
        mappings.get_account_links(books, [as_of]),
        balances.sum_side_balances_at(books, [as_of]),
    )
    return link_balances_df.select(
        "account_id", "side", "tree_node_id", F.col("balance").cast(TOTAL_TYPE)
    )


def agg_negated_balance(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the position (negated balance) per account and node at every month-end."""
    positions_df = thin_cap.positions(Books(spark, data_dir), month_ends(year))
    return positions_df.select("as_of", "account_id", "tree_node_id", "balance")


def stage_table(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Write the positions to a staging table and return its control totals per tenant."""
    staged_df = jobs.stage_positions(
        Books(spark, data_dir), new_scratch_path(spark, "thin-cap-positions"), as_of
    )
    return staged_df.groupBy("tenant_id").agg(
        F.count("*").alias("position_count"), F.sum("balance").alias("balance")
    )


def agg_subtotal_and_detail(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the positions with a subtotal per tenant and node, including nodes outside the template."""
    subtotal_keys = ["tenant_id", "tree_node_id"]
    detail_keys = ["tenant_id", "tree_node_id", "account_id"]
    grouped = thin_cap.positions(Books(spark, data_dir), [as_of]).groupingSets(
        [subtotal_keys, detail_keys], *detail_keys
    )
    return grouped.agg(
        (F.grouping("account_id") == 1).alias("is_subtotal"),
        F.sum("balance").alias("balance"),
    )


def union_placeholders(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the template's detail and subtotal rows. Subtotals use account ID 0 and empty strings as placeholders."""
    return (
        _run_report_stage(thin_cap.template_rows, spark, data_dir, as_of)
        .filter("row_kind <> 'empty'")
        .drop("row_kind")
    )


def join_fill_template(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the directly mapped balance for every tenant and template node, or 0 where nothing is mapped."""
    headings_df = _run_report_stage(
        thin_cap.template_rows, spark, data_dir, as_of
    ).filter("row_kind <> 'detail'")
    return headings_df.select("tenant_id", "tree_node_id", "balance")


def tree_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Compute the rollup, counting each top-level line's own balance once instead of multiplying it."""
    return _run_report_stage(
        thin_cap.rollup, spark, data_dir, as_of, ThinCapRules(multiply_top_lines=False)
    )


def classify_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each line's form position, based on its node and whether it has an account symbol."""
    lines_df = _run_report_stage(thin_cap.report_lines, spark, data_dir, as_of)
    return lines_df.select("tenant_id", "tree_node_id", "symbol", "position")


def blank_detail_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each line's caption, which is blank for most detail positions."""
    lines_df = _run_report_stage(thin_cap.report_lines, spark, data_dir, as_of)
    return lines_df.select("tenant_id", "tree_node_id", "position", "description")


def present_signed_value(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each line's value with its display sign applied."""
    lines_df = _run_report_stage(thin_cap.report_lines, spark, data_dir, as_of)
    return lines_df.select(
        "tenant_id", "tree_node_id", "symbol", "account_name", "value"
    )


def _run_report_stage(
    stage_fn: Callable,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    rules: ThinCapRules = STANDARD_RULES,
) -> DataFrame:
    books = Books(spark, data_dir)
    return stage_fn(
        checkpoint(thin_cap.positions(books, [as_of], rules)), books, [as_of], rules
    ).drop("as_of")
