"""Hierarchy operations on each tenant's chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.text import matches_label
from ledgerspark.operators.hierarchy import sum_descendants, filter_without_children
from ledgerspark.operators.joins import join_summary, make_key_filter
from ledgerspark.operators.ordered import with_row_number
from ledgerspark.plans.ledger.rules import STANDARD_RULES, ThinCapRules
from ledgerspark.sources.books import Books


def get_chart_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts that have a tenant, adding a `path` column that is null when `node` is not a valid path."""
    return accounts.filter("tenant_id IS NOT NULL").withColumn(
        "path", paths.valid_path_or_null("node")
    )


def get_profit_and_loss_accounts(
    accounts: DataFrame, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return chart accounts whose type matches `rules.account_type`."""
    return get_chart_accounts(accounts).filter(
        matches_label("account_type", rules.account_type)
    )


def leaf_accounts(
    accounts: DataFrame, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return profit-and-loss accounts with no direct child of the same type. Only their balances are reported."""
    leaves = filter_without_children(
        get_profit_and_loss_accounts(accounts, rules), ["tenant_id"], "path"
    )
    return leaves.select("account_id", "tenant_id", "node", "symbol", "account_name")


def outline(accounts: DataFrame) -> DataFrame:
    """Return the depth, parent, top-level node, tree rank and descendant count of each account with a valid path."""
    account_nodes = (
        get_chart_accounts(accounts)
        .filter("path IS NOT NULL")
        .select("account_id", "tenant_id", "node")
    )
    ranked = with_row_number(
        account_nodes, ["tenant_id"], [paths.steps("node"), "account_id"], "tree_rank"
    )
    descendant_counts = sum_descendants(
        account_nodes, ["tenant_id"], "node", descendants=F.lit(1)
    )
    return join_summary(ranked, descendant_counts, ["tenant_id", "node"]).select(
        *account_nodes.columns,
        paths.depth("node").alias("depth"),
        paths.parent("node").alias("parent_node"),
        paths.top_level_path("node").alias("top_node"),
        "tree_rank",
        F.coalesce("descendants", F.lit(0)).alias("descendant_count"),
    )


def filter_books_by_tenant(books: Books, tenant_id: int) -> Books:
    """Filter the books to one tenant to avoid parsing other tenants' documents."""
    accounts = books.accounts.filter(F.col("tenant_id") == tenant_id)
    filter_by_account = make_key_filter(accounts, "account_id")
    versions = filter_by_account(books.mapping_versions)
    balances = filter_by_account(books.balances)
    return books.with_tables(
        accounts=accounts,
        trial_balance_map_entries=versions,
        map_entries=make_key_filter(versions, "map_entry_id")(books.mapping_documents),
        trial_balance_amounts=balances,
        amount_payloads=make_key_filter(balances, "amount_payload_id")(
            books.balance_documents
        ),
    )
