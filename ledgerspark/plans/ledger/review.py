"""Data quality checks for silent omissions, double counting and restatements in the thin-capitalisation report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.dates import timestamp_ntz_literal
from ledgerspark.functions.money import TOTAL_TYPE, total_if
from ledgerspark.operators.joins import join_summary, union_all
from ledgerspark.plans.ledger.balances import sum_side_balances_at
from ledgerspark.plans.ledger.chart import leaf_accounts
from ledgerspark.plans.ledger.mappings import (
    get_account_links,
    parse_version_elements,
    links,
    get_effective_versions,
)
from ledgerspark.plans.ledger.rules import STANDARD_RULES, ThinCapRules
from ledgerspark.plans.ledger.thin_cap import get_template_nodes
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint


def unmapped_balances(
    books: Books, as_of: datetime, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return leaf accounts' debit and credit balances that do not map to any report line, with a `reason`."""
    report_nodes = get_template_nodes(books.tree_nodes, rules).selectExpr(
        "tree_node_id", "true AS on_report"
    )
    effective_versions = get_effective_versions(books.mapping_versions, [as_of]).drop(
        "as_of"
    )
    leaf_versions = checkpoint(
        leaf_accounts(books.accounts, rules).join(
            effective_versions, "account_id", "left"
        )
    )
    link_counts = (
        links(parse_version_elements(leaf_versions, books), rules.template_reports)
        .join(report_nodes, "tree_node_id", "left")
        .groupBy("map_entry_id", "side")
        .agg(F.count("on_report").alias("report_links"))
    )
    side_balances = leaf_versions.join(
        sum_side_balances_at(books, [as_of], leaf_versions), "account_id"
    )
    reason = """CASE WHEN map_version_id IS NULL THEN 'no_version'
                     WHEN report_links IS NULL THEN 'no_mapping' ELSE 'off_report' END"""
    return (
        join_summary(side_balances, link_counts, ["map_entry_id", "side"])
        .filter("coalesce(report_links, 0) = 0")
        .selectExpr(
            "account_id",
            "side",
            "tenant_id",
            f"CAST(balance AS {TOTAL_TYPE}) AS balance",
            f"{reason} AS reason",
        )
    )


def compute_restatement(
    books: Books, as_of: datetime, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return nodes whose total at `as_of` would change under the latest mappings, including those created later."""
    is_original = F.col("as_of") == timestamp_ntz_literal(as_of)
    valid_links = get_account_links(books, [as_of, datetime.max], rules).join(
        books.tree_nodes, "tree_node_id", "left_semi"
    )
    return (
        join_summary(
            valid_links,
            sum_side_balances_at(books, [as_of]).drop("as_of"),
            ["account_id", "side"],
            "inner",
        )
        .groupBy("tenant_id", "tree_node_id")
        .agg(
            total_if(is_original, -F.col("balance")).alias("reported"),
            total_if(~is_original, -F.col("balance")).alias("restated"),
        )
        .filter("reported <> restated")
        .withColumn("difference", F.col("restated") - F.col("reported"))
    )


def check_ledger_inputs(books: Books) -> DataFrame:
    """Count data quality issues in charts, mapping versions and balances by table, issue type and account."""
    version_issues = _count_row_issues(
        books.mapping_versions, books.mapping_documents, "map_entry_id", books.accounts
    )
    balance_issues = _count_row_issues(
        books.balances, books.balance_documents, "amount_payload_id", books.accounts
    )
    issues_by_table = {
        "accounts": _count_chart_issues(books.accounts),
        "trial_balance_map_entries": version_issues.drop("repeated"),
        "trial_balance_amounts": balance_issues,
    }
    return union_all(
        [
            issues.unpivot("account_id", None, "problem", "row_count")
            .filter("row_count > 0")
            .selectExpr(
                f"'{table}' AS source_table", "problem", "account_id", "row_count"
            )
            for table, issues in issues_by_table.items()
        ]
    )


def _count_chart_issues(accounts: DataFrame) -> DataFrame:
    account_paths = accounts.select(
        "account_id", "tenant_id", paths.valid_path_or_null("node").alias("path")
    )
    path_counts = (
        account_paths.dropna()
        .groupBy("tenant_id", "path")
        .agg(F.count("*").alias("holders"))
    )
    parent_counts = path_counts.toDF("tenant_id", "parent", "parents")
    with_counts = join_summary(
        account_paths, path_counts, ["tenant_id", "path"]
    ).withColumn("parent", paths.parent("path"))
    return join_summary(with_counts, parent_counts, ["tenant_id", "parent"]).selectExpr(
        "account_id",
        "bigint(tenant_id IS NULL) AS no_tenant",
        "bigint(path IS NULL) AS no_path",
        "bigint(holders > 1) AS shared_path",
        "bigint(tenant_id IS NOT NULL AND parent <> '/' AND parents IS NULL) AS missing_parent",
    )


def _count_row_issues(
    df: DataFrame, documents: DataFrame, join_key: str, accounts: DataFrame
) -> DataFrame:
    timestamp_counts = (
        df.join(
            documents.selectExpr(join_key, "true AS has_document"), join_key, "left"
        )
        .groupBy("account_id", "create_date")
        .agg(F.count("*").alias("stamped"), F.count("has_document").alias("documented"))
    )
    account_counts = timestamp_counts.groupBy("account_id").agg(
        F.expr("sum(stamped) AS all_rows"),
        F.expr("sum(stamped - documented) AS unknown_document"),
        F.expr("sum(stamped) FILTER (WHERE create_date IS NULL) AS no_date"),
        F.expr(
            "sum(stamped) FILTER (WHERE stamped > 1 AND create_date IS NOT NULL AND account_id IS NOT NULL) AS repeated"
        ),
    )
    return (
        account_counts.join(
            accounts.selectExpr("account_id", "true AS is_known"), "account_id", "left"
        )
        .withColumn("unknown_account", F.expr("IF(is_known, 0, all_rows)"))
        .drop("is_known", "all_rows")
    )
