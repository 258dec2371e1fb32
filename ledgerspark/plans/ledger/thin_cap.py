"""Build the thin-capitalisation report from mapped balances, as numbered lines or JSON.

Every step is keyed by as-of timestamp and tenant, so one run covers any number of both. The steps after
`positions` read their input twice, so pass them materialised positions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.dates import timestamp_ntz_literal
from ledgerspark.functions.money import TOTAL_TYPE, zero_if_null, total
from ledgerspark.functions.text import (
    normalize_text,
    normalize_label,
    has_text,
    empty_if_null,
)
from ledgerspark.operators.envelopes import aggregate_json_arrays
from ledgerspark.operators.hierarchy import join_subtree_members
from ledgerspark.operators.joins import join_summary, cross_join_template
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.ledger.balances import sum_side_balances_at
from ledgerspark.plans.ledger.mappings import get_leaf_versions, with_links
from ledgerspark.plans.ledger.rules import (
    FINANCING_COSTS,
    FINANCING_COSTS_TOTAL,
    STANDARD_RULES,
    ThinCapRules,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint

REPORT_KEYS = ["as_of", "tenant_id"]
REPORT_LINE_KEYS = [*REPORT_KEYS, "tree_node_id"]
TENANTS_PER_FILE = 64


def join_link_balances(links: DataFrame, side_balances: DataFrame) -> DataFrame:
    """Join each link to its account's balance on the linked side, dropping unmatched links."""
    return join_summary(links, side_balances, ["as_of", "account_id", "side"], "inner")


def sum_positions(
    links: DataFrame, side_balances: DataFrame, tree_nodes: DataFrame
) -> DataFrame:
    """Sum negated balances by account and linked tree node, ignoring links to unknown nodes.

    Debit and credit get the same sign, so they are added rather than netted. Duplicate links each count.
    """
    return (
        join_link_balances(
            links.join(tree_nodes, "tree_node_id", "left_semi"), side_balances
        )
        .groupBy(
            "as_of", "account_id", "tree_node_id", "tenant_id", "symbol", "account_name"
        )
        .agg(total(-F.col("balance")).alias("balance"))
    )


def positions(
    books: Books, moments: Sequence[datetime], rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Compute leaf account positions from the balances at each as-of timestamp and the mappings effective then."""
    leaf_versions = checkpoint(get_leaf_versions(books, moments, rules))
    return sum_positions(
        with_links(leaf_versions, books, rules),
        sum_side_balances_at(books, moments, leaf_versions),
        books.tree_nodes,
    )


def get_template_nodes(
    tree_nodes: DataFrame, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Return the tree nodes included in the report template."""
    report_nodes = tree_nodes.filter(F.col("report_id").isin(*rules.template_reports))
    return report_nodes.filter(~F.col("tree_node_id").isin(*rules.excluded_nodes))


def build_report_spine(books: Books, moments: Sequence[datetime]) -> DataFrame:
    """Build one row per as-of timestamp and tenant, so tenants without balances still get a report."""
    tenants = (
        books.accounts.filter("tenant_id IS NOT NULL").select("tenant_id").distinct()
    )
    as_of_timestamps = F.array(
        *[timestamp_ntz_literal(as_of) for as_of in sorted(set(moments))]
    )
    return tenants.select(F.explode(as_of_timestamps).alias("as_of"), "tenant_id")


def template_rows(
    staged: DataFrame,
    books: Books,
    moments: Sequence[datetime],
    rules: ThinCapRules = STANDARD_RULES,
) -> DataFrame:
    """Populate the template: 'detail' rows and a 'subtotal' for nodes with positions, otherwise an 'empty' row."""
    nodes = get_template_nodes(books.tree_nodes, rules).select("tree_node_id")
    details = staged.join(nodes, "tree_node_id", "left_semi").withColumn(
        "row_kind", F.lit("detail")
    )
    subtotals = staged.groupBy(*REPORT_LINE_KEYS).agg(
        F.lit(0).cast("bigint").alias("account_id"),
        F.lit("").alias("symbol"),
        F.sum("balance").alias("balance"),
    )
    headings = cross_join_template(build_report_spine(books, moments), nodes).join(
        subtotals, REPORT_LINE_KEYS, "left"
    )
    return headings.select(
        *REPORT_LINE_KEYS,
        F.expr("IF(account_id IS NULL, 'empty', 'subtotal') AS row_kind"),
        "account_id",
        "symbol",
        F.col("symbol").alias("account_name"),
        zero_if_null("balance").alias("balance"),
    ).unionByName(details)


def rollup(
    staged: DataFrame,
    books: Books,
    moments: Sequence[datetime],
    rules: ThinCapRules = STANDARD_RULES,
) -> DataFrame:
    """Group rows into report lines by node, symbol and name, and compute each line's `value`.

    A node's display path determines whether it is top-level, and its calculation path determines its subtree.
    A top-level line whose own balance is zero shows the sum of its subtree's positions times the number of
    rows in its group. Otherwise its balance is multiplied by the subtree's template row count: the number of
    positions plus one heading per node. Lower-level lines never aggregate their children.
    """
    nodes = get_template_nodes(books.tree_nodes, rules).withColumn(
        "path", paths.valid_path_or_null("report_node")
    )
    top_level_nodes = nodes.filter(paths.is_top_level(paths.valid_path_or_null("node")))
    members = join_subtree_members(top_level_nodes, nodes, [], "tree_node_id", "path")
    subtree_totals = (
        staged.join(
            members.withColumn(
                "headings", F.count("*").over(Window.partitionBy("head_id"))
            ),
            "tree_node_id",
        )
        .groupBy(*REPORT_KEYS, F.col("head_id").alias("tree_node_id"))
        .agg(
            F.sum("balance").alias("subtree_sum"),
            (F.count("*") + F.max("headings")).alias("subtree_rows"),
        )
    )
    line_totals = (
        template_rows(staged, books, moments, rules)
        .filter(F.col("tree_node_id") != rules.root_node)
        .groupBy(
            *REPORT_LINE_KEYS,
            normalize_text("symbol").alias("folded_symbol"),
            normalize_text("account_name").alias("folded_name"),
        )
        .agg(
            F.min("symbol").alias("symbol"),
            F.min("account_name").alias("account_name"),
            F.sum("balance").alias("own"),
            F.count("*").alias("merged_rows"),
        )
    )
    multiplier = "coalesce(subtree_rows, 1)" if rules.multiply_top_lines else "1"
    value_expr = f"CAST(IF(own = 0, merged_rows * coalesce(subtree_sum, 0), own * {multiplier}) AS {TOTAL_TYPE}) AS value"
    return join_summary(line_totals, subtree_totals, REPORT_LINE_KEYS).selectExpr(
        *REPORT_LINE_KEYS, "symbol", "account_name", value_expr
    )


def format_report_lines(
    lines: DataFrame, tree_nodes: DataFrame, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Format rolled-up lines for display with their position, caption, sign and `tree_order` sort key."""
    position = F.when(has_text("symbol"), F.col("numbers")[1]).otherwise(
        F.col("numbers")[0]
    )
    return lines.join(
        _with_position_numbers(get_template_nodes(tree_nodes, rules), rules),
        "tree_node_id",
    ).select(
        *REPORT_LINE_KEYS,
        "tree_order",
        position.alias("position"),
        F.when(position.isin(*rules.uncaptioned_positions), "")
        .otherwise(F.col("description"))
        .alias("description"),
        F.expr("IF(is_negative, -value, value) AS value"),
        empty_if_null("symbol").alias("symbol"),
        empty_if_null("account_name").alias("account_name"),
    )


def report_lines(
    staged: DataFrame,
    books: Books,
    moments: Sequence[datetime],
    rules: ThinCapRules = STANDARD_RULES,
) -> DataFrame:
    """Roll up and format the lines of every report."""
    return format_report_lines(
        rollup(staged, books, moments, rules), books.tree_nodes, rules
    )


def rank_report_lines(lines: DataFrame) -> DataFrame:
    """Return report lines with their `sort_rank` within each report."""
    return with_rank(
        checkpoint(lines), REPORT_KEYS, _line_sort_keys(), "sort_rank"
    ).select(
        *REPORT_LINE_KEYS,
        "sort_rank",
        "position",
        "description",
        "value",
        "symbol",
        "account_name",
    )


def build_json_reports(
    lines: DataFrame, rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate lines into one JSON array per report, with their count and sum as control totals."""
    line_struct = F.expr(
        "struct(position AS Id, description AS Description, value AS Value, symbol AS Account, account_name AS Name)"
    )
    tenant_bucket = F.expr(f"tenant_id div {TENANTS_PER_FILE}")
    json_arrays = aggregate_json_arrays(
        lines,
        REPORT_KEYS,
        _line_sort_keys(),
        line_struct,
        together=tenant_bucket,
        value_total=F.col("value"),
    )
    return json_arrays.selectExpr(
        *REPORT_KEYS,
        f"{rules.report_id} AS report_id",
        "data",
        "element_count AS line_count",
        "value_total",
    )


def _line_sort_keys() -> list[Column]:
    return [F.col("tree_order"), normalize_text("account_name")]


def _with_position_numbers(nodes: DataFrame, rules: ThinCapRules) -> DataFrame:
    """Add the heading and detail position `numbers`, looked up once per template node rather than once per line."""
    positions_by_caption = {
        normalize_label(caption): position
        for caption, position in rules.positions().items()
    }
    pairs_sql = ", ".join(
        f"array({position.heading}, {position.detail})"
        for position in positions_by_caption.values()
    )
    numbers = F.map_from_arrays(
        F.lit(list(positions_by_caption)), F.expr(f"array({pairs_sql})")
    )[normalize_text("description")]
    is_total = (numbers[0] == FINANCING_COSTS) & (
        F.col("tree_node_id") == rules.financing_costs_node
    )
    return nodes.select(
        "tree_node_id",
        "description",
        "is_negative",
        paths.steps(paths.valid_path_or_null("node")).alias("tree_order"),
        F.when(is_total, F.lit([FINANCING_COSTS_TOTAL] * 2))
        .otherwise(numbers)
        .alias("numbers"),
    )
