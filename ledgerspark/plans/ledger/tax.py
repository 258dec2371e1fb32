"""Full subtree totals for all report trees, and the financing cost deduction limits derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import paths
from ledgerspark.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    rounded_ratio,
    total_if,
)
from ledgerspark.functions.text import matches_label
from ledgerspark.operators.documents import read_elements
from ledgerspark.operators.hierarchy import (
    join_subtree_members,
    filter_without_children,
)
from ledgerspark.operators.joins import join_summary, cross_join_template
from ledgerspark.operators.ordered import with_rank
from ledgerspark.plans.ledger.balances import (
    sum_side_balances,
    sum_side_balances_at,
    stamped,
)
from ledgerspark.plans.ledger.chart import get_chart_accounts
from ledgerspark.plans.ledger.mappings import (
    parse_version_elements,
    links,
    get_effective_versions,
)
from ledgerspark.plans.ledger.rules import (
    CREDIT,
    EBITDA,
    EXCESS,
    STANDARD_RULES,
    ThinCapRules,
)
from ledgerspark.plans.ledger.thin_cap import (
    REPORT_KEYS,
    REPORT_LINE_KEYS,
    build_report_spine,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS
from ledgerspark.sources.scratch import checkpoint


@dataclass(frozen=True)
class DeductionLimit:
    """The cap on deductible excess financing costs. The defaults follow article 15c of the Polish CIT Act."""

    ebitda_share: Decimal = Decimal("0.30")
    safe_harbour: Decimal = Decimal("3000000.00")
    carry_years: int = 5


def tree_totals(books: Books, as_of_dates: Sequence[datetime]) -> DataFrame:
    """Compute `own_amount`, subtree `total` and display value (`shown`) per tenant for every report tree node.

    Unlike the thin-capitalisation report, this nets credit against debit, deduplicates links and aggregates
    at every level.
    """
    template_df = books.tree_nodes.select("tree_node_id", "report_id")
    lines_df = cross_join_template(build_report_spine(books, as_of_dates), template_df)
    totals_df = lines_df.join(
        _sum_subtrees(
            _compute_own_amounts(books, as_of_dates), books, books.tree_nodes
        ),
        REPORT_LINE_KEYS,
        "left",
    )
    return totals_df.withColumns(
        {name: zero_if_null(name) for name in ("own_amount", "total", "shown")}
    )


def compute_financing_figures(
    books: Books, as_of_dates: Sequence[datetime], rules: ThinCapRules = STANDARD_RULES
) -> DataFrame:
    """Compute `excess` (financing costs less financing income) and `ebitda` per tenant and as-of date."""
    return _financing_figures_from_amounts(
        _compute_own_amounts(books, as_of_dates), books, as_of_dates, rules
    )


def _financing_figures_from_amounts(
    amounts_df: DataFrame,
    books: Books,
    as_of_dates: Sequence[datetime],
    rules: ThinCapRules,
) -> DataFrame:
    captions = {"excess": rules.caption(EXCESS), "ebitda": rules.caption(EBITDA)}
    in_report = F.col("report_id").isin(*rules.template_reports)
    roots_df = books.tree_nodes.filter(
        in_report & matches_label("description", *captions.values())
    )
    figures_df = (
        _sum_subtrees(amounts_df, books, roots_df)
        .join(roots_df, "tree_node_id")
        .groupBy(*REPORT_KEYS)
        .agg(
            *[
                total_if(matches_label("description", caption), "shown").alias(name)
                for name, caption in captions.items()
            ]
        )
    )
    all_tenants_df = build_report_spine(books, as_of_dates).join(
        figures_df, REPORT_KEYS, "left"
    )
    return all_tenants_df.withColumns({name: zero_if_null(name) for name in captions})


def rank_by_financing_cost(figures_df: DataFrame) -> DataFrame:
    """Rank tenants by excess-to-EBITDA ratio, descending. The rank is null unless EBITDA is positive."""
    ratio = F.when(
        F.col("ebitda") > 0, rounded_ratio(F.col("excess"), F.col("ebitda"), 4)
    )
    ranked_df = with_rank(
        checkpoint(figures_df.withColumn("ratio", ratio)),
        [],
        [F.isnull("ratio"), -F.col("ratio")],
        "place",
    )
    return ranked_df.selectExpr(
        "tenant_id",
        "excess",
        "ebitda",
        "ratio",
        "IF(ratio IS NULL, NULL, place) AS place",
    )


def apply_deduction_limits(
    yearly_df: DataFrame, limit: DeductionLimit = DeductionLimit()
) -> DataFrame:
    """Apply the limit per `tenant_id` and `tax_year`, using `excess` and `ebitda`. Years must be consecutive.

    The excess is deductible up to the higher of the safe harbour and a share of EBITDA. Disallowed amounts are
    carried forward until they expire, and deducted oldest first (FIFO) in later years that have headroom.

    Because amounts are both used and expired in FIFO order, two running totals determine the carryforward balance:
    the total disallowed, and the total used or expired (`gone`). Only the second needs a sequential fold over years.
    """
    zero_sql = f"CAST(0 AS {TOTAL_TYPE})"
    year_window = Window.partitionBy("tenant_id").orderBy("tax_year")

    def cumulative_disallowed(lag_years: int) -> Column:
        return zero_if_null(
            F.sum("disallowed").over(
                year_window.rangeBetween(Window.unboundedPreceding, -lag_years)
            )
        )

    ebitda_limit = (F.col("ebitda") * F.lit(limit.ebitda_share)).cast(TOTAL_TYPE)
    prior_years_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_years = F.collect_list(F.struct("headroom", "earlier", "expiring")).over(
        prior_years_window
    )
    used_or_expired_sql = f"aggregate(earlier_years, {zero_sql}, (gone, y) -> greatest(least(gone + y.headroom, y.earlier), y.expiring))"
    return (
        yearly_df.withColumn("ebitda_limit", ebitda_limit)
        .withColumn(
            "deduction_limit",
            F.greatest("ebitda_limit", F.lit(limit.safe_harbour).cast(TOTAL_TYPE)),
        )
        .selectExpr(
            "*",
            "greatest(excess - deduction_limit, 0) AS disallowed",
            "greatest(deduction_limit - greatest(excess, 0), 0) AS headroom",
        )
        .withColumns(
            {
                "earlier": cumulative_disallowed(1),
                "expiring": cumulative_disallowed(limit.carry_years),
            }
        )
        .withColumn("earlier_years", prior_years)
        .withColumn("gone", F.expr(used_or_expired_sql))
        .selectExpr(
            "*",
            "earlier - gone AS brought_forward",
            "least(earlier - gone, headroom) AS carry_used",
        )
        .selectExpr("*", "greatest(expiring - gone - carry_used, 0) AS expired")
        .selectExpr(
            "tenant_id",
            "tax_year",
            "excess",
            "ebitda",
            "ebitda_limit",
            "deduction_limit",
            "headroom",
            "greatest(excess, 0) - disallowed + carry_used AS deductible",
            "disallowed",
            "brought_forward",
            "carry_used",
            "expired",
            "brought_forward + disallowed - carry_used - expired AS carried_forward",
        )
    )


def compute_tax_limits(
    books: Books,
    years: range,
    limit: DeductionLimit = DeductionLimit(),
    rules: ThinCapRules = STANDARD_RULES,
) -> DataFrame:
    """Run `apply_deduction_limits` on the 31 December trial balances of consecutive years.

    Closing balances that exist only in the archive are included. Their historical mappings are unavailable, so they
    use the final year's mappings. Archived balances are deduplicated, keeping the latest record per account and date.
    """
    year_ends = [datetime(year, 12, 31) for year in years]
    amounts_df = _compute_own_amounts(books, year_ends)
    archive_df = books.archived_balances()
    if archive_df is not None:
        closing_df = stamped(archive_df, year_ends)
        balance_keys = ["account_id", "create_date"]
        latest_df = closing_df.groupBy(*balance_keys).agg(
            F.max("archived_balance_id").alias("archived_balance_id")
        )
        archive_only_df = latest_df.join(
            stamped(books.balances, year_ends), balance_keys, "left_anti"
        )
        side_balances_df = sum_side_balances(
            read_elements(
                closing_df.join(archive_only_df, "archived_balance_id", "left_semi"),
                BALANCE_DOCUMENTS,
            )
        )
        amounts_df = amounts_df.unionByName(
            _sum_by_node(
                _get_node_links(books, year_ends[-1:]).drop("as_of"), side_balances_df
            )
        )
    figures_df = _financing_figures_from_amounts(amounts_df, books, year_ends, rules)
    return apply_deduction_limits(
        figures_df.withColumn("tax_year", F.year("as_of")), limit
    )


def _compute_own_amounts(books: Books, as_of_dates: Sequence[datetime]) -> DataFrame:
    """Sum credit minus debit over the leaf accounts, of any type, linked to each node."""
    links_df = _get_node_links(books, as_of_dates)
    return _sum_by_node(links_df, sum_side_balances_at(books, as_of_dates, links_df))


def _get_node_links(books: Books, as_of_dates: Sequence[datetime]) -> DataFrame:
    leaves_df = filter_without_children(
        get_chart_accounts(books.accounts), ["tenant_id"], "path"
    ).select("account_id", "tenant_id")
    effective_versions_df = checkpoint(
        leaves_df.join(
            get_effective_versions(books.mapping_versions, as_of_dates), "account_id"
        )
    )
    valid_links_df = links(parse_version_elements(effective_versions_df, books)).join(
        books.tree_nodes, ["tree_node_id", "report_id"], "left_semi"
    )
    return checkpoint(
        effective_versions_df.join(
            valid_links_df.select("map_entry_id", "side", "tree_node_id").distinct(),
            "map_entry_id",
        )
    )


def _sum_by_node(links_df: DataFrame, side_balances_df: DataFrame) -> DataFrame:
    """Sum credit minus debit per node. If `links_df` has no `as_of` column, its links apply to all dates."""
    join_keys = [
        key for key in ("as_of", "account_id", "side") if key in links_df.columns
    ]
    grouped = join_summary(links_df, side_balances_df, join_keys, "inner").groupBy(
        *REPORT_LINE_KEYS
    )
    return grouped.agg(
        F.expr(f"sum(IF(side = '{CREDIT}', balance, -balance)) AS amount")
    )


def _sum_subtrees(
    amounts_df: DataFrame, books: Books, roots_df: DataFrame
) -> DataFrame:
    """Compute `own_amount`, `total` and `shown` for each subtree root, omitting subtrees with no amounts."""
    nodes_df, roots_df = (
        df.withColumn("path", paths.valid_path_or_null("report_node"))
        for df in (books.tree_nodes, roots_df)
    )
    standalone_roots_df = roots_df.filter("path IS NULL OR report_id IS NULL")
    members_df = (
        join_subtree_members(roots_df, nodes_df, ["report_id"], "tree_node_id", "path")
        .union(
            standalone_roots_df.selectExpr("tree_node_id AS head_id", "tree_node_id")
        )
        .join(roots_df.selectExpr("tree_node_id AS head_id", "is_negative"), "head_id")
    )
    return (
        amounts_df.join(members_df, "tree_node_id")
        .groupBy(*REPORT_KEYS, "head_id")
        .agg(
            F.expr("sum(amount) FILTER (WHERE tree_node_id = head_id) AS own_amount"),
            F.expr("sum(amount) AS total"),
            F.expr("sum(IF(is_negative, -amount, amount)) AS shown"),
        )
        .withColumnRenamed("head_id", "tree_node_id")
    )
