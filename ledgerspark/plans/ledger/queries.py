"""Ledger queries that read a directory of input tables and cover all tenants using the standard rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import month_ends
from ledgerspark.plans.ledger import (
    balances,
    chart,
    jobs,
    mappings,
    review,
    tax,
    thin_cap,
)
from ledgerspark.plans.ledger.rules import YEAR, YEAR_END
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path, checkpoint


def thin_cap_report(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Run the thin-capitalisation job and return one JSON report per tenant, with control totals."""
    reports = jobs.run_thin_cap_report(
        Books(spark, input_dir), new_scratch_path(spark, "thin-cap-report"), as_of
    )
    return reports.drop("as_of")


def leaf_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the leaf profit-and-loss accounts in each tenant's chart."""
    return chart.leaf_accounts(Books(spark, input_dir).accounts)


def account_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each tenant's chart of accounts with hierarchy attributes."""
    return chart.outline(Books(spark, input_dir).accounts)


def current_mapping_versions(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each account's effective mapping version and whether it was backdated."""
    return mappings.get_current_versions(
        Books(spark, input_dir).mapping_versions, as_of
    )


def mapping_validity_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the validity interval of each mapping version."""
    return jobs.store_mapping_history(
        Books(spark, input_dir), new_scratch_path(spark, "mapping-history")
    )


def account_mappings(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the report nodes that each leaf account's debit and credit balances map to."""
    links = mappings.get_account_links(Books(spark, input_dir), [as_of])
    return links.select("tenant_id", "account_id", "report_id", "tree_node_id", "side")


def account_side_balances(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the trial balance at exactly `as_of`, unpivoted into debit and credit rows."""
    books = Books(spark, input_dir)
    elements = balances.parse_balance_elements(
        balances.stamped(books.balances, [as_of]), books.balance_documents
    )
    return balances.get_side_balances(elements).drop("as_of")


def thin_cap_positions(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Stage and return each account's negated balances by mapped report node."""
    return jobs.stage_positions(
        Books(spark, input_dir), new_scratch_path(spark, "thin-cap-positions"), as_of
    ).drop("as_of")


def thin_cap_template_rows(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each tenant's report template with account rows, subtotals and empty lines."""
    books = Books(spark, input_dir)
    return thin_cap.template_rows(
        checkpoint(thin_cap.positions(books, [as_of])), books, [as_of]
    ).drop("as_of")


def thin_cap_rollup(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return report lines with top-level values rolled up from their calculation subtrees."""
    books = Books(spark, input_dir)
    return thin_cap.rollup(
        checkpoint(thin_cap.positions(books, [as_of])), books, [as_of]
    ).drop("as_of")


def thin_cap_lines(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return report lines with position numbers, captions, signs and tree order."""
    books = Books(spark, input_dir)
    lines = thin_cap.report_lines(
        checkpoint(thin_cap.positions(books, [as_of])), books, [as_of]
    )
    return thin_cap.rank_report_lines(lines).drop("as_of")


def thin_cap_history(
    spark: SparkSession, input_dir: str, year: int = YEAR, months_per_commit: int = 6
) -> DataFrame:
    """Write and return report lines for each month-end, using the mappings effective on that date."""
    books = Books(spark, input_dir)
    output_dir = new_scratch_path(spark, "thin-cap-history")
    return jobs.backfill_thin_cap(
        books, output_dir, month_ends(year), days_per_commit=months_per_commit
    ).read()


def unmapped_balances(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return profit-and-loss balances omitted from the report, with the reason for each."""
    return review.unmapped_balances(Books(spark, input_dir), as_of)


def mapping_restatement(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Compute how mapping changes made after the report date would affect the reported amounts."""
    return review.compute_restatement(Books(spark, input_dir), as_of)


def ledger_input_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return data quality issues in charts, mappings and balances."""
    return jobs.run_input_checks(
        Books(spark, input_dir), new_scratch_path(spark, "ledger-checks")
    )


def trial_balance_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the typed trial balance for all timestamps."""
    return jobs.load_trial_balance(
        Books(spark, input_dir), new_scratch_path(spark, "trial-balance")
    ).read()


def trial_balance_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up leaf balances at each timestamp and compare them with the stored parent balances."""
    books = Books(spark, input_dir)
    return balances.roll_up_balances(balances.trial_balance(books), books.accounts)


def trial_balance_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each account's balance change between timestamps with its reported turnover."""
    return balances.compute_movements(balances.trial_balance(Books(spark, input_dir)))


def balances_carried_forward(
    spark: SparkSession, input_dir: str, year: int = YEAR
) -> DataFrame:
    """Forward-fill account balances to each month-end, flagging whether the timestamp matches exactly."""
    return balances.carried_forward(
        balances.trial_balance(Books(spark, input_dir)), month_ends(year)
    )


def report_tree_totals(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return all report trees with net balances and full totals at every level."""
    return tax.tree_totals(Books(spark, input_dir), [as_of]).drop("as_of")


def financing_cost_ranking(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Rank tenants by excess financing costs relative to EBITDA."""
    return tax.rank_by_financing_cost(
        tax.compute_financing_figures(Books(spark, input_dir), [as_of])
    )


def thin_cap_tax_limit(
    spark: SparkSession, input_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute each tenant's financing cost deduction limit, disallowed amount and carry-forward for a year.

    Amounts are brought forward from all earlier years within the carry-forward period.
    """
    years = range(year - tax.DeductionLimit().carry_years, year + 1)
    return tax.compute_tax_limits(Books(spark, input_dir), years).filter(
        f"tax_year = {year}"
    )
