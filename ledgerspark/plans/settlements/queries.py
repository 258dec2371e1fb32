"""Settlement queries, each run against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.settlements import (
    analysis,
    bank_links,
    counterparties,
    jobs,
    matching,
    report,
)
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the settlement job for every timestamp, returning one sorted, deduplicated JSON report per run."""
    return jobs.run_settlement_report(
        Books(spark, folder), new_scratch_path(spark, "settlement-report")
    )


def settlement_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every successfully parsed item of the source reports as typed columns."""
    return jobs.load_items(
        Books(spark, folder), new_scratch_path(spark, "settlement-items")
    )


def settlement_item_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all reports into a table of latest item states, using two batches in arrival order."""
    return jobs.merge_item_states(
        Books(spark, folder), new_scratch_path(spark, "item-states"), batches=2
    ).read()


def settlement_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's merged reports as ranked rows."""
    return report.build_report_rows(Books(spark, folder).reports)


def settlement_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find item ids with conflicting versions in a snapshot, and list the fields that differ."""
    return analysis.find_conflicts(Books(spark, folder).reports)


def settlement_balance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose amounts are inconsistent or differ from the ledger."""
    return analysis.check_balances(Books(spark, folder).reports)


def settlement_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each snapshot's open receivables and payables by ageing bucket."""
    return analysis.ageing(Books(spark, folder).reports)


def receivable_loss_allowance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tenant's allowance for doubtful receivables from historical rates per ageing bucket."""
    return analysis.estimate_loss_allowance(Books(spark, folder).reports)


def counterparty_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Net receivables against payables by counterparty and currency to propose set-offs."""
    return analysis.compute_net_positions(Books(spark, folder).reports)


def top_overdue_debtors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's three largest overdue debtors."""
    return analysis.top_overdue_debtors(Books(spark, folder).reports)


def settlement_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find items that were added, removed or changed between consecutive snapshots."""
    return analysis.diff_snapshots(Books(spark, folder).reports)


def counterparty_payment_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and maximum payment delay for each customer."""
    return counterparties.compute_payment_delays(Books(spark, folder).reports)


def counterparty_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group the codes and name variants that refer to the same counterparty."""
    return counterparties.resolve_identities(Books(spark, folder).reports)


def similar_counterparty_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of a tenant's counterparty names that are probably misspellings of each other."""
    return counterparties.find_similar_names(Books(spark, folder).reports)


def payables_bank_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payables with the bank payments that reference their invoice numbers."""
    return bank_links.reconcile_payables_with_bank(Books(spark, folder))


def open_items_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unrealised exchange differences on the open foreign-currency items of every snapshot."""
    return bank_links.revalue_open_items(Books(spark, folder))


def unreferenced_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Propose matching open payables for bank lines without an invoice number, including instalments and batch payments."""
    return matching.propose_matches(Books(spark, folder))
