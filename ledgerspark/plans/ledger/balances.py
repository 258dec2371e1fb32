"""Parse trial balance JSON documents into typed rows and reconcile balances across the hierarchy and over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import timestamp_ntz_literal
from ledgerspark.functions.money import total
from ledgerspark.operators.documents import good, read_elements
from ledgerspark.operators.hierarchy import sum_descendants, filter_without_descendants
from ledgerspark.operators.history import get_latest_as_of
from ledgerspark.operators.joins import semi_join, join_summary, make_key_filter
from ledgerspark.operators.ordered import running_max, with_preceding_aggregates
from ledgerspark.plans.ledger.chart import get_chart_accounts
from ledgerspark.plans.ledger.rules import CREDIT, DEBIT
from ledgerspark.sources.books import Books
from ledgerspark.sources.schemas import BALANCE_DOCUMENTS
from ledgerspark.sources.scratch import checkpoint

# Maps each trial balance column to the document field it sums.
FIGURES = {
    "debit_turnover": "obroty_wn",
    "credit_turnover": "obroty_ma",
    "debit_balance": "saldo_wn",
    "credit_balance": "saldo_ma",
}


def stamped(balances: DataFrame, as_of_dates: Sequence[datetime]) -> DataFrame:
    """Return rows that have an account ID and a `create_date` exactly matching one of the given timestamps."""
    matches_timestamp = F.col("create_date").isin(
        [timestamp_ntz_literal(as_of) for as_of in as_of_dates]
    )
    return balances.filter(matches_timestamp & F.isnotnull("account_id"))


def parse_balance_elements(balances: DataFrame, documents: DataFrame) -> DataFrame:
    """Join balance rows to their parsed document elements, including invalid ones.

    Only referenced documents are parsed, once each, regardless of how many rows share them.
    """
    referenced_documents = make_key_filter(balances, "amount_payload_id")(documents)
    return balances.join(
        read_elements(referenced_documents, BALANCE_DOCUMENTS), "amount_payload_id"
    )


def parse_balance_elements_at(
    books: Books, as_of_dates: Sequence[datetime], accounts: DataFrame | None = None
) -> DataFrame:
    """Parse balance elements at exactly the given timestamps, optionally filtered to `accounts`."""
    balances = stamped(books.balances, as_of_dates)
    balances = (
        balances if accounts is None else semi_join(balances, accounts, ["account_id"])
    )
    return parse_balance_elements(balances, books.balance_documents)


def parse_all_balance_elements(books: Books) -> DataFrame:
    """Parse balance elements for all timestamps. Nearly all documents are needed, so parsing precedes the join."""
    return get_dated_balances(books).join(
        read_elements(books.balance_documents, BALANCE_DOCUMENTS), "amount_payload_id"
    )


def unpivot_by_side(elements: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the debit and credit balances of valid elements into `side` and `balance`, dropping null balances."""
    side_columns = [F.col("saldo_wn").alias(DEBIT), F.col("saldo_ma").alias(CREDIT)]
    return elements.unpivot(list(id_columns), side_columns, "side", "balance").filter(
        "balance IS NOT NULL"
    )


def get_side_balances(elements: DataFrame) -> DataFrame:
    """Return one row per valid element and side with a non-zero balance, renaming `create_date` to `as_of`."""
    valid_elements = good(elements).withColumnRenamed("create_date", "as_of")
    return unpivot_by_side(valid_elements, ["as_of", "account_id"]).filter(
        "balance <> 0"
    )


def sum_side_balances(elements: DataFrame) -> DataFrame:
    """Sum the output of `get_side_balances` by timestamp, account and side."""
    return (
        get_side_balances(elements)
        .groupBy("as_of", "account_id", "side")
        .agg(F.sum("balance").alias("balance"))
    )


def sum_side_balances_at(
    books: Books, as_of_dates: Sequence[datetime], accounts: DataFrame | None = None
) -> DataFrame:
    """Apply `sum_side_balances` at exactly the given timestamps, optionally filtered to `accounts`."""
    return sum_side_balances(parse_balance_elements_at(books, as_of_dates, accounts))


def get_dated_balances(books: Books) -> DataFrame:
    """Return balance rows with a non-null account ID and timestamp."""
    return books.balances.filter("account_id IS NOT NULL AND create_date IS NOT NULL")


def sum_by_account(elements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum valid elements by known account and exact timestamp, without deduplicating rows."""
    totals = good(elements).groupBy("account_id", "create_date")
    totals = totals.agg(
        F.count("*").alias("element_count"),
        *[total(field).alias(name) for name, field in FIGURES.items()]
    )
    return totals.join(accounts, "account_id").select(
        "account_id", "create_date", "tenant_id", "element_count", *FIGURES
    )


def trial_balance(books: Books) -> DataFrame:
    """Compute turnovers and balances for each account and timestamp."""
    return sum_by_account(parse_all_balance_elements(books), books.accounts)


def roll_up_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare each account's stored net balance with the sum of its leaf descendants at each timestamp."""
    net_balances = checkpoint(
        balances.selectExpr(
            "account_id", "create_date", "debit_balance - credit_balance AS stored_net"
        )
    )
    account_nodes = (
        get_chart_accounts(accounts)
        .filter("path IS NOT NULL")
        .select("account_id", "tenant_id", "node")
    )
    leaf_balances = net_balances.join(
        filter_without_descendants(account_nodes, ["tenant_id"], "node"), "account_id"
    )
    subtree_totals = sum_descendants(
        leaf_balances,
        ["tenant_id", "create_date"],
        "node",
        leaf_count=F.lit(1),
        rolled_net=F.col("stored_net"),
    )
    return (
        join_summary(account_nodes, subtree_totals, ["tenant_id", "node"], "inner")
        .join(net_balances, ["account_id", "create_date"], "left")
        .drop("node")
        .withColumn("difference", F.col("stored_net") - F.col("rolled_net"))
    )


def compute_movements(balances: DataFrame) -> DataFrame:
    """Compute each account's net balance change since its previous timestamp and the part not explained by turnover."""
    net_amounts = checkpoint(
        balances.selectExpr(
            "account_id",
            "create_date",
            "debit_balance - credit_balance AS net_balance",
            "debit_turnover - credit_turnover AS net_turnover",
        )
    )
    previous_record = running_max(F.struct("create_date", "net_balance"))
    return (
        with_preceding_aggregates(
            net_amounts, ["account_id"], ["create_date"], previous=previous_record
        )
        .selectExpr(
            *net_amounts.columns,
            "previous.create_date AS previous_date",
            "net_balance - previous.net_balance AS movement"
        )
        .withColumn("unexplained", F.col("movement") - F.col("net_turnover"))
    )


def carried_forward(balances: DataFrame, as_of_dates: Sequence[datetime]) -> DataFrame:
    """Forward-fill each account's latest balance to each as-of date, flagging exact timestamp matches."""
    latest = get_latest_as_of(
        balances,
        "account_id",
        "create_date",
        "create_date",
        ["debit_balance", "credit_balance"],
        as_of_dates,
    )
    return latest.withColumnRenamed("create_date", "source_date").withColumn(
        "is_exact", F.expr("source_date = as_of")
    )
