"""Training jobs that define the labels and features for each model."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import matches_label
from ledgerspark.operators.joins import join_summary
from ledgerspark.plans.learning.models import (
    forecast_by_medians,
    learning_set,
    score_flag,
    suggest_labels,
    words,
)
from ledgerspark.plans.ledger.chart import leaf_accounts
from ledgerspark.plans.ledger.mappings import get_account_links
from ledgerspark.plans.postings.combinations import with_lookups
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.plans.settlements.counterparties import (
    INVOICE_KEYS,
    get_dated_receivables,
)
from ledgerspark.sources.books import Books


def suggest_cost_accounts(books: Books, output: str) -> DataFrame:
    """Predict a cost account for every line, using the account of each line's largest split as the label."""
    splits = books.splits.filter(
        "cost_account_id IS NOT NULL AND position_amount IS NOT NULL"
    )
    largest_split_account = F.expr(
        "min(struct(-abs(position_amount), cost_account_id)).cost_account_id AS actual_account_id"
    )
    examples = books.lines.join(
        splits.groupBy("line_id").agg(largest_split_account), "line_id", "left"
    ).withColumns(
        {
            "learning_set": learning_set("actual_account_id", "line_id"),
            "tokens": words("description"),
        }
    )
    return suggest_labels(
        examples, "line_id", "actual_account_id", "suggested_account_id", output
    )


def score_private_expenses(
    books: Books, output: str, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Predict the probability that each line is a private expense, using labels from the key-account notes.

    The train/test split is keyed on `external_id` to prevent label leakage from re-imported lines.
    """
    is_private = F.when(matches_label("expenditure_type", *rules.private_types), True)
    is_private = is_private.when(
        matches_label("expenditure_type", rules.business_type), False
    )
    notes = with_lookups(books.key_account_notes, books, "expenditure_type")
    labels = notes.groupBy("external_id").agg(F.max(is_private).alias("is_private"))
    examples = join_summary(books.lines, labels, ["external_id"]).withColumns(
        {
            "learning_set": learning_set("is_private", "external_id"),
            "tokens": F.concat(words("description"), _context_tokens()),
        }
    )
    return score_flag(examples, "line_id", "is_private", output)


def suggest_mappings(books: Books, output: str, as_of: datetime) -> DataFrame:
    """Predict a report node for every leaf account, training on the mapped accounts of all tenants.

    Features are the account name tokens and the symbol segments, each tagged with its position. The
    first segment identifies the account's group in the standard chart of accounts.
    """
    labels = (
        get_account_links(books, [as_of])
        .groupBy("account_id")
        .agg(F.min("tree_node_id").alias("actual_node_id"))
    )
    segments = F.expr(
        r"regexp_extract_all(lower(coalesce(symbol, '')), r'[\p{L}\d]+', 0)"
    )
    tokens = F.concat(
        words("account_name"),
        F.transform(segments, lambda segment, index: F.concat_ws("=", index, segment)),
    )
    examples = (
        leaf_accounts(books.accounts)
        .join(labels, "account_id", "left")
        .withColumns(
            {
                "learning_set": learning_set("actual_node_id", "account_id"),
                "tokens": tokens,
            }
        )
    )
    return suggest_labels(
        examples, "account_id", "actual_node_id", "suggested_node_id", output
    )


def forecast_payment_delays(books: Books, output: str) -> DataFrame:
    """Forecast each receivable's payment delay in days from the customer's other invoices.

    Customers are matched by both name and code, since either may be misspelt or changed.
    """
    by_invoice = get_dated_receivables(books.reports).groupBy(*INVOICE_KEYS)
    examples = by_invoice.agg(
        F.min("symbol").alias("symbol"), F.max("delay").alias("actual_delay")
    )
    examples = examples.withColumn(
        "learning_set", learning_set("actual_delay", "item_id")
    )
    grouping_levels = [
        ["tenant_id"],
        ["tenant_id", "counterparty"],
        ["tenant_id", "symbol"],
    ]
    forecasts = forecast_by_medians(
        examples, grouping_levels, "actual_delay", "predicted_delay", output
    )
    return forecasts.select(
        *INVOICE_KEYS, "learning_set", "actual_delay", "predicted_delay"
    )


def _context_tokens() -> Column:
    """Build feature tokens for the employee, weekday, currency and log-scale amount bucket."""
    feature_exprs = {
        "employee": "lower(rtrim(account_number))",
        "weekday": "weekday(payment_date)",
        "currency": "lower(rtrim(original_currency))",
        "magnitude": "floor(log2(abs(amount) + 1)) * sign(amount)",
    }
    return F.array(
        *[
            F.expr(f"concat_ws('=', '{name}', {expr})")
            for name, expr in feature_exprs.items()
        ]
    )
