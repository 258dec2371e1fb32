"""Entity resolution and payment delay statistics for counterparties."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_date_prefix
from ledgerspark.operators.components import connected_components, edges_by_shared_key
from ledgerspark.operators.joins import join_summary
from ledgerspark.operators.medians import value_counts
from ledgerspark.operators.similarity import find_similar_pairs
from ledgerspark.plans.settlements.items import RECEIVABLE, get_normalized_items
from ledgerspark.sources.scratch import checkpoint

INVOICE_KEYS = ["tenant_id", "counterparty", "item_id"]


def resolve_identities(reports: DataFrame) -> DataFrame:
    """Group each tenant's counterparty (code, name) pairs into identities, linking pairs that share either value.

    Links are transitive at any depth: an identity is a connected component, labelled with its smallest code.
    """
    named_items = get_normalized_items(reports).filter(
        "symbol <> '' AND kontrahent <> ''"
    )
    pairs = named_items.selectExpr(
        "tenant_id", "symbol", "kontrahent AS counterparty"
    ).distinct()
    nodes = checkpoint(pairs.withColumn("node", F.monotonically_increasing_id()))
    labels = nodes.unpivot(
        ["tenant_id", "node"], ["symbol", "counterparty"], "kind", "label"
    )
    components = connected_components(
        edges_by_shared_key(labels, "node", ["tenant_id", "kind", "label"])
    )
    members = checkpoint(
        nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    summaries = members.groupBy("component").agg(
        F.min("symbol").alias("identity_symbol"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.count_distinct("counterparty").alias("name_count"),
    )
    return join_summary(members, summaries, ["component"], "inner").drop(
        "node", "component"
    )


def find_similar_names(
    reports: DataFrame, threshold: Decimal = Decimal("0.7")
) -> DataFrame:
    """Find all pairs of a tenant's counterparty names whose trigram similarity suggests a misspelling."""
    pairs = find_similar_pairs(
        get_normalized_items(reports), "tenant_id", "kontrahent", threshold
    )
    return pairs.withColumnsRenamed({"first": "name_a", "second": "name_b"})


def get_dated_receivables(reports: DataFrame) -> DataFrame:
    """Return each occurrence of a receivable with a valid `due_date`, and its `delay` in days if settled."""
    return (
        get_normalized_items(reports)
        .filter(
            f"typ_rozrachunku = '{RECEIVABLE}' AND id IS NOT NULL AND kontrahent <> ''"
        )
        .withColumnsRenamed({"kontrahent": "counterparty", "id": "item_id"})
        .withColumn("due_date", parse_date_prefix("termin_platnosci"))
        .filter("due_date IS NOT NULL")
        .withColumn(
            "delay", F.datediff(parse_date_prefix("data_rozliczenia"), "due_date")
        )
    )


def compute_payment_delays(reports: DataFrame) -> DataFrame:
    """Compute payment delay statistics per customer, counting each invoice once with its maximum reported delay."""
    customer_keys = ["tenant_id", "counterparty"]
    invoices = (
        get_dated_receivables(reports)
        .groupBy(*INVOICE_KEYS)
        .agg(F.max("delay").alias("delay"))
    )
    return (
        value_counts(invoices.filter("delay IS NOT NULL"), customer_keys, "delay")
        .groupBy(*customer_keys)
        .agg(
            F.expr("sum(frequency) AS invoice_count"),
            F.expr("sum(IF(delay > 0, frequency, 0)) AS late_count"),
            F.expr("sum(delay * frequency) / sum(frequency) AS mean_delay"),
            F.expr("max(delay) FILTER (WHERE is_median) AS median_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )
