"""Group statement lines into purchase cases: re-imports, instalments, duplicate payments and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.components import connected_components, edges_by_shared_key
from ledgerspark.operators.joins import join_summary, union_all
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint

OWNER = ["level", "owner"]
INVOICE = ["creditor_id", "document"]
FEW_CREDITORS = 16


def linked_payment_groups(books: Books) -> DataFrame:
    """Return each line with its group id (the group's minimum line id) and group size.

    Lines are linked if they share an external id, or both a creditor and a document number. Each group is a
    connected component of these links. Imports of the same transaction are first aggregated into one node, so the
    graph contains only transactions that share an invoice with another.
    """
    ids = repartition_small_input(
        books.lines.select("line_id", "external_id"), "line_id"
    )
    imports = join_summary(
        ids,
        ids.groupBy("external_id").agg(F.min("line_id").alias("node")),
        ["external_id"],
    )
    lines = checkpoint(imports.withColumn("node", F.coalesce("node", "line_id")))

    edges = edges_by_shared_key(
        checkpoint(_get_transaction_invoices(books, lines)), "node", INVOICE
    )
    labelled = join_summary(lines, connected_components(edges), ["node"])
    members = checkpoint(
        labelled.selectExpr("line_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("line_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"], "inner").drop("component")


def _get_transaction_invoices(books: Books, lines: DataFrame) -> DataFrame:
    """Return the (creditor, document number) pairs that occur on any line of each transaction.

    A document number's owner is the line for an accountant note and the transaction for a key-account note; creditors
    apply at both levels. Both sides are deduplicated per owner, so repeated notes and imports cause no join fan-out.
    """
    notes = books.accountant_notes.join(lines, "line_id")
    creditors = notes.filter("creditor_id IS NOT NULL").selectExpr(
        "node",
        "creditor_id",
        "stack(2, 'line', line_id, 'transaction', node) AS (level, owner)",
    )
    line_documents = books.accountant_notes.select(
        F.lit("line"), "line_id", normalize_text("document_number")
    )
    transactions = books.key_account_notes.join(
        lines.filter("line_id = node"), "external_id"
    )
    transaction_documents = transactions.select(
        F.lit("transaction"), "node", normalize_text("number_of_document")
    )
    documents = (
        line_documents.union(transaction_documents)
        .toDF(*OWNER, "document")
        .filter("document <> ''")
    )
    return _find_linking_invoices(
        checkpoint(creditors.distinct()), documents.distinct()
    )


def _find_linking_invoices(creditors: DataFrame, documents: DataFrame) -> DataFrame:
    """Pair each owner's creditors with its documents, avoiding the full cross product for hot owners.

    An invoice creates a link only if another owner has it too. A hot owner (one with many creditors) therefore has its
    documents matched against the regular owners' invoices, and only those shared with another hot owner are expanded.
    For that expansion, one representative creditor or document per distinct set of hot owners is enough.
    """

    def join_creditors(owner_documents: DataFrame) -> DataFrame:
        return join_summary(owner_documents, creditors, OWNER, "inner").select(
            "node", *INVOICE
        )

    hot_owners = (
        creditors.groupBy(*OWNER).count().filter(F.col("count") > FEW_CREDITORS)
    )
    if hot_owners.isEmpty():
        return join_creditors(documents)
    hot_documents = join_summary(documents, hot_owners, OWNER, "left_semi")
    regular_invoices = checkpoint(
        join_creditors(join_summary(documents, hot_owners, OWNER, "left_anti"))
    )
    candidates = join_summary(
        hot_documents,
        regular_invoices.select(*INVOICE).distinct(),
        ["document"],
        "inner",
    )
    matched_invoices = candidates.join(creditors, [*OWNER, "creditor_id"]).select(
        "node", *INVOICE
    )
    hot_creditors = _deduplicate_by_owner_set(
        join_summary(creditors, hot_owners, OWNER, "left_semi"), "creditor_id"
    )
    shared_invoices = (
        _deduplicate_by_owner_set(hot_documents, "document")
        .join(hot_creditors, OWNER)
        .select("node", *INVOICE)
    )
    return union_all([regular_invoices, matched_invoices, shared_invoices])


def _deduplicate_by_owner_set(df: DataFrame, item_col: str) -> DataFrame:
    """Keep the rows of one item per distinct set of two or more owners, identifying each set by a 128-bit digest."""
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), *OWNER)).alias(f"owners_{seed}")
        for seed in (0, 1)
    ]
    shared_items = (
        df.groupBy(item_col)
        .agg(F.count("*").alias("owners"), *digest)
        .filter("owners > 1")
    )
    representatives = shared_items.groupBy("owners_0", "owners_1").agg(
        F.min(item_col).alias(item_col)
    )
    return join_summary(df, representatives, [item_col], "left_semi")
