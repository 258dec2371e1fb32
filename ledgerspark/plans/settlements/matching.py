"""Propose matches between open payables and bank lines that have no assigned invoice number.

Six rules are applied, in descending order of confidence:

    quoted_number    the bank description contains the invoice number, and only one open payable has that number
    same_amount      one payment equals the outstanding amount of one payable
    invoiced_amount  one payment equals the full amount of an invoice recorded as partly settled
    instalments      payments to one supplier within two calendar months sum to one of its payables
    batch_payment    one payment equals a tenant's total payables to a supplier, or the total due in one month
    first_half       one payment is half of an unpaid invoice, the first of two instalments

Amounts must match to the cent in the same currency, with the payment made between the invoice date and a grace
period after the due date. A match is proposed only if neither side has another candidate, and each line and payable
is matched under at most one rule. Candidates are counted rather than joined pairwise, so common amounts do not cause
a join explosion.

Multi-row sums are prone to false positives, so instalments and batch payments also require the supplier's full name
in the bank description. Amount matches are rejected if the description names another supplier or invoice. A single
amount can still match by chance and needs manual review; `name_agrees` shows whether the supplier is named.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_date_prefix
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.functions.text import normalize_text, has_text, empty_if_null
from ledgerspark.operators.joins import semi_join, join_summary, anti_join
from ledgerspark.operators.ordered import running_sum, with_preceding_aggregates
from ledgerspark.plans.bank.statements import first_imports
from ledgerspark.plans.settlements.bank_links import get_latest_payables
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import checkpoint

MATCH_RULES = [
    "quoted_number",
    "same_amount",
    "invoiced_amount",
    "instalments",
    "batch_payment",
    "first_half",
]

# Polish letters with the ASCII equivalents that banks use, and the legal-form suffixes of company names.
_ACCENTED = "ąćęłńóśźż"
_UNACCENTED = "acelnoszz"
_LEGAL_FORM_PATTERN = "( (sp z o o|sp k|sp j|sp p|s k a|s a|s c))+$"
# Matches the start of an invoice number, such as fv/1234 or f-1234.
_INVOICE_NUMBER_PATTERN = r"\p{L}[/-]\d{3}"


def propose_matches(
    books: Books, grace_days: int = 30, max_term_days: int = 120
) -> DataFrame:
    """Return one row per proposed pair of statement line and payable, with the `rule` and the `matched_amount`.

    Amounts are allocated to a payment's oldest invoice first, and from an invoice's earliest payment first, so the
    matched total never exceeds either side. Pairs with no allocated amount are dropped. The payment window runs from
    the invoice date to `grace_days` after the due date; a missing date is derived from the other using `max_term_days`.
    """
    payables = checkpoint(_get_open_payables(books, grace_days, max_term_days))
    payments = checkpoint(
        _with_payee(checkpoint(_get_unreferenced_payments(books)), payables)
    )
    candidates = _match_by_quoted_number(payments, payables).unionByName(
        _match_by_amount(payments, payables)
    )
    candidates = checkpoint(
        candidates.join(payments.drop("currency"), "line_id").join(payables, "payable")
    )
    matches = checkpoint(
        _drop_competing_matches(
            anti_join(candidates, _find_description_conflicts(candidates), ["proposal"])
        )
    )
    matches = matches.withColumn("matched_amount", F.least("paid", "outstanding"))
    matches = _cap_matched_amounts(matches, "paid", "line_id", ["due_date", "document"])
    matches = _cap_matched_amounts(
        matches, "outstanding", "payable", ["paid_on", "line_id"]
    )
    return matches.filter("matched_amount > 0").selectExpr(
        *"line_id tenant_id item_id document counterparty rule currency paid outstanding matched_amount".split(),
        "datediff(paid_on, due_date) AS days_after_due",
        "coalesce(payee = supplier, false) AS name_agrees",
    )


def _get_unreferenced_payments(books: Books) -> DataFrame:
    """Return deduplicated outgoing payments where no note on any import of the transaction references an invoice."""
    referenced_lines = semi_join(
        books.lines,
        books.accountant_notes.filter(has_text("document_number")),
        ["line_id"],
    )
    referenced_transactions = books.key_account_notes.filter(
        has_text("number_of_document")
    ).select("external_id")
    lines = anti_join(books.lines, referenced_lines, ["line_id"])
    lines = anti_join(
        lines,
        referenced_transactions.union(referenced_lines.select("external_id")),
        ["external_id"],
    )
    payments = lines.filter(
        "original_currency_amount > 0 AND payment_date IS NOT NULL"
    ).select(
        "line_id",
        "external_id",
        F.to_date("payment_date").alias("paid_on"),
        F.col("original_currency_amount").alias("paid"),
        empty_if_null(normalize_text("original_currency")).alias("currency"),
        normalize_text("account_number").alias("employee"),
        normalize_text("description").alias("description"),
    )
    return first_imports(payments.withColumn("copies", F.lit(1))).drop(
        "external_id", "copies"
    )


def _tokenize_unaccented(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, _ACCENTED, _UNACCENTED), F.lit(r"[\p{L}\d]+"), 0
    )


def _with_payee(payments: DataFrame, payables: DataFrame) -> DataFrame:
    """Add `payee`: the longest supplier name in the description by word count, or null on a tie or no match."""
    suppliers = payables.selectExpr("supplier AS payee").filter("payee <> ''")
    max_name_words = suppliers.agg(F.max(F.size(F.split("payee", " ")))).first()[0] or 1
    ngrams = (
        payments.select(
            "line_id",
            F.explode(F.array(_tokenize_unaccented("description"))).alias("words"),
        )
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_name_words}, size(words) - place))) AS length",
        )
        .selectExpr(
            "line_id",
            "length",
            "array_join(slice(words, place + 1, length), ' ') AS payee",
        )
    )
    longest_matches = (
        semi_join(ngrams, suppliers, ["payee"])
        .groupBy("line_id")
        .agg(
            F.expr("max(struct(length, payee)).payee AS payee"),
            F.expr("min(struct(-length, payee)).payee AS rival"),
        )
    )
    return payments.join(
        longest_matches.filter("payee = rival").drop("rival"), "line_id", "left"
    )


def _get_open_payables(books: Books, grace_days: int, max_term_days: int) -> DataFrame:
    """Return one row per open invoice, with a surrogate key and the bounds of its payment window."""
    return (
        get_latest_payables(books)
        .filter("do_rozliczenia > 0")
        .withColumnsRenamed(
            {"id": "item_id", "numer": "document", "kontrahent": "counterparty"}
        )
        .groupBy(
            "tenant_id",
            "item_id",
            "document",
            "counterparty",
            empty_if_null("do_rozliczenia_waluta").alias("currency"),
        )
        .agg(
            F.max("do_rozliczenia").alias("outstanding"),
            F.max("kwota_faktury").alias("invoiced"),
            F.min(parse_date_prefix("data_faktury")).alias("issue_date"),
            F.max(parse_date_prefix("termin_platnosci")).alias("due_date"),
        )
        .withColumn(
            "supplier",
            F.regexp_replace(
                F.array_join(_tokenize_unaccented("counterparty"), " "),
                _LEGAL_FORM_PATTERN,
                "",
            ),
        )
        .selectExpr(
            "*",
            f"coalesce(issue_date, due_date - {max_term_days}) AS first_day",
            f"coalesce(due_date, issue_date + {max_term_days}) + {grace_days} AS last_day",
            "monotonically_increasing_id() AS payable",
        )
    )


def _match_by_quoted_number(payments: DataFrame, payables: DataFrame) -> DataFrame:
    tokens = payments.selectExpr(
        "*", r"explode(array_distinct(split(description, r'[\s,;]+'))) AS document"
    )
    unique_invoices = (
        payables.filter("document RLIKE '[0-9]'")
        .groupBy("document", "currency")
        .agg(
            F.count("*").alias("candidates"),
            F.min("payable").alias("payable"),
            F.min("issue_date").alias("issue_date"),
        )
        .filter("candidates = 1")
    )
    return (
        join_summary(tokens, unique_invoices, ["document", "currency"], "inner")
        .filter("issue_date IS NULL OR issue_date <= paid_on")
        .selectExpr(
            "'quoted_number' AS rule",
            "'quoted_number' AS proposal",
            "line_id",
            "payable",
        )
    )


def _match_by_amount(payments: DataFrame, payables: DataFrame) -> DataFrame:
    """Match bundles (groups of one or more rows) by amount, then expand each match to its member rows."""
    # Use two sets of two-month windows, offset by one month, so any two consecutive months share a window.
    window_exprs = [
        f"(year(paid_on) * 12 + month(paid_on) + {offset}) div 2" for offset in (0, 1)
    ]
    groupings = [
        *window_exprs,
        *[f"employee, round(paid), {window_expr}" for window_expr in window_exprs],
    ]
    payment_members = _assign_bundles(payments, "line_id", "payee", groupings)
    payable_members = _assign_bundles(
        payables, "payable", "supplier", ["tenant_id", "tenant_id, last_day(due_date)"]
    )

    payment_bundles = _compute_bundle_totals(
        payment_members, "line_id", "paid", "paid_on"
    )
    payment_bundles = _expand_by_match_rule(
        checkpoint(payment_bundles),
        ["same_amount", "invoiced_amount", "batch_payment", "first_half"],
        "instalments",
    )
    payable_bundles = _compute_bundle_totals(
        payable_members, "payable", "outstanding", "first_day", "last_day"
    )
    payable_bundles = _expand_by_match_rule(
        payable_bundles, ["same_amount", "instalments"], "batch_payment"
    )
    alternative_amounts = payables.selectExpr(
        "*",
        "string(payable) AS bundle",
        "'' AS party",
        """stack(2, 'invoiced_amount', IF(invoiced > outstanding, invoiced, NULL),
                    'first_half', IF(invoiced = outstanding, CAST(invoiced / 2 AS decimal(18,2)), NULL)
           ) AS (rule, amount)""",
    )
    return (
        _find_one_to_one_matches(
            payment_bundles,
            payable_bundles.union(alternative_amounts.select(*payable_bundles.columns)),
        )
        .join(
            payment_members.selectExpr("bundle AS paid_bundle", "line_id"),
            "paid_bundle",
        )
        .join(
            payable_members.selectExpr("bundle AS owed_bundle", "payable"),
            "owed_bundle",
        )
        .selectExpr(
            "rule",
            "concat_ws(' for ', paid_bundle, owed_bundle) AS proposal",
            "line_id",
            "payable",
        )
    )


def _assign_bundles(
    df: DataFrame, id_col: str, party_col: str, groupings: list[str]
) -> DataFrame:
    """Assign each row to its own `bundle` and, if it has a party, to one per grouping of that party's rows."""
    bundle_keys_sql = ", ".join(
        f"IF({party_col} <> '', to_json(struct({index}, currency, {party_col}, {keys})), NULL)"
        for index, keys in enumerate(groupings)
    )
    bundles = df.selectExpr(
        "*",
        f"{party_col} AS party",
        f"explode(array(string({id_col}), {bundle_keys_sql})) AS bundle",
    )
    return bundles.filter("bundle IS NOT NULL")


def _compute_bundle_totals(
    members: DataFrame, id_col: str, amount_col: str, *date_cols: str
) -> DataFrame:
    """Compute each bundle's total and latest dates, deduplicating bundles with the same members."""
    totals = members.groupBy("bundle", "currency", "party").agg(
        F.sum(amount_col).alias("amount"),
        F.count("*").alias("members"),
        F.min(id_col).alias("first_member"),
        *[F.max(name).alias(name) for name in date_cols],
    )
    return (
        totals.groupBy(*totals.columns[1:])
        .agg(F.min("bundle").alias("bundle"))
        .drop("first_member")
    )


def _expand_by_match_rule(
    bundles: DataFrame, single_row_rules: list[str], multi_row_rule: str
) -> DataFrame:
    """Explode each bundle into one row per applicable `rule`, keeping `party` only if the rule requires it."""
    rules = F.when(F.col("members") == 1, F.lit(single_row_rules)).otherwise(
        F.lit([multi_row_rule])
    )
    party = F.expr("IF(rule IN ('instalments', 'batch_payment'), party, '')")
    return (
        bundles.withColumn("rule", F.explode(rules))
        .withColumn("party", party)
        .drop("members")
    )


def _find_one_to_one_matches(
    payment_bundles: DataFrame, payable_bundles: DataFrame
) -> DataFrame:
    """Find, for each rule, the pairs of bundles that are each other's only candidate by amount and date."""
    join_keys = ["rule", "party", "currency", "amount"]
    payment_date_ranges = payment_bundles.groupBy(*join_keys).agg(
        F.min("paid_on").alias("earliest"), F.max("paid_on").alias("latest")
    )
    daily_candidates = (
        join_summary(
            payable_bundles.filter("first_day <= last_day"),
            payment_date_ranges,
            join_keys,
            "inner",
        )
        .withColumns(
            {
                "first_day": F.greatest("first_day", "earliest"),
                "last_day": F.least("last_day", "latest"),
            }
        )
        .filter("first_day <= last_day")
        .withColumn("paid_on", F.explode(F.sequence("first_day", "last_day")))
        .groupBy(*join_keys, "paid_on")
        .agg(F.count("*").alias("candidates"), F.min("bundle").alias("owed_bundle"))
    )
    return (
        join_summary(
            payment_bundles,
            daily_candidates.filter("candidates = 1"),
            [*join_keys, "paid_on"],
            "inner",
        )
        .groupBy("rule", "owed_bundle")
        .agg(F.count("*").alias("claims"), F.min("bundle").alias("paid_bundle"))
        .filter("claims = 1")
    )


def _find_description_conflicts(candidates: DataFrame) -> DataFrame:
    """Find amount matches whose description names another supplier, or another invoice instead of the matched one."""
    references_other_invoice = F.col("description").rlike(
        _INVOICE_NUMBER_PATTERN
    ) & ~F.contains("description", "document")
    return candidates.filter("rule <> 'quoted_number'").filter(
        (F.col("payee") != F.col("supplier")) | references_other_invoice
    )


def _drop_competing_matches(candidates: DataFrame) -> DataFrame:
    """Drop every proposal that shares a line or payable with another proposal of equal or higher rule priority."""
    proposal_members = candidates.withColumn(
        "standing", F.array_position(F.lit(MATCH_RULES), F.col("rule"))
    )
    proposal_members = proposal_members.unpivot(
        ["proposal", "standing"], ["line_id", "payable"], "side", "member"
    ).distinct()
    top_proposals = proposal_members.groupBy("side", "member").agg(
        F.expr("min(struct(standing, proposal)).proposal AS first_leader"),
        F.expr("max(struct(-standing, proposal)).proposal AS last_leader"),
    )
    conflicting_proposals = join_summary(
        proposal_members, top_proposals, ["side", "member"]
    ).filter("proposal <> first_leader OR proposal <> last_leader")
    return anti_join(candidates, conflicting_proposals, ["proposal"])


def _cap_matched_amounts(
    matches: DataFrame, limit_col: str, partition_col: str, order_cols: list[str]
) -> DataFrame:
    """Cap each partition's total matched amount at `limit_col`, reducing the last rows in sort order first."""
    running_totals = with_preceding_aggregates(
        matches, [partition_col], order_cols, taken=running_sum("matched_amount")
    )
    capped_amount = F.expr(
        f"greatest(least(matched_amount, {limit_col} - taken), 0)"
    ).cast(MONEY_TYPE)
    return running_totals.withColumn("matched_amount", capped_amount).drop("taken")
