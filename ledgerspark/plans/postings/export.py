"""Route allocated splits to accounts and format them for the ledger system's purchase register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import day_serial
from ledgerspark.functions.money import format_decimal_comma, format_decimal_point
from ledgerspark.functions.text import (
    cut,
    truncate_if_longer,
    first_nonblank,
    format_flag,
    matches_label,
    concat_values,
    null_if_label,
)
from ledgerspark.plans.postings.allocation import RANGE_KEYS, allocate_payments_with_vat
from ledgerspark.plans.postings.combinations import (
    LOOKUP_VALUES,
    has_skewed_lines,
    with_lookups,
)
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules
from ledgerspark.sources.books import Books

EXPORT_COLUMNS = """
    record_class document_number supplementary_number document_date record_date receipt_date operation_date
    vat_date party_class party_code employee_tag description
    payment_class payment_method payment_due_date payment_amount_text book_amount_text fx_rate payment_description
    vat_class vat_rate_code vat_net vat_amount vat_kind vat_deductible
    analytic_class side account amount additional_amount analytic_description
    cost_center project country customer comment reinvoiced vehicle_type vehicle_plate people
    line_id document_key
""".split()

# The corresponding column names in the ledger system's import schema.
_LEDGER_NAMES = """
    Class NumerDokumentu NumerDodatkowy DataDokumentu DataEwidencji DataWplywu DataOperacji
    WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania PodmiotClass PodmiotKod FeaturesPracownik Opis
    PlatnosciClass PlatnosciSposobZaplatyNazwa PlatnosciTermin PlatnosciKwota PlatnosciKwotaKsiegi PlatnosciKurs
    PlatnosciOpis NagEwidencjiVATElementyClass NagEwidencjiVATElementyDefinicjaStawkiKod NagEwidencjiVATElementyNetto
    NagEwidencjiVATElementyVAT NagEwidencjiVATElementyRodzaj NagEwidencjiVATElementyOdliczenia
    OpisAnalitycznyClass OpisAnalitycznyWymiar OpisAnalitycznySymbol OpisAnalitycznyKwota OpisAnalitycznyKwotaDodatkowa
    OpisAnalitycznyOpis OpisAnalitycznyFeaturesMPKID OpisAnalitycznyFeaturesProject OpisAnalitycznyFeaturesKrajID
    OpisAnalitycznyFeaturesKlientID OpisAnalitycznyFeaturesDescription OpisAnalitycznyFeaturesRefaktura
    OpisAnalitycznyFeaturesSamochodTyp OpisAnalitycznyFeaturesSamochodNrRej OpisAnalitycznyFeaturesLiczbaosob
    BankStatementDetailId Klucz
""".split()
LEDGER_HEADERS = dict(zip(EXPORT_COLUMNS, _LEDGER_NAMES, strict=True))

# The codes and field widths that the ledger system's import expects.
PURCHASE_RECORD = "ZakupEwidencja"
VENDOR, EMPLOYEE = "Kontrahent", "Pracownik"
PAYABLE, RECEIVABLE = "Zobowiazanie", "Naleznosc"
BANK_TRANSFER = "Przelew"
VAT_ENTRY = "ElemEwidencjiVATZakup"
VAT_ON_SERVICES = "Usługi"
VAT_DEDUCTIBLE = "Tak"
ANALYTIC_ENTRY = "ElementOpisuEwidencji"
DEBIT, CREDIT = "wn", "ma"
RELEASE_SUFFIX = "/RMK"
NUMBER_WIDTH = 26
PAYMENT_DESCRIPTION_WIDTH = 60
DESCRIPTION_WIDTH = 80


def with_branch(
    combinations: DataFrame, books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Explode each split into one row per posting `branch` ('deferred', 'cost' or both) in a single pass."""
    enriched_df = with_lookups(
        combinations, books, "expenditure_type", "deferred_account"
    )
    branches = (
        F.when(F.isnull("deferred_account"), F.lit(["cost"]))
        .when(
            matches_label("expenditure_type", *rules.posted_twice_types),
            F.lit(["deferred", "cost"]),
        )
        .otherwise(F.lit(["deferred"]))
    )
    return enriched_df.withColumn("branch", F.explode(branches))


def build_routed_postings(
    books: Books, rules: PostingRules = STANDARD_RULES, in_ranges: bool = False
) -> DataFrame:
    """Build postings with `account`, `side` and unsigned `amount`. Non-business costs go to the private account."""
    branch_account = F.expr("IF(branch = 'deferred', deferred_account, cost_account)")
    return with_branch(
        with_lookups(
            allocate_payments_with_vat(books, rules, in_ranges), books, "cost_account"
        ),
        books,
        rules,
    ).withColumns(
        {
            "account": F.when(is_business(rules), branch_account).otherwise(
                rules.private_account
            ),
            "side": F.when(F.col("net") > 0, DEBIT).otherwise(CREDIT),
            "amount": F.abs("net"),
        }
    )


def postings(
    books: Books,
    rules: PostingRules = STANDARD_RULES,
    ordered: bool = False,
    by_line: bool = False,
) -> DataFrame:
    """Return each posting's `EXPORT_COLUMNS` plus `zero_payment`, which flags a rate missing due to a zero payment.

    `by_line` range-partitions by line ID, keeping each line's rows together, unless any line is skewed. This
    reduces shuffling when all columns are used.
    """
    in_ranges = ordered or by_line and not has_skewed_lines(books)
    records = _to_export_records(
        _with_export_fields(
            build_routed_postings(books, rules, in_ranges), books, rules
        )
    )
    if ordered:
        records = records.orderBy(*RANGE_KEYS)
    return records.selectExpr(
        *EXPORT_COLUMNS, "fx_rate IS NULL AND payment_amount <=> 0 AS zero_payment"
    )


def get_deferred_costs(
    books: Books, rules: PostingRules = STANDARD_RULES, in_ranges: bool = False
) -> DataFrame:
    """Return dated business postings on deferred accounts, each with the `release_date` on which it falls due.

    A cost is never released before it is paid, and stays deferred if its split has no expense date.
    """
    is_deferred_cost = F.expr(
        "branch = 'deferred' AND net IS NOT NULL AND payment_date IS NOT NULL"
    ) & is_business(rules)
    release_date = F.when(
        F.isnotnull("expense_date"), F.greatest("expense_date", "payment_date")
    )
    # The branch filter implies this, but only a predicate on a split column is pushed down to the splits scan.
    candidates = build_routed_postings(books, rules, in_ranges).filter(
        "deferred_account_id IS NOT NULL"
    )
    return candidates.filter(is_deferred_cost).withColumn("release_date", release_date)


def build_release_postings(
    books: Books, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Build the postings, in the export schema, that release deferred costs to their cost accounts when due.

    Each release has two offsetting legs: the cost account on the same side as the original posting, and the
    deferred account on the opposite side. No payment is made and VAT was claimed with the original posting, so the
    payment and VAT fields are null and the party is the employee. The supplementary number gets the suffix /RMK.
    A release whose split has no known cost account cannot be booked; both legs are flagged in `problem`.
    """
    deferred_costs = get_deferred_costs(
        books, rules, in_ranges=not has_skewed_lines(books)
    )
    original_postings = _with_export_fields(
        deferred_costs.filter("release_date IS NOT NULL"), books, rules
    )
    column_types = dict(original_postings.dtypes)
    null_columns = [
        "employee_tag",
        "fx_rate",
        *payment_fields(rules),
        *vat_register_fields(rules),
    ]
    opposite_side = F.when(F.col("side") == DEBIT, CREDIT).otherwise(DEBIT)
    legs = F.array(
        F.struct(F.col("cost_account").alias("account"), F.col("side")),
        F.struct(
            F.col("deferred_account").alias("account"), opposite_side.alias("side")
        ),
    )
    release_postings = original_postings.withColumn("leg", F.explode(legs)).withColumns(
        {
            "account": F.col("leg.account"),
            "side": F.col("leg.side"),
            "document_date": F.col("release_date"),
            "payment_date": F.col("release_date"),
            "party_class": F.lit(EMPLOYEE),
            "party_code": F.col("account_number"),
            "supplementary_number": F.concat(
                "supplementary_number", F.lit(RELEASE_SUFFIX)
            ),
            **{name: F.lit(None).cast(column_types[name]) for name in null_columns},
        }
    )
    problem = F.when(F.isnull("cost_account"), "no_cost_account")
    return _to_export_records(release_postings).select(
        *EXPORT_COLUMNS, problem.alias("problem")
    )


def is_business(rules: PostingRules = STANDARD_RULES) -> Column:
    """Return a predicate matching expenses that the key-account note marks as business expenses."""
    return matches_label("expenditure_type", rules.business_type)


def header_fields(rules: PostingRules = STANDARD_RULES) -> dict[str, Column]:
    """Return a posting's number, date, party and description columns. The accountant's values take precedence."""
    document_number = first_nonblank("noted_document", "number_of_document")
    is_business_expense = is_business(rules)
    is_vendor = is_business_expense & F.isnotnull("creditor")
    fallback_description = F.coalesce(payment_description(), "comment_text")
    return {
        "document_number": document_number,
        "supplementary_number": concat_values(
            cut(document_number, NUMBER_WIDTH), F.lit(" "), "line_id"
        ),
        "document_date": F.col("document_date"),
        "party_class": F.when(is_vendor, VENDOR).otherwise(EMPLOYEE),
        "party_code": F.when(is_vendor, F.col("creditor").cast("string")).otherwise(
            F.col("account_number")
        ),
        "employee_tag": F.when(is_business_expense, F.col("account_number")),
        "description": cut(
            first_nonblank("posting_description", "comment_text", fallback_description),
            DESCRIPTION_WIDTH,
        ),
    }


def vat_date() -> Column:
    """Return the VAT claim date from the accountant's note, falling back to the payment date."""
    return F.coalesce("noted_vat_date", "payment_date")


def payment_description() -> Column:
    """Return the bank description, truncated to fit the payment description field."""
    return truncate_if_longer("bank_description", PAYMENT_DESCRIPTION_WIDTH)


def document_key() -> Column:
    """Build the key that the ledger system uses to group postings into a document. Requires `header_fields`."""
    return concat_values(
        "document_number",
        "supplementary_number",
        "party_code",
        day_serial(F.col("document_date")),
    )


def payment_fields(rules: PostingRules = STANDARD_RULES) -> dict[str, Column]:
    """Return the payment columns. Home-currency payments use a decimal point, others a comma and a currency code."""
    has_description = F.isnotnull("bank_description")
    is_home_currency = matches_label("payment_currency", rules.home_currency)
    foreign_amount_text = concat_values(
        format_decimal_comma("payment_amount"), "payment_currency"
    )
    return {
        "payment_description": payment_description(),
        "payment_class": F.when(
            has_description,
            F.when(F.col("book_amount") > 0, PAYABLE).otherwise(RECEIVABLE),
        ),
        "payment_method": F.when(has_description, BANK_TRANSFER),
        "payment_due_date": F.when(has_description, F.col("document_date")),
        "payment_amount_text": (
            F.when(is_home_currency, format_decimal_point("payment_amount")).when(
                F.isnotnull("payment_currency"), foreign_amount_text
            )
        ),
        "book_amount_text": format_decimal_comma("book_amount"),
    }


def vat_register_fields(rules: PostingRules = STANDARD_RULES) -> dict[str, Column]:
    """Return the VAT register columns, which are null if there is no rate code or the expenditure type hides VAT."""
    is_reportable = F.isnotnull("vat_rate") & ~matches_label(
        "expenditure_type", *rules.hidden_vat_types
    )
    has_reportable_net = is_reportable & F.isnotnull("net")
    return {
        "vat_date": F.when(is_reportable, vat_date()),
        "vat_class": F.when(has_reportable_net, VAT_ENTRY),
        "vat_rate_code": F.when(is_reportable, F.col("vat_rate")),
        "vat_net": F.when(is_reportable, F.col("net")),
        "vat_amount": F.when(is_reportable, F.col("vat")),
        "vat_kind": F.when(has_reportable_net, VAT_ON_SERVICES),
        "vat_deductible": F.when(has_reportable_net, VAT_DEDUCTIBLE),
    }


def dimension_fields(rules: PostingRules = STANDARD_RULES) -> dict[str, Column]:
    """Return the analytic dimensions derived from the key-account note rather than directly from a code list."""
    return {
        "project": F.col("project_name"),
        "comment": F.col("comment_text"),
        "reinvoiced": format_flag("is_reinvoiced"),
        "vehicle_type": null_if_label("vehicle_type", rules.no_vehicle_type),
        "vehicle_plate": F.coalesce("vehicle_plate_number", "vehicle"),
        "people": F.col("number_of_people"),
    }


def _with_export_fields(
    routed_postings: DataFrame, books: Books, rules: PostingRules
) -> DataFrame:
    fields = {
        **header_fields(rules),
        **payment_fields(rules),
        **vat_register_fields(rules),
        **dimension_fields(rules),
    }
    return with_lookups(routed_postings, books, *LOOKUP_VALUES).withColumns(fields)


def _to_export_records(enriched_postings: DataFrame) -> DataFrame:
    return enriched_postings.withColumns(
        {
            "record_class": F.lit(PURCHASE_RECORD),
            "analytic_class": F.lit(ANALYTIC_ENTRY),
            "record_date": F.col("payment_date"),
            "receipt_date": F.col("payment_date"),
            "operation_date": F.col("document_date"),
            "additional_amount": F.col("amount"),
            "analytic_description": F.col("description"),
            "document_key": document_key(),
        }
    )
