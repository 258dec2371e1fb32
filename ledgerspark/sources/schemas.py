"""Schemas for the twelve input tables and the three JSON document formats they contain."""

import re
from dataclasses import dataclass

from ledgerspark.functions.money import MONEY_TYPE, RATE_TYPE

ID = "bigint"
INT = "int"
TEXT = "string"
TIMESTAMP = "timestamp_ntz"
BALANCE = "decimal(12,2)"

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "bank_statement_details": {
        "bank_statement_detail_id": ID,
        "external_id": ID,
        "payment_date": TIMESTAMP,
        "description": TEXT,
        "account_number": TEXT,
        "amount": MONEY_TYPE,
        "currency": TEXT,
        "original_currency_amount": MONEY_TYPE,
        "original_currency": TEXT,
        "status": TEXT,
    },
    "dimensions_controlling": {
        "bank_statement_detail_id": ID,
        "cost_account_id": ID,
        "deferred_account_id": ID,
        "expense_date": TIMESTAMP,
        "position_amount": MONEY_TYPE,
    },
    "dimensions_accountant": {
        "dimension_accountant_id": ID,
        "bank_statement_detail_id": ID,
        "vat_rate_id": ID,
        "creditor_id": ID,
        "posting_description": TEXT,
        "document_number": TEXT,
        "vat_date": TIMESTAMP,
        "invoice_issue_date": TIMESTAMP,
        "amount_in_original_currency": MONEY_TYPE,
        "original_currency": TEXT,
        "amount_in_pln": MONEY_TYPE,
        "exchange_rate": RATE_TYPE,
    },
    "dimensions_key_account": {
        "external_id": ID,
        "expenditure_type_id": ID,
        "cost_type_id": ID,
        "cost_center_id": ID,
        "project_id": ID,
        "customer_id": ID,
        "country_id": ID,
        "number_of_people": INT,
        "vehicle_type_id": ID,
        "vehicle_id": ID,
        "vehicle_plate_number": TEXT,
        "project_name": TEXT,
        "comment_text": TEXT,
        "is_reinvoiced": "boolean",
        "number_of_document": TEXT,
    },
    "lookups": {
        "lookup_id": ID,
        "kind": TEXT,
        "lookup_text": TEXT,
        "external_id": ID,
        "creditor_number": INT,
    },
    "report_data": {
        "report_data_id": ID,
        "tenant_id": ID,
        "report_id": INT,
        "create_date": TIMESTAMP,
        "data_json": TEXT,
    },
    "accounts": {
        "account_id": ID,
        "tenant_id": ID,
        "account_type": TEXT,
        "node": TEXT,
        "symbol": TEXT,
        "account_name": TEXT,
    },
    "trial_balance_map_entries": {
        "map_version_id": ID,
        "account_id": ID,
        "map_entry_id": ID,
        "create_date": TIMESTAMP,
    },
    "map_entries": {"map_entry_id": ID, "data_json": TEXT},
    "trial_balance_amounts": {
        "account_id": ID,
        "amount_payload_id": ID,
        "create_date": TIMESTAMP,
    },
    "amount_payloads": {"amount_payload_id": ID, "data_json": TEXT},
    "tree_nodes": {
        "tree_node_id": ID,
        "report_id": INT,
        "node": TEXT,
        "report_node": TEXT,
        "description": TEXT,
        "is_negative": "boolean",
    },
}

# Optional table of prior-year closing balances, each with its own balance document.
ARCHIVE_SCHEMA = f"archived_balance_id {ID}, account_id {ID}, create_date {TIMESTAMP}, data_json {TEXT}"


def get_table_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table].items()
    )


def to_column_name(key: str) -> str:
    """Convert a JSON key to a snake_case column name, e.g. DoRozliczeniaPLN to do_rozliczenia_pln."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", key).lower()


@dataclass(frozen=True)
class DocumentFormat:
    """The source table and element schema of a JSON document type.

    An array yields one element per entry. An object yields one element per member value, or is treated
    as a single element if `object_is_element` is set.
    """

    table: str
    id_column: str
    fields: dict[str, str]
    object_is_element: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of each field's column name to its data type."""
        return {to_column_name(key): dtype for key, dtype in self.fields.items()}


ITEM_DOCUMENTS = DocumentFormat(
    "report_data",
    "report_data_id",
    # Settlement item keys, in the order the settlement report serializes them.
    {
        "TypRozrachunku": TEXT,
        "Numer": TEXT,
        "Symbol": TEXT,
        "Kontrahent": TEXT,
        "DataFaktury": TEXT,
        "DataEwidencji": TEXT,
        "TerminPlatnosci": TEXT,
        "Zwloka": INT,
        "Pozostalo": INT,
        "DataRozliczenia": TEXT,
        "KwotaFaktury": MONEY_TYPE,
        "WalutaFaktury": TEXT,
        "Naleznosc": MONEY_TYPE,
        "Zobowiazanie": MONEY_TYPE,
        "Saldo": MONEY_TYPE,
        "SaldoWaluta": TEXT,
        "KwotaRozliczona": MONEY_TYPE,
        "KwotaRozliczonaWaluta": TEXT,
        "DoRozliczenia": MONEY_TYPE,
        "DoRozliczeniaWaluta": TEXT,
        "DoRozliczeniaPLN": MONEY_TYPE,
        "Opis": TEXT,
        "ZaplataZa": TEXT,
        "SaldoRozrachunku": MONEY_TYPE,
        "SaldoKonta": MONEY_TYPE,
        "Difference": MONEY_TYPE,
        "Id": INT,
    },
)

MAPPING_DOCUMENTS = DocumentFormat(
    "map_entries", "map_entry_id", {"ReportId": INT, "Name": TEXT, "Value": INT}
)

BALANCE_DOCUMENTS = DocumentFormat(
    "amount_payloads",
    "amount_payload_id",
    # Debit and credit turnover, then debit and credit balance.
    {"ObrotyWn": BALANCE, "ObrotyMa": BALANCE, "SaldoWn": BALANCE, "SaldoMa": BALANCE},
    object_is_element=True,
)
