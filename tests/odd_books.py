"""Generate small accounting datasets in which nearly every value is an edge case.

All data, including the malformed JSON, is synthetic. Values are sampled from small pools so that nulls,
ties, duplicates and near-matches occur together far more often than in real accounting data.
"""

import json
import random

from ledgerspark.plans.ledger.rules import POSITIONS
from ledgerspark.sources.schemas import INT, ITEM_DOCUMENTS, TEXT

BLANKS = [None, "", "  "]
LONG_TEXTS = ["🚗" * 70, "x" * 60 + "  ", "y" * 90]
TEXTS = [
    *BLANKS,
    "Opłata",
    "OPŁATA ",
    " opłata",
    'a;"b"\\',
    "two\nlines",
    *LONG_TEXTS,
    "\u00a0",
    "\t",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "1",
    "10",
    "-10",
    "33.33",
    "100",
    "123",
    "430",
    "-50",
    "60000",
    "99999999.99",
]
CURRENCIES = [*BLANKS, "PLN", "pln ", "EUR", "eur ", "EUR", "USD"]
INVOICES = [
    *BLANKS,
    "FV/1",
    "fv/1 ",
    "FV/2",
    "FV/3",
    "FV/4",
    "FAKTURA-ZBIORCZA/ODDZIAŁ/0001/2024",
]
TIMESTAMPS = [
    None,
    "2024-01-15",
    "2024-01-15 11:59:59.999999",
    "2024-01-15 12:00:00",
    "2024-03-31 02:30:00",
    "2024-07-01",
    "2024-11-30",
    "2024-12-31",
    "2024-12-31 00:00:00.000001",
    "2025-02-10",
]
VALID_PATHS = [
    "/",
    "/1/",
    "/1/2/",
    "/1/10/",
    "/1.1/",
    "/2/",
    "/-1/",
    "/2/1/1/",
    "/2/1/1/0.5/",
    "/10/",
    "/999999999999999/",
]
INVALID_PATHS = [None, "", "1/2", "/01/", "/1//", "/1/\n", "/1234567890123456/", "/a/"]
EMPTY_OR_INVALID_DOCUMENTS = [
    *BLANKS,
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    "[",
    '[{"Id":1}',
    '[{"Id":1}] tail',
    "[1],[2]",
    "\n",
    "timed out",
]

GOOD_INTS = [
    "null",
    "0",
    "1",
    '"1"',
    "2",
    "3",
    "5",
    "30",
    "31",
    "-4",
    "91",
    "2147483647",
    "-2147483648",
    "[1]",
    '{"a":1}',
]
BAD_INTS = ["1.0", '"1.5"', "2147483648", '""', "true", '" 1"', '"[1]"']
GOOD_DECIMALS = [
    "null",
    "0",
    "1.5",
    '"1.50"',
    "1.005",
    "-1.005",
    "0.004",
    "100",
    '"-12.5"',
    "20",
    "9999999999.99",
    "[]",
]
BAD_DECIMALS = ['"1,50"', '""', "false", '"n/a"', "9999999999999999.995", '"1\\n"']
JSON_TEXTS = [
    "null",
    '"A"',
    '"a "',
    '"ą"',
    '"[x]"',
    '"{y"',
    "7",
    "true",
    "[1]",
    '{"a":1}',
    '"q\\"\\n\\u0041/"',
    '""',
]
JSON_DATES = [
    "null",
    '"2024-01-10"',
    '"2024-01-20T00:00:00"',
    '"2024-02-29"',
    '"2024-02-30"',
    '"2024-1-5"',
    '"2024-03-15"',
]
ITEM_TEXTS = {
    "TypRozrachunku": [
        "Należność",
        "NALEŻNOŚĆ ",
        "Zobowiązanie",
        "zobowiązanie",
        "Naleznosc",
        None,
    ],
    "Kontrahent": [
        "Alfa Budowa S.A.",
        "ALFA BUDOWA S.A. ",
        "Alfa Budowa SA.",
        "Alfa Budowa S.A",
        "Beta",
        "aaa",
        "aaaa",
        "ab",
        " ",
    ],
    "Symbol": ["K-1", "k-1 ", "K-2", "K-3", "K-4", "K-5", "K-6", "Ż", "", None],
    "Numer": INVOICES,
    "WalutaFaktury": CURRENCIES,
    "DoRozliczeniaWaluta": CURRENCIES,
}
LOOKUP_TEXTS = {
    "expenditure_type": [
        "sluzbowy",
        "Sluzbowy ",
        "prywatny",
        "PRYWATNE",
        "służbowy",
        None,
    ],
    "vat_rate": ["23%", "8% ", "5%", "23 %", "ZW", None],
    "cost_account": ["401-01", "402-A", "402-a ", "", None],
    "deferred_account": ["640-A", "640-a", "641", None],
    "vehicle": ["WA 123", "wa-123", " - ", None],
    "vehicle_type": ["Brak wyboru", "BRAK WYBORU ", "osobowy", None],
    **dict.fromkeys(
        ["cost_center", "country", "customer", "creditor", "cost_type", "project"],
        [None] * 4,
    ),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables. Keys are unique and non-null only where real data guarantees it."""
    rng = random.Random(seed)

    def make_rows(num_rows: int, primary_key: str | None, **columns) -> list[dict]:
        def make_row(row_id: int) -> dict:
            values = {
                name: pool() if callable(pool) else rng.choice(pool)
                for name, pool in columns.items()
            }
            return {primary_key: row_id, **values} if primary_key else values

        rows = [make_row(row_id) for row_id in range(num_rows)]
        return rows if primary_key else rows + rng.sample(rows, num_rows // 8)

    def make_id_pool(count: int) -> list:
        return [None, *range(count)]

    def sample_number(valid_values: list[str], invalid_values: list[str]) -> str:
        return rng.choice(invalid_values if rng.random() < 0.02 else valid_values)

    def make_json_element(fields: dict[str, str]) -> str:
        if rng.random() < 0.04:
            return rng.choice(["null", '"total"', "[]", "{}"])
        sampled_fields = [
            f'"{key}":{value}' for key, value in fields.items() if rng.random() < 0.95
        ]
        return (
            "{"
            + ",".join(
                [*sampled_fields, *rng.choice([[], ['"id":9'], ['"Extra":{"Id":4}']])]
            )
            + "}"
        )

    def make_json_document(make_element, max_elements: int) -> str | None:
        elements = [make_element() for _ in range(rng.randint(1, max_elements))]
        members = ",".join(f'"{index}":{text}' for index, text in enumerate(elements))
        array = f"[{','.join(elements)}]"
        return rng.choice(
            [array] * 5
            + [
                f" \n{array}\n",
                f"{{{members}}}",
                elements[0],
                rng.choice(EMPTY_OR_INVALID_DOCUMENTS),
            ]
        )

    def sample_item_value(key: str, dtype: str) -> str:
        if key in ITEM_TEXTS:
            return json.dumps(rng.choice(ITEM_TEXTS[key]))
        if dtype == TEXT:
            return rng.choice(
                JSON_DATES if key.startswith(("Data", "Termin")) else JSON_TEXTS
            )
        if dtype == INT:
            return sample_number(GOOD_INTS, BAD_INTS)
        return sample_number([*GOOD_DECIMALS, "1234567890123456.78"], BAD_DECIMALS)

    items = [
        make_json_element(
            {
                key: sample_item_value(key, dtype)
                for key, dtype in ITEM_DOCUMENTS.fields.items()
            }
        )
        for _ in range(150)
    ]

    def sample_item() -> str:
        return rng.choice(items).replace('"A"', rng.choice(['"A"', '"a  "']))

    def make_report_link() -> str:
        return make_json_element(
            {
                "ReportId": sample_number(
                    ["22", "22", '"27"', "27", "3", "null"], BAD_INTS
                ),
                "Name": rng.choice(
                    ['"TreeNodeDebitId"', '"treenodedebitid "', '"TreeNodeCreditId"']
                    * 3
                    + ["5", "null"]
                ),
                "Value": sample_number(
                    [*map(str, range(14)), '"336"', "202", "999", "null"], BAD_INTS
                ),
            }
        )

    def make_amounts() -> str:
        return make_json_element(
            {
                key: sample_number(GOOD_DECIMALS, BAD_DECIMALS)
                for key in ("ObrotyWn", "ObrotyMa", "SaldoWn", "SaldoMa")
            }
        )

    descriptions = [
        None,
        "Excess",
        "ebitda ",
        "Limit",
        "Financing costs ",
        "Taxable interest",
        "Other",
        POSITIONS[4].english,
    ]
    nodes = make_rows(
        14,
        "tree_node_id",
        report_id=[22, 22, 22, 27, 27, 3, None],
        node=[*VALID_PATHS, None],
        report_node=[*VALID_PATHS[:6], None, "1"],
        description=descriptions,
        is_negative=[True, False, None],
    )
    fixed_nodes = [
        (336, "/1/", "Financing costs"),
        (202, "/1/3/", "Fees"),
        (20, "/", "EBITDA"),
        (21, "/1/", "Excess"),
    ]
    nodes += [
        {
            "tree_node_id": node_id,
            "report_id": 22,
            "node": "/3/",
            "report_node": path,
            "description": description,
        }
        for node_id, path, description in fixed_nodes
    ]
    return {
        "bank_statement_details": make_rows(
            120,
            "line_id",
            external_id=make_id_pool(100) + [None] * 5,
            payment_date=TIMESTAMPS,
            description=TEXTS,
            account_number=[*BLANKS, "P1", "p1 ", "P2", "P3"],
            amount=AMOUNTS,
            currency=CURRENCIES,
            original_currency_amount=AMOUNTS,
            original_currency=CURRENCIES,
            status=[None, "new", "\\N", "null"],
        ),
        "dimensions_controlling": make_rows(
            200,
            None,
            line_id=make_id_pool(125),
            cost_account_id=make_id_pool(6),
            deferred_account_id=make_id_pool(5),
            expense_date=TIMESTAMPS,
            position_amount=AMOUNTS[:10],
        ),
        "dimensions_accountant": make_rows(
            130,
            "dimension_accountant_id",
            line_id=make_id_pool(125),
            vat_rate_id=make_id_pool(7),
            creditor_id=make_id_pool(5),
            posting_description=TEXTS,
            document_number=INVOICES,
            vat_date=TIMESTAMPS,
            invoice_issue_date=TIMESTAMPS,
            amount_in_original_currency=AMOUNTS + [None] * 10,
            original_currency=CURRENCIES + [None] * 5,
            amount_in_pln=AMOUNTS + [None] * 10,
            exchange_rate=[None, None, None, "0", "4.3125", "-1"],
        ),
        "dimensions_key_account": make_rows(
            110,
            None,
            external_id=make_id_pool(105),
            **{
                f"{kind}_id": make_id_pool(len(LOOKUP_TEXTS[kind]) + 1)
                for kind in ("expenditure_type", "vehicle", "vehicle_type")
            },
            **{
                f"{kind}_id": make_id_pool(5)
                for kind in (
                    "cost_type",
                    "cost_center",
                    "project",
                    "customer",
                    "country",
                )
            },
            number_of_people=[None, 0, 3],
            vehicle_plate_number=[None, None, "", "Wa123", "KR-9"],
            project_name=TEXTS[:6],
            comment_text=TEXTS,
            is_reinvoiced=[True, False, None],
            number_of_document=INVOICES + [None] * 20,
        ),
        "lookups": [
            {
                "kind": kind,
                "lookup_id": index,
                "lookup_text": text,
                "external_id": index % 3 or None,
                "creditor_number": index or None,
            }
            for kind, texts in LOOKUP_TEXTS.items()
            for index, text in enumerate(texts)
        ],
        "report_data": make_rows(
            110,
            "report_data_id",
            tenant_id=make_id_pool(5),
            report_id=[10, 11, 12] * 3 + [13, None],
            create_date=TIMESTAMPS[:8],
            data_json=lambda: make_json_document(sample_item, 30),
        ),
        "accounts": make_rows(
            90,
            "account_id",
            tenant_id=make_id_pool(5),
            account_type=["Wynikowe"] * 6
            + ["WYNIKOWE ", " Wynikowe", "Bilansowe", None],
            node=VALID_PATHS * 2 + INVALID_PATHS,
            symbol=[*BLANKS, "751", "751-A", "751-a "],
            account_name=TEXTS[:7],
        ),
        "trial_balance_map_entries": make_rows(
            260,
            "map_version_id",
            account_id=make_id_pool(95),
            map_entry_id=make_id_pool(42),
            create_date=TIMESTAMPS,
        ),
        "map_entries": make_rows(
            40,
            "map_entry_id",
            data_json=lambda: make_json_document(make_report_link, 7),
        ),
        "trial_balance_amounts": make_rows(
            400,
            None,
            account_id=make_id_pool(95),
            amount_payload_id=make_id_pool(53),
            create_date=TIMESTAMPS + ["2024-12-31"] * 5,
        ),
        "amount_payloads": make_rows(
            50,
            "amount_payload_id",
            data_json=lambda: make_json_document(make_amounts, 2),
        ),
        "tree_nodes": nodes,
    }
