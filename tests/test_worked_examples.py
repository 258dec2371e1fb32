"""Test queries on small datasets. Expected values are calculated by hand, independently of the library."""

import json

import pytest

from ledgerspark.catalog import get_all_queries
from tests.support import collect_sorted_rows, write_books

MAY, JUNE, JULY, YEAR_END = (
    f"2024-{day} 00:00:00" for day in ("05-31", "06-30", "07-31", "12-31")
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects its sorted rows."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[query_name](spark, write_books(tmp_path, **tables)),
            *columns.split(),
        )

    return run_query


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def reports(*snapshots: tuple[int, int, str, list[dict]]) -> list[dict]:
    rows = [
        (report_data_id, *metadata, json.dumps(items))
        for report_data_id, (*metadata, items) in enumerate(snapshots)
    ]
    return table("report_data_id tenant_id report_id create_date data_json", *rows)


def make_receivables(fields: str, *rows: tuple) -> list[dict]:
    return [{"TypRozrachunku": "Należność", **item} for item in table(fields, *rows)]


def make_payables(fields: str, *rows: tuple) -> list[dict]:
    return [
        {"TypRozrachunku": "ZOBOWIĄZANIE ", **item} for item in table(fields, *rows)
    ]


def test_ageing_bucket_upper_bounds_are_inclusive(run):
    items = make_receivables(
        "Zwloka DoRozliczeniaPLN",
        (0, 1),
        (1, 2),
        (30, -4),
        (31, 8),
        (60, 16),
        (61, 0),
        (90, 32),
        (91, 64),
        (None, 128),
    )
    snapshots = reports(
        (1, 10, MAY, items),
        (1, 12, MAY, [items[-2], {"Zwloka": -1, "DoRozliczeniaPLN": 5}]),
    )
    assert run(
        "settlement_ageing",
        "item_type bucket item_count outstanding_pln",
        report_data=snapshots,
    ) == [
        ("other", "current", 1, "5.00"),
        ("receivable", "1-30", 2, "-2.00"),
        ("receivable", "31-60", 2, "24.00"),
        ("receivable", "61-90", 1, "32.00"),
        ("receivable", "current", 1, "1.00"),
        ("receivable", "over 90", 1, "64.00"),
        ("receivable", "unknown", 1, "128.00"),
    ]


def test_set_off_is_per_currency_and_never_negative(run):
    fields = "Kontrahent DoRozliczeniaWaluta DoRozliczenia"
    receivables = make_receivables(
        fields,
        ("Alfa", "PLN", 100),
        ("Alfa", "EUR", 7),
        ("Beta", None, -5),
        (" ", "PLN", 9),
    )
    payables = make_payables(fields, ("ALFA ", "pln", 30), ("Beta", None, 20))
    settled_tenant_snapshots = [(2, 10, MAY, receivables), (2, 10, JUNE, [])]
    snapshots = reports(
        (1, 10, MAY, receivables),
        (1, 10, JUNE, receivables),
        (1, 11, JUNE, payables),
        *settled_tenant_snapshots,
    )
    assert run(
        "counterparty_net_positions",
        "tenant_id counterparty currency net set_off",
        report_data=snapshots,
    ) == [
        (1, "alfa", "eur", "7.00", "0.00"),
        (1, "alfa", "pln", "70.00", "30.00"),
        (1, "beta", "", "-25.00", "0.00"),
    ]


def test_top_debtors_break_ties_by_name_and_report_share_of_total_overdue(run):
    debts = [
        ("D", 1, 20),
        ("C", 2, 20),
        ("B", 3, 20),
        ("A", 9, 15),
        ("a", 4, 25),
        ("Z", 0, 999),
        ("Y", 5, -1),
    ]
    snapshots = reports(
        (1, 10, MAY, make_receivables("Kontrahent Zwloka DoRozliczeniaPLN", *debts))
    )
    columns = "place counterparty overdue_pln item_count max_days_late overdue_share"
    assert run("top_overdue_debtors", columns, report_data=snapshots) == [
        (1, "a", "40.00", 2, 9, 0.4),
        (2, "b", "20.00", 1, 3, 0.2),
        (3, "c", "20.00", 1, 2, 0.2),
    ]


def test_conflicts_include_null_mismatches_and_ignore_formatting(run):
    first_items = table(
        "Id Symbol Saldo Opis",
        (1, "a", 1, None),
        (2, "b", 2, "x"),
        (None, "c", 1, None),
    )
    second_items = table(
        "Id Symbol Saldo Opis",
        (1, "A ", 1.01, ""),
        (2, "B", "2.00", "X  "),
        (None, "c", 2, None),
    )
    snapshots = reports(
        (1, 12, MAY, second_items),
        (1, 10, MAY, first_items),
        (1, 11, JUNE, second_items),
    )
    assert run(
        "settlement_conflicts",
        "item_id version_count report_ids differing_fields",
        report_data=snapshots,
    ) == [(1, 2, [10, 12], ["Saldo", "Opis"])]


def test_snapshots_are_compared_in_timestamp_order_even_if_empty(run):
    may_items, june_items = (
        table("Id DoRozliczeniaPLN", *rows)
        for rows in ([(1, 5), (2, None), (3, 7)], [(1, 6), (2, 0), (4, 1)])
    )
    snapshots = reports(
        (1, 10, JUNE, june_items), (1, 10, JULY, []), (1, 10, MAY, may_items)
    )
    columns = "create_date item_id change_type old_pln new_pln"
    assert run("settlement_snapshot_changes", columns, report_data=snapshots) == [
        (JUNE, 1, "changed", "5.00", "6.00"),
        (JUNE, 3, "removed", "7.00", None),
        (JUNE, 4, "added", None, "1.00"),
        (JULY, 1, "removed", "6.00", None),
        (JULY, 2, "removed", "0.00", None),
        (JULY, 4, "removed", "1.00", None),
    ]


def test_loss_allowance_uses_historical_rate_per_bucket_and_rounds_once(run):
    fields = "Id Zwloka DoRozliczeniaPLN"
    large_amount = "9999999999999999.99"
    snapshots = reports(
        (
            1,
            10,
            MAY,
            make_receivables(
                fields,
                (1, 61, 100),
                (2, 90, 100),
                (3, 0, large_amount),
                (4, 0, large_amount),
            ),
        ),
        (
            1,
            10,
            JULY,
            make_receivables(
                fields,
                (1, 122, 60),
                (3, 91, 1),
                (5, 70, 0.05),
                (6, 30, 9),
                (7, -3, large_amount),
            ),
        ),
        (2, 10, MAY, make_receivables(fields, (2, 200, 5))),
        (2, 10, JUNE, []),
    )
    columns = "bucket outstanding_pln doubtful_pln allowance_pln"
    assert run("receivable_loss_allowance", columns, report_data=snapshots) == [
        ("1-30", "9.00", "0.00", None),
        ("61-90", "0.05", "100.00", "0.03"),
        ("current", large_amount, large_amount, "5000000000000000.00"),
        ("over 90", "61.00", "0.00", "61.00"),
    ]


EURO_LINES = table(
    "line_id payment_date amount original_currency_amount original_currency",
    (1, "2024-06-28 23:59:59", 44, 10, "EUR"),
    (2, "2024-06-28", -43, -10, "eur "),
    (3, "2024-06-30 18:00:00", 13.01, 3, "EUR"),
    (4, "2024-06-29", 0, 10, "EUR"),
    (5, "2024-06-29", 10, 10, "PLN"),
)


def test_daily_fx_rates_forward_fill_the_lower_median(run):
    columns = "currency rate_date line_count observed_on rate"
    assert run("daily_fx_rates", columns, bank_statement_details=EURO_LINES) == [
        ("eur", "2024-06-28", 2, "2024-06-28", "4.3000"),
        ("eur", "2024-06-29", 0, "2024-06-28", "4.3000"),
        ("eur", "2024-06-30", 1, "2024-06-30", "4.3367"),
    ]


def test_revaluation_uses_latest_rate_as_of_snapshot_date(run):
    amounts = [("EUR", 100, 430), ("eur", 50, None), ("PLN", 1, 1)]
    items = make_receivables(
        "DoRozliczeniaWaluta DoRozliczenia DoRozliczeniaPLN", *amounts
    )
    snapshots = reports(*[(1, 10, timestamp, items) for timestamp in (MAY, JUNE, JULY)])
    columns = "create_date outstanding booked_pln rate revalued_pln difference_pln"
    assert run(
        "open_items_revaluation",
        columns,
        report_data=snapshots,
        bank_statement_details=EURO_LINES,
    ) == [
        (MAY, "150.00", "430.00", None, None, None),
        (JUNE, "150.00", "430.00", "4.3367", "650.51", "220.51"),
        (JULY, "150.00", "430.00", "4.3367", "650.51", "220.51"),
    ]


def test_bank_match_deduplicates_lines_per_invoice_and_requires_same_currency(run):
    invoices = [
        ("A", "EUR", 13),
        ("B", "EUR", 10.01),
        ("C", "EUR", 9.99),
        ("D", "EUR", 10),
    ]
    items = make_payables("Numer WalutaFaktury KwotaFaktury", *invoices)
    document_refs = [
        (1, 1, "a"),
        (2, 1, "A "),
        (3, 3, "A"),
        (4, 4, "B"),
        (5, 4, "C"),
        (6, 5, "D"),
    ]
    assert run(
        "payables_bank_match",
        "document line_count paid outcome",
        report_data=reports((1, 11, MAY, items)),
        bank_statement_details=EURO_LINES,
        dimensions_accountant=table(
            "dimension_accountant_id line_id document_number", *document_refs
        ),
    ) == [
        ("a", 2, "13.00", "paid"),
        ("b", 1, "10.00", "short"),
        ("c", 1, "10.00", "over"),
        ("d", 0, "0.00", "unmatched"),
    ]


def test_vat_register_nets_refunds_and_excludes_private_expenses(run):
    bank_lines = [
        (line_id, line_id, "2024-05-31 23:59:59", amount, amount)
        for line_id, amount in enumerate([123, -12.30, 1000, 1])
    ]
    assert run(
        "vat_register_monthly",
        "vat_month rate_code posting_count net_total vat_total gross_total",
        bank_statement_details=table(
            "line_id external_id payment_date amount original_currency_amount",
            *bank_lines,
        ),
        dimensions_accountant=table(
            "dimension_accountant_id line_id vat_rate_id vat_date",
            *[(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1, "2024-06-01")],
        ),
        dimensions_key_account=table("external_id expenditure_type_id", (2, 1)),
        lookups=table(
            "lookup_id kind lookup_text",
            (1, "vat_rate", "23%"),
            (1, "expenditure_type", "prywatny"),
        ),
    ) == [
        ("2024-05-01", "23%", 2, "90.00", "20.70", "110.70"),
        ("2024-06-01", "23%", 1, "0.81", "0.19", "1.00"),
    ]


def ledger(node_paths: list[str], balances: dict[int, dict]) -> dict[str, list[dict]]:
    account_rows = [
        (account_id, 1, "Wynikowe", node_path)
        for account_id, node_path in enumerate(node_paths)
    ]
    amount_rows = [(account_id, account_id, YEAR_END) for account_id in balances]
    return {
        "accounts": table("account_id tenant_id account_type node", *account_rows),
        "trial_balance_amounts": table(
            "account_id amount_payload_id create_date", *amount_rows
        ),
        "amount_payloads": table(
            "amount_payload_id data_json",
            *[
                (payload_id, json.dumps(payload))
                for payload_id, payload in balances.items()
            ],
        ),
    }


def test_rollup_ignores_intermediate_balances_and_handles_missing_parents(run):
    balances = dict(
        zip(
            [0, 1, 2, 3, 5],
            table("SaldoWn SaldoMa", (10,), (500,), (8, 1), (None, 2), (9,)),
        )
    )
    tables = ledger(["/1/", "/1/1/", "/1/1/1/", "/1/2/7/", "/1/", "/10/"], balances)
    assert run(
        "trial_balance_rollup",
        "account_id leaf_count rolled_net stored_net difference",
        **tables,
    ) == [
        (0, 2, "5.00", "10.00", "5.00"),
        (1, 1, "7.00", "500.00", "493.00"),
        (4, 2, "5.00", None, None),
    ]


MAPPED_LEDGER = {
    **ledger(
        ["/1/", "/2/", "/3/"],
        dict(enumerate(table("SaldoWn SaldoMa", (1,), (20, 30), (400, 0)))),
    ),
    "trial_balance_map_entries": table(
        "map_version_id account_id map_entry_id create_date",
        *[
            (1, 0, 7, f"{YEAR_END}.000001"),
            (2, 1, 7, YEAR_END),
            (3, 1, 8, "2025-02-01"),
        ],
        *[(4, 2, 202, MAY), (5, 2, 8, None)],
    ),
    "map_entries": table(
        "map_entry_id data_json",
        *[
            (
                node_id,
                json.dumps(
                    [{"ReportId": 22, "Name": "TreeNodeDebitId", "Value": node_id}]
                ),
            )
            for node_id in (7, 8, 202)
        ],
    ),
    "tree_nodes": table("tree_node_id report_id", (7, 22), (8, 27), (202, 22)),
}


def test_unmapped_balances_report_each_exclusion_reason(run):
    assert run(
        "unmapped_balances", "account_id side balance reason", **MAPPED_LEDGER
    ) == [
        (0, "Wn", "1.00", "no_version"),
        (1, "Ma", "30.00", "no_mapping"),
        (2, "Wn", "400.00", "off_report"),
    ]


def test_mapping_changes_restate_both_old_and_new_nodes(run):
    assert run(
        "mapping_restatement",
        "tree_node_id reported restated difference",
        **MAPPED_LEDGER,
    ) == [(7, "-20.00", "-1.00", "19.00"), (8, "0.00", "-20.00", "-20.00")]
