"""Tests for the thin-capitalisation report (against a hand-computed trial balance), its jobs, and the tax limit."""

import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerspark import Table
from ledgerspark.operators.documents import UnreadableInputError, read_elements
from ledgerspark.plans.ledger import (
    balances,
    jobs,
    mappings,
    queries,
    sql,
    tax,
    thin_cap,
)
from ledgerspark.plans.ledger.rules import POSITIONS, ThinCapRules
from ledgerspark.sources.schemas import ARCHIVE_SCHEMA
from tests.support import collect_sorted_rows, run_sql, write_books

AS_OF = datetime(2024, 1, 31)
POLISH_CAPTION_RULES = ThinCapRules(caption_language="polish")
LIMIT_COLUMNS = [
    "tenant_id",
    "tax_year",
    "deductible",
    "disallowed",
    "carry_used",
    "expired",
    "carried_forward",
]


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_mapping_json(debit_node_id: int, credit_node_id: int | None = None) -> str:
    node_ids = {"TreeNodeDebitId": debit_node_id, "TreeNodeCreditId": credit_node_id}
    return json.dumps(
        [
            {"ReportId": 22, "Name": name, "Value": node_id}
            for name, node_id in node_ids.items()
        ]
    )


@pytest.fixture
def books(make_books):
    amounts = {1: (999, 0), 2: (100, 0), 3: (50, 20), 4: (30, None), 5: (7, 0)}
    payloads = [
        (payload_id, json.dumps({"SaldoWn": debit, "SaldoMa": credit}))
        for payload_id, (debit, credit) in amounts.items()
    ]
    return make_books(
        tree_nodes=table(
            "tree_node_id report_id node report_node description is_negative",
            (1, 22, "/", "/", "Root", False),
            (336, 22, "/1/", "/1/1/", "Koszty finansowania dłużnego", True),
            (337, 22, "/1/1/", "/1/1/1/", "Prowizje", True),
            (338, 22, "/1/2/", "/1/1/2/", "Premie", True),
            (202, 22, "/1/3/", "/1/1/3/", "Off balance", False),
            (340, 27, "/2/", "/2/", "Amortyzacja", True),
            (350, 22, "/10/", "/1/", "Nadwyżka kosztów finansowania dłużnego", False),
        ),
        accounts=table(
            "account_id tenant_id account_type node symbol account_name",
            (1, 1, "Wynikowe", "/1/", "751", "Fees"),
            (2, 1, "Wynikowe", "/1/1/", "751-1", "Fee A"),
            (3, 1, "Wynikowe", "/1/2/", "751-2", "Fee B"),
            (4, 1, "Wynikowe", "/2/", "400", "Plant"),
            (5, 1, "Wynikowe", "/3/", "900", "Memo"),
            (6, 2, "Wynikowe", "/2/1/", "401", "Another tenant's"),
        ),
        trial_balance_map_entries=table(
            "map_version_id account_id map_entry_id create_date",
            *[
                (1, 2, 338, "2024-01-20"),
                (2, 2, 337, "2024-01-10"),
                (3, 2, 338, "2024-02-05"),
            ],
            *[
                (4, 1, 337, AS_OF),
                (5, 3, 1, AS_OF),
                (6, 4, 340, AS_OF),
                (7, 5, 202, AS_OF),
                (8, 6, 2, AS_OF),
            ],
        ),
        # The second tenant's truncated mapping JSON and unparseable balance are synthetic test cases.
        map_entries=table(
            "map_entry_id data_json",
            (1, make_mapping_json(337, 337)),
            (2, "[{"),
            *[
                (node_id, make_mapping_json(node_id))
                for node_id in (337, 338, 340, 202)
            ],
        ),
        amount_payloads=table(
            "amount_payload_id data_json", *payloads, (6, '{"SaldoWn":"1,5"}')
        ),
        trial_balance_amounts=table(
            "account_id amount_payload_id create_date",
            *[(account_id, account_id, AS_OF) for account_id in range(1, 7)],
            *[
                (2, 2, "2024-02-29"),
                (3, 77, "2024-02-29"),
                (3, 1, "2024-01-31 00:00:00.000001"),
            ],
        ),
    )


def parse_report_lines(report_df) -> list[tuple]:
    ((report_json,),) = collect_sorted_rows(report_df, "data")
    return [tuple(line.values()) for line in json.loads(report_json, parse_float=str)]


def test_report_matches_hand_computed_values(books, output):
    assert parse_report_lines(
        jobs.run_thin_cap_report(
            books, output, AS_OF, 1, POLISH_CAPTION_RULES, strict=True
        )
    ) == [
        (2, "Koszty finansowania dłużnego", "170.00", "", ""),
        (11, "Prowizje", "170.00", "", ""),
        (12, "", "100.00", "751-1", "Fee A"),
        (12, "", "70.00", "751-2", "Fee B"),
        (13, "Premie", "0.00", "", ""),
        (42, "Amortyzacja", "60.00", "", ""),
        (43, "", "60.00", "400", "Plant"),
        (35, "Nadwyżka kosztów finansowania dłużnego", "-170.00", "", ""),
    ]


def test_single_tenant_run_overwrites_only_its_report(spark, books, output):
    assert collect_sorted_rows(
        jobs.run_thin_cap_report(books, output, AS_OF, rules=POLISH_CAPTION_RULES),
        "tenant_id",
        "value_total",
    ) == [(1, "460.00"), (2, "0.00")]
    assert collect_sorted_rows(
        Table(spark, f"{output}/quarantine").read(), "source_table", "row_id", "reason"
    ) == [
        ("amount_payloads", 6, "unreadable_number: SaldoWn"),
        ("map_entries", 2, "broken_document"),
    ]
    no_multiplier_rules = ThinCapRules(
        caption_language="polish", multiply_top_lines=False
    )
    lines = parse_report_lines(
        jobs.run_thin_cap_report(books, output, AS_OF, 1, no_multiplier_rules)
    )
    assert [line[2] for line in lines if line[0] in (42, 43)] == ["30.00", "30.00"]
    assert collect_sorted_rows(
        jobs.get_reports_table(spark, output, AS_OF).read(), "tenant_id", "value_total"
    ) == [(1, "400.00"), (2, "0.00")]
    assert Table(spark, f"{output}/positions").read().count() == 4


def test_strict_mode_fails_on_malformed_required_documents(books, output):
    with pytest.raises(UnreadableInputError):
        jobs.run_thin_cap_report(books, output, AS_OF, 2, strict=True)


def test_skips_unused_documents_and_parses_shared_documents_once(
    books, output, monkeypatch
):
    parsed_ids = {}

    def read_elements_spy(documents, layout):
        parsed_ids[layout.table] = [
            document_id
            for (document_id,) in collect_sorted_rows(documents, layout.id_column)
        ]
        return read_elements(documents, layout)

    for module in (balances, mappings):
        monkeypatch.setattr(module, "read_elements", read_elements_spy)
    books_with_duplicates = books.with_tables(
        trial_balance_amounts=books.balances.union(books.balances)
    )
    jobs.run_thin_cap_report(books_with_duplicates, output, AS_OF)
    assert parsed_ids == {
        "map_entries": [1, 2, 202, 337, 340],
        "amount_payloads": [2, 3, 4, 5, 6],
    }


def test_maps_each_caption_to_its_form_position(spark):
    form = [
        ("Limit", 1, 1),
        ("Interest paid", 3, 4),
        ("Interest capitalised", 5, 6),
        ("Interest depreciated", 7, 8),
        ("Fees", 9, 10),
        ("Commissions", 11, 12),
        ("Premiums", 13, 14),
        ("Other costs", 15, 16),
        ("Lease interest", 17, 18),
        ("Penalties", 19, 20),
        ("Collateral", 21, 22),
        ("Exchange losses", 23, 24),
        ("Financing income", 25, 26),
        ("Interest received", 27, 28),
        ("Interest accrued", 29, 30),
        ("Equivalent income", 31, 32),
        ("Exchange gains", 33, 34),
        ("Excess", 35, 36),
        ("EBITDA", 37, 37),
        ("Taxable income", 38, 38),
        ("Taxable interest", 39, 40),
        ("Deductible costs", 41, 41),
        ("Depreciation", 42, 43),
        ("FINANCING COSTS ", 44, 45),
        (" Fees", None, None),
    ]
    nodes = dict(enumerate(form)) | {336: ("Financing costs", 2, 2)}
    tree_df = spark.createDataFrame(
        [
            (node_id, 22, "/1/", caption, False)
            for node_id, (caption, _, _) in nodes.items()
        ],
        "tree_node_id bigint, report_id int, node string, description string, is_negative boolean",
    )
    values_df = tree_df.selectExpr(
        "0 AS as_of",
        "1 AS tenant_id",
        "tree_node_id",
        "explode(array(' ', '751')) AS symbol",
        "'' AS account_name",
        "0 AS value",
    )
    positions_without_caption = {*range(4, 37, 2), 43, 45}
    assert collect_sorted_rows(
        thin_cap.format_report_lines(values_df, tree_df),
        "tree_node_id",
        "symbol",
        "position",
        "description",
    ) == [
        (
            node_id,
            symbol,
            position,
            "" if position in positions_without_caption else caption,
        )
        for node_id, (caption, *positions) in nodes.items()
        for symbol, position in zip([" ", "751"], positions)
    ]


def test_form_positions_are_complete_and_unique():
    position_numbers = [
        number
        for position in POSITIONS
        for number in {position.heading, position.detail}
    ]
    assert sorted(position_numbers) == [1, *range(3, 46)]


def test_backfill_adds_missing_days_and_recomputes_only_on_request(books, output):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    initial_folders = jobs.backfill_thin_cap(books, output, [january]).folders()
    history_table = jobs.backfill_thin_cap(books, output, [january, february])
    resumed_folders = history_table.folders()
    assert resumed_folders["2024-01-31"] == initial_folders["2024-01-31"]
    recomputed_folders = jobs.backfill_thin_cap(
        books, output, [january], redo=True
    ).folders()
    assert [
        day
        for day in recomputed_folders
        if recomputed_folders[day] != resumed_folders[day]
    ] == ["2024-01-31"]
    assert collect_sorted_rows(
        history_table.read().filter("symbol = '751-1'"), "as_of", "tree_node_id"
    ) == [
        ("2024-01-31 00:00:00", 337),
        ("2024-02-29 00:00:00", 338),
    ]


def test_reloading_trial_balance_month_preserves_other_months(spark, books, output):
    assert jobs.load_trial_balance(books, output).read().count() == 7
    quarantine = Table(spark, f"{output}/quarantine")
    assert collect_sorted_rows(quarantine.read(), "account_id", "reason") == [
        (3, "missing_document"),
        (6, "unreadable_number: SaldoWn"),
    ]
    books_without_balances = books.with_tables(
        trial_balance_amounts=books.balances.limit(0)
    )
    assert (
        jobs.load_trial_balance(books_without_balances, output, ["2024-02"])
        .read()
        .count()
        == 6
    )
    assert collect_sorted_rows(quarantine.read(), "account_id") == [(6,)]


def compute_expected_limits(
    yearly_figures: list[tuple], limit: tax.DeductionLimit
) -> list[tuple]:
    """Compute one tenant's expected deductions, tracking a carry-forward balance for each year's disallowed amount."""
    carry_by_year, results = {}, []
    for tenant_id, year, excess, ebitda in yearly_figures:
        cap = max(
            limit.safe_harbour,
            (ebitda * limit.ebitda_share).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        unused_cap = max(cap - max(excess, 0), 0)
        carry_used = 0
        for origin_year in sorted(carry_by_year):
            deduction = min(carry_by_year[origin_year], unused_cap - carry_used)
            carry_by_year[origin_year] -= deduction
            carry_used += deduction
        carry_by_year[year] = max(excess - cap, 0)
        amounts = [
            min(max(excess, 0), cap) + carry_used,
            carry_by_year[year],
            carry_used,
            carry_by_year.pop(year - limit.carry_years, 0),
        ]
        results.append(
            (
                tenant_id,
                year,
                *[
                    f"{amount:.2f}"
                    for amount in [*amounts, sum(carry_by_year.values())]
                ],
            )
        )
    return results


def test_carry_forward_is_used_oldest_first_and_expires(spark):
    rng = random.Random(4)
    limit = tax.DeductionLimit(safe_harbour=Decimal(100), carry_years=3)
    rows_by_tenant = [
        [
            (
                tenant_id,
                year,
                Decimal(rng.randint(-50, 320)),
                Decimal(rng.randint(-200, 700)),
            )
            for year in range(2015, 2027)
        ]
        for tenant_id in range(40)
    ]
    schema = (
        "tenant_id bigint, tax_year int, excess decimal(38,2), ebitda decimal(38,2)"
    )
    result_df = tax.apply_deduction_limits(
        spark.createDataFrame([row for rows in rows_by_tenant for row in rows], schema),
        limit,
    )
    expected = [
        row for rows in rows_by_tenant for row in compute_expected_limits(rows, limit)
    ]
    assert any(row[5] != "0.00" for row in expected)
    assert collect_sorted_rows(result_df, *LIMIT_COLUMNS) == expected


def test_tax_limit_uses_report_tree_totals(spark, odd_folder):
    figures = run_sql(sql.FINANCING_COST_RANKING, odd_folder).to_pylist()
    expected = [
        compute_expected_limits(
            [(row["tenant_id"], 2024, row["excess"], row["ebitda"])],
            tax.DeductionLimit(),
        )[0]
        for row in figures
    ]
    result_df = queries.thin_cap_tax_limit(spark, odd_folder)
    assert collect_sorted_rows(result_df, *LIMIT_COLUMNS) == sorted(expected)


def test_carries_forward_disallowed_amount_from_archived_year(spark, tmp_path):
    folder = write_books(
        tmp_path,
        accounts=table("account_id tenant_id", (1, 1)),
        trial_balance_map_entries=table(
            "map_version_id account_id map_entry_id create_date", (1, 1, 1, AS_OF)
        ),
        map_entries=table("map_entry_id data_json", (1, make_mapping_json(9))),
        trial_balance_amounts=table(
            "account_id amount_payload_id create_date", (1, 1, "2024-12-31")
        ),
        amount_payloads=table(
            "amount_payload_id data_json", (1, '{"SaldoWn":2800000}')
        ),
        tree_nodes=table(
            "tree_node_id report_id report_node description is_negative",
            (9, 22, "/1/", "Excess", True),
        ),
    )
    closing_balances = [
        (2018, 9_000_000),
        (2023, 8_000_000),
        (2023, 3_500_000),
        (2024, 7_000_000),
    ]
    archive_rows = [
        (i, 1, datetime(year, 12, 31), f'{{"SaldoWn":{costs}}}')
        for i, (year, costs) in enumerate(closing_balances)
    ]
    spark.createDataFrame(archive_rows, ARCHIVE_SCHEMA).write.parquet(
        f"{folder}/archived_balances.parquet"
    )
    assert collect_sorted_rows(
        queries.thin_cap_tax_limit(spark, folder), *LIMIT_COLUMNS
    ) == [(1, 2024, "3000000.00", "0.00", "200000.00", "0.00", "300000.00")]
