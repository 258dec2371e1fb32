"""Tests for the settlement report (against hand-computed results), its jobs, and unreferenced payment matching."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Table
from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.documents import UnreadableInputError
from ledgerspark.operators.layout import HOT_GROUP_ROWS_CONF
from ledgerspark.plans.settlements import jobs, matching, report
from tests.support import get_dataset_path, collect_sorted_rows

JANUARY = datetime(2024, 1, 31, 6)
FEBRUARY = datetime(2024, 2, 29, 6)


def make_report_data_rows(*reports: tuple) -> list[dict]:
    columns = ["report_data_id", "tenant_id", "report_id", "create_date", "data_json"]
    return [
        dict(zip(columns, [row_id, *values]))
        for row_id, values in enumerate(reports, start=1)
    ]


@pytest.fixture
def books(make_books):
    # The truncated JSON document and the decimal comma are synthetic test cases.
    return make_books(
        report_data=make_report_data_rows(
            (
                1,
                10,
                FEBRUARY,
                '[{"Id":1,"Symbol":"B","Saldo":1.5},{"Id":2,"Symbol":"C","Extra":9}]',
            ),
            (
                2,
                11,
                FEBRUARY,
                '[{"Id":"1","Symbol":"b ","Saldo":"1.50"},{"Id":1,"Symbol":"a","Saldo":1.005}]',
            ),
            (3, 12, FEBRUARY, "[]"),
            (1, 13, FEBRUARY, '[{"Id":8}]'),
            (1, 10, JANUARY, '[{"Id":9},{"Saldo":"1,5"}]'),
            (1, 11, JANUARY, '[{"Id":'),
        )
    )


def test_merges_reports_with_same_timestamp_across_tenants(books, output):
    merged_df = jobs.run_settlement_report(
        books, output, FEBRUARY, tenant_id=1, language=2, strict=True
    )
    assert collect_sorted_rows(merged_df, "report_id", "item_count", "data") == [
        (
            9,
            3,
            '[{"Symbol":"C","Id":2},{"Symbol":"a","Saldo":1.01,"Id":1},{"Symbol":"B","Saldo":1.50,"Id":1}]',
        )
    ]


def test_items_are_shuffled_once_unless_timestamp_is_hot_key(
    books, output, configure, written_plans
):
    baseline_rows = collect_sorted_rows(jobs.run_settlement_report(books, output))
    assert written_plans["reports"].count("Exchange") == 1
    configure({HOT_GROUP_ROWS_CONF: 1})
    assert (
        collect_sorted_rows(jobs.run_settlement_report(books, output)) == baseline_rows
    )
    assert written_plans["reports"].count("Exchange") == 2


def test_tenant_reports_are_grouped_by_tenant(books):
    assert collect_sorted_rows(
        report.build_tenant_reports(books.reports), "tenant_id", "item_count"
    ) == [(1, 1), (1, 2), (2, 2), (3, 0)]


def test_timestamp_without_reports_returns_null_data(books, output):
    merged_df = jobs.run_settlement_report(books, output, datetime(2024, 2, 29))
    assert collect_sorted_rows(merged_df, "report_id", "data", "item_count") == [
        (9, None, 0)
    ]


def test_single_timestamp_rerun_does_not_duplicate_reports_or_rejects(
    spark, books, output
):
    jobs.run_settlement_report(books, output)
    jobs.run_settlement_report(books, output, JANUARY)
    assert collect_sorted_rows(
        Table(spark, f"{output}/reports").read(), "create_date", "item_count"
    ) == [(str(JANUARY), 1), (str(FEBRUARY), 3)]
    assert collect_sorted_rows(
        Table(spark, f"{output}/quarantine").read(),
        "report_data_id",
        "element_index",
        "reason",
    ) == [
        (5, 1, "unreadable_number: Saldo"),
        (6, None, "broken_document"),
    ]


def test_strict_mode_fails_before_writing_on_malformed_input(spark, books, output):
    with pytest.raises(UnreadableInputError):
        jobs.run_settlement_report(books, output, strict=True)
    assert not Table(spark, f"{output}/reports").exists()


def test_late_report_does_not_overwrite_newer_state(make_books, output):
    books = make_books(
        report_data=make_report_data_rows(
            (1, 10, FEBRUARY, '[{"Id":1,"DoRozliczeniaPLN":5}]'),
            (1, 10, JANUARY, '[{"Id":1,"DoRozliczeniaPLN":80},{"Id":2}]'),
        )
    )
    assert jobs.merge_item_states(books, output, through=1).progress() == {
        jobs.WATERMARK_KEY: 1
    }
    table = jobs.merge_item_states(books, output)
    assert collect_sorted_rows(
        table.read(), "item_id", "first_seen", "last_seen", "outstanding_pln"
    ) == [
        (1, str(JANUARY), str(FEBRUARY), "5.00"),
        (2, str(JANUARY), str(JANUARY), None),
    ]
    folders_before_rerun = table.folders()
    assert jobs.merge_item_states(books, output).folders() == folders_before_rerun


def payable(item_id: int, amount: float, supplier: str) -> dict:
    dates = {"DataFaktury": "2024-01-10", "TerminPlatnosci": "2024-01-24"}
    outstanding = {"DoRozliczenia": amount, "DoRozliczeniaWaluta": "PLN"}
    return {
        "TypRozrachunku": "Zobowiązanie",
        "Id": item_id,
        "Numer": f"FV/{item_id}",
        "Kontrahent": supplier,
        **dates,
        **outstanding,
    }


def make_payment(
    line_id: int, amount: float, description: str | None, **overrides
) -> dict:
    defaults = {
        "external_id": line_id,
        "payment_date": "2024-01-20",
        "account_number": "P1",
        "original_currency": "PLN",
    }
    return {
        "line_id": line_id,
        "original_currency_amount": amount,
        "description": description,
        **defaults,
        **overrides,
    }


def test_applies_each_matching_rule_and_exclusion(make_books):
    payables = [
        payable(1, 500, "Quoted"),
        payable(2, 71.13, "Exact"),
        payable(3, 300.01, "Żółta Łódź sp. z o.o."),
        *[payable(4, 11, "Gamma Handel"), payable(5, 22, "Gamma Handel S.A.")],
        *[
            payable(12, 14, "Delta Handel"),
            payable(13, 23, "Delta Handel"),
            payable(14, 46, "Delta Budowa"),
        ],
        {**payable(15, 77, "Long terms"), "TerminPlatnosci": "2024-12-31"},
        *[payable(6, 64, "Twin"), payable(7, 64, "Other twin")],
        payable(8, 19, "Paid twice"),
        payable(9, 55, "Out of reach"),
        {**payable(10, 40, "Partly settled"), "KwotaFaktury": 90},
        {**payable(11, 842, "Half paid"), "KwotaFaktury": 842},
    ]
    payments = [
        make_payment(1, 200, "Przelew do Alfa fv/1, zaliczka"),
        make_payment(2, 500, "Zakup Outranked"),
        *[make_payment(3, 71.13, None), make_payment(4, 71.13, None, external_id=3)],
        make_payment(5, 100, "Rata dla ZOLTA LODZ"),
        make_payment(6, 200.01, "Zakup Żółta Łódź reszta", payment_date="2024-02-05"),
        make_payment(7, 33, "Zakup Gamma Handel"),
        # These totals match payables of a different supplier whose name only shares a prefix with the payee's.
        make_payment(16, 37, "Zakup Delta Budowa"),
        *[
            make_payment(17, 20, "Zakup Delta Handel"),
            make_payment(18, 26, "Zakup Delta Handel"),
        ],
        make_payment(19, 77, None),
        *[
            make_payment(20, 14, "Zakup Exact"),
            make_payment(21, 23, "Zakup FV/9001/2024"),
        ],
        make_payment(8, 64, "Zakup Ambiguous"),
        *[make_payment(9, 19, "Zakup One"), make_payment(10, 19, "Zakup Two")],
        make_payment(11, 55, "Zakup Early", payment_date="2024-01-09"),
        make_payment(12, 55, "Zakup Foreign", original_currency="EUR"),
        make_payment(13, 55, "Zakup Noted"),
        make_payment(14, 90, "Zakup Full"),
        make_payment(15, 421, "Przelew do Half paid"),
    ]
    books = make_books(
        report_data=make_report_data_rows(
            (1, 11, FEBRUARY, json.dumps(payables)),
            (1, 12, FEBRUARY, json.dumps(payables[:3])),
        ),
        bank_statement_details=payments,
        dimensions_accountant=[
            {"dimension_accountant_id": 1, "line_id": 13, "document_number": "FV/77"}
        ],
    )
    proposals_df = matching.propose_matches(books)
    assert collect_sorted_rows(
        proposals_df, "line_id", "item_id", "rule", "matched_amount"
    ) == [
        (1, 1, "quoted_number", "200.00"),
        (3, 2, "same_amount", "71.13"),
        (5, 3, "instalments", "100.00"),
        (6, 3, "instalments", "200.01"),
        (7, 4, "batch_payment", "11.00"),
        (7, 5, "batch_payment", "22.00"),
        (14, 10, "invoiced_amount", "40.00"),
        (15, 11, "first_half", "421.00"),
        (19, 15, "same_amount", "77.00"),
    ]
    assert collect_sorted_rows(proposals_df.filter("name_agrees"), "line_id") == [
        (5,),
        (6,),
        (7,),
        (7,),
        (15,),
    ]


def test_matched_amounts_do_not_exceed_payment_or_invoice(make_books):
    books = make_books(
        report_data=make_report_data_rows(
            (
                1,
                11,
                FEBRUARY,
                json.dumps([payable(1, 60, "Alfa"), payable(2, 70, "Alfa")]),
            )
        ),
        bank_statement_details=[
            make_payment(1, 100, "FV/1 FV/2"),
            make_payment(2, 70, "FV/2"),
            make_payment(3, 70, "FV/2"),
        ],
    )
    assert collect_sorted_rows(
        matching.propose_matches(books), "line_id", "item_id", "matched_amount"
    ) == [
        (1, 1, "60.00"),
        (1, 2, "40.00"),
        (2, 2, "30.00"),
    ]


def evaluate_proposals(
    books: Books, ground_truth: set[tuple[int, str]]
) -> list[tuple[str, str, bool]]:
    """Match without notes and return (rule, invoice, is_correct) for proposals whose invoice is in the ground truth."""
    books_without_notes = books.with_tables(
        dimensions_accountant=books.accountant_notes.limit(0),
        dimensions_key_account=books.key_account_notes.limit(0),
    )
    labelled_invoices = {document for _, document in ground_truth}
    proposals = collect_sorted_rows(
        matching.propose_matches(books_without_notes), "rule", "line_id", "document"
    )
    return [
        (rule, document, (line_id, document) in ground_truth)
        for rule, line_id, document in proposals
        if document in labelled_invoices
    ]


def test_matching_recovers_held_out_invoice_numbers(spark):
    books = Books(spark, get_dataset_path("sf0.1"))
    ground_truth = set(
        collect_sorted_rows(
            books.accountant_notes.select("line_id", normalize_text("document_number"))
        )
    )
    open_invoices = {
        number
        for (number,) in collect_sorted_rows(
            matching.get_latest_payables(books).filter("do_rozliczenia > 0"), "numer"
        )
    }
    results = evaluate_proposals(books, ground_truth)
    proposed_counts = Counter(rule for rule, _, _ in results)
    correct_counts = Counter(rule for rule, _, is_correct in results if is_correct)
    assert correct_counts.total() >= 0.9 * proposed_counts.total()
    assert all(
        correct_counts[rule] >= 0.7 * count for rule, count in proposed_counts.items()
    )
    recovered_invoices = {document for _, document, is_correct in results if is_correct}
    assert len(recovered_invoices) >= 0.6 * len(
        open_invoices & {document for _, document in ground_truth}
    )


def test_instalment_and_batch_precision_when_payments_include_supplier_names(spark):
    transfers_df = spark.read.parquet(
        f"{get_dataset_path('sf0.1')}/supplier_payments.parquet"
    )
    transfers_df = transfers_df.filter("size(invoice_numbers) > 0")
    ground_truth_df = transfers_df.withColumn(
        "number", F.explode("invoice_numbers")
    ).select("payment_id", normalize_text("number"))
    lines_df = transfers_df.selectExpr(
        "*",
        "payment_id AS line_id",
        "payment_id AS external_id",
        "string(tenant_id) AS account_number",
        "amount AS original_currency_amount",
        "currency AS original_currency",
        "'' AS status",
    )
    results = evaluate_proposals(
        Books(spark, get_dataset_path("sf0.1"), bank_statement_details=lines_df),
        set(collect_sorted_rows(ground_truth_df)),
    )
    for target_rule in ("instalments", "batch_payment"):
        correct_flags = [
            is_correct for rule, _, is_correct in results if rule == target_rule
        ]
        assert len(correct_flags) >= 15 and sum(correct_flags) >= 0.9 * len(
            correct_flags
        )
