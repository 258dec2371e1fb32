"""Tests for statement import, linked payment groups and sketch-based estimates."""

import random
from bisect import bisect_left, bisect_right

import pytest

from ledgerspark import Books
from ledgerspark.plans.bank import cases, jobs, queries, sketches
from ledgerspark.plans.bank.sql import (
    EXACT_DISTINCT_DOCUMENTS,
    LINKED_PAYMENT_GROUPS,
    SORTED_EXPENSES,
)
from ledgerspark.sources import schemas
from tests.support import (
    assert_matches_sql,
    get_dataset_path,
    collect_sorted_rows,
    run_sql,
    write_books,
)

HEADER = ";".join(schemas.TABLE_SCHEMAS["bank_statement_details"])


def test_statement_import_is_idempotent(spark, tmp_path, output):
    # The malformed records are synthetic.
    records = [
        '1;10;2024-01-15 00:00:00;"a;""b""\nc ";P1;1.50;PLN;1.50;"";',
        "2;10;2024-02-01 12:30:00.000001;;P1;2.00;PLN;;;new",
        "3;;2024-02-01 00:00:00;;P1;2.00;PLN;;;new",
        "4;11;2024-02-01 00:00:00;; ;2.00;PLN;;;new",
        "5;12;yesterday;;P1;2.00;PLN;;;new",
        "end of statement",
    ]
    (tmp_path / "january.csv").write_text(
        "\n".join([HEADER, *records]), encoding="utf-8"
    )
    for _ in range(2):
        accepted, quarantine = jobs.import_statement_files(
            spark, str(tmp_path / "*.csv"), output
        )
        assert collect_sorted_rows(
            accepted.read(), "line_id", "description", "original_currency"
        ) == [(1, 'a;"b"\nc ', ""), (2, None, None)]
        assert collect_sorted_rows(
            quarantine.read(), "line_id", "problem", "raw_text"
        ) == [
            (None, "unreadable", records[5]),
            (3, "no_external_id", None),
            (4, "no_employee", None),
            (5, "unreadable", records[4]),
        ]
    assert sorted(accepted.folders()) == ["2024-01", "2024-02"]


def test_correction_chain_forms_one_payment_group(make_books):
    chain_ids = range(1, 301)
    books = make_books(
        bank_statement_details=[
            *[{"line_id": n, "external_id": n} for n in [*chain_ids, 400]],
            {"line_id": 500},
        ],
        dimensions_accountant=[
            *[
                {
                    "dimension_accountant_id": n,
                    "line_id": n,
                    "creditor_id": 1,
                    "document_number": f"FV/{n}",
                }
                for n in chain_ids
            ],
            {
                "dimension_accountant_id": 400,
                "line_id": 400,
                "creditor_id": 2,
                "document_number": "FV/7",
            },
        ],
        dimensions_key_account=[
            {"external_id": n, "number_of_document": f"fv/{n - 1} "} for n in chain_ids
        ],
    )
    assert collect_sorted_rows(cases.linked_payment_groups(books)) == [
        *[(n, 1, 300) for n in chain_ids],
        (400, 400, 1),
        (500, 500, 1),
    ]


def test_lines_sharing_many_creditors_and_documents_are_linked_by_one_invoice(spark):
    owners = spark.range(800).selectExpr(
        "id % 2 AS node", "'line' AS level", "id % 2 AS owner", "id div 2 AS item"
    )
    creditors = owners.withColumnRenamed("item", "creditor_id")
    documents = owners.selectExpr("level", "owner", "string(item) AS document")
    assert collect_sorted_rows(cases._find_linking_invoices(creditors, documents)) == [
        (0, 0, "0"),
        (1, 0, "0"),
    ]


@pytest.mark.parametrize("few_creditors", [0, 1, 2])
def test_payment_groups_are_independent_of_creditor_threshold(
    spark, tmp_path, monkeypatch, few_creditors
):
    monkeypatch.setattr(cases, "FEW_CREDITORS", few_creditors)
    rand = random.Random(6).randrange
    notes = [
        {
            "dimension_accountant_id": n,
            "line_id": rand(150),
            "creditor_id": rand(9),
            "document_number": f"F{rand(120)}",
        }
        for n in range(260)
    ]
    input_dir = write_books(
        tmp_path,
        bank_statement_details=[
            {"line_id": line_id, "external_id": rand(400)} for line_id in range(150)
        ],
        dimensions_accountant=notes,
        dimensions_key_account=[
            {"external_id": rand(400), "number_of_document": f"F{rand(120)}"}
            for _ in range(150)
        ],
    )
    assert_matches_sql(
        cases.linked_payment_groups(Books(spark, input_dir)),
        LINKED_PAYMENT_GROUPS,
        input_dir,
    )


@pytest.mark.parametrize("generated", [False, True])
def test_distinct_estimates_are_close_to_exact_counts(spark, odd_folder, generated):
    input_dir = get_dataset_path("sf0.1") if generated else odd_folder
    exact = sorted(
        tuple(row.values())
        for row in run_sql(EXACT_DISTINCT_DOCUMENTS, input_dir).to_pylist()
    )
    estimated = collect_sorted_rows(queries.approx_distinct_documents(spark, input_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.04)


def test_incremental_sketches_match_full_recompute(spark, odd_folder, output):
    books = Books(spark, odd_folder)
    for month_filter in ("month(payment_date) < 7", "month(payment_date) >= 7"):
        sketch_table = jobs.store_creditor_sketches(
            books.with_tables(bank_statement_details=books.lines.filter(month_filter)),
            output,
        )
    expected = sketches.estimate_distinct_counts(
        sketches.build_creditor_month_sketches(books)
    )
    assert collect_sorted_rows(
        sketches.estimate_distinct_counts(sketch_table.read())
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("generated", [False, True])
def test_quantiles_are_input_values_within_rank_tolerance(spark, odd_folder, generated):
    input_dir = get_dataset_path("sf0.1") if generated else odd_folder
    amounts = {
        row["cost_account_id"]: row["amounts"]
        for row in run_sql(SORTED_EXPENSES, input_dir).to_pylist()
    }
    estimates = queries.approx_expense_quantiles(spark, input_dir).collect()
    assert {row.cost_account_id: row.split_count for row in estimates} == {
        account_id: len(values) for account_id, values in amounts.items()
    }
    for row in estimates:
        sorted_amounts = amounts[row.cost_account_id]
        tolerance = row.split_count / 1000 + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect_right(sorted_amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.split_count
                <= max_rank + tolerance
            )


def test_hot_account_quantiles_with_amounts_exceeding_float_precision(spark):
    count, base = 500_000, 9 * 10**15
    splits = spark.range(count).selectExpr(
        "1L AS cost_account_id",
        f"CAST({base} + id * 0.01 AS decimal(18,2)) AS position_amount",
    )
    (row,) = sketches.estimate_expense_quantiles(splits).collect()
    for name, quantile in sketches.QUANTILES.items():
        assert int((row[name] - base) * 100) == pytest.approx(
            quantile * count, abs=count / 1000
        )
