"""Tests for the posting export and the jobs that write it, using hand-calculated examples."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Table
from ledgerspark.plans.postings import allocation, corrections, export, reports
from ledgerspark.plans.postings.combinations import union_code_lists
from ledgerspark.plans.postings.rules import PostingRules
from tests.support import get_final_plan, collect_sorted_rows, write_books

BUSINESS, HIDDEN_VAT, POSTED_TWICE = 1, 2, 3
LOOKUPS = [
    {"kind": "expenditure_type", "lookup_id": BUSINESS, "lookup_text": "sluzbowy"},
    {"kind": "expenditure_type", "lookup_id": HIDDEN_VAT, "lookup_text": "prywatny"},
    {"kind": "expenditure_type", "lookup_id": POSTED_TWICE, "lookup_text": "prywatne"},
    {"kind": "vat_rate", "lookup_id": 23, "lookup_text": "23%"},
    {"kind": "vat_rate", "lookup_id": 8, "lookup_text": "8%"},
    {"kind": "cost_account", "lookup_id": 1, "lookup_text": "401"},
    {"kind": "deferred_account", "lookup_id": 1, "lookup_text": "640"},
    {"kind": "creditor", "lookup_id": 1, "creditor_number": 77},
]


def line(line_id: int, amount, **overrides) -> dict:
    defaults = {
        "payment_date": "2024-01-15",
        "description": "Zakup",
        "account_number": "P0001",
        "original_currency": "PLN",
    }
    return {
        "line_id": line_id,
        "external_id": line_id,
        "amount": amount,
        "original_currency_amount": amount,
        **defaults,
        **overrides,
    }


def split(line_id: int | None, amount, **overrides) -> dict:
    return {
        "line_id": line_id,
        "cost_account_id": 1,
        "position_amount": amount,
        **overrides,
    }


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    input_dir = write_books(
        tmp_path_factory.mktemp("postings"),
        lookups=LOOKUPS,
        bank_statement_details=[
            line(1, 123),
            line(2, 430, original_currency_amount=100, original_currency="EUR"),
            line(3, 100),
            line(4, 123),
            line(5, 123),
            line(6, -50),
            line(7, 20),
            line(8, 0, payment_date="2024-02-01"),
        ],
        dimensions_controlling=[
            split(2, 60),
            split(2, 40, deferred_account_id=1, expense_date="2024-04-01"),
            *[split(3, 1)] * 3,
            split(4, 123, deferred_account_id=1),
            split(5, 123, deferred_account_id=1),
            split(7, 10),
            split(7, -10),
        ],
        dimensions_accountant=[
            {
                "dimension_accountant_id": 1,
                "line_id": 1,
                "vat_rate_id": 23,
                "creditor_id": 1,
                "document_number": "FV/1",
            },
            {"dimension_accountant_id": 2, "line_id": 2, "vat_rate_id": 8},
            {"dimension_accountant_id": 4, "line_id": 4, "vat_rate_id": 23},
            {"dimension_accountant_id": 5, "line_id": 5, "vat_rate_id": 23},
        ],
        dimensions_key_account=[
            {"external_id": external_id, "expenditure_type_id": type_id}
            for external_id, type_id in {
                1: BUSINESS,
                2: BUSINESS,
                4: POSTED_TWICE,
                5: HIDDEN_VAT,
            }.items()
        ],
    )
    return Books(spark, input_dir)


@pytest.mark.parametrize(
    "number, problem",
    [(7, "its splits total zero"), (8, "a zero payment has no stated rate")],
)
def test_strict_rules_raise_on_zero_divisor(books, number, problem):
    filtered_books = books.with_tables(
        bank_statement_details=books.lines.filter(F.col("line_id").isin(1, number))
    )
    with pytest.raises(Exception, match=f"line {number} cannot be posted: {problem}"):
        allocation.allocate_payments(
            filtered_books, PostingRules(fail_on_zero=True)
        ).collect()


def test_code_lists_can_be_separate_tables(spark, books):
    lookups = union_code_lists(
        expenditure_type=spark.sql(f"SELECT {BUSINESS} AS Id, 'sluzbowy' AS Name"),
        creditor=spark.sql("SELECT 1 AS Id, 88L AS Number"),
        project=spark.range(2),
    )
    custom_books = books.with_tables(lookups=lookups)
    custom_books.check(["lookups"])
    assert collect_sorted_rows(
        export.postings(custom_books).filter("line_id = 1"), "party_code", "vat_amount"
    ) == [("88", None)]


def test_labels_and_rates_are_configurable(books):
    rules = PostingRules(
        posted_twice_types=(), private_account="234", vat_percents={"23%": 50}
    )
    assert collect_sorted_rows(
        export.build_routed_postings(books, rules).filter("line_id = 4"),
        "account",
        "vat",
    ) == [("234", "41.00")]


def test_deferred_cost_release_posts_debit_and_credit(books):
    columns = "account side amount supplementary_number record_date party_class vat_amount payment_class".split()
    assert collect_sorted_rows(export.build_release_postings(books), *columns) == [
        (
            "401",
            "wn",
            "169.04",
            " 2/RMK",
            "2024-04-01 00:00:00",
            "Pracownik",
            None,
            None,
        ),
        (
            "640",
            "ma",
            "169.04",
            " 2/RMK",
            "2024-04-01 00:00:00",
            "Pracownik",
            None,
            None,
        ),
    ]
    assert collect_sorted_rows(
        reports.deferred_cost_schedule(books),
        "schedule_month",
        "released",
        "closing_balance",
    ) == [
        ("2024-01-01", "0.00", "169.04"),
        ("2024-02-01", "0.00", "169.04"),
        ("2024-03-01", "0.00", "169.04"),
        ("2024-04-01", "169.04", "0.00"),
    ]


def test_ordered_export_range_partitions_once_before_computing_amounts(books):
    plan = get_final_plan(export.postings(books, ordered=True))
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.index("Generate explode") < plan.index("Exchange rangepartitioning")


def test_ordered_export_reuses_shuffle_that_groups_splits_by_line(books):
    plan = get_final_plan(export.postings(books, ordered=True))
    assert plan.index("inline(splits") < plan.index("Exchange rangepartitioning")


def has_shuffle_after_range_partitioning(plan: str) -> bool:
    return "Exchange" in plan.partition("Exchange rangepartitioning")[0]


def test_booking_and_corrections_group_postings_by_line(books, output, written_plans):
    assert corrections.book_postings(books, output).count() == 11
    assert corrections.issue_corrections(books, output).isEmpty()
    assert (
        not has_shuffle_after_range_partitioning(written_plans["booked"])
        and "collect_list" in written_plans["corrections"]
    )


def test_release_postings_have_no_shuffle_after_grouping_by_line(books):
    assert not has_shuffle_after_range_partitioning(
        get_final_plan(export.build_release_postings(books))
    )
