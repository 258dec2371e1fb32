"""Tests for source schema mapping, alternative upload headers and corrections to booked postings."""

from pathlib import Path

import pytest
from ledgerspark.plans.postings import corrections
from tests.support import collect_sorted_rows, write_books

LINES = [
    {
        "line_id": 1,
        "payment_date": "1970-01-03 23:00:00",
        "description": "ż;\n",
        "original_currency_amount": 123,
    },
    {"line_id": 2, "description": "", "original_currency_amount": 5},
]


def write_external_books(
    spark, output_dir: Path, amount_type: str, code_column: str
) -> str:
    books_dir = write_books(output_dir, bank_statement_details=LINES)
    spark.read.parquet(f"{books_dir}/bank_statement_details.parquet").selectExpr(
        "int(bank_statement_detail_id) AS `Nr.poz`",
        f"CAST(original_currency_amount AS {amount_type})",
        "* EXCEPT (bank_statement_detail_id, original_currency_amount)",
    ).write.parquet(f"{books_dir}/Wyciagi.parquet")
    spark.sql(f"SELECT 1S AS Id, '23%' AS {code_column}").write.parquet(
        f"{books_dir}/Stawki.parquet"
    )
    return books_dir


def test_late_arriving_note_reverses_and_rebooks_each_duplicate_posting_once(
    make_books, output
):
    books = make_books(
        bank_statement_details=LINES,
        dimensions_controlling=[{"line_id": 1, "position_amount": 61.5}] * 2,
        dimensions_accountant=[
            {"dimension_accountant_id": 1, "line_id": 1, "vat_rate_id": 1}
        ],
        lookups=[{"lookup_id": 1, "kind": "vat_rate", "lookup_text": "23%"}],
    )
    corrections.book_postings(
        books.with_tables(dimensions_accountant=books.accountant_notes.limit(0)), output
    )
    corrections.issue_corrections(books, output)
    assert collect_sorted_rows(corrections.book_postings(books, output), "amount") == [
        ("5.00",),
        ("61.50",),
        ("61.50",),
    ]
    assert collect_sorted_rows(
        corrections.issue_corrections(books, output),
        "entry",
        "line_id",
        "side",
        "amount",
        "vat_amount",
    ) == [
        *[("rebooking", 1, "wn", "50.00", "11.50")] * 2,
        *[("reversal", 1, "wn", "-61.50", None)] * 2,
    ]
