"""Tests for streaming jobs with late and duplicate input, a restart per micro-batch and a replay of the last one."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerspark import Table
from ledgerspark.streaming import ledger, settlements, statements
from ledgerspark.streaming.runtime import Pace, read_input_stream
from tests.support import make_arrow_table, collect_sorted_rows

LINES = "bank_statement_details"
NOTES = "dimensions_accountant"
STREAM_CONFIG = Pace(state_partitions=2)


@pytest.fixture
def play(spark, tmp_path, output):
    """Run a job once per input batch, then replay the last batch as if the job had stopped before committing it."""

    def run(start_query, *batches: dict) -> None:
        def process_available() -> None:
            start_query(
                *[
                    read_input_stream(spark, table, str(tmp_path / table))
                    for table in batches[0]
                ]
            ).awaitTermination()

        for batch_id, batch in enumerate(batches):
            for table, rows in batch.items():
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(table, rows),
                    tmp_path / table / f"{batch_id}.parquet",
                )
            process_available()
        commit_files = list(
            Path(output, "progress", "commits").glob(f"*{len(batches) - 1}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        process_available()

    return run


def line(
    line_id: int,
    external_id: int | None,
    amount,
    payment_date: str | None = "2024-05-01",
) -> dict:
    return {
        "line_id": line_id,
        "external_id": external_id,
        "amount": amount,
        "original_currency_amount": amount,
        "payment_date": payment_date,
    }


def test_lines_are_posted_exactly_once(spark, make_books, play, output):
    splits = [{"line_id": 1, "position_amount": 1}] * 2 + [
        {"line_id": 3, "position_amount": 0}
    ]
    books = make_books(dimensions_controlling=splits)
    play(
        lambda lines_df: statements.start_posting_export(lines_df, books, output),
        {LINES: [line(2, 2, 7)]},
        {LINES: [line(1, None, 10, None), line(3, 3, 5)]},
    )
    assert collect_sorted_rows(
        Table(spark, f"{output}/postings").read(), "line_id", "amount"
    ) == [(1, "5.00"), (1, "5.00"), (2, "7.00")]
    assert collect_sorted_rows(
        Table(spark, f"{output}/quarantine").read(), "line_id"
    ) == [(3,)]


def test_deduplication_keeps_lowest_line_id_even_if_it_arrives_last(
    spark, play, output
):
    play(
        lambda lines_df: statements.start_deduplication(lines_df, output),
        {LINES: [line(5, 100, 1), line(6, 100, 2), line(7, None, 3)]},
        {LINES: [line(4, 100, None), line(8, None, 3)]},
    )
    deduped_df = Table(spark, f"{output}/transactions").read()
    assert collect_sorted_rows(deduped_df, "line_id", "amount", "copies") == [
        (4, None, 3),
        (7, "3.00", 1),
        (8, "3.00", 1),
    ]


def test_late_line_is_aggregated_by_payment_date(spark, play, output):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    play(
        lambda lines_df: statements.start_daily_totals(lines_df, output, STREAM_CONFIG),
        {LINES: [line(1, 1, 10, "2021-01-01 23:59:59"), line(2, 2, 5)]},
        {LINES: [line(3, 3, -4, "2021-01-01"), line(4, 4, 9, None)]},
    )
    assert collect_sorted_rows(Table(spark, f"{output}/daily_totals").read()) == [
        ("2021-01-01", "", 2, "10.00", "4.00"),
        ("2024-05-01", "", 1, "5.00", "0.00"),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_joins_notes_to_lines_regardless_of_arrival_order(spark, play, output):
    def make_note(note_id: int, line_id: int | None) -> dict:
        return {
            "dimension_accountant_id": note_id,
            "line_id": line_id,
            "invoice_issue_date": "2024-04-28 23:00:00",
        }

    play(
        lambda lines_df, notes_df: statements.start_note_matching(
            lines_df, notes_df, output, STREAM_CONFIG
        ),
        {
            LINES: [line(1, 1, 1)],
            NOTES: [make_note(10, 2), make_note(11, None), make_note(12, 9)],
        },
        {
            LINES: [line(2, 2, 2, None), line(3, 3, 3)],
            NOTES: [make_note(13, 1), make_note(14, 1)],
        },
    )
    matched_df = statements.read_matched_notes(spark, output)
    assert collect_sorted_rows(
        matched_df, "dimension_accountant_id", "line_id", "days_to_pay"
    ) == [(10, 2, None), (13, 1, 3), (14, 1, 3)]


def test_note_matching_salts_hot_key_and_rejects_changed_salt_count(
    spark, play, tmp_path, output
):
    notes = [
        {"dimension_accountant_id": note_id, "line_id": 1} for note_id in range(200)
    ]
    config = Pace(state_partitions=6)
    batch = {LINES: [line(1, 1, 1)], NOTES: notes}
    play(
        lambda *streams: statements.start_note_matching(*streams, output, config, 16),
        batch,
    )
    rows_per_file_df = (
        statements.read_matched_notes(spark, output)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert (
        rows_per_file_df.count() > 2
        and sum(count for (count,) in collect_sorted_rows(rows_per_file_df, "count"))
        == 200
    )
    streams = [
        read_input_stream(spark, table, str(tmp_path / table))
        for table in (LINES, NOTES)
    ]
    with pytest.raises(ValueError, match="16 salts"):
        statements.start_note_matching(*streams, output, config, 4)


def test_deduplicates_items_across_batches(spark, play, output):
    def make_report(row_id: int, data_json: str) -> dict:
        return {
            "report_data_id": row_id,
            "tenant_id": 1,
            "report_id": 10,
            "create_date": "2024-05-01",
            "data_json": data_json,
        }

    def make_items_json(*item_types: str) -> str:
        return json.dumps(
            [
                {"TypRozrachunku": item_type, "DoRozliczeniaPLN": 10}
                for item_type in item_types
            ]
        )

    # The truncated JSON document is a synthetic test case.
    play(
        lambda reports_df: settlements.start_settlement_totals(
            reports_df, output, STREAM_CONFIG
        ),
        {
            "report_data": [
                make_report(1, make_items_json("Należność", "Należność")),
                make_report(2, "[{"),
            ]
        },
        {
            "report_data": [
                make_report(3, make_items_json("NALEŻNOŚĆ ", "Zobowiązanie", "Inne")),
                make_report(4, "[1]"),
            ]
        },
    )
    assert collect_sorted_rows(Table(spark, f"{output}/totals").read()) == [
        (1, "2024-05-01 00:00:00", 3, "10.00", "10.00")
    ]
    assert collect_sorted_rows(Table(spark, f"{output}/quarantine").read()) == [
        (2, None, "broken_document"),
        (4, 0, "not_an_object"),
    ]
    # The state stores hold the snapshot's totals and its three items, but no rejected records.
    state_dfs = [
        spark.read.load(f"{output}/progress", "statestore", operatorId=operator_id)
        for operator_id in (0, 1)
    ]
    assert sorted(state_df.count() for state_df in state_dfs) == [1, 3]


def make_debit_mapping(map_entry_id: int, *node_ids: int) -> dict:
    links = [
        {"ReportId": 22, "Name": "TreeNodeDebitId", "Value": node_id}
        for node_id in node_ids
    ]
    return {"map_entry_id": map_entry_id, "data_json": json.dumps(links)}


def version(
    version_id: int, account_id: int, map_entry_id: int, create_date: str | None
) -> dict:
    return {
        "map_version_id": version_id,
        "account_id": account_id,
        "map_entry_id": map_entry_id,
        "create_date": create_date,
    }


def test_lower_mapping_version_does_not_overwrite_higher_version(
    spark, make_books, play, output
):
    books = make_books(
        map_entries=[make_debit_mapping(1, 7), make_debit_mapping(2, 9, 8, 9)]
    )
    play(
        lambda versions_df: ledger.start_current_mappings(versions_df, books, output),
        {
            "trial_balance_map_entries": [
                version(5, 1, 2, "2024-01-01"),
                version(1, 2, 1, "2024-01-01"),
            ]
        },
        {
            "trial_balance_map_entries": [
                version(4, 1, 1, "2024-06-01"),
                version(6, 1, 1, None),
                version(2, 2, 99, "2024-01-01"),
            ]
        },
    )
    current_df = Table(spark, f"{output}/current_mappings").read()
    assert collect_sorted_rows(
        current_df, "account_id", "map_version_id", "version_count", "debit_nodes"
    ) == [(1, 5, 2, [8, 9]), (2, 2, 2, [])]


def test_late_balance_uses_mapping_as_of_its_timestamp(spark, make_books, play, output):
    books = make_books(
        accounts=[{"account_id": 1, "tenant_id": 1, "account_type": "Wynikowe"}],
        trial_balance_map_entries=[
            version(1, 1, 1, "2024-01-31"),
            version(2, 1, 2, "2024-02-10"),
        ],
        map_entries=[make_debit_mapping(1, 7), make_debit_mapping(2, 8, 8, 202)],
        amount_payloads=[{"amount_payload_id": 1, "data_json": '{"SaldoWn":10}'}],
        tree_nodes=[
            {"tree_node_id": node_id, "report_id": 22} for node_id in (7, 8, 202)
        ],
    )

    def make_balance_batch(*days: str | None) -> dict:
        return {
            "trial_balance_amounts": [
                {"account_id": 1, "amount_payload_id": 1, "create_date": day}
                for day in days
            ]
        }

    play(
        lambda balances_df: ledger.start_thin_cap_totals(balances_df, books, output),
        make_balance_batch("2024-02-29", "2024-01-31"),
        make_balance_batch("2024-01-31", "2023-12-31", None),
    )
    assert collect_sorted_rows(Table(spark, f"{output}/node_totals").read()) == [
        (1, "2024-01-31 00:00:00", 7, "-20.00"),
        (1, "2024-02-29 00:00:00", 8, "-20.00"),
    ]
