"""Tests for restarting the month-end close and publishing to the report store."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from ledgerspark import Table
from ledgerspark.operators import envelopes
from ledgerspark.plans.closing import jobs
from ledgerspark.sources.books import SchemaError
from tests.support import collect_sorted_rows

YEAR_END = datetime(2024, 12, 31)


def test_close_validates_all_input_schemas_before_first_job(make_books, output):
    books = make_books()
    with pytest.raises(SchemaError, match="tree_nodes.node is missing"):
        jobs.MonthEndClose(
            books.with_tables(tree_nodes=books.tree_nodes.drop("node")),
            output,
            YEAR_END,
        ).run()
    assert not Path(output).exists()


def test_publishing_overwrites_only_matching_reports(make_books, output):
    def make_tenant_books(amounts_by_tenant: dict[int, int]):
        reports = [
            {
                "report_data_id": tenant_id,
                "tenant_id": tenant_id,
                "report_id": 10,
                "create_date": YEAR_END,
                "data_json": f'[{{"DoRozliczeniaPLN":{amount}}}]',
            }
            for tenant_id, amount in amounts_by_tenant.items()
        ]
        accounts = [
            {"account_id": tenant_id, "tenant_id": tenant_id}
            for tenant_id in amounts_by_tenant
        ]
        return make_books(
            report_data=reports,
            accounts=accounts,
            tree_nodes=[{"tree_node_id": 5, "report_id": 22}],
        )

    jobs.publish_reports(make_tenant_books({1: 10, 2: 20}), output, YEAR_END)
    store = jobs.publish_reports(make_tenant_books({2: 25}), output, YEAR_END)
    assert collect_sorted_rows(
        jobs.summarize_published_reports(store),
        "tenant_id",
        "report_id",
        "element_count",
        "total",
    ) == [
        (1, 9, 1, "10.00"),
        (1, 22, 1, "0.00"),
        (2, 9, 1, "25.00"),
        (2, 22, 1, "0.00"),
    ]


def test_skewed_timestamp_and_tenant_each_produce_one_report(
    spark, make_books, output, monkeypatch
):
    monkeypatch.setattr(envelopes, "CHUNK_BYTES", 100)
    timestamps = [YEAR_END] * 300 + [datetime(2024, 11, 30)]
    mapping_json = '[{"ReportId":22,"Name":"TreeNodeDebitId","Value":5}]'
    base_rows = [{"account_id": n, "create_date": YEAR_END} for n in range(301)]
    books = make_books(
        report_data=[
            {
                "report_data_id": n,
                "report_id": 10,
                "create_date": timestamp,
                "data_json": f'[{{"Id":{n}}}]',
            }
            for n, timestamp in enumerate(timestamps)
        ],
        accounts=[
            {
                "account_id": n,
                "tenant_id": n // 300,
                "account_type": "Wynikowe",
                "symbol": f"S{n}",
            }
            for n in range(301)
        ],
        trial_balance_map_entries=[
            {**row, "map_version_id": row["account_id"], "map_entry_id": 1}
            for row in base_rows
        ],
        map_entries=[{"map_entry_id": 1, "data_json": mapping_json}],
        trial_balance_amounts=[{**row, "amount_payload_id": 1} for row in base_rows],
        amount_payloads=[{"amount_payload_id": 1, "data_json": '{"SaldoWn":1}'}],
        tree_nodes=[{"tree_node_id": 5, "report_id": 22}],
    )
    close = jobs.MonthEndClose(books, output, YEAR_END)
    assert collect_sorted_rows(close.run(), "job_name", "row_count", "unit_count")[
        1:
    ] == [("settlement_report", 2, 301), ("thin_cap_report", 2, 303)]
    *_, (_, report_json) = collect_sorted_rows(
        Table(spark, f"{close.folder}/settlement_report/reports").read(),
        "create_date",
        "data",
    )
    assert [item["Id"] for item in json.loads(report_json)] == list(
        reversed(range(300))
    )
