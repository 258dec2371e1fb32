"""Compare each query that has a SQL equivalent with its reference SQL, run by DuckDB on the same files."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ledgerspark.catalog import get_all_queries
from ledgerspark.operators.layout import HOT_GROUP_ROWS_CONF
from tests.support import (
    SKEW_JOIN_SETTINGS,
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    get_dataset_path,
    simulate_executor_loss,
    collect_sorted_rows,
    write_books,
)

QUERIES = get_all_queries()
QUERIES_WITHOUT_SQL = {
    "approx_distinct_documents",
    "approx_expense_quantiles",
    "cost_account_suggestions",
    "mapping_suggestions",
    "payment_delay_forecast",
    "private_expense_scores",
    "thin_cap_tax_limit",
    "unreferenced_payment_matching",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
REPORT_QUERIES = ["settlement_report", "thin_cap_report"]
GRAPH_QUERIES = [
    "linked_payment_groups",
    "counterparty_identities",
    "similar_counterparty_names",
]
CASES = {
    "odd": QUERIES_WITH_SQL,
    "generated": [
        *REPORT_QUERIES,
        *GRAPH_QUERIES,
        "thin_cap_history",
        "report_tree_totals",
        "daily_fx_rates",
    ],
    "empty": [
        "month_end_close",
        "settlement_item_merge",
        "audit_sample",
        *GRAPH_QUERIES,
    ],
}
ORDERED_QUERIES = [
    "account_paths",
    "balanced_allocation",
    "mapping_validity_intervals",
    "settlement_report_rows",
    "settlement_snapshot_changes",
    "thin_cap_lines",
    "trial_balance_movements",
]


def check(spark, name: str, folder: str) -> int:
    query = QUERIES[name]
    sql_module = import_module(f"{query.__module__.rpartition('.')[0]}.sql")
    return assert_matches_sql(
        query(spark, folder), getattr(sql_module, name.upper()), folder
    )


@pytest.fixture(scope="class")
def running_checks(request, spark, odd_folder, tmp_path_factory):
    """Submit all selected comparisons to a thread pool. Each is dominated by single-threaded query planning."""
    empty_folder = write_books(tmp_path_factory.mktemp("empty"))
    folders = {
        "odd": odd_folder,
        "generated": get_dataset_path("sf0.01"),
        "empty": empty_folder,
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (c["books"], c["name"]): pool.submit(
            check, spark, c["name"], folders[c["books"]]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


class TestUnderUsualSettings:
    @pytest.mark.parametrize(
        "books, name",
        [(books, name) for books, names in CASES.items() for name in names],
    )
    def test_matches_sql(self, running_checks, books, name):
        assert running_checks[books, name].result() > 0 or books == "empty"


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_when_groups_span_partitions(spark, odd_folder, configure, name):
    configure(
        {
            HOT_GROUP_ROWS_CONF: 1,
            "spark.sql.shuffle.partitions": 64,
            **NO_COALESCE_SETTINGS,
        }
    )
    check(spark, name, odd_folder)


@pytest.mark.parametrize(
    "name",
    [*REPORT_QUERIES, "posting_headers", "daily_fx_rates", "deferred_cost_schedule"],
)
def test_matches_sql_with_skew_joins_and_dst_time_zone(
    spark, odd_folder, configure, name
):
    configure({**SKEW_JOIN_SETTINGS, "spark.sql.session.timeZone": "Europe/Warsaw"})
    check(spark, name, odd_folder)


@pytest.mark.parametrize(
    "name", ["audit_sample", "balanced_allocation", "counterparty_identities"]
)
def test_range_partitions_and_generated_ids_are_stable_after_executor_loss(
    spark, odd_folder, configure, name
):
    configure({HOT_GROUP_ROWS_CONF: 1, **NO_COALESCE_SETTINGS})
    result_df = QUERIES[name](spark, odd_folder)
    rows_before = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == rows_before
