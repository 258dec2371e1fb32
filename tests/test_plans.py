"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerspark import Books
from ledgerspark.operators import joins
from ledgerspark.operators.layout import HOT_GROUP_ROWS_CONF
from ledgerspark.plans.ledger import balances, tax, thin_cap
from ledgerspark.plans.ledger.rules import YEAR_END
from ledgerspark.plans.postings import allocation, export, queries
from ledgerspark.plans.postings.combinations import has_skewed_lines
from ledgerspark.plans.settlements import analysis
from ledgerspark.sources.scratch import checkpoint
from tests.support import (
    SKEW_JOIN_SETTINGS,
    NO_COALESCE_SETTINGS,
    get_dataset_path,
    get_final_plan,
    max_partition_share,
    collect_sorted_rows,
)

PLANS = {
    "postings": export.postings,
    "ageing": lambda books: analysis.ageing(books.reports),
    "report lines": lambda books: thin_cap.report_lines(
        thin_cap.positions(books, [YEAR_END]), books, [YEAR_END]
    ),
    "tree totals": lambda books: tax.tree_totals(books, [YEAR_END]),
}


@pytest.fixture
def books(spark, odd_folder, configure):
    configure(SKEW_JOIN_SETTINGS)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 100,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return Books(spark, odd_folder)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_python_udfs_nested_loop_joins_and_unguarded_broadcasts(
    books, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast", get_executed_plan(PLANS[name](books))
    )


@pytest.mark.parametrize(
    "table, key",
    [
        ("dimensions_controlling", "line_id"),
        ("dimensions_accountant", "line_id"),
        ("dimensions_key_account", "external_id"),
        ("bank_statement_details", "external_id"),
    ],
)
def test_hot_key_in_any_export_input_is_split_across_partitions(
    spark, configure, tmp_path, table, key
):
    generated_books = Books(spark, get_dataset_path("sf0.01"))
    hot_value = generated_books.lines.filter(f"{key} IS NOT NULL").first()[key]
    skewed_df = generated_books.table(table).withColumn(
        key, F.expr(f"IF(rand(1) < 0.33, {hot_value}, {key})")
    )
    skewed_df.repartition(4).write.parquet(str(tmp_path / table))
    configure(
        {
            **SKEW_JOIN_SETTINGS,
            **NO_COALESCE_SETTINGS,
            HOT_GROUP_ROWS_CONF: 100,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    books = generated_books.with_tables(
        **{table: spark.read.parquet(str(tmp_path / table))}
    )
    allocated_df = allocation.allocate_payments(books)
    assert (
        "skew=true" if table == "bank_statement_details" else "_salt"
    ) in get_final_plan(allocated_df)
    assert max_partition_share(checkpoint(allocated_df), f"{key} = {hot_value}") < 0.5


def test_large_export_scans_each_fact_table_once(books):
    scanned_tables = re.findall(
        r"(bank_statement_details|dimensions_\w+)\.parquet",
        get_executed_plan(export.postings(books)),
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == 4


def test_grouping_by_line_gives_same_postings_without_downstream_shuffle_or_join(books):
    by_line_df = export.postings(books, by_line=True)
    assert not re.search(
        "Exchange|Join",
        get_executed_plan(by_line_df).partition("Exchange rangepartitioning")[0],
    )
    assert collect_sorted_rows(by_line_df) == collect_sorted_rows(
        export.postings(books)
    )


def test_grouping_by_line_computes_split_totals_inline(books):
    assert "ExistingRDD" not in get_executed_plan(export.postings(books, ordered=True))


def test_lines_are_quarantined_without_shuffle(books):
    quarantined_df = allocation.find_zero_total_lines(books)
    zero_total_df = allocation.compute_split_totals(books.splits).filter(
        "document_amount = 0"
    )
    assert "hashpartitioning" not in get_final_plan(quarantined_df)
    assert (
        collect_sorted_rows(quarantined_df.drop("reason"))
        == collect_sorted_rows(books.lines.join(zero_total_df, "line_id", "left_semi"))
        != []
    )


def test_skewed_lines_avoid_collect_list(books, configure):
    configure({HOT_GROUP_ROWS_CONF: 1})
    assert has_skewed_lines(books) and "collect_list" not in get_executed_plan(
        export.postings(books, ordered=True)
    )


def test_routed_postings_prune_long_text_columns(spark, odd_folder, books):
    assert not re.search(
        "description|comment_text",
        get_executed_plan(queries.routed_postings(spark, odd_folder)),
    )


def test_timestamp_and_report_id_filters_are_pushed_down(books):
    assert "EqualTo(create_date,2024-12-31" in get_executed_plan(
        balances.sum_side_balances_at(books, [YEAR_END])
    )
    assert "In(report_id, [10,11,12])" in get_executed_plan(
        analysis.ageing(books.reports)
    )


def test_documents_are_parsed_once(books):
    assert get_executed_plan(analysis.ageing(books.reports)).count("parseJson") == 1
