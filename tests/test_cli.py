"""Tests for the command-line interface."""

import shutil

import pytest

from ledgerspark import Table
from ledgerspark.catalog import get_all_queries
from ledgerspark.cli import main
from tests.support import collect_sorted_rows


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_query_writes_result_table(spark, odd_folder, output):
    main(["query", "leaf_accounts", "--input", odd_folder, "--output", output])
    assert collect_sorted_rows(Table(spark, output).read()) == collect_sorted_rows(
        get_all_queries()["leaf_accounts"](spark, odd_folder)
    )


def test_options_are_passed_to_job(spark, odd_folder, output):
    main(
        [
            "settlement-report",
            "--input",
            odd_folder,
            "--output",
            output,
            "--stamp",
            "2024-07-01",
        ]
    )
    assert collect_sorted_rows(
        Table(spark, f"{output}/reports").read(), "create_date"
    ) == [("2024-07-01 00:00:00",)]


def test_stream_processes_inbox_files(spark, odd_folder, tmp_path, output):
    inbox = tmp_path / "bank_statement_details"
    inbox.mkdir()
    shutil.copy(f"{odd_folder}/bank_statement_details.parquet", inbox)
    main(
        [
            "stream",
            "transactions",
            "--input",
            odd_folder,
            "--output",
            output,
            "--inbox",
            str(tmp_path),
        ]
    )
    copy_counts = collect_sorted_rows(
        Table(spark, f"{output}/transactions").read(), "copies"
    )
    assert (
        sum(count for (count,) in copy_counts)
        == spark.read.parquet(str(inbox)).count()
        > len(copy_counts)
    )


@pytest.mark.parametrize(
    "command", [["thin-cap-report"], ["load-trial-balance", "--months", "January"]]
)
def test_missing_or_malformed_date_is_rejected(output, command):
    with pytest.raises(SystemExit):
        main([*command, "--input", output, "--output", output])
