"""Tests for input validation, output tables, the file format and the shared checkpoint directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Table
from ledgerspark.sources import scratch
from ledgerspark.sources.books import SchemaError
from tests.support import collect_sorted_rows


def numbers(spark, start: int, end: int, tag: str):
    return spark.range(start, end, 1, 2).withColumn("tag", F.lit(tag))


def test_schema_error_lists_all_missing_and_mistyped_columns(make_books):
    books = make_books()
    invalid_books = books.with_tables(
        accounts=books.accounts.drop("node").withColumn("tenant_id", F.lit("1"))
    )
    with pytest.raises(
        SchemaError,
        match="accounts.tenant_id is string, not bigint; accounts.node is missing",
    ):
        invalid_books.check(["lookups", "accounts"])


def test_loads_books_from_catalog(spark, odd_folder):
    accounts_df = Books(spark, odd_folder).accounts
    accounts_df.withColumn("not_declared", F.lit(1)).createOrReplaceGlobalTempView(
        "accounts"
    )
    books = Books.from_catalog(spark, "global_temp")
    books.check(["accounts"])
    assert collect_sorted_rows(books.accounts) == collect_sorted_rows(accounts_df)
    with pytest.raises(ValueError, match="tree_nodes was not given"):
        books.check(["tree_nodes"])


def test_rejects_unknown_tables(spark):
    with pytest.raises(ValueError, match="not an input table: acounts"):
        Books(spark, acounts=spark.range(1))


def test_failed_write_preserves_previous_table(spark, output):
    table = Table(spark, output).replace(
        numbers(spark, 0, 4, "old"), progress={"step": 1}
    )
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(0, 4, 1, 4).selectExpr(
                "id", "IF(id = 3, raise_error('executor lost'), 'new') AS tag"
            )
        )
    assert collect_sorted_rows(table.read(), "tag") == [("old",)] * 4
    assert table.progress() == {"step": 1}


def test_replace_retains_and_lists_superseded_folders(spark, output):
    table = Table(spark, output).replace(numbers(spark, 0, 4, "old"))
    old_folder = table.folders()["all"]
    table.replace(numbers(spark, 0, 2, "new"))
    assert collect_sorted_rows(table.read()) == [(0, "new"), (1, "new")]
    assert table.superseded_folders() == [old_folder] and list(
        Path(old_folder).glob("*.parquet")
    )


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = Table(spark, output, F.expr("id div 2")).upsert(
        numbers(spark, 0, 4, "old"), ["id"]
    )
    old_folders = table.folders()
    table.upsert(numbers(spark, 3, 5, "new"), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (0, "old"),
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]
    assert [
        partition
        for partition, folder in table.folders().items()
        if old_folders.get(partition) == folder
    ] == ["0"]
    assert table.superseded_folders() == [old_folders["1"]]


def test_refresh_with_empty_input_deletes_rows_for_given_keys(spark, output):
    table = Table(spark, output, F.expr("id div 2")).refresh(
        numbers(spark, 0, 4, "old")
    )
    table.refresh(numbers(spark, 0, 0, "new"), spark.range(3))
    assert collect_sorted_rows(table.read()) == [(3, "old")]
    assert table.refresh(numbers(spark, 0, 0, "new")).read().dtypes == [
        ("id", "bigint"),
        ("tag", "string"),
    ]


def test_put_is_idempotent(spark, output):
    table = Table(spark, output).put("first", numbers(spark, 0, 1, "a"))
    table.put("second", numbers(spark, 1, 2, "b")).put(
        "second", numbers(spark, 1, 2, "b")
    )
    assert collect_sorted_rows(table.read()) == [(0, "a"), (1, "b")]


def test_append_is_idempotent_and_does_not_grow_commit_log(spark, output):
    for batch_id in [0, 1, 1, 2, 3, 4]:
        table = Table(spark, output).append(
            batch_id, numbers(spark, batch_id, batch_id + 1, "a")
        )
    assert collect_sorted_rows(table.read(), "id") == [(row_id,) for row_id in range(5)]
    assert len(list(Path(output).glob("_commits/*.json"))) == len(table.folders()) == 1


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_rejects_path_with_glob_characters(spark, output):
    with pytest.raises(ValueError, match="as a pattern"):
        Table(spark, f"{output}/close [2024]")


def make_session_stub(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR: checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert scratch.new_scratch_path(
        make_session_stub("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(make_session_stub("yarn", None))


def test_tables_use_zstd_compression(spark, output):
    stored_df = Table(spark, output).replace(spark.range(0, 3, 1, 1)).read()
    assert [file.split(".")[-2] for file in stored_df.inputFiles()] == [
        "zstd"
    ] and stored_df.count() == 3
