"""Helpers for building small accounting datasets and comparing Spark results with DuckDB's."""

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources import schemas

# Prevent AQE from coalescing small shuffles into one task, whose output could not be sliced or split.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Lower the size thresholds so Spark and the operators handle kilobytes of test data like gigabytes on a cluster.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_ARROW_TYPES = {
    schemas.ID: pa.int64(),
    schemas.INT: pa.int32(),
    schemas.TEXT: pa.string(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(18, 2),
    schemas.RATE_TYPE: pa.decimal128(18, 4),
    "boolean": pa.bool_(),
}


def get_dataset_path(name: str) -> str:
    """Return the path of a generated dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input schema. Omitted columns are null; timestamps and decimals may be strings."""
    column_types = schemas.TABLE_SCHEMAS[table_name]

    def cast_value(column: str, value):
        if value is not None and column_types[column] == schemas.TIMESTAMP:
            return datetime.fromisoformat(str(value))
        if value is not None and column_types[column].startswith("decimal"):
            return Decimal(str(value))
        return value

    renamed = [
        {
            "bank_statement_detail_id" if key == "line_id" else key: row[key]
            for key in row
        }
        for row in rows
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [{key: cast_value(key, row[key]) for key in row} for row in renamed], schema
    )


def write_books(data_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve input tables as Parquet, leaving omitted tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.pop(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's, counting duplicates and ignoring row order. Return the row count."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(_to_hashable(row) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
    return len(actual)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect some or all columns as sorted tuples, with decimals and timestamps as strings for shorter assertions."""
    selected_df = df.select(*columns) if columns else df
    normalized_rows = [
        tuple(_normalize_value(value) for value in row) for row in selected_df.collect()
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_share(df: DataFrame, condition: str) -> float:
    """Return the largest fraction of the rows matching a condition that falls in a single output partition."""
    partition_counts = Counter(
        partition_id
        for partition_id, is_match in df.selectExpr(
            "spark_partition_id()", condition
        ).collect()
        if is_match
    )
    return max(partition_counts.values()) / partition_counts.total()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by unregistering all shuffle output and unpersisting cached RDDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def _normalize_value(value):
    return (
        value
        if value is None or isinstance(value, (str, int, float, list))
        else str(value)
    )


def _normalize_type(dtype: pa.DataType):
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return {field.name: _normalize_type(field.type) for field in dtype}
    return str(dtype)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(_to_hashable(item) for item in value.values())
    if isinstance(value, list):
        return tuple(_to_hashable(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value
