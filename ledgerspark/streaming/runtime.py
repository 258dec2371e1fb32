"""Shared helpers for streaming input, state store configuration and batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerspark.session import enable_skew_join_optimization
from ledgerspark.sources import schemas
from ledgerspark.sources.tables import Table

LAST_BATCH_ID_KEY = "last_batch_id"

# State is unbounded without watermarks, so keep it off-heap in RocksDB and checkpoint changelogs instead of snapshots.
# These settings apply only if the session has no state store provider configured.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and state partition count for a streaming job.

    Without an `interval` (such as '1 minute'), the job processes all available input and stops. The number of
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from the Parquet files added to `input_dir`."""
    reader = spark.readStream.schema(schemas.get_table_ddl(table_name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir).withColumnRenamed(
        "bank_statement_detail_id", "line_id"
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, config: Pace
) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under `output`."""
    trigger = (
        {"availableNow": True}
        if config.interval is None
        else {"processingTime": config.interval}
    )
    settings = (
        {} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else dict(STATE_SETTINGS)
    )
    if config.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    enable_skew_join_optimization(spark)
    # A query copies the session configuration when it starts, so a temporary override is enough.
    with _override_conf(spark, settings):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each batch and its id. The last batch may be replayed after a restart."""
    spark = stream.sparkSession
    # Batches belong to the query's cloned session, where stateful operators disable adaptive query execution.
    # Unioning a batch onto an empty DataFrame makes Spark plan it in the caller's session instead.
    empty_df = (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in stream.dtypes]
        )
        .limit(0)
    )
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: handler(empty_df.union(batch_df), batch_id)
    )
    return start(spark, writer, output, config)


def merge_batch_idempotently(
    table: Table,
    batch_id: int,
    changes: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Aggregate a batch's changes with the existing rows, skipping batches that are already committed.

    The batch id is committed with the rows, which makes even counts and sums safe to replay.
    """
    if batch_id > table.progress().get(LAST_BATCH_ID_KEY, -1):
        table.merge(
            changes,
            lambda existing, incoming: aggregate(existing.unionByName(incoming)),
            {LAST_BATCH_ID_KEY: batch_id},
        )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
