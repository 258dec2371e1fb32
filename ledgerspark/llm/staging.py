"""Helpers for staging intermediate tables in shared storage and joining them back to their documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.batches import release_memory
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.session import enable_skew_join_optimization
from ledgerspark.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID_SENTINEL = 2**63 - 1


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each enclosed action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    If an executor is lost, only its running tasks need to be retried. Unlike a checkpoint, the table supports column
    pruning and has size statistics, which Spark uses to choose downstream join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    enable_skew_join_optimization(spark)
    # Free the memory used to build and pickle models, since the driver is idle during the write.
    release_memory()
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def prepare_for_python_workers(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition small inputs across all cores and cap Arrow batches at 4 MB unless a size is already configured.

    The executor and its Python worker each hold several copies of a batch, all off-heap.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return repartition_small_input(df, partition_key)


def document_key() -> Column:
    """Build a composite key that identifies documents even with null or duplicate IDs. Sorts by ID, nulls last.

    Only rows with the same `doc_id` and `text` share a key.
    """
    ordinal = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID_SENTINEL))
    return F.struct(ordinal.alias("ordinal"), F.xxhash64("text").alias("text_hash"))


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a (key, value) lookup table on `join_key`. Unmatched rows get a null value.

    Returns the joined DataFrame and the value column's name, chosen to avoid collisions with existing columns. The
    lookup table grows with the input and can be far larger than its size on disk, so it is never broadcast.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    # Add the join key as a column; otherwise the sort would re-evaluate the expression on every comparison.
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df.toDF(key_col, value_col).hint("merge"), key_col, "left"
    )
    return joined_df.drop(key_col), value_col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name
