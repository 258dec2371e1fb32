"""Partitioning and skew heuristics based on input file sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shuffle data can be this many times larger than the same rows in compressed columnar files.
SHUFFLE_EXPANSION_FACTOR = 16
# A group of up to this many rows is never worth splitting, however small the rest of the input is.
HOT_GROUP_ROWS_CONF = "spark.ledgerspark.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_group_threshold(df: DataFrame, row_count: int) -> int:
    """Return the row count above which a group is hot. There are always fewer hot groups than shuffle partitions."""
    min_threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS))
    )
    return max(min_threshold, row_count // get_shuffle_partitions(df))


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a small input by `keys` across all cores before expensive per-row work.

    A few compressed megabytes are scanned by a single task, however much JSON they hold. An input whose file
    splits keep at least a quarter of the cores busy is not worth a shuffle and is returned unchanged. Streaming
    inputs are treated as small, because micro-batches usually are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not df.isStreaming
        and _estimate_input_bytes(df)
        > cores * _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes") / 4
    ):
        return df
    return df.repartition(cores, F.xxhash64(*keys))


def can_be_skewed(df: DataFrame) -> bool:
    """Return whether the estimated total shuffle size exceeds Spark's skewed partition threshold."""
    threshold = _get_conf_bytes(
        df, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    return _estimate_input_bytes(df) * SHUFFLE_EXPANSION_FACTOR > threshold


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    spark = df.sparkSession
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(conf_key))
