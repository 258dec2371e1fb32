"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Without this, AQE leaves a skewed join key in one task whenever splitting it would add a shuffle.
FORCE_SKEW_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULT_SETTINGS = {
    FORCE_SKEW_JOINS: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgerspark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an existing session, unless the option is already set."""
    if spark.conf.get(FORCE_SKEW_JOINS, None) is None:
        spark.conf.set(FORCE_SKEW_JOINS, "true")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle.

    Returns the results in argument order. If an action fails, its error is raised after the others finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
