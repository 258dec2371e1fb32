"""Shared local Spark session and fixtures for building test books."""

import pytest

from ledgerspark import Books, Table, build_session
from tests.odd_books import generate_edge_case_tables
from tests.support import write_books

# JVM warm-up dominates the runtime on inputs this small.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_books(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def make_books(spark, tmp_path_factory):
    """Return a factory that builds `Books` from lists of rows keyed by table name."""
    return lambda **tables: Books(
        spark, write_books(tmp_path_factory.mktemp("books"), **tables)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by directory name."""
    plans, original_replace = {}, Table.replace

    def capture_plan(table, rows, *args, **kwargs):
        plans[table.path.rpartition("/")[2]] = (
            rows._jdf.queryExecution().executedPlan().toString()
        )
        return original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", capture_plan)
    return plans


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
