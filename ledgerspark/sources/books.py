"""Access to the input tables."""

from collections.abc import Callable, Iterable
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import enable_skew_join_optimization, run_concurrently
from ledgerspark.sources import schemas


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def _table_property(name: str, doc: str) -> property:
    return property(lambda books: books.table(name), doc=doc)


class Books:
    """The input tables for one set of accounting books.

    Each table is read from `<input_dir>/<table>.parquet` with its declared schema. Pass a DataFrame under
    the table's name to override it, for example with a database table or a micro-batch.
    `bank_statement_detail_id` is renamed to `line_id` throughout the library.
    """

    lines = _table_property("bank_statement_details", "Bank statement lines.")
    splits = _table_property(
        "dimensions_controlling", "How each line is spread over cost accounts."
    )
    accountant_notes = _table_property(
        "dimensions_accountant", "Invoice, creditor and VAT details of a line."
    )
    key_account_notes = _table_property(
        "dimensions_key_account", "What a transaction was for, by its external id."
    )
    lookups = _table_property(
        "lookups", "The code lists that splits and notes point to."
    )
    reports = _table_property("report_data", "Stored JSON reports.")
    accounts = _table_property("accounts", "Every tenant's chart of accounts.")
    mapping_versions = _table_property(
        "trial_balance_map_entries", "The history of each account's mapping."
    )
    mapping_documents = _table_property(
        "map_entries", "The report nodes that a mapping version names, as JSON."
    )
    balances = _table_property(
        "trial_balance_amounts",
        "Which balance document holds for an account at a stamp.",
    )
    balance_documents = _table_property(
        "amount_payloads", "Turnovers and balances, as JSON."
    )
    tree_nodes = _table_property(
        "tree_nodes", "The report lines, shared by all tenants."
    )

    def __init__(
        self, spark: SparkSession, input_dir: str | None = None, **tables: DataFrame
    ):
        unknown_tables = sorted(tables.keys() - schemas.TABLE_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"not an input table: {', '.join(unknown_tables)}")
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._folder = input_dir
        self._given = tables
        self._opened: dict[str, DataFrame] = {}
        self._checked: set[str] = set()
        self._derived: dict[Callable, object] = {}
        self._deriving = RLock()

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Books":
        """Load the input tables that exist in a catalog namespace, such as a Hive database or JDBC catalog schema."""
        full_names = {table: f"{namespace}.{table}" for table in schemas.TABLE_SCHEMAS}
        tables = {
            table: spark.table(name)
            for table, name in full_names.items()
            if spark.catalog.tableExists(name)
        }
        return cls(spark, **tables)

    def table(self, name: str) -> DataFrame:
        """Return an input table's declared columns. Files are listed once, so all job steps see the same snapshot."""
        if name not in self._opened:
            if name in self._given:
                df = self._as_stored(name).selectExpr(*schemas.TABLE_SCHEMAS[name])
            else:
                df = self.spark.read.schema(schemas.get_table_ddl(name)).parquet(
                    self._path(name)
                )
            self._opened.setdefault(
                name, df.withColumnRenamed("bank_statement_detail_id", "line_id")
            )
        return self._opened[name]

    def archived_balances(self) -> DataFrame | None:
        """Return prior-year closing balances, or None if the input directory has no archive table."""
        if self._folder is None:
            return None
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._path("archived_balances")
        )
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(path.toString())

    def derived[Result](self, build_fn: Callable[["Books"], Result]) -> Result:
        """Build an intermediate result on first use and memoize it for other job steps."""
        with self._deriving:
            if build_fn not in self._derived:
                self._derived[build_fn] = build_fn(self)
        return self._derived[build_fn]

    def with_tables(self, **tables: DataFrame) -> "Books":
        """Return a copy with the given tables overridden."""
        return Books(self.spark, self._folder, **{**self._given, **tables})

    def reopened(self) -> "Books":
        """Return a copy that picks up files added since the tables were first read."""
        return self.with_tables()

    def check(self, table_names: Iterable[str]) -> None:
        """Validate the tables' schemas, raising a `SchemaError` that lists every missing or mistyped column.

        Jobs call this first because the Parquet reader silently fills missing columns with nulls.
        """
        unchecked = [name for name in table_names if name not in self._checked]
        if not unchecked:
            return
        errors_per_table = run_concurrently(
            self.spark, *[partial(self._faults, name) for name in unchecked]
        )
        if any(errors_per_table):
            raise SchemaError(
                "; ".join(error for errors in errors_per_table for error in errors)
            )
        self._checked.update(unchecked)

    def _faults(self, name: str) -> list[str]:
        actual = {
            column.lower(): dtype for column, dtype in self._as_stored(name).dtypes
        }
        return [
            (
                f"{name}.{column} is {actual[column]}, not {dtype}"
                if column in actual
                else f"{name}.{column} is missing"
            )
            for column, dtype in schemas.TABLE_SCHEMAS[name].items()
            if actual.get(column) != dtype
        ]

    def _as_stored(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name].withColumnRenamed(
                "line_id", "bank_statement_detail_id"
            )
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{name}.parquet"
