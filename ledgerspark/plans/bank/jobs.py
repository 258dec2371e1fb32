"""Jobs that load statement lines and store their summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import format_year_month
from ledgerspark.functions.text import has_text
from ledgerspark.operators.joins import anti_join
from ledgerspark.plans.bank.sketches import build_creditor_month_sketches
from ledgerspark.session import run_concurrently
from ledgerspark.sources import schemas
from ledgerspark.sources.books import Books
from ledgerspark.sources.delimited import DELIMITED
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import Table


def read_statement_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read delimited bank statement files, recording each line's first validation failure in `problem`.

    A record that does not match the schema, or has no id, is marked 'unreadable' and keeps its `raw_text`. The read
    fails if a file's header does not match the expected columns.
    """
    validation_error = (
        F.when(F.isnotnull("raw_text") | F.isnull("line_id"), "unreadable")
        .when(F.isnull("external_id"), "no_external_id")
        .when(F.isnull("payment_date"), "no_payment_date")
        .when(F.isnull("amount"), "no_amount")
        .when(~has_text("account_number"), "no_employee")
    )
    reader = spark.read.options(
        **DELIMITED.read_options, columnNameOfCorruptRecord="raw_text"
    )
    lines = reader.schema(
        f"{schemas.get_table_ddl('bank_statement_details')}, raw_text string"
    ).csv(input_path)
    return lines.withColumnRenamed("bank_statement_detail_id", "line_id").withColumn(
        "problem", validation_error
    )


def import_statement_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> tuple[Table, Table]:
    """Merge statement lines into the `accepted` and `quarantine` tables, both partitioned by payment month.

    Lines already present in their month's partition are skipped, so the import is idempotent.
    """
    lines = checkpoint(read_statement_files(spark, input_path))
    accepted = Table(spark, f"{output_dir}/accepted", format_year_month("payment_date"))
    quarantine = Table(
        spark, f"{output_dir}/quarantine", format_year_month("payment_date")
    )
    run_concurrently(
        spark,
        lambda: accepted.merge(
            lines.filter("problem IS NULL").drop("raw_text", "problem"),
            _append_new_lines,
        ),
        lambda: quarantine.merge(
            lines.filter("problem IS NOT NULL"),
            lambda old, new: old.union(new).distinct(),
        ),
    )
    return accepted, quarantine


def store_creditor_sketches(books: Books, output_dir: str) -> Table:
    """Overwrite the `creditor_sketches` partitions for the months in `books`, leaving other months unchanged."""
    books.check(["bank_statement_details", "dimensions_accountant"])
    table = Table(books.spark, f"{output_dir}/creditor_sketches", F.col("period"))
    return table.replace(
        table.clustered(build_creditor_month_sketches(books)), parts=[]
    )


def _append_new_lines(stored: DataFrame, imported: DataFrame) -> DataFrame:
    """Append lines with new ids, keeping the minimum record per id so that task retries are deterministic."""
    deduplicated = (
        imported.groupBy("line_id")
        .agg(F.min(F.struct(*imported.columns)).alias("line"))
        .select("line.*")
    )
    return stored.unionByName(anti_join(deduplicated, stored, ["line_id"]))
