"""Entry point for running the month-end close on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.closing.jobs import MonthEndClose
from ledgerspark.plans.ledger.rules import YEAR_END
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def month_end_close(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Run the posting export, resume the close for the two remaining reports, and return the control totals."""
    books = Books(spark, input_dir)
    output = new_scratch_path(spark, "close")
    MonthEndClose(books, output, as_of).run(stop_after="bank_posting_export")
    return MonthEndClose(books, output, as_of).run()
