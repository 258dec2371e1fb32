"""Entry points that train each model from scratch on a directory of input tables and return its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.learning import jobs
from ledgerspark.plans.ledger.rules import YEAR_END
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def cost_account_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a cost account for every statement line."""
    return jobs.suggest_cost_accounts(
        Books(spark, input_dir), new_scratch_path(spark, "cost-account-model")
    )


def private_expense_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each statement line is a private expense."""
    return jobs.score_private_expenses(
        Books(spark, input_dir), new_scratch_path(spark, "private-expense-model")
    )


def mapping_suggestions(
    spark: SparkSession, input_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Suggest a report node for every leaf account."""
    return jobs.suggest_mappings(
        Books(spark, input_dir), new_scratch_path(spark, "mapping-model"), as_of
    )


def payment_delay_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the payment delay of every receivable for cash planning."""
    return jobs.forecast_payment_delays(
        Books(spark, input_dir), new_scratch_path(spark, "payment-delay-model")
    )
