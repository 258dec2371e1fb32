"""Exchange rates implied by foreign currency payments."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import truncate_to_month
from ledgerspark.functions.money import implied_rate
from ledgerspark.functions.text import normalize_text, normalize_label
from ledgerspark.operators.joins import join_summary
from ledgerspark.operators.medians import lower_median
from ledgerspark.plans.postings.rules import STANDARD_RULES, PostingRules


def compute_line_rates(
    lines: DataFrame, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Return the normalized `currency` and implied `rate` of each dated foreign payment with both amounts non-zero."""
    return (
        lines.filter(
            "payment_date IS NOT NULL AND amount <> 0 AND original_currency_amount <> 0"
        )
        .withColumn("currency", normalize_text("original_currency"))
        .filter(~F.col("currency").isin("", normalize_label(rules.home_currency)))
        .select(
            "line_id",
            "payment_date",
            "currency",
            implied_rate("amount", "original_currency_amount").alias("rate"),
        )
    )


def compute_daily_rates(
    lines: DataFrame, rules: PostingRules = STANDARD_RULES
) -> DataFrame:
    """Return each currency's daily median rate from its first to its last payment, forward-filling missing days."""
    rates = compute_line_rates(lines, rules).withColumn(
        "observed_on", F.to_date("payment_date")
    )
    daily_medians = lower_median(rates, ["currency", "observed_on"], "rate")
    next_observed = F.lead("observed_on").over(
        Window.partitionBy("currency").orderBy("observed_on")
    )
    return (
        daily_medians.withColumn(
            "valid_until", F.coalesce(F.date_sub(next_observed, 1), "observed_on")
        )
        .withColumn("rate_date", F.explode(F.sequence("observed_on", "valid_until")))
        .selectExpr(
            "currency",
            "rate_date",
            "IF(rate_date = observed_on, row_count, 0) AS line_count",
            "observed_on",
            "median AS rate",
        )
    )


def find_rate_outliers(
    lines: DataFrame,
    tolerance: Decimal = Decimal("0.1"),
    rules: PostingRules = STANDARD_RULES,
) -> DataFrame:
    """Return payments whose rate deviates from their currency's monthly median by more than the relative tolerance."""
    rates = compute_line_rates(lines, rules).withColumn(
        "month", truncate_to_month("payment_date")
    )
    monthly_medians = lower_median(rates, ["currency", "month"], "rate").selectExpr(
        "currency", "month", "median AS usual_rate"
    )
    rates_with_median = join_summary(
        rates, monthly_medians, ["currency", "month"], "inner"
    ).drop("month")
    return rates_with_median.filter(
        F.abs(F.col("rate") - F.col("usual_rate"))
        > F.col("usual_rate") * F.lit(tolerance)
    )
