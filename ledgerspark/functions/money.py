"""Exact decimal arithmetic. Every cast to a smaller scale rounds half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(18,4)"
SHARE_TYPE = "decimal(38,20)"


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def total_if(condition: Column, amount: Column | str) -> Column:
    """Compute the `total` aggregate over the rows that meet the condition."""
    return total(
        F.when(condition, F.col(amount) if isinstance(amount, str) else amount)
    )


def share_of(amount: Column | str, total_amount: Column | str) -> Column:
    """Return an amount as a fraction of a total, to 20 decimal places, or null if the total is zero."""
    return F.try_divide(amount, total_amount).cast(SHARE_TYPE)


def allocate(amount: Column, share: Column) -> Column:
    """Allocate a share of an amount, rounding to 6 decimal places and then to cents to match the ledger system."""
    return (amount * share).cast("decimal(38,6)").cast(MONEY_TYPE)


def implied_rate(home_amount: Column | str, foreign_amount: Column | str) -> Column:
    """Return the unsigned implied exchange rate to 4 decimal places, or null if the foreign amount is zero."""
    return F.abs(F.try_divide(home_amount, foreign_amount)).cast(RATE_TYPE)


def included_tax(gross: Column, rate_percent: Column) -> Column:
    """Return the tax included in a gross amount at the given percentage rate."""
    return (gross * rate_percent / (rate_percent + 100)).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two totals, rounding once to `scale` decimal places. Return null if the denominator is zero.

    Spark divides 38-digit decimals to only 6 decimal places, so rounding its quotient would cause double rounding.
    Subtracting the remainder first makes the division exact.
    """
    dividend = F.abs(numerator) * (2 * 10**scale) + F.abs(denominator)
    divisor = F.abs(denominator) * 2
    unscaled = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        "decimal(32,0)"
    )
    signed = F.when((numerator < 0) != (denominator < 0), -unscaled).otherwise(unscaled)
    return (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def prorate(amount: str, part: str, whole: str) -> Column:
    """Compute `amount * part / whole` for totals with 0 <= part <= whole and amount >= 0, rounding once to cents.

    Return null if `whole` is zero. The product can exceed 38 digits, so this uses long division in seven-digit chunks.
    """
    amount, part, whole = (
        f"CAST({expr} * 100 AS decimal(28,0))"
        for expr in (amount, part, f"nullif({whole}, 0)")
    )
    digit_chunks = f"regexp_extract_all(lpad(string({amount}), 28, '0'), '.{{7}}', 0)"
    dividend = f"(done.rest * 10000000 + CAST(digits AS decimal(7,0)) * {part})"

    def build_state(quotient: str, remainder: str) -> str:
        return f"named_struct('cents', CAST({quotient} AS decimal(28,0)), 'rest', CAST({remainder} AS decimal(28,0)))"

    merge = build_state(
        f"done.cents * 10000000 + {dividend} div {whole}", f"{dividend} % {whole}"
    )
    finish = (
        f"CAST((done.cents + int(2 * done.rest >= {whole})) * 0.01 AS {TOTAL_TYPE})"
    )
    return F.expr(
        f"aggregate({digit_chunks}, {build_state('0', '0')}, (done, digits) -> {merge}, done -> {finish})"
    )


def format_decimal_point(amount: Column | str) -> Column:
    """Format the absolute amount with a decimal point, e.g. 12.50."""
    return F.abs(amount).cast("string")


def format_decimal_comma(amount: Column | str) -> Column:
    """Format the absolute amount with a decimal comma, e.g. 12,50."""
    return F.replace(format_decimal_point(amount), F.lit("."), F.lit(","))
