"""Date expressions. Accounting data uses wall-clock time, so nothing here depends on the session time zone."""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(f"timestamp_ntz'{value.isoformat(sep=' ')}'")


def month_ends(year: int) -> list[datetime]:
    """Return 00:00 on the last day of each month, the timestamp under which trial balances are stored."""
    return [
        datetime(year, month, calendar.monthrange(year, month)[1])
        for month in range(1, 13)
    ]


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def format_year_month(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM, or return 'undated' if it is null."""
    return F.coalesce(
        F.date_format(truncate_to_month(timestamp), "yyyy-MM"), F.lit(UNDATED)
    )


def day_serial(timestamp: Column) -> Column:
    """Return the ledger system's serial date: days since 1900-01-01, rounded up from noon."""
    return F.datediff(
        F.to_date(timestamp + F.expr("interval 12 hours")), F.expr("date'1900-01-01'")
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")
