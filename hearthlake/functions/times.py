"""Date and timestamp expressions for searches. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def search_time(column: str = "date") -> Column:
    """Parse a search's date string as a timestamp; null unless it is a valid ``YYYY-MM-DD HH:MM:SS`` exactly."""
    return F.when(
        F.col(column).rlike(_TIMESTAMP_PATTERN),
        F.expr(f"try_cast({column} || 'Z' AS timestamp_ltz)"),
    )


def search_day(column: str = "date") -> Column:
    """Return the calendar date of ``search_time``."""
    return F.when(
        F.col(column).rlike(_TIMESTAMP_PATTERN),
        F.expr(f"cast(try_cast({column} AS timestamp_ntz) AS date)"),
    )


def search_week(column: str = "date") -> Column:
    """Truncate ``search_time`` to the Monday of its week."""
    return F.trunc(search_day(column), "week")


def search_month(column: str = "date") -> Column:
    """Truncate ``search_time`` to the first day of its month."""
    return F.trunc(search_day(column), "month")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def received_before(cutoff_date: date) -> Column:
    """Match records that reached the collector before ``cutoff_date``. Supports Parquet predicate pushdown."""
    return F.col("received_at") < F.lit(datetime.combine(cutoff_date, time(), UTC))
