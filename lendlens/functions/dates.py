"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def before(column: str, cutoff_date: str) -> Column:
    """Check whether a timestamp is before the start of ``cutoff_date``, given as YYYY-MM-DD."""
    return F.col(column) < F.lit(cutoff_date).cast("timestamp_ntz")


def to_day(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(column).cast("date")


def period_start(column: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday), 'month', 'quarter' or 'year'."""
    return F.trunc(to_day(column), period)


def month_index(column: str) -> Column:
    """Map calendar months to consecutive integers."""
    return F.year(column) * 12 + F.month(column)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
