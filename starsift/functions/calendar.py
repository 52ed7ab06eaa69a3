"""Date bucketing expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SECONDS_PER_DAY = 24 * 60 * 60


def month_start(date: str) -> Column:
    """Truncate a date to the first day of its month, which is cheaper to group by than a formatted string."""
    return expr(f"trunc({date}, 'month')")


def format_year_month(date: str) -> Column:
    """Format a date as yyyy-MM."""
    return expr(f"date_format({date}, 'yyyy-MM')")


def to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )
