"""Parsers for raw export strings. Invalid input returns null, regardless of the session's ANSI mode and time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STAR_RATING_PATTERN = r"\A *\+?0*[1-5](?:\.0*)? *\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?"
_UTC_TIMESTAMP_PATTERN = rf"\A *{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A *{_DATE_PATTERN}{_TIME_PATTERN}[+-]{_HOUR_MINUTE_PATTERN} *\z"
)
_MINUTES_PER_DAY = 24 * 60


def trim_or_empty(raw: str) -> Column:
    """Trim leading and trailing spaces and replace null with ''. Tabs and line breaks are preserved."""
    return expr(f"trim(coalesce({raw}, ''))")


def filled(raw: str) -> Column:
    """Convert empty strings to null."""
    return expr(f"nullif({raw}, '')")


def parse_star_rating(raw: str) -> Column:
    """Parse a decimal string equal to 1, 2, 3, 4 or 5 as a double. Single-digit ratings skip the regex."""
    return expr(f"""
        CASE WHEN {raw} IN ('5', '4', '3', '2', '1') OR {raw} RLIKE r'{_STAR_RATING_PATTERN}' THEN try_cast({raw} AS DOUBLE) END
    """)


def parse_iso_date(raw: str) -> Column:
    """Parse an ISO-8601 date or timestamp into a UTC date. Timestamps without a time zone are treated as UTC."""
    date = f"try_cast(left(ltrim({raw}), 10) AS DATE)"
    time = f"try_cast(substr(ltrim({raw}), 12, 5) AS INTERVAL HOUR TO MINUTE)"
    offset = f"try_cast(right(rtrim({raw}), 6) AS INTERVAL HOUR TO MINUTE)"
    days_to_utc = f"int(floor(int({time} - {offset}) / {_MINUTES_PER_DAY}))"
    return expr(f"""
        CASE WHEN {raw} RLIKE r'{_UTC_TIMESTAMP_PATTERN}' THEN {date}
             WHEN {raw} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' THEN date_add({date}, {days_to_utc})
        END
    """)


def parse_boolean(raw: str) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean."""
    return expr(
        rf"CASE WHEN {raw} RLIKE r'(?i)\A *(?:true|false) *\z' THEN try_cast({raw} AS BOOLEAN) END"
    )


def parse_vote_count(raw: str) -> Column:
    """Parse a string of one to nine digits as a bigint."""
    return expr(
        rf"CASE WHEN {raw} RLIKE r'\A *\d{{1,9}} *\z' THEN try_cast({raw} AS BIGINT) END"
    )
