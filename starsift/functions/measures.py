"""Ratio and formatting expressions for report metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_number


def share(part: str, whole: str) -> Column:
    """Return part / whole, or 0 if ``whole`` is 0."""
    return expr(f"coalesce(try_divide({part}, {whole}), 0D)")


def percentage(part: str, whole: str) -> Column:
    """Return 100 * part / whole, or 0 if ``whole`` is 0. Equivalent fractions produce identical doubles."""
    return share(f"100 * ({part})", whole)


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to two decimals, ties away from zero, without floating-point rounding error."""
    return expr(
        f"double(round(CAST({numerator} AS DECIMAL(19, 0)) / CAST({denominator} AS DECIMAL(18, 0)), 2))"
    )


def format_two_decimals(number: str) -> Column:
    """Format a number with two decimals, rounding its exact binary value with ties to even."""
    return format_number(expr(number), 2)


def direction(delta: str) -> Column:
    """Label a change as 'increased', 'decreased' or 'was unchanged' based on its sign."""
    return expr(f"""
        CASE sign({delta}) WHEN 1 THEN 'increased' WHEN -1 THEN 'decreased' WHEN 0 THEN 'was unchanged' END
    """)
