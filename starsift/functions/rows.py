"""Expressions that combine multiple columns of a row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, expr, inline, lit, named_struct

FINGERPRINT_BYTES = 32

# Delimiter and null sentinel. Neither byte occurs in valid UTF-8.
_BETWEEN_VALUES = "string(X'FF')"
_IN_PLACE_OF_NULL = "string(X'FE')"


def fingerprint(*columns: str) -> Column:
    """Compute a null-safe SHA-256 hash of string columns. Hashes match only if all values do; null differs from ''.

    Grouping by the 32-byte hash avoids shuffling long strings.
    """
    values = ", ".join(f"coalesce({column}, {_IN_PLACE_OF_NULL})" for column in columns)
    return expr(f"unhex(sha2(concat_ws({_BETWEEN_VALUES}, {values}), 256))")


def explode_rows(*rows: Mapping[str, Column | str]) -> Column:
    """Explode each input row into one output row per mapping, using the mapping's keys as column names."""

    def to_struct(row: Mapping[str, Column | str]) -> Column:
        columns = {
            name: expr(value) if isinstance(value, str) else value
            for name, value in row.items()
        }
        return named_struct(
            *[arg for name, column in columns.items() for arg in (lit(name), column)]
        )

    return inline(array(*map(to_struct, rows)))


def compute_once(**columns: Column | str) -> Column:
    """Project expensive columns through a generator so that filter pushdown does not evaluate them again."""
    return explode_rows(columns)


def explode_segments(**dimensions: Column | str) -> Column:
    """Unpivot the dimensions into one row each, with columns ``dimension`` (name) and ``segment`` (value)."""
    return explode_rows(
        *[
            {"dimension": lit(name), "segment": value}
            for name, value in dimensions.items()
        ]
    )


def concat_ordered(value: str, sort_key: str, separator: str) -> Column:
    """Concatenate a group's non-null values in ``sort_key`` order. This aggregate is intended for small groups."""
    sorted_entries = (
        f"sort_array(collect_list(struct({sort_key} AS place, {value} AS value)))"
    )
    return array_join(expr(f"{sorted_entries}.value"), separator)
