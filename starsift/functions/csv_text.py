"""Column expressions for parsing CSV.

Spark's CSV reader matches columns by position, pads short records and accepts truncated ones, so it cannot distinguish
malformed files from valid ones. These patterns never backtrack, so matching takes linear time and needs no stack.
Character runs use atomic groups, which Java matches three times faster than possessive quantifiers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_INSIDE_QUOTES = r'(?>[^"]*)(?:""[^"]*)*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?>[^,]*)"

# Quoting begins only at the start of a field. Any other quote, or a CR not followed by LF, is a literal character.
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_UP_TO_UNCLOSED_QUOTE = rf'\A(?:[^"]+|(?<=[^,])"|"{_INSIDE_QUOTES}")*+"'

# In a quoted field, capture the text up to the next quote, then either the escaped quote or any trailing text.
_UP_TO_NEXT_QUOTE = r'(?s)(?:\A"|\G)([^"]*)"("|.*)'


def strip_byte_order_mark(text: str) -> Column:
    """Remove the byte order mark (BOM) that some tools write at the start of a file."""
    return expr(
        f"CASE WHEN startswith({text}, '{_BYTE_ORDER_MARK}') THEN substr({text}, 2) ELSE {text} END"
    )


def records(content: str) -> Column:
    """Split file content into records without line endings, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(strip_byte_order_mark(content), lit(_RECORD), 0)


def fields(record: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return expr(_split_fields_sql(record))


def values(record: str) -> Column:
    """Parse a record into values, stripping outer quotes and unescaping doubled quotes."""
    return _unquote_fields(_split_fields_sql(record))


def get_values_at(raw_fields: str, indices: str) -> Column:
    """Return the unquoted values at the given zero-based indices of a ``fields`` array."""
    return _unquote_fields(f"transform({indices}, place -> get({raw_fields}, place))")


def has_unclosed_quote(text: str) -> Column:
    """Check for an unclosed quote. The text must begin at the start of a field."""
    return expr(f"{text} RLIKE r'{_UP_TO_UNCLOSED_QUOTE}'")


def _split_fields_sql(record: str) -> str:
    return f"regexp_extract_all(',' || {record}, r',({_FIELD})', 1)"


def _unquote_fields(raw_fields: str) -> Column:
    unquoted = f"regexp_replace(field, r'{_UP_TO_NEXT_QUOTE}', '$1$2')"
    return expr(
        f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    )
