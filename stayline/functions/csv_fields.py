"""Expressions for parsing CSV lines whose schema varies by file.

Spark's CSV reader applies one schema to all files by position and cannot distinguish lines with too
many fields from lines with too few. These expressions preserve both the headers and the field counts.
Records are single-line and comma-delimited. Fields may be double-quoted, with embedded quotes escaped
by doubling. Backslash is not an escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stayline.functions.templates import literal, quoted

LINE_END = r"\r?\n"
BYTE_ORDER_MARK = "\ufeff"

_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_fields(line_column: str) -> Column:
    """Split a CSV line into an array of string fields."""
    return expr(_split_fields_sql(quoted(line_column)))


def header_names(line_column: str) -> Column:
    """Parse column names from a header line, stripping any leading byte-order mark."""
    return expr(
        _split_fields_sql(
            f"regexp_replace({quoted(line_column)}, '^{BYTE_ORDER_MARK}', '')"
        )
    )


def _split_fields_sql(line_sql: str) -> str:
    # A line never contains a newline, so it is a safe temporary delimiter while unquoting fields.
    delimited_sql = (
        rf"regexp_replace(',' || {line_sql}, {literal(_COMMA_AND_FIELD)}, '\n$1$2')"
    )
    quoted_split_sql = (
        rf"""split(replace(substr({delimited_sql}, 2), '""', '"'), '\n')"""
    )
    return (
        f"""IF(contains({line_sql}, '"'), {quoted_split_sql}, split({line_sql}, ','))"""
    )
