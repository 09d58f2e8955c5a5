"""Parse free text into numbers and codes. Invalid input yields null or a fallback code, never an error."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from stayline import rules
from stayline.functions.templates import literal, quoted

# A plain cast would also accept `98.6F`, `1d`, `0x1p3` and `nan`. The quantifiers are possessive
# so that a long note that starts with digits is rejected in linear time.
_NUMBER = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
_INTEGER = r"\A[+-]?\d++\z"
_TYPE_PATTERNS = {"double": _NUMBER, "int": _INTEGER, "bigint": _INTEGER}


def is_one_of(column: str, values: Collection[str]) -> Column:
    """Check for an exact match with any of `values`. Never returns null; supports predicate pushdown."""
    if not values:
        return lit(False)
    text_sql = quoted(column)
    return expr(
        f"{text_sql} IS NOT NULL AND {text_sql} IN ({', '.join(map(literal, values))})"
    )


def null_if_missing(column: str) -> Column:
    """Cast the column to string, replacing missing-value tokens such as `NA` with null."""
    text_sql = f"string({quoted(column)})"
    tokens_sql = ", ".join(map(literal, rules.MISSING_TOKENS))
    return expr(f"CASE WHEN {text_sql} NOT IN ({tokens_sql}) THEN {text_sql} END")


def parse_as(column: str, dtype: str) -> Column:
    """Parse text as the SQL type `dtype`: `string`, `double`, `int` or `bigint`."""
    if dtype == "string":
        return null_if_missing(column)
    text_sql = f"string({quoted(column)})"
    return expr(
        f"CASE WHEN {text_sql} RLIKE {literal(_TYPE_PATTERNS[dtype])} THEN try_cast({text_sql} AS {dtype}) END"
    )


def parse_number(column: str) -> Column:
    """Parse a decimal number or infinity, ignoring surrounding ASCII whitespace. Returns null if invalid."""
    return parse_as(column, "double")


def parse_age(column: str) -> Column:
    """Parse an age in whole years. Returns 90 if masked and -1 for any other non-numeric or non-finite value."""
    years = coalesce(parse_number(column).try_cast("int"), lit(rules.UNKNOWN_AGE))
    return lookup(column, {rules.MASKED_AGE_TEXT: rules.MASKED_AGE}, years)


def lookup(
    column: str, mapping: Mapping[str, str | float], default: Column | None = None
) -> Column:
    """Look up the column's exact text in a small literal map, falling back to `default` or null."""
    entries_sql = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    mapped_value = expr(f"try_element_at(map({entries_sql}), string({quoted(column)}))")
    return mapped_value if default is None else coalesce(mapped_value, default)
