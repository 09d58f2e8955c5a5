"""Helpers for building column expressions from SQL strings.

A wide time series repeats the same expression for every variable. SQL strings need one JVM call per
column rather than one per operator, which saves seconds when building the query plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | Iterable) -> str:
    """Format a string, integer, double or non-empty sequence of these as a SQL literal."""
    if isinstance(value, str):
        # Escape `$` to prevent Spark's `${...}` variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return f"{value:d}" if isinstance(value, int) else f"double('{float(value)!r}')"


def array_sql(columns: Iterable[str]) -> str:
    """Build a SQL array expression from the given columns."""
    return f"array({', '.join(map(quoted, columns))})"


def apply_template(
    columns: Iterable[str], template: str, alias: str = "{0}"
) -> list[Column]:
    """Apply a SQL template to each column. `{0}` is the column placeholder in `template` and `alias`."""
    return [
        expr(f"{template.format(quoted(name))} AS {quoted(alias.format(name))}")
        for name in columns
    ]


def template_replacements(columns: Iterable[str], template: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces each column with the result of `template`."""
    return {name: expr(template.format(quoted(name))) for name in columns}
