"""Column expressions for measurement values and time offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stayline import rules
from stayline.functions.parsing import lookup
from stayline.functions.templates import literal, quoted
from stayline.schema import ITEM, VALUE


def fahrenheit_to_celsius(column: str) -> Column:
    """Convert Fahrenheit to Celsius in double precision."""
    return (col(column) - 32) * (5 / 9)


def bin_index(column: str, width: int) -> Column:
    """Divide an integer time offset by `width`, truncating toward zero.

    Bin 0 is therefore twice as wide as the others: with hourly bins it covers -59 to 59 minutes.
    """
    return expr(f"{quoted(column)} div {width:d}")


def clamp(column: str, low: float, high: float) -> Column:
    """Clamp values to the range [low, high], preserving nulls."""
    value_sql = quoted(column)
    low_sql = literal(low)
    high_sql = literal(high)
    return expr(
        f"CASE WHEN {value_sql} < {low_sql} THEN {low_sql} WHEN {value_sql} > {high_sql} THEN {high_sql} "
        f"ELSE {value_sql} END"
    )


def null_outside(column: str, low: float, high: float) -> Column:
    """Replace values outside the range [low, high] with null."""
    value_sql = quoted(column)
    return expr(
        f"IF({value_sql} >= {literal(low)} AND {value_sql} <= {literal(high)}, {value_sql}, NULL)"
    )


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(column) < float("inf")


def lower_bound() -> Column:
    """Return the minimum plausible value for an event's variable, or null for unmapped items."""
    return lookup(
        ITEM, {variable.item: float(variable.low) for variable in rules.VARIABLES}
    )


def upper_bound() -> Column:
    """Return the maximum plausible value for an event's variable, or null for unmapped items."""
    return lookup(
        ITEM, {variable.item: float(variable.high) for variable in rules.VARIABLES}
    )


def is_plausible() -> Column:
    """Check that an event is within its variable's bounds. Null values and unmapped items yield null."""
    return col(VALUE).between(lower_bound(), upper_bound())


def null_as_nan(column: str) -> Column:
    """Replace null with NaN so that it propagates when deduplicating with `max`.

    Duplicates resolve to their maximum unless any of them is null. Spark sorts NaN above every number,
    so a plain `max` implements this rule, and partial aggregates can be merged with `max` in any order.
    """
    return expr(f"coalesce({quoted(column)}, double('NaN'))")
