"""Missing-value imputation and clipping for binned time series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lead, lit, sequence, when

from stayline import rules
from stayline.functions.measures import clamp, null_outside
from stayline.functions.templates import quoted
from stayline.operators.timeline import Timeline
from stayline.schema import OFFSET, STAY_ID, value_columns
from stayline.study import require_fill_strategy

DIRECTIONAL_FILL_STRATEGIES = ("forward", "back")


def fill_directional(series: DataFrame, backward: bool = False) -> DataFrame:
    """Forward-fill nulls within each stay, or backward-fill them if `backward` is set."""
    fill_sources = {f"_carried_{name}": name for name in value_columns(series)}
    with_last_known = Timeline(descending=backward).last_known(series, fill_sources)
    filled_cols = {
        name: expr(f"coalesce({quoted(name)}, {quoted(fill_col)})")
        for fill_col, name in fill_sources.items()
    }
    return with_last_known.withColumns(filled_cols).drop(*fill_sources)


def fill_constants(
    df: DataFrame, strategy: str, normals: Mapping[str, float] | None = None
) -> DataFrame:
    """Fill numeric nulls with 0 for the `zero` strategy; otherwise fill measures with their normal values."""
    if strategy == "zero":
        return df.fillna(0)
    fill_values = {**rules.NORMAL_VALUES, **(normals or {})}
    return df.fillna(
        {name: float(fill_values[name]) for name in df.columns if name in fill_values}
    )


def impute(
    series: DataFrame,
    strategy: str = "zero",
    normals: Mapping[str, float] | None = None,
) -> DataFrame:
    """Impute missing values in a series that has one row per stay and bin.

    `zero` fills nulls with 0. `normal` fills each measure with its normal value and leaves other
    columns unchanged. `forward` and `back` forward- or backward-fill within each stay, then fall
    back to `normal` for remaining nulls. `normals` overrides the default normal values by column.
    """
    require_fill_strategy(strategy)
    if strategy in DIRECTIONAL_FILL_STRATEGIES:
        series = fill_directional(series, backward=strategy == "back")
    return fill_constants(series, strategy, normals)


def clip(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Clamp every measure to its plausible range; `bounds` overrides the default ranges by column."""
    ranges = {**rules.BOUNDS, **(bounds or {})}
    return df.withColumns(
        {name: clamp(name, *ranges[name]) for name in df.columns if name in ranges}
    )


def nullify_implausible(df: DataFrame) -> DataFrame:
    """Set measures outside their default range to null instead of clamping them."""
    ranges = {name: rules.BOUNDS[name] for name in df.columns if name in rules.BOUNDS}
    return df.withColumns(
        {name: null_outside(name, *bounds) for name, bounds in ranges.items()}
    )


def fill_missing_bins(series: DataFrame, max_gap: int = 24) -> DataFrame:
    """Insert the missing bins between bins at most `max_gap` apart, copying the earlier bin's values.

    `added` flags the new rows. Larger gaps are not filled, because a mistyped offset can be a year off.
    """
    offset = col(OFFSET)
    with_gap = Timeline().nearby(
        series,
        lambda window: {"gap": lead(OFFSET).over(window) - offset},
        after=max_gap,
    )
    last_step = when(col("gap") <= max_gap, col("gap") - 1).otherwise(0)
    return with_gap.withColumn("step", explode(sequence(lit(0), last_step))).select(
        STAY_ID,
        (offset + col("step")).alias(OFFSET),
        (col("step") > 0).alias("added"),
        *value_columns(series),
    )
