"""Pivot long-format events to wide time series: one row per observed minute, then per non-empty bin."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from stayline import rules
from stayline.functions.measures import bin_index, null_as_nan
from stayline.functions.templates import (
    apply_template,
    literal,
    quoted,
    template_replacements,
)
from stayline.operators.events import has_stay_and_offset
from stayline.operators.timeline import BLOCK, Timeline
from stayline.partitioning import hash_join, group_by_high_cardinality
from stayline.schema import DEMOGRAPHICS, ITEM, OFFSET, STAY_ID, VALUE, value_columns
from stayline.sources.scratch import single_row_frame
from stayline.study import DEFAULT_STUDY

LENGTH_VERDICTS = ("none", "short", "kept", "long")
BINS_PER_BLOCK = 128

# SQL templates for per-bin aggregates. Averaging +inf and -inf gives NaN, which is treated as null.
LATEST_IN_BIN = f"max_by({{0}}, {OFFSET})"
MEAN_IN_BIN = "nanvl(avg({0}), NULL)"
LATEST_OR_MEAN = f"coalesce({LATEST_IN_BIN}, {MEAN_IN_BIN})"


def pivot_partial(
    events: DataFrame,
    items: Sequence[str] = rules.VARIABLE_ITEMS,
    item_column: str = ITEM,
) -> DataFrame:
    """Compute a partial `pivot` that can be merged with later events. Explicit nulls are encoded as NaN."""
    # Encode item names as integers to reduce shuffle size.
    item_ids = {item: item_id for item_id, item in enumerate(items)}
    cases = " ".join(
        f"WHEN {literal(item)} THEN {item_id}" for item, item_id in item_ids.items()
    )
    encoded_events = events.where(has_stay_and_offset()).select(
        STAY_ID,
        OFFSET,
        F.expr(f"CASE {quoted(item_column)} {cases} END AS _item"),
        null_as_nan(VALUE).alias(VALUE),
    )
    agg_exprs = (
        F.expr(
            f"max({VALUE}) FILTER (WHERE _item = {item_ids[item]}) AS {quoted(rules.column_name(item))}"
        )
        for item in items
    )
    return group_by_high_cardinality(encoded_events, STAY_ID, OFFSET).agg(*agg_exprs)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge possibly overlapping `pivot_partial` results into the `pivot` of all their events."""
    agg_exprs = apply_template(value_columns(partials), "nanvl(max({0}), NULL)")
    return group_by_high_cardinality(
        partials.where(has_stay_and_offset()), STAY_ID, OFFSET
    ).agg(*agg_exprs)


def pivot(
    events: DataFrame,
    items: Sequence[str] = rules.VARIABLE_ITEMS,
    item_column: str = ITEM,
) -> DataFrame:
    """Pivot to one row per stay and observed minute, with a column for each of `items`, even if unobserved.

    The same aggregation deduplicates as in `resolve_duplicates`. An item outside `items` gets no
    column, but its minute still gets a row. Events without a stay id or offset are dropped.
    """
    wide_df = pivot_partial(events, items, item_column)
    return wide_df.withColumns(
        template_replacements(value_columns(wide_df), "nanvl({0}, NULL)")
    )


def unpivot_items(
    df: DataFrame,
    id_cols: Sequence[str],
    col_templates: Mapping[str, str],
    items: Sequence[str] = rules.VARIABLE_ITEMS,
) -> DataFrame:
    """Unpivot per-item columns into one row per item, retaining `id_cols`.

    `col_templates` maps each output column to a source name template, where `{0}` is the item's column name.
    """

    def build_stack_row(item: str) -> str:
        source_cols = (
            quoted(template.format(rules.column_name(item)))
            for template in col_templates.values()
        )
        return ", ".join([literal(item), *source_cols])

    expr = f"stack({len(items)}, {', '.join(map(build_stack_row, items))}) AS ({', '.join([ITEM, *col_templates])})"
    return df.selectExpr(*map(quoted, id_cols), expr)


def shift_earlier(observations: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace `columns` with their values from the stay's next row, regardless of the time gap."""
    if not columns:
        return observations
    return Timeline(descending=True).previous(
        observations, {name: name for name in columns}
    )


def drop_empty(observations: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Drop rows of a wide series in which all `variables` are null."""
    return observations.where(
        f"coalesce({', '.join(map(quoted, variables))}) IS NOT NULL"
    )


def bin_observations(
    observations: DataFrame,
    minutes: int = DEFAULT_STUDY.bin_minutes,
    shifted: Collection[str] = DEFAULT_STUDY.shifted,
    aggregate: str = LATEST_OR_MEAN,
) -> DataFrame:
    """Downsample a wide series to one row per stay and non-empty bin; `itemoffset` becomes the bin index.

    The `shifted` columns are first moved one row earlier, then rows with no values are dropped.
    The default `aggregate` takes each variable from the bin's latest row. If that value is null,
    it falls back to the bin mean rather than the last non-null value.
    """
    variables = value_columns(observations)
    group_keys = [STAY_ID]
    if shifted:
        # Blocks align with bin boundaries, so the shift and the aggregation share one shuffle.
        partitioned = Timeline(block_span=minutes * BINS_PER_BLOCK).in_blocks(
            observations
        )
        observations = shift_earlier(partitioned, shifted)
        group_keys.append(BLOCK)
    return (
        drop_empty(observations, variables)
        .groupBy(*group_keys, bin_index(OFFSET, minutes).alias("_bin"))
        .agg(*apply_template(variables, aggregate))
        .selectExpr(STAY_ID, f"_bin AS {OFFSET}", *map(quoted, variables))
    )


def attach_demographics(series: DataFrame, cohort: DataFrame) -> DataFrame:
    """Join each stay's demographics onto its rows. Stays outside the cohort are dropped."""
    return hash_join(series, cohort.select(*DEMOGRAPHICS), [STAY_ID])


def classify_stay_lengths(
    stays: DataFrame,
    bins: DataFrame,
    min_bins: int = DEFAULT_STUDY.min_bins,
    max_bins: int = DEFAULT_STUDY.max_bins,
) -> DataFrame:
    """Add each stay's non-empty bin count as `bins` and its `LENGTH_VERDICTS` category as `verdict`."""
    bin_counts = bins.groupBy(STAY_ID).agg(count("*").alias("bins"))
    num_bins = coalesce("bins", lit(0))
    verdict = (
        when(num_bins == 0, "none")
        .when(num_bins < min_bins, "short")
        .when(num_bins > max_bins, "long")
        .otherwise("kept")
    )
    return stays.join(bin_counts, STAY_ID, "left").withColumns(
        {"bins": num_bins, "verdict": verdict}
    )


def kept_stays(classified: DataFrame) -> DataFrame:
    """Filter the output of `classify_stay_lengths` to stays whose series length is within bounds."""
    return classified.where(col("verdict") == "kept").drop("bins", "verdict")


def count_verdicts(classified: DataFrame) -> DataFrame:
    """Return the stay count and length statistics for each `classify_stay_lengths` verdict."""
    # Add a placeholder row per verdict so that verdicts with no stays still appear.
    verdicts = single_row_frame(classified.sparkSession).select(
        explode(lit(list(LENGTH_VERDICTS))).alias("verdict")
    )
    return (
        classified.select("verdict", "bins")
        .unionByName(verdicts, allowMissingColumns=True)
        .groupBy("verdict")
        .agg(
            count("bins").alias("stays"),
            coalesce(F.sum("bins"), lit(0)).alias("bins"),
            F.min("bins").alias("shortest"),
            F.max("bins").alias("longest"),
        )
    )
