"""Bin and pivot unlisted items: those charted under an accepted label that are not study variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, lower, regexp_replace

from stayline.functions.measures import bin_index
from stayline.functions.parsing import is_one_of
from stayline.operators.events import resolve_duplicates
from stayline.operators.ranking import number_rows
from stayline.operators.series import MEAN_IN_BIN, drop_empty, shift_earlier
from stayline.schema import ITEM, OFFSET, STAY_ID, VALUE
from stayline.study import DEFAULT_STUDY, Study

# Spark cannot plan a table that is much wider than this.
MAX_EXTRA_COLUMNS = 10_000


def bin_unlisted(
    events: DataFrame, observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Bin unlisted items using the same rules as study variables, returning non-null values in long format.

    `observations` is the pivot of the same events. Only minutes that remain in it after shifting and
    dropping empty rows are used. Long format avoids having to know the item names or count in advance.
    """
    bin_window = Window.partitionBy(STAY_ID, "bin")
    retained_minutes = (
        drop_empty(shift_earlier(observations, study.shifted), study.variables)
        .select(STAY_ID, OFFSET, bin_index(OFFSET, study.bin_minutes).alias("bin"))
        .withColumn("closes_bin", col(OFFSET) == F.max(OFFSET).over(bin_window))
    )
    unlisted = events.where(col(ITEM).isNotNull() & ~is_one_of(ITEM, study.items))
    agg_expr = (
        f"coalesce(max({VALUE}) FILTER (WHERE closes_bin), {MEAN_IN_BIN.format(VALUE)})"
    )
    return (
        resolve_duplicates(unlisted)
        .join(retained_minutes, [STAY_ID, OFFSET])
        .groupBy(STAY_ID, "bin", ITEM)
        .agg(expr(agg_expr).alias(VALUE))
        .withColumnRenamed("bin", OFFSET)
        .where(col(VALUE).isNotNull())
    )


def assign_column_names(unlisted: DataFrame) -> DataFrame:
    """Assign each item a `column_name`, made unique by a sequence number."""
    numbered = number_rows(unlisted.select(ITEM).distinct(), [ITEM], "number")
    slug = regexp_replace(lower(ITEM), r"\W+", "_")
    return numbered.select(
        ITEM, concat_ws("_", lit("extra"), "number", slug).alias("column_name")
    )


def add_item_columns(
    series: DataFrame,
    unlisted: DataFrame,
    column_mapping: DataFrame,
    max_columns: int = MAX_EXTRA_COLUMNS,
) -> DataFrame:
    """Add one column per item from `assign_column_names`, raising `ValueError` if they exceed `max_columns`."""
    names = sorted(
        row[0] for row in column_mapping.select("column_name").take(max_columns + 1)
    )
    if len(names) > max_columns:
        raise ValueError(
            f"more than {max_columns} unlisted names do not fit one table; use `bin_unlisted`"
        )
    if not names:
        return series
    wide_df = (
        unlisted.join(column_mapping, ITEM)
        .groupBy(STAY_ID, OFFSET)
        .pivot("column_name", names)
        .max(VALUE)
    )
    return series.join(wide_df, [STAY_ID, OFFSET], "left")
