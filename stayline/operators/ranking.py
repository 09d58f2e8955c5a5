"""Distributed row numbering and exact quantiles for data too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from stayline.sources.scratch import materialize

# `monotonically_increasing_id` stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers ordered by `order_by`, which must have no ties.

    The sort is distributed; only per-partition row counts are collected, to compute partition offsets.
    """
    with_ids = df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    materialized = materialize(with_ids, "numbering")
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    position = col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return materialized.withColumn(output_col, partition_offset + position).drop("_id")


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Build a histogram with cumulative counts, with one row per group and distinct non-null value.

    Columns: the keys, `value`, `copies` (the row count, or the sum of `weight`), `below`
    (the count of smaller values) and `total` (the group size). Group the result by the keys
    and aggregate with `lower_quantile` or `interpolated_quantile`.

    Spark's exact `percentile` holds a group's distinct values in one task. Here they are
    range-partitioned evenly, and only the per-partition counts are combined.
    """
    frequency = F.sum(weight) if weight else count("*")
    histogram = (
        df.withColumnRenamed(value_col, "value")
        .where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(frequency.alias("copies"))
        .repartitionByRange(*keys, "value")
        .withColumn("_range", spark_partition_id())
    )
    # Wrap the join keys in a struct to make the join null-safe.
    partitioned = materialize(histogram, "histogram").withColumn(
        "_group", struct(*keys)
    )
    group_window = Window.partitionBy("_group")
    partition_offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("copies").alias("size"))
        .select(
            "_group",
            "_range",
            (F.sum("size").over(group_window.orderBy("_range")) - col("size")).alias(
                "start"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("_group", "_range").orderBy("value")
    )
    count_below = col("start") + running_count - col("copies")
    return partitioned.join(partition_offsets, ["_group", "_range"]).select(
        *keys, "value", "copies", count_below.alias("below"), "total"
    )


def lower_quantile(percent: int) -> Column:
    """Aggregate a `ranked_histogram` group to the smallest value whose cumulative share reaches `percent`."""
    meets_threshold = (col("below") + col("copies")) * 100 >= col("total") * percent
    return F.min(when(meets_threshold, col("value")))


def interpolated_quantile(quantile: float, among: Column | None = None) -> Column:
    """Aggregate a `ranked_histogram` group to the interpolated value at position `quantile * (n - 1)`.

    When several groups are aggregated together, the `among` predicate selects the rows of one.
    """
    total = col("total") if among is None else when(among, col("total"))
    position = (total - 1) * quantile

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean_value() -> Column:
    """Aggregate a `ranked_histogram` group to its frequency-weighted mean."""
    return F.sum(col("value").cast("double") * col("copies")) / F.sum("copies")


def count_values(condition: Column) -> Column:
    """Aggregate a `ranked_histogram` group to the count of values that satisfy `condition`."""
    return F.sum(when(condition, col("copies")).otherwise(0))
