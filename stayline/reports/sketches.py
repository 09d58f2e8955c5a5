"""Approximate profiles of all raw events. Each runs in a single pass and shuffles only small sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from stayline import rules
from stayline.functions.measures import bin_index, is_finite
from stayline.operators.events import (
    annotate_charting,
    has_stay_and_offset,
    filter_by_items,
)
from stayline.plans.stages import Extraction
from stayline.schema import ITEM, LABEL, OFFSET, STAY_ID, VALUE
from stayline.sources.tables import Records

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# HyperLogLog with 2^14 registers estimates distinct counts with a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Tracking this many distinct values bounds the count error to 0.1 percent of the rows.
_MAX_ITEMS_TRACKED = 3000


def estimate_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each item's finite values, with a rank error of at most 0.02 percent."""
    probabilities = [percentile / 100 for percentile in percentiles]
    per_item = (
        events.where(is_finite(VALUE))
        .groupBy(ITEM)
        .agg(
            count("*").alias("readings"),
            percentile_approx(VALUE, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded = per_item.select("*", posexplode("estimates").alias("index", "estimate"))
    percentile = get(lit(list(percentiles)), "index")
    return exploded.select(ITEM, percentile.alias("percent"), "readings", "estimate")


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's distribution across all stays to help review its normal value and bounds."""
    return estimate_quantiles(filter_by_items(Extraction.read(spark, data_dir).events))


def estimate_item_coverage(annotated_events: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct stays and stay-hours, per raw label and name."""
    stay_hour_hash = xxhash64(STAY_ID, bin_index(OFFSET, rules.MINUTES_PER_HOUR))
    return (
        annotated_events.where(has_stay_and_offset())
        .groupBy(LABEL, "raw_name")
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_estimate(hll_sketch_agg(STAY_ID, _REGISTER_BITS)).alias("stays"),
            hll_sketch_estimate(hll_sketch_agg(stay_hour_hash, _REGISTER_BITS)).alias(
                "stay_hours"
            ),
        )
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the coverage of each charted item to identify additional variables worth extracting."""
    return estimate_item_coverage(
        annotate_charting(Records.read(spark, data_dir).charting)
    )


def estimate_frequent_values(events: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Estimate counts of the raw values that make up at least `min_support` of an item's rows.

    May include false positives up to 0.2 percentage points below the threshold.
    """
    if min_support < 0.005:
        raise ValueError("shares below 0.5 percent are too close to the sketch's error")
    cutoff = min_support - 0.001
    top_k_sql = f"approx_top_k(raw_value, {int(1 / cutoff) + 1}, {_MAX_ITEMS_TRACKED})"
    return (
        events.where(col("raw_value").isNotNull())
        .groupBy(ITEM)
        .agg(count("*").alias("total_rows"), expr(top_k_sql).alias("top"))
        .select(ITEM, inline("top").alias("raw_value", "occurrences"), "total_rows")
        .where(col("occurrences") >= cutoff * col("total_rows"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's most frequent raw values to reveal defaults and digit preference."""
    return estimate_frequent_values(
        filter_by_items(Extraction.read(spark, data_dir).events)
    )
