"""Clinical time series summaries, computed from measured values without imputation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, last, max_by, min_by, when

from stayline import rules
from stayline.functions.templates import array_sql, literal
from stayline.operators.events import (
    filter_by_items,
    filter_plausible,
    resolve_duplicates,
)
from stayline.operators.filling import nullify_implausible, clip
from stayline.operators.ranking import (
    interpolated_quantile,
    mean_value,
    ranked_histogram,
)
from stayline.operators.series import unpivot_items, pivot
from stayline.operators.timeline import Timeline
from stayline.plans.stages import Extraction
from stayline.schema import HOSPITAL_STATUS, ITEM, OFFSET, STAY_ID, VALUE
from stayline.sources.scratch import single_row_frame

MEAN_PRESSURE = "MAP (mmHg)"
LAB_ITEMS = ("glucose", "pH", "FiO2")
# Vital signs attached to each lab result, keyed by output column name.
CONTEXT_VITALS = {
    "heart_rate": "Heart Rate",
    "mean_pressure": MEAN_PRESSURE,
    "saturation": "O2 Saturation",
}
# A variable whose range is below this is treated as constant, so its correlation is undefined.
_CONSTANT_SPAN = 1e-6


def summarise_first_24_hours(deduped_events: DataFrame) -> DataFrame:
    """Aggregate plausible values from the first 24 hours in the unit, per stay and variable."""
    first_day = filter_plausible(
        deduped_events.where(col(OFFSET).between(0, rules.MINUTES_PER_DAY - 1))
    )
    return first_day.groupBy(STAY_ID, ITEM).agg(
        count("*").alias("readings"),
        min_by(VALUE, OFFSET).alias("earliest"),
        max_by(VALUE, OFFSET).alias("latest"),
        F.min(VALUE).alias("lowest"),
        F.max(VALUE).alias("highest"),
        avg(VALUE).alias("mean_value"),
    )


def first_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the first day of each cohort stay, the period used for severity scores."""
    extraction = Extraction.read(spark, data_dir)
    return extraction.of_cohort(summarise_first_24_hours(extraction.resolved))


def compute_rolling_vitals(bins: DataFrame, hours: int = 6) -> DataFrame:
    """Aggregate the main vital signs over the trailing `hours` clock hours, including the current bin."""
    aggregates = {
        "window_bins": count("*"),
        "heart_rate_mean": avg("heart_rate"),
        "heart_rate_max": F.max("heart_rate"),
        "map_min": F.min("map_mmhg"),
        "saturation_min": F.min("o2_saturation"),
        "respiratory_rate_max": F.max("respiratory_rate"),
    }

    def build_rolling_columns(stay_window: WindowSpec) -> dict[str, Column]:
        window = stay_window.rangeBetween(1 - hours, 0)
        return {name: aggregate.over(window) for name, aggregate in aggregates.items()}

    return (
        Timeline()
        .nearby(bins, build_rolling_columns, before=hours - 1)
        .select(STAY_ID, OFFSET, *aggregates)
    )


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling six-hour vital sign statistics for each hourly bin in the cohort."""
    extraction = Extraction.read(spark, data_dir)
    return extraction.of_cohort(compute_rolling_vitals(clip(extraction.bins)))


def attach_latest_vitals(events: DataFrame, lookback_minutes: int = 240) -> DataFrame:
    """As-of join each plausible lab value to the latest vital signs within `lookback_minutes`."""
    items = [*LAB_ITEMS, *CONTEXT_VITALS.values()]
    observations = nullify_implausible(pivot(filter_by_items(events, items), items))

    def build_vital_columns(stay_window: WindowSpec) -> dict[str, Column]:
        window = stay_window.rowsBetween(Window.unboundedPreceding, 0)
        columns = {}
        for name, item in CONTEXT_VITALS.items():
            value = col(rules.column_name(item))
            age = col(OFFSET) - F.max(when(value.isNotNull(), col(OFFSET))).over(window)
            columns[name] = when(
                age <= lookback_minutes, last(value, ignorenulls=True).over(window)
            )
            columns[f"{name}_age"] = when(age <= lookback_minutes, age)
        return columns

    vital_columns = [
        f"{name}{suffix}" for name in CONTEXT_VITALS for suffix in ("", "_age")
    ]
    with_vitals = Timeline().nearby(
        observations, build_vital_columns, before=lookback_minutes
    )
    lab_results = unpivot_items(
        with_vitals, [STAY_ID, OFFSET, *vital_columns], {VALUE: "{0}"}, LAB_ITEMS
    )
    return lab_results.dropna(subset=VALUE).select(
        STAY_ID, OFFSET, ITEM, VALUE, *vital_columns
    )


def labs_with_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's lab results with the latest vital signs as of the sample time."""
    extraction = Extraction.read(spark, data_dir)
    return extraction.of_cohort(attach_latest_vitals(extraction.events))


def find_low_episodes(
    readings: DataFrame, threshold: float = 65, max_gap: int = 120
) -> DataFrame:
    """Group one variable's consecutive readings below `threshold` into episodes.

    A gap of more than `max_gap` minutes starts a new episode.
    """
    is_low = col(VALUE) < threshold
    timeline = Timeline()

    def flag_episode_start(stay_window: WindowSpec) -> dict[str, Column]:
        minutes_since_low = col(OFFSET) - lag(when(is_low, col(OFFSET))).over(
            stay_window
        )
        return {"opens": minutes_since_low.isNull() | (minutes_since_low > max_gap)}

    flagged = timeline.nearby(
        readings.select(STAY_ID, OFFSET, VALUE), flag_episode_start, before=max_gap
    )
    return (
        timeline.running_count(flagged.where(is_low), "episode", "opens")
        .groupBy(STAY_ID, col("episode").cast("int").alias("episode"))
        .agg(
            F.min(OFFSET).alias("start_offset"),
            F.max(OFFSET).alias("end_offset"),
            count("*").alias("readings"),
            F.min(VALUE).alias("lowest"),
        )
    )


def low_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hypotensive episodes (mean arterial pressure below 65 mmHg) for each cohort stay."""
    extraction = Extraction.read(spark, data_dir)
    pressures = filter_plausible(
        resolve_duplicates(filter_by_items(extraction.nurse_events, [MEAN_PRESSURE]))
    )
    return extraction.of_cohort(find_low_episodes(pressures))


def summarise_trajectories(bins: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute summary statistics for `stays` per hospital outcome, bin and variable."""
    with_outcomes = bins.join(stays.select(STAY_ID, HOSPITAL_STATUS), STAY_ID)
    unpivoted = unpivot_items(with_outcomes, [HOSPITAL_STATUS, OFFSET], {VALUE: "{0}"})
    group_keys = [HOSPITAL_STATUS, OFFSET, ITEM]
    return (
        ranked_histogram(unpivoted, group_keys, VALUE)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("stays"),
            mean_value().alias("mean_value"),
            interpolated_quantile(0.5).alias("median_value"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def trajectories_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's trajectory in the dataset for survivors and non-survivors."""
    extraction = Extraction.read(spark, data_dir)
    return summarise_trajectories(clip(extraction.stored_bins), extraction.kept_stays)


def correlate_variables(bins: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations over the bins where both variables are present.

    The 91 column pairs are partially aggregated within each task, so only their moments are shuffled.
    """
    items = sorted(rules.VARIABLE_ITEMS)
    index_pairs = ", ".join(
        f"({a} AS a, {b} AS b)" for a, b in combinations(range(len(items)), 2)
    )
    pairs_sql = f"inline(array({index_pairs}))"
    names_sql = literal(items)

    value_arrays = bins.selectExpr(
        f"{array_sql(map(rules.column_name, items))} AS cells"
    )
    has_variance_sql = (
        f"least(max(x) - min(x), max(y) - min(y)) >= {literal(_CONSTANT_SPAN)}"
    )
    pearson_sql = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    correlations = (
        value_arrays.selectExpr("cells", pairs_sql)
        .selectExpr("a", "b", "cells[a] AS x", "cells[b] AS y")
        .dropna()
        .groupBy("a", "b")
        .agg(
            count("*").alias("bins"),
            expr(f"IF({has_variance_sql}, {pearson_sql}, NULL) AS correlation"),
        )
    )
    all_pairs = single_row_frame(bins.sparkSession).selectExpr(pairs_sql)
    return all_pairs.join(correlations, ["a", "b"], "left").selectExpr(
        f"{names_sql}[a] AS item_a",
        f"{names_sql}[b] AS item_b",
        "coalesce(bins, 0) AS bins",
        "correlation",
    )


def variable_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations in the cohort's hourly series, clipped but not imputed."""
    extraction = Extraction.read(spark, data_dir)
    return correlate_variables(clip(extraction.of_cohort(extraction.bins)))
