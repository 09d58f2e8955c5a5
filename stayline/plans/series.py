"""Jobs that return intermediate stages of the wide time series, for stays of any length."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stayline import rules
from stayline.operators import filling, series, unlisted
from stayline.operators.events import clean_lab, has_stay_and_offset
from stayline.operators.joins import filter_by_stays
from stayline.plans.stages import Extraction, fill_series
from stayline.schema import OFFSET, STAY_ID
from stayline.session import run_concurrently
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import materialize, scratch_scope
from stayline.sources.tables import Records
from stayline.study import DEFAULT_STUDY, Study

DAILY_PANEL = ("sodium", "potassium", "creatinine", "lactate", "platelets", "albumin")


def observation_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the distinct minutes with a recorded event for each cohort stay, without reading values."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(
        extraction.events.where(has_stay_and_offset())
        .select(STAY_ID, OFFSET)
        .distinct()
    )


def pivot_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot cohort events to an irregular series: one row per stay and observed minute, one column per variable."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(extraction.observations)


def shift_glucose(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Prepare rows for binning by shifting glucose one observation earlier and dropping empty rows."""
    extraction = Extraction.read(spark, data_dir, study)
    shifted_df = series.shift_earlier(extraction.observations, study.shifted)
    return extraction.of_cohort(series.drop_empty(shifted_df, study.variables))


def bin_series(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per cohort stay and non-empty hour, with demographics and no imputation or clipping."""
    extraction = Extraction.read(spark, data_dir, study)
    bins_df, cohort_df = run_concurrently(
        spark, lambda: extraction.bins, lambda: extraction.cohort
    )
    return series.attach_demographics(bins_df, cohort_df)


def impute_series(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with nulls imputed using the study's fill strategy. Values are not clipped."""
    extraction = Extraction.read(spark, data_dir, study)
    reads_bins_twice = study.fill in filling.DIRECTIONAL_FILL_STRATEGIES
    bins_df, cohort_df = run_concurrently(
        spark,
        lambda: extraction.stored_bins if reads_bins_twice else extraction.bins,
        lambda: extraction.cohort,
    )
    return fill_series(bins_df, cohort_df, study)


def impute_normal(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with nulls in the variables, height and weight filled with normal values."""
    return impute_series(spark, data_dir, replace(study, fill="normal"))


def impute_zero(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with nulls in every column filled with 0."""
    return impute_series(spark, data_dir, replace(study, fill="zero"))


def impute_forward(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with nulls forward-filled within each stay, falling back to normal values."""
    return impute_series(spark, data_dir, replace(study, fill="forward"))


def impute_backward(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with nulls backward-filled within each stay, falling back to normal values."""
    return impute_series(spark, data_dir, replace(study, fill="back"))


def clip_ranges(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return `bin_series` with every measure clipped to its plausible range. Nulls are preserved."""
    return filling.clip(bin_series(spark, data_dir, study), study.bounds)


def filter_series_length(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the series of cohort stays that pass the length filter, without imputation or clipping."""
    extraction = Extraction.read(spark, data_dir, study)
    return filter_by_stays(extraction.stored_bins, extraction.kept_stays)


def fill_empty_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, max_gap: int = 24
) -> DataFrame:
    """Build a regular hourly series by forward-filling values, clipping them and copying them into empty hours."""
    extraction = Extraction.read(spark, data_dir, study)
    filled_df = filling.clip(
        filling.impute(extraction.stored_bins, "forward", study.normals), study.bounds
    )
    return extraction.of_cohort(filling.fill_missing_bins(filled_df, max_gap))


@scratch_scope()
def bin_unlisted_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the hourly values of unexpected items found under accepted labels, in long format.

    Writes them to `unlisted_values`, and to `wide_series` as extra columns of the hourly series.
    `unlisted_columns` maps each item to its column name.
    """
    extraction = Extraction.read(spark, data_dir, study)
    observations_df, cohort_df = run_concurrently(
        spark,
        lambda: materialize(extraction.observations, "observations"),
        lambda: extraction.cohort,
    )
    hourly_df = series.attach_demographics(
        series.bin_observations(observations_df, study.bin_minutes, study.shifted),
        cohort_df,
    )
    with OutputFolder(spark, output_dir).new_run() as tables:
        values_df = extraction.of_cohort(
            unlisted.bin_unlisted(extraction.wanted_events, observations_df, study)
        )
        values_df = tables.write_parquet("unlisted_values", values_df)
        column_mapping_df = tables.write_parquet(
            "unlisted_columns", unlisted.assign_column_names(values_df)
        )
        tables.write_parquet(
            "wide_series",
            unlisted.add_item_columns(hourly_df, values_df, column_mapping_df),
        )
    return values_df


def daily_lab_panel(
    spark: SparkSession, data_dir: str, tests: Sequence[str] = DAILY_PANEL
) -> DataFrame:
    """Bin the given lab tests by stay and day for all stays, using the same rules as the hourly series."""
    lab_events_df = clean_lab(Records.read(spark, data_dir).lab, tests)
    daily_df = series.bin_observations(
        series.pivot(lab_events_df, tests), rules.MINUTES_PER_DAY, shifted=()
    )
    return daily_df.withColumnRenamed(OFFSET, "lab_day")
