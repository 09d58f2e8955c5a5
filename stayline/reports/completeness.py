"""Reports on missing values in the hourly series and the effect of imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from stayline import rules
from stayline.functions.parsing import lookup
from stayline.functions.templates import apply_template, literal, template_replacements
from stayline.operators import series
from stayline.operators.filling import clip
from stayline.operators.joins import filter_by_stays
from stayline.operators.ranking import (
    count_values,
    lower_quantile,
    mean_value,
    ranked_histogram,
)
from stayline.operators.timeline import Timeline
from stayline.plans.stages import Extraction
from stayline.schema import (
    DEMOGRAPHICS,
    HOSPITAL_ID,
    ITEM,
    OFFSET,
    STAY_ID,
    VALUE,
    value_columns,
)
from stayline.sources.scratch import materialize_series
from stayline.study import DEFAULT_STUDY, Study


def count_missing(bins: DataFrame, stays: DataFrame) -> DataFrame:
    """Count null rows and all-null stays for each value column of `bins` joined with `stays`.

    Bins are aggregated before the join, since columns from `stays` are constant within a stay.
    """
    series_columns = value_columns(bins)
    static_columns = value_columns(stays)
    columns = [*series_columns, *static_columns]
    per_stay = (
        bins.groupBy(STAY_ID)
        .agg(count("*").alias("length"), *apply_template(series_columns, "count({0})"))
        .join(stays, STAY_ID)
        .withColumns(
            template_replacements(static_columns, "IF({0} IS NULL, 0, length)")
        )
    )
    totals = per_stay.agg(
        expr("coalesce(sum(length), 0) AS total_rows"),
        *apply_template(columns, "coalesce(sum(length - {0}), 0)", "{0}_rows"),
        *apply_template(columns, "count_if({0} = 0)", "{0}_stays"),
    )
    stack_rows = ", ".join(
        f"{literal(c)}, total_rows, `{c}_rows`, `{c}_stays`" for c in columns
    )
    return totals.selectExpr(
        f"stack({len(columns)}, {stack_rows}) AS (column_name, total_rows, missing_rows, missing_stays)"
    )


def missing_value_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report missing values per column in the cohort's hourly series, before imputation."""
    extraction = Extraction.read(spark, data_dir, study)
    return count_missing(extraction.bins, extraction.cohort.select(*DEMOGRAPHICS))


def measure_coverage(
    bins: DataFrame, stays: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the stays and bins with a measurement per hospital and variable, restricted to `stays`."""
    variables = study.variables
    per_stay = bins.groupBy(STAY_ID).agg(
        count("*").alias("bins"), *apply_template(variables, "count({0})")
    )
    per_hospital = (
        per_stay.join(stays.select(STAY_ID, HOSPITAL_ID), STAY_ID)
        .groupBy(HOSPITAL_ID)
        .agg(
            count("*").alias("stays"),
            F.sum("bins").alias("bins"),
            *apply_template(variables, "count_if({0} > 0)", "{0}_stays"),
            *apply_template(variables, "sum({0})", "{0}_bins"),
        )
    )
    templates = {"measured_stays": "{0}_stays", "measured_bins": "{0}_bins"}
    unpivoted = series.unpivot_items(
        per_hospital, [HOSPITAL_ID, "stays", "bins"], templates, study.items
    )
    return unpivoted.selectExpr(
        HOSPITAL_ID,
        ITEM,
        "stays",
        "bins",
        *templates,
        "measured_bins / bins AS coverage",
    )


def coverage_by_hospital(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report variable coverage per hospital to show where the dataset is mostly imputed."""
    extraction = Extraction.read(spark, data_dir, study)
    return measure_coverage(extraction.bins, extraction.stays, study)


def count_bins_by_value_source(
    observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count bins by value source (last row, bin mean or imputed) per valid-length stay and variable."""
    # Per bin and variable: true if the value comes from the last row, false if from the mean, else null.
    from_last_row = (
        f"CASE WHEN {series.LATEST_IN_BIN} IS NOT NULL THEN true "
        f"WHEN {series.MEAN_IN_BIN} IS NOT NULL THEN false END"
    )
    source_flags = series.bin_observations(
        observations, study.bin_minutes, study.shifted, from_last_row
    )
    per_stay = source_flags.groupBy(STAY_ID).agg(
        count("*").alias("bins"),
        *apply_template(study.variables, "count_if({0})", "{0}_last"),
        *apply_template(study.variables, "count({0})", "{0}_known"),
    )
    valid_stays = per_stay.where(col("bins").between(study.min_bins, study.max_bins))
    templates = {"last_bins": "{0}_last", "known": "{0}_known"}
    return series.unpivot_items(
        valid_stays, [STAY_ID, "bins"], templates, study.items
    ).selectExpr(
        STAY_ID,
        ITEM,
        "last_bins",
        "known - last_bins AS mean_bins",
        "bins - known AS filled_bins",
    )


def cell_provenance(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the provenance of the final dataset's values, which the dataset itself does not record."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(
        count_bins_by_value_source(extraction.observations, study)
    )


def compare_fills(clipped_bins: DataFrame) -> DataFrame:
    """Compute the leave-one-out MAE and RMSE of each imputation strategy per variable."""
    columns = rules.VARIABLE_COLUMNS
    blocks = Timeline().in_blocks(clipped_bins)
    neighbours = Timeline().last_known(
        blocks, {f"{name}_earlier": name for name in columns}
    )
    neighbours = Timeline(descending=True).last_known(
        neighbours, {f"{name}_later": name for name in columns}
    )
    unpivoted = series.unpivot_items(
        neighbours, [], {VALUE: "{0}", "earlier": "{0}_earlier", "later": "{0}_later"}
    )

    zero_fill = lookup(ITEM, {v.item: v.clamp(0) for v in rules.VARIABLES})
    normal_fill = lookup(ITEM, {v.item: v.clamp(v.normal) for v in rules.VARIABLES})
    imputations = {
        "zero": zero_fill,
        "normal": normal_fill,
        "forward": coalesce("earlier", normal_fill),
        "back": coalesce("later", normal_fill),
    }
    errors = unpivoted.where(col(VALUE).isNotNull()).withColumns(
        {strategy: imputed - col(VALUE) for strategy, imputed in imputations.items()}
    )
    metrics = apply_template(
        imputations, "named_struct('mae', avg(abs({0})), 'rmse', sqrt(avg({0} * {0})))"
    )
    return (
        errors.groupBy(ITEM)
        .agg(count("*").alias("cells"), *metrics)
        .unpivot([ITEM, "cells"], list(imputations), "strategy", "score")
        .select(ITEM, "strategy", "cells", "score.*")
    )


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four imputation strategies against the cohort's measurements to help choose one."""
    extraction = Extraction.read(spark, data_dir)
    return compare_fills(
        materialize_series(clip(extraction.of_cohort(extraction.bins)), "bins")
    )


def summarise_intervals(deduped_events: DataFrame, stays: DataFrame) -> DataFrame:
    """Summarise the minutes between consecutive readings per item, restricted to `stays`."""
    readings = deduped_events.where(col(VALUE).isNotNull()).select(
        STAY_ID, ITEM, OFFSET
    )
    lagged = Timeline(keys=(STAY_ID, ITEM)).previous(readings, {"previous": OFFSET})
    per_stay = lagged.groupBy(
        STAY_ID, ITEM, expr(f"{OFFSET} - previous AS minutes")
    ).count()
    intervals = filter_by_stays(per_stay, stays)
    return (
        ranked_histogram(intervals, [ITEM], "minutes", weight="count")
        .groupBy(ITEM)
        .agg(
            F.sum("copies").alias("intervals"),
            count_values(col("value") <= rules.MINUTES_PER_HOUR).alias("within_hour"),
            mean_value().alias("mean_minutes"),
            lower_quantile(50).alias("median_minutes"),
            lower_quantile(90).alias("p90_minutes"),
            F.max("value").alias("max_minutes"),
        )
    )


def measurement_intervals(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each variable's sampling intervals in the cohort to help choose the bin width."""
    extraction = Extraction.read(spark, data_dir, study)
    return summarise_intervals(extraction.resolved, extraction.stays)
