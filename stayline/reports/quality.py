"""Reports on data quality issues in the raw events that are not visible in the final dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from stayline import rules
from stayline.functions.measures import bin_index, is_finite, lower_bound, upper_bound
from stayline.functions.parsing import is_one_of, null_if_missing
from stayline.operators.events import (
    annotate_events,
    has_stay_and_offset,
    filter_by_items,
    filter_plausible,
)
from stayline.operators.ranking import count_values, lower_quantile, ranked_histogram
from stayline.operators.series import pivot
from stayline.operators.timeline import Timeline
from stayline.plans.stages import Extraction
from stayline.schema import HOSPITAL_ID, ITEM, LABEL, OFFSET, STAY_ID, VALUE
from stayline.sources.tables import Records
from stayline.study import DEFAULT_STUDY, Study

# Absolute tolerance for treating values as equal, since unit conversion introduces small differences.
TOLERANCE = 0.001
GCS_ITEMS = ("Eyes", "Motor", "Verbal", "GCS Total")


def catalog_items(annotated_events: DataFrame) -> DataFrame:
    """Count rows, numeric rows and stays per raw label and name, adding the cleaned name if selected."""
    raw_item_keys = ["source", LABEL, "raw_name"]
    counts = {
        "event_rows": F.count("*"),
        "numeric_rows": F.count(VALUE),
        "stays": count_distinct(STAY_ID),
    }
    return (
        annotated_events.groupBy(*raw_item_keys, "selected", ITEM)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .selectExpr(
            *raw_item_keys, *counts, "selected", f"IF(selected, {ITEM}, NULL) AS {ITEM}"
        )
    )


def item_catalog(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List all items in the raw event tables to identify items and spellings that a study misses."""
    records = Records.read(spark, data_dir)
    return catalog_items(annotate_events(records.lab, records.charting, study))


def rank_unparseable(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent non-numeric values per item, excluding missing-value tokens."""
    unparseable = events.where(
        col(VALUE).isNull() & null_if_missing("raw_value").isNotNull()
    )
    # Spark pushes the row_number limit down to each task, so few rows per item are shuffled.
    rank_window = Window.partitionBy(ITEM).orderBy(desc("occurrences"), "raw_value")
    return (
        unparseable.groupBy(ITEM, "raw_value")
        .agg(F.count("*").alias("occurrences"))
        .select(
            ITEM,
            row_number().over(rank_window).alias("place"),
            "raw_value",
            "occurrences",
        )
        .where(col("place") <= top_n)
    )


def unparseable_values(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each variable's ten most frequent values that fail numeric parsing, across all stays."""
    return rank_unparseable(
        filter_by_items(Extraction.read(spark, data_dir, study).events, study.items)
    )


def find_conflicts(events: DataFrame) -> DataFrame:
    """Find (stay, minute, item) keys whose duplicates disagree or mix nulls with values (`erased`)."""
    per_key = (
        events.where(has_stay_and_offset())
        .groupBy(STAY_ID, OFFSET, ITEM)
        .agg(
            F.count("*").alias("copies"),
            count_if(col(VALUE).isNull()).alias("null_copies"),
            F.min(VALUE).alias("lowest"),
            F.max(VALUE).alias("highest"),
        )
    )
    has_null = col("null_copies") > 0
    max_value = col("highest")
    has_conflict = (max_value > col("lowest") + TOLERANCE) | (
        has_null & max_value.isNotNull()
    )
    return per_key.where(has_conflict).withColumn("erased", has_null)


def duplicate_conflicts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report cohort events where deduplication must choose between conflicting values."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(
        find_conflicts(filter_by_items(extraction.events, study.items))
    )


def compute_source_differences(events: DataFrame) -> DataFrame:
    """Subtract the canonical item's value from its alias's, per stay, minute and variable with both.

    Each side uses its maximum plausible value.
    """
    name_aliases = {**rules.LAB_ALIASES, **rules.CHARTING_NAME_ALIASES}
    label_aliases = rules.CHARTING_LABEL_ALIASES
    is_alias = when(
        is_one_of(ITEM, label_aliases.values()), is_one_of(LABEL, label_aliases)
    ).otherwise(is_one_of("raw_name", name_aliases))
    merged = filter_by_items(
        events.where(has_stay_and_offset()),
        [*name_aliases.values(), *label_aliases.values()],
    )
    value = col(VALUE)
    difference = F.max(when(is_alias, value)) - F.max(when(~is_alias, value))
    pairs = (
        filter_plausible(merged)
        .groupBy(STAY_ID, OFFSET, ITEM)
        .agg(difference.alias("difference"))
    )
    return pairs.where(col("difference").isNotNull())


def merged_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement between merged items recorded in the same minute of a cohort stay.

    Side A is the alias: non-invasive pressure, arterial-line MAP, Fahrenheit or bedside glucose.
    """
    extraction = Extraction.read(spark, data_dir)
    difference = col("difference")
    return (
        extraction.of_cohort(compute_source_differences(extraction.events))
        .groupBy(ITEM)
        .agg(
            F.count("*").alias("pairs"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_abs_difference"),
            count_if(difference > TOLERANCE).alias("a_higher"),
            count_if(difference < -TOLERANCE).alias("b_higher"),
        )
    )


def count_out_of_range_values(deduped_events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute out-of-range counts and min/max values for `stays`, per hospital and variable."""
    value = col(VALUE)
    per_stay = (
        deduped_events.where(value.isNotNull())
        .groupBy(STAY_ID, ITEM)
        .agg(
            F.count("*").alias("readings"),
            count_if(value < lower_bound()).alias("too_low"),
            count_if(value > upper_bound()).alias("too_high"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    return (
        per_stay.join(stays.select(STAY_ID, HOSPITAL_ID), STAY_ID)
        .groupBy(HOSPITAL_ID, ITEM)
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "too_low", "too_high")),
            count_if(col("too_low") + col("too_high") > 0).alias("stays_affected"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def out_of_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's out-of-range values before clipping, such as unit or data entry errors."""
    extraction = Extraction.read(spark, data_dir)
    return count_out_of_range_values(extraction.resolved, extraction.stays)


def audit_offset_shift(
    observations: DataFrame, column: str, bin_minutes: int
) -> DataFrame:
    """Return the shifted offset and shift outcome (`fate`) for each non-null value of `column`."""
    lagged = Timeline().previous(
        observations.select(STAY_ID, OFFSET, column), {"moved_to": OFFSET}
    )
    shift_outcome = (
        when(col("moved_to").isNull(), "lost")
        .when(
            bin_index("moved_to", bin_minutes) == bin_index(OFFSET, bin_minutes),
            "same_hour",
        )
        .otherwise("earlier_hour")
    )
    return lagged.where(col(column).isNotNull()).withColumns(
        {"minutes_early": col(OFFSET) - col("moved_to"), "fate": shift_outcome}
    )


def glucose_shift_audit(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report where shifting glucose back one observation drops a result or leaks it to an earlier hour."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(
        audit_offset_shift(
            pivot(extraction.events, ["glucose"]), "glucose", study.bin_minutes
        )
    )


def find_gcs_mismatches(nurse_events: DataFrame) -> DataFrame:
    """Find observations with all three GCS components whose total is missing or differs from their sum."""
    scores = pivot(filter_by_items(nurse_events, GCS_ITEMS), GCS_ITEMS)
    complete_scores = scores.where(
        is_finite("eyes") & is_finite("motor") & is_finite("verbal")
    )
    totals = complete_scores.selectExpr(
        STAY_ID,
        OFFSET,
        "eyes + motor + verbal AS parts_sum",
        "gcs_total AS charted_total",
    )
    difference = F.abs(col("charted_total") - col("parts_sum"))
    issue_type = when(difference.isNull(), "no_total").when(
        difference > TOLERANCE, "mismatch"
    )
    return totals.withColumn("problem", issue_type).dropna(subset="problem")


def coma_score_consistency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the cohort's Glasgow Coma Scale totals that are missing or not eyes + motor + verbal."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(find_gcs_mismatches(extraction.nurse_events))


def summarise_delays(charting: DataFrame, patient: DataFrame) -> DataFrame:
    """Summarise observation-to-entry delays in minutes per hospital, counting duplicate rows once."""
    per_stay = (
        charting.selectExpr(
            "nursingchartid",
            STAY_ID,
            "nursingchartentryoffset - nursingchartoffset AS delay",
        )
        .dropna()
        .distinct()
        .groupBy(STAY_ID, "delay")
        .agg(F.count("*").alias("entries"))
    )
    delays = per_stay.join(patient.select(STAY_ID, HOSPITAL_ID), STAY_ID)
    delay = col("value")
    return (
        ranked_histogram(delays, [HOSPITAL_ID], "delay", weight="entries")
        .groupBy(HOSPITAL_ID)
        .agg(
            F.sum("copies").alias("entries"),
            count_values(delay < 0).alias("early"),
            count_values(delay > rules.MINUTES_PER_HOUR).alias("over_hour"),
            count_values(delay > rules.MINUTES_PER_DAY).alias("over_day"),
            lower_quantile(50).alias("median_delay"),
            lower_quantile(99).alias("p99_delay"),
        )
    )


def charting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charting delays per hospital to estimate when an hour's data is complete."""
    records = Records.read(spark, data_dir)
    return summarise_delays(records.charting, records.patient)
