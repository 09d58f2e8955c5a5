"""Reports on cohort attrition, characteristics and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    try_divide,
    when,
)

from stayline import rules
from stayline.operators.cohort import encode_stays
from stayline.operators.filling import clip
from stayline.operators.ranking import interpolated_quantile, ranked_histogram
from stayline.operators.series import count_verdicts
from stayline.plans.stages import Extraction
from stayline.schema import HOSPITAL_ID, HOSPITAL_STATUS, PERSON_ID, STAY_ID
from stayline.sources.scratch import materialize
from stayline.study import DEFAULT_STUDY, Study


def series_length_report(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the cohort stays whose series is kept, too short, too long or missing."""
    extraction = Extraction.read(spark, data_dir, study)
    return count_verdicts(extraction.judge(extraction.bins))


def count_attrition(
    patient: DataFrame, bins: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the stays and patients remaining after each inclusion criterion, and the stays removed."""
    in_age_range = col("age").between(study.min_age, study.max_age)
    per_person = (
        encode_stays(patient)
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("all_stays"),
            count_if(in_age_range).alias("aged_stays"),
            coalesce(F.max(when(in_age_range, col(STAY_ID))), F.max(STAY_ID)).alias(
                STAY_ID
            ),
        )
    )
    bin_counts = bins.groupBy(STAY_ID).agg(count("*").alias("bins"))
    criteria = {
        "all": "true",
        "age": "aged_stays > 0",
        "person_known": f"{PERSON_ID} IS NOT NULL",
        "single_stay": "aged_stays = 1",
        "has_series": "bins > 0",
        "long_enough": f"bins >= {study.min_bins}",
        "short_enough": f"bins <= {study.max_bins}",
    }
    # Compute all counts in a single pass, then unpivot the result into one row per criterion.
    aggregates, stack_rows = [], []
    for step, rule_name in enumerate(criteria, start=1):
        predicate = " AND ".join(list(criteria.values())[:step])
        count_column = "all_stays" if step == 1 else "aged_stays"
        aggregates.append(
            f"coalesce(sum({count_column}) FILTER (WHERE {predicate}), 0) AS stays{step}"
        )
        aggregates.append(
            f"count({PERSON_ID}) FILTER (WHERE {predicate}) AS persons{step}"
        )
        removed_sql = f"stays{max(step - 1, 1)} - stays{step}"
        stack_rows.append(
            f"{step}, '{rule_name}', stays{step}, persons{step}, {removed_sql}"
        )
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step, rule_name, stays, persons, removed)"
    return (
        per_person.join(bin_counts, STAY_ID, "left")
        .selectExpr(*aggregates)
        .selectExpr(stack_sql)
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report attrition counts for a study flow diagram, from all stays to the final dataset."""
    extraction = Extraction.read(spark, data_dir, study)
    return count_attrition(extraction.records.patient, extraction.bins, study)


def describe_stays(classified_stays: DataFrame) -> DataFrame:
    """Summarise sex, age, length of stay, height and weight by dataset inclusion and hospital outcome."""
    group_keys = ["in_dataset", HOSPITAL_STATUS]
    summary_columns = (
        "gender",
        "age",
        "unitdischargeoffset",
        "admissionheight",
        "admissionweight",
    )
    flagged = classified_stays.withColumn("in_dataset", col("verdict") == "kept")
    stays = materialize(clip(flagged.select(*group_keys, *summary_columns)), "stays")

    summary_stats = stays.groupBy(*group_keys).agg(
        count("*").alias("stays"),
        count_if(col("gender") == rules.GENDER_CODES["Female"]).alias("women"),
        avg("admissionheight").alias("mean_height"),
        avg("admissionweight").alias("mean_weight"),
    )
    quantiles = {
        "age_q1": ("age", 0.25),
        "age_median": ("age", 0.5),
        "age_q3": ("age", 0.75),
        "median_unit_minutes": ("unitdischargeoffset", 0.5),
    }
    unpivoted = stays.unpivot(
        group_keys, ["age", "unitdischargeoffset"], "measure", "amount"
    )
    quantile_stats = (
        ranked_histogram(unpivoted, [*group_keys, "measure"], "amount")
        .groupBy(*group_keys)
        .agg(
            *(
                interpolated_quantile(
                    probability, among=col("measure") == measure
                ).alias(name)
                for name, (measure, probability) in quantiles.items()
            )
        )
    )
    return summary_stats.join(quantile_stats, group_keys).select(
        *group_keys, "stays", "women", *quantiles, "mean_height", "mean_weight"
    )


def cohort_characteristics(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report cohort characteristics to check the series length filter for selection bias."""
    extraction = Extraction.read(spark, data_dir, study)
    return describe_stays(extraction.judge(extraction.bins))


def compute_mortality_ratios(stays: DataFrame) -> DataFrame:
    """Compute each hospital's observed-to-expected death ratio, adjusted for diagnosis and age decade."""
    stratum_keys = ["diagnosis", "decade"]
    stratum_counts = (
        stays.where(col(HOSPITAL_STATUS) != rules.UNKNOWN_STATUS)
        .groupBy(HOSPITAL_ID, "diagnosis", floor(col("age") / 10).alias("decade"))
        .agg(
            count("*").alias("stays"),
            count_if(col(HOSPITAL_STATUS) == rules.EXPIRED).alias("deaths"),
        )
    )
    rates = stratum_counts.groupBy(*stratum_keys).agg(
        (F.sum("deaths") / F.sum("stays")).alias("rate")
    )
    return (
        stratum_counts.join(rates, stratum_keys)
        .groupBy(HOSPITAL_ID)
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("deaths").alias("deaths"),
            F.sum(col("stays") * col("rate")).alias("expected_deaths"),
        )
        .withColumn("death_ratio", try_divide("deaths", "expected_deaths"))
    )


def outcomes_by_hospital(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report standardised mortality ratios over cohort stays with a known hospital outcome."""
    return compute_mortality_ratios(Extraction.read(spark, data_dir, study).stays)
