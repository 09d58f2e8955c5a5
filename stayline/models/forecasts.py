"""Baseline models on the extracted data. Each job writes its held-out evaluation metric as `quality`."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from stayline import rules
from stayline.functions.measures import clamp
from stayline.functions.templates import apply_template
from stayline.models import supervised
from stayline.operators.filling import nullify_implausible, clip, impute
from stayline.partitioning import hash_join, repartition_by_input_size
from stayline.plans.stages import Extraction
from stayline.schema import HOSPITAL_STATUS, OFFSET, STAY_ID, UNIT_STATUS
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import materialize

QUALITY = "quality"

# Features available at ICU admission.
_ADMISSION_FEATURES = {
    "years": "double(age)",
    "female": f"double(gender = {rules.GENDER_CODES['Female']})",
    "log_minutes_in_hospital": "log1p(greatest(-double(hospitaladmitoffset), 0))",
}
# Hourly glucose is taken from a later observation, so exclude it from forecasts to avoid data leakage.
_CAUSAL_VARIABLES = tuple(name for name in rules.VARIABLE_COLUMNS if name != "glucose")
_RECENT_ROWS = 6
_TYPICAL_LOG_HOURS = math.log1p(24)

_CUMULATIVE_WINDOW = (
    f"OVER (PARTITION BY {STAY_ID} ORDER BY {OFFSET} ROWS UNBOUNDED PRECEDING)"
)
_RECENT_WINDOW = (
    f"OVER (PARTITION BY {STAY_ID} ORDER BY {OFFSET} ROWS {_RECENT_ROWS - 1} PRECEDING)"
)
_HISTORY_FEATURES = {
    "log_hours": f"log1p(greatest({OFFSET}, 0))",
    "log_rows": f"log(count(*) {_CUMULATIVE_WINDOW})",
    "rows": f"double(count(*) {_CUMULATIVE_WINDOW})",
    **{
        f"{name}_recently": f"avg({name}) {_RECENT_WINDOW}"
        for name in _CAUSAL_VARIABLES
    },
    **{
        f"{name}_so_far": f"avg({name}) {_CUMULATIVE_WINDOW}"
        for name in _CAUSAL_VARIABLES
    },
}


def predict_hospital_death(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each cohort stay's in-hospital mortality `risk` from the data available after one ICU day."""
    extraction = Extraction.read(spark, data_dir)
    first_day_df = nullify_implausible(
        extraction.observations.where(col(OFFSET) < rules.MINUTES_PER_DAY)
    )
    summary_df = first_day_df.groupBy(STAY_ID).agg(
        *apply_template(rules.VARIABLE_COLUMNS, "avg({0})", "{0}_mean"),
        *apply_template(
            rules.VARIABLE_COLUMNS,
            f"max_by({{0}}, {OFFSET}) FILTER (WHERE {{0}} IS NOT NULL)",
        ),
    )
    stays_df = _build_admission_features(extraction.stays).where(
        col(HOSPITAL_STATUS) != rules.UNKNOWN_STATUS
    )
    labelled_df = stays_df.withColumn(
        "label", (col(HOSPITAL_STATUS) == rules.EXPIRED).cast("double")
    )
    examples_df = materialize(labelled_df.join(summary_df, STAY_ID, "left"), "examples")

    scored_df = supervised.fit_predict_logistic(
        examples_df, [*_ADMISSION_FEATURES, *summary_df.columns[1:]], penalty=0.05
    )
    OutputFolder(spark, output_dir).write_csv(
        QUALITY, supervised.evaluate_auc(scored_df)
    )
    return scored_df.selectExpr(
        STAY_ID, "held_out", "label = 1 AS died", "prediction AS risk"
    )


def predict_remaining_stay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the actual and predicted remaining length of stay, in hours, for each ICU hour in the dataset."""
    hourly_df = build_hourly_features(Extraction.read(spark, data_dir))
    examples_df = materialize(
        hourly_df.withColumn("label", log1p("remaining_hours")), "examples"
    )

    scored_df = supervised.fit_predict_linear(
        examples_df,
        [*_ADMISSION_FEATURES, *_HISTORY_FEATURES],
        0.005,
        _TYPICAL_LOG_HOURS,
    )
    median = supervised.training_median(examples_df, _TYPICAL_LOG_HOURS)
    OutputFolder(spark, output_dir).write_csv(
        QUALITY, supervised.evaluate_regression(scored_df, "rmse", median)
    )
    predicted_hours_sql = "expm1(greatest(prediction, 0)) AS predicted_hours"
    return scored_df.selectExpr(
        STAY_ID, OFFSET, "held_out", "remaining_hours", predicted_hours_sql
    )


def predict_deterioration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the `risk` of ICU death within 24 hours for each ICU hour in the dataset."""
    hourly_df = build_hourly_features(Extraction.read(spark, data_dir))
    dies_within_24h = (col(UNIT_STATUS) == rules.EXPIRED) & (
        col("remaining_hours") <= 24
    )
    known_outcome_df = hourly_df.where(col(UNIT_STATUS) != rules.UNKNOWN_STATUS)
    examples_df = materialize(
        known_outcome_df.withColumn("label", dies_within_24h.cast("double")), "examples"
    )

    scored_df = supervised.fit_predict_logistic(
        examples_df, [*_ADMISSION_FEATURES, *_HISTORY_FEATURES], penalty=0.005
    )
    OutputFolder(spark, output_dir).write_csv(
        QUALITY, supervised.evaluate_auc(scored_df)
    )
    return scored_df.selectExpr(
        STAY_ID, OFFSET, "held_out", "label = 1 AS dies_soon", "prediction AS risk"
    )


def predict_missing_pressure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an `estimate` of mean arterial pressure for each cohort hour, predicted from its other values."""
    extraction = Extraction.read(spark, data_dir)
    target = "map_mmhg"
    # Systolic or diastolic pressure needs a larger coefficient when the other is missing.
    single_bp_features = {
        "systolic_alone": F.expr(
            "IF(invasive_bp_diastolic IS NULL, invasive_bp_systolic, NULL)"
        ),
        "diastolic_alone": F.expr(
            "IF(invasive_bp_systolic IS NULL, invasive_bp_diastolic, NULL)"
        ),
    }
    labelled_df = extraction.bins.withColumn(
        "label", clamp(target, *rules.BOUNDS[target])
    ).drop(target)
    hourly_df = nullify_implausible(labelled_df).withColumns(single_bp_features)
    examples_df = materialize(
        hash_join(hourly_df, _build_admission_features(extraction.stays), [STAY_ID]),
        "examples",
    )

    features = [
        *_ADMISSION_FEATURES,
        *single_bp_features,
        *(name for name in rules.VARIABLE_COLUMNS if name != target),
    ]
    scored_df = supervised.fit_predict_linear(
        examples_df, features, 0.001, rules.NORMAL_VALUES[target]
    )
    scored_df = scored_df.withColumn(
        "prediction", clamp("prediction", *rules.BOUNDS[target])
    )
    metrics_df = supervised.evaluate_regression(
        scored_df, "mae", rules.NORMAL_VALUES[target]
    )
    OutputFolder(spark, output_dir).write_csv(QUALITY, metrics_df)
    return scored_df.selectExpr(
        STAY_ID, OFFSET, "held_out", "label AS observed", "prediction AS estimate"
    )


def build_hourly_features(extraction: Extraction) -> DataFrame:
    """Return the dataset's hours that end before discharge, with `remaining_hours` and history features."""
    stays_df = _build_admission_features(extraction.kept_stays)
    # Each retained stay has at most `max_bins` rows, so a window partitioned by stay is safe from skew.
    dataset_df = repartition_by_input_size(
        hash_join(clip(impute(extraction.stored_bins, "normal")), stays_df, [STAY_ID]),
        STAY_ID,
    )
    remaining_hours_sql = (
        f"(unitdischargeoffset - 60D * ({OFFSET} + 1)) / 60 AS remaining_hours"
    )
    history_features = (f"{expr} AS {name}" for name, expr in _HISTORY_FEATURES.items())
    hourly_df = dataset_df.selectExpr(
        *stays_df.columns, OFFSET, remaining_hours_sql, *history_features
    )
    return hourly_df.where(f"{OFFSET} >= 0 AND remaining_hours > 0")


def _build_admission_features(stays: DataFrame) -> DataFrame:
    """Select each stay's admission features and outcomes. The outcomes are used only as labels."""
    features = (
        F.expr(f"{expr} AS {name}") for name, expr in _ADMISSION_FEATURES.items()
    )
    outcomes = (HOSPITAL_STATUS, UNIT_STATUS, "unitdischargeoffset")
    return stays.select(STAY_ID, supervised.held_out(), *outcomes, *features)
