"""Cohort selection and encoding of stay attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from stayline import rules
from stayline.functions.parsing import lookup, null_if_missing, parse_age
from stayline.functions.templates import apply_template, template_replacements
from stayline.operators.ranking import number_rows
from stayline.schema import (
    COHORT,
    DIAGNOSIS,
    DIAGNOSIS_CODES,
    FILE_ORDER,
    HOSPITAL_STATUS,
    PATIENT_INPUT,
    PERSON_ID,
    STAY_ID,
    UNIT_STATUS,
    require_columns,
)
from stayline.study import DEFAULT_STUDY


def encode_stays(patient: DataFrame) -> DataFrame:
    """Parse ages, encode categorical columns and normalise missing values to null.

    The diagnosis text moves to the `diagnosis` column, because its code depends on which stays are
    selected. Extra columns are preserved. If `filerow` is absent, the stay id defines the row order.
    """
    require_columns(patient.columns, PATIENT_INPUT, "patient")
    unknown_category = lit(rules.UNKNOWN_CATEGORY)
    unknown_status = lit(rules.UNKNOWN_STATUS)
    encoded_cols = {
        PERSON_ID: null_if_missing(PERSON_ID),
        "age": parse_age("age"),
        "gender": lookup("gender", rules.GENDER_CODES, unknown_category),
        "ethnicity": lookup("ethnicity", rules.ETHNICITY_CODES, unknown_category),
        HOSPITAL_STATUS: lookup(HOSPITAL_STATUS, rules.STATUS_CODES, unknown_status),
        UNIT_STATUS: lookup(UNIT_STATUS, rules.STATUS_CODES, unknown_status),
        **template_replacements(
            ("admissionheight", "admissionweight"), "nanvl(double({0}), NULL)"
        ),
        "diagnosis": coalesce(null_if_missing(DIAGNOSIS), lit(rules.NO_DIAGNOSIS)),
        FILE_ORDER: col(FILE_ORDER if FILE_ORDER in patient.columns else STAY_ID),
    }
    return patient.withColumns(encoded_cols).drop(DIAGNOSIS)


def filter_by_age(
    stays: DataFrame,
    min_age: int = DEFAULT_STUDY.min_age,
    max_age: int = DEFAULT_STUDY.max_age,
) -> DataFrame:
    """Keep encoded stays whose age is within the inclusive bounds."""
    return stays.where(col("age").between(min_age, max_age))


def filter_single_stay_patients(stays: DataFrame) -> DataFrame:
    """Keep patients with exactly one stay in `stays`, ignoring rows with a null patient or stay id.

    Unlike a window, an aggregation reduces a skewed key, such as a placeholder id, before the shuffle.
    """
    passthrough_aggs = apply_template(
        (name for name in stays.columns if name != PERSON_ID), "any_value({0})"
    )
    return (
        stays.where(col(PERSON_ID).isNotNull() & col(STAY_ID).isNotNull())
        .groupBy(PERSON_ID)
        .agg(count("*").alias("_stays"), *passthrough_aggs)
        .where(col("_stays") == 1)
        .drop("_stays")
    )


def first_row_per_stay(stays: DataFrame) -> DataFrame:
    """Deduplicate by stay id, keeping the first row in file order."""
    first_row = min_by(struct("*"), FILE_ORDER).alias("first")
    return stays.groupBy(STAY_ID).agg(first_row).select("first.*")


def build_diagnosis_dictionary(stays: DataFrame, first_code: int = 0) -> DataFrame:
    """Assign each diagnosis text a code, in order of first appearance by file order and stay id.

    The result also includes the first stay and the stay count for each diagnosis.
    """
    diagnoses = stays.groupBy("diagnosis").agg(
        F.min(struct(FILE_ORDER, STAY_ID)).alias("first"), count("*").alias("stays")
    )
    return number_rows(diagnoses, ["first"], "code", first_code).select(
        col("code").cast("int").alias(DIAGNOSIS),
        "diagnosis",
        col("first")[STAY_ID].alias("first_stay"),
        "stays",
    )


def encode_diagnoses(stays: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the cohort table from encoded stays, replacing each diagnosis text with its dictionary code."""
    return stays.join(dictionary.select(*DIAGNOSIS_CODES), "diagnosis").select(*COHORT)
