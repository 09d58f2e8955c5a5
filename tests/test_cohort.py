import pytest

from stayline import Extraction, Records, Study
from stayline.operators.cohort import encode_stays
from stayline.schema import (
    COHORT,
    DIAGNOSIS,
    HOSPITAL_STATUS,
    PERSON_ID,
    STAY_ID,
    UNIT_STATUS,
    MissingColumnsError,
)
from tests.records import make_records, stay, table, to_sorted_tuples

# Synthetic patients, in file order.
COLUMNS = (
    PERSON_ID,
    "age",
    "gender",
    "ethnicity",
    DIAGNOSIS,
    HOSPITAL_STATUS,
    UNIT_STATUS,
)
PATIENTS = [
    stay(stay_id, **dict(zip(COLUMNS, values)))
    for stay_id, *values in [
        (2, "B", "> 89", "Male", "Asian", "Stroke", "Alive", "Alive"),
        (1, "A", "45", "Female", "Caucasian", "Sepsis, pulmonary", "Alive", "Alive"),
        (3, "C", None, "Male", "Asian", "Stroke", "Alive", "Alive"),
        (4, "D", "60", "Male", "Asian", "Stroke", "Alive", "Alive"),
        (5, "D", "61", "Male", "Asian", "Stroke", "Alive", "Alive"),
        (6, "E", "17", "Male", "Other/Unknown", "Asthma", "Alive", "Alive"),
        (9, "E", "18", "Male", "Other/Unknown", None, "Expired", "Alive"),
        (8, None, "50", "Female", "Asian", "Stroke", "Alive", "Alive"),
        (7, "F", "89", "Unknown", "Asian", "Asthma", None, None),
        (10, "G", "30", None, "Hispanic", "Sepsis, pulmonary", "Expired", "Expired"),
        (11, "NA", "30", "Male", "Asian", "Stroke", "Alive", "Alive"),
    ]
]


def test_cohort_selects_and_encodes_single_adult_stays(spark):
    cohort_df = Extraction(make_records(spark, PATIENTS)).cohort
    assert dict(cohort_df.dtypes) == COHORT
    assert to_sorted_tuples(cohort_df, STAY_ID, *COLUMNS[1:]) == [
        (1, 45, 1, 3, 0, 0, 0),
        (7, 89, 0, 1, 2, 2, 2),
        (9, 18, 2, 0, 1, 1, 0),
        (10, 30, 0, 4, 0, 1, 1),
    ]


def test_age_filter_is_applied_before_counting_stays(spark):
    extraction = Extraction(
        make_records(spark, PATIENTS), Study(min_age=16, max_age=90)
    )
    assert to_sorted_tuples(extraction.stays, STAY_ID, "age") == [
        (1, 45),
        (2, 90),
        (7, 89),
        (10, 30),
    ]


def test_diagnosis_codes_follow_stay_id_order_without_filerow(spark):
    unordered_df = table(spark, "patient", PATIENTS).drop("filerow")
    dictionary_df = Extraction(Records(lambda _: unordered_df)).dictionary
    assert to_sorted_tuples(dictionary_df) == [
        (0, "Sepsis, pulmonary", 1, 2),
        (1, "Asthma", 7, 1),
        (2, "nodx", 9, 1),
    ]


def test_unkeyed_table_is_deduplicated_to_first_row_per_stay(spark):
    rows = [
        stay(1, age="20"),
        stay(1, uniquepid="other", age="30"),
        stay(None, uniquepid="person-1"),
    ]
    patient_df = table(spark, "patient", [*rows, stay(2), stay(2)])
    assert to_sorted_tuples(
        Extraction(Records(lambda _: patient_df, keyed=False)).stays, STAY_ID, "age"
    ) == [(1, 20)]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="age, uniquepid"):
        encode_stays(table(spark, "patient", []).drop(PERSON_ID, "age"))


@pytest.mark.parametrize(
    "settings",
    [
        {"fill": "mean"},
        {"bin_minutes": 0},
        {"min_age": 90},
        {"max_bins": 3},
        {"bounds": {"ph": (8, 7)}},
        {"normals": {"FiO2": 21}},
        {"items": ("pH",)},
        {"items": ("glucose", "Glucose")},
        {"items": ("glucose", "Age")},
    ],
)
def test_study_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Study(**settings)
