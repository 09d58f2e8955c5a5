import pytest

from stayline.operators.events import (
    clean_charting,
    clean_lab,
    resolve_duplicates,
    select_study_events,
)
from stayline.plans.events import find_unmatched_events
from stayline.schema import (
    EVENTS,
    ITEM,
    LAB_INPUT,
    OFFSET,
    STAY_ID,
    VALUE,
    MissingColumnsError,
)
from tests.records import (
    INFINITY,
    make_charting_row,
    make_dataframe,
    make_heart_rate_row,
    make_records,
    result,
    stay,
    table,
    to_sorted_tuples,
)


def test_clean_lab_matches_exact_names_and_keeps_invalid_values_as_null(spark):
    names = ["glucose", "bedside glucose", "Glucose", "glucose ", "sodium", None]
    lab_df = table(
        spark,
        "lab",
        [*(result(1, 0, name, 5) for name in names), result(None, None, "pH", "<5")],
    )
    assert to_sorted_tuples(clean_lab(lab_df)) == [
        (None, None, "pH", None),
        *[(1, 0, "glucose", 5)] * 2,
    ]
    assert to_sorted_tuples(clean_lab(lab_df, ["sodium"])) == [(1, 0, "sodium", 5)]


def test_clean_lab_accepts_numeric_result_column(spark):
    lab_df = make_dataframe(
        spark,
        {**LAB_INPUT, "labresult": "double"},
        [(1, 0, "pH", 7.35), (1, 1, "pH", float("nan"))],
    )
    assert to_sorted_tuples(clean_lab(lab_df), VALUE) == [(None,), (7.35,)]


def test_clean_charting_normalizes_item_names_and_units(spark):
    cases = {
        ("MAP (mmHg)", "Value"): ("MAP (mmHg)", 212),
        ("Arterial Line MAP (mmHg)", None): ("MAP (mmHg)", 212),
        ("Arterial Line MAP (mmHg)", "Temperature (F)"): ("MAP (mmHg)", 100),
        (None, "Temperature (F)"): ("Temperature (C)", 100),
        ("BP", "Non-Invasive BP Systolic"): ("Invasive BP Systolic", 212),
        ("Heart Rate", "Apical Rate"): ("Apical Rate", 212),
        ("Heart Rate", "N/A"): (None, 212),
        ("Temperature (F)", "Value"): None,
        ("Pulse", "Heart Rate"): None,
    }
    charting_df = table(
        spark,
        "nursecharting",
        [make_charting_row(1, i, *raw, 212) for i, raw in enumerate(cases)],
    )
    expected = [(i, *cleaned) for i, cleaned in enumerate(cases.values()) if cleaned]
    assert (
        to_sorted_tuples(clean_charting(charting_df), OFFSET, ITEM, VALUE) == expected
    )

    by_label_df = clean_charting(charting_df, labels=["Temperature (F)"], names=[])
    assert to_sorted_tuples(by_label_df, ITEM, VALUE) == [("Temperature (C)", 212)]


@pytest.mark.parametrize(
    ("name", "clean"), [("lab", clean_lab), ("nursecharting", clean_charting)]
)
def test_missing_column_raises(spark, name, clean):
    with pytest.raises(MissingColumnsError, match=STAY_ID):
        clean(table(spark, name, []).drop(STAY_ID))


def test_deduplication_keeps_max_value_unless_any_is_null(spark):
    groups = {"largest": [1.0, 3.0, 3.0], "erased": [INFINITY, None], None: [-INFINITY]}
    events_df = make_dataframe(
        spark,
        EVENTS,
        [(1, 0, item, v) for item, values in groups.items() for v in values],
    )
    deduplicated = to_sorted_tuples(
        resolve_duplicates(events_df), ITEM, VALUE, "copies"
    )
    assert deduplicated == [
        (None, -INFINITY, 1),
        ("erased", None, 2),
        ("largest", 3, 3),
    ]


def test_unmatched_events_report_first_applicable_reason(spark):
    rows = [
        make_heart_rate_row(None, None),
        make_heart_rate_row(9, None),
        make_heart_rate_row(9, 5),
        make_heart_rate_row(9, 5),
        make_heart_rate_row(1, 5, "junk"),
        make_heart_rate_row(2, 5),
    ]
    records = make_records(spark, [stay(1), stay(2, age="3")], nursecharting=rows)
    unmatched_df = find_unmatched_events(
        select_study_events(records.lab, records.charting), records.patient
    )
    reasons = to_sorted_tuples(unmatched_df, STAY_ID, "reason")
    assert reasons == [
        (None, "no_stay"),
        (9, "no_offset"),
        (9, "unknown_stay"),
        (9, "unknown_stay"),
    ]
