"""End-to-end job tests on a small synthetic dataset, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from stayline.plans import hindsight, series
from stayline.reports import clinical, cohort, completeness, quality
from stayline.streaming import backfill
from tests.records import (
    make_charting_row,
    make_hourly_heart_rates,
    make_heart_rate_row,
    result,
    stay,
    write_tables,
)
from tests.running import submit_selected_jobs

COMA = "Glasgow coma score"
NEXT_DAY = datetime(2024, 1, 2, 23, 59)

# Stays 1 and 2 are in the dataset; 3 is too short, 4 is too long, and 5 has no events. 6 to 9 fail the cohort criteria.
PATIENTS = [
    stay(
        1,
        age="40",
        gender="Female",
        hospitalid=10,
        admissionheight=1.8,
        unitdischargeoffset=900,
    ),
    stay(
        2,
        age="60",
        gender="Male",
        hospitalid=10,
        admissionheight=180.0,
        unitdischargeoffset=1200,
    ),
    stay(3, age="70", hospitaldischargestatus="Expired", admissionweight=300.0),
    stay(4, hospitalid=10),
    stay(5, age="30"),
    stay(6, age="17"),
    stay(7, uniquepid="NA"),
    stay(8, uniquepid="twice"),
    stay(9, uniquepid="twice"),
]
LAB = [
    result(3, 30, "glucose", 100),
    result(3, 30, "bedside glucose", 112),
    result(99, -100, "sodium", 130),
    result(99, 100, "sodium", 140),
    result(99, 200, "lactate", 2, labid=-1, labresultrevisedoffset=300),
    result(99, 200, "lactate", 3, labid=-2, labresultrevisedoffset=300),
    result(99, 1440, "sodium", 150, labid=-3),
    result(
        99,
        1440,
        "sodium",
        "clotted",
        labid=-4,
        labresultrevisedoffset=0,
        loadedat=NEXT_DAY,
    ),
]
CHARTING = [
    *make_hourly_heart_rates(1, range(15)),
    *(make_heart_rate_row(2, 60 * hour, 90) for hour in range(1, 15)),
    make_heart_rate_row(2, 0, 400),
    make_heart_rate_row(2, 130, 95, nursingchartentryoffset=180),
    make_heart_rate_row(2, 70, 99, nursingchartentryoffset=119),
    *make_hourly_heart_rates(4, range(201)),
    *(
        make_charting_row(3, minute, COMA, component, 4)
        for minute in (0, 100)
        for component in ("Eyes", "Motor", "Verbal")
    ),
    make_charting_row(3, 0, COMA, "GCS Total", 15),
    make_charting_row(3, 0, COMA, "Pupils", 2),
    make_charting_row(3, 50, COMA, "Pupils", 8),
    make_heart_rate_row(6, 0, "off"),
    make_heart_rate_row(None, 0, "off", loadedat=NEXT_DAY),
    make_heart_rate_row(6, 5, "?"),
    make_heart_rate_row(6, 9, "N/A"),
]

# Maps each job to (row filter, columns to select, expected rows).
EXPECTED = {
    cohort.cohort_attrition: (
        "step > 0",
        "step stays persons removed",
        [
            (1, 9, 7, 0),
            (2, 8, 6, 1),
            (3, 7, 6, 1),
            (4, 5, 5, 2),
            (5, 4, 4, 1),
            (6, 3, 3, 1),
            (7, 2, 2, 1),
        ],
    ),
    cohort.cohort_characteristics: (
        "stays > 0",
        "in_dataset hospitaldischargestatus stays women age_q1 age_median median_unit_minutes mean_height mean_weight",
        [
            (True, 0, 2, 1, 45, 50, 1050, 140, None),
            (False, 0, 2, 0, 35, 40, None, None, None),
            (False, 1, 1, 0, 70, 70, None, None, 250),
        ],
    ),
    completeness.missing_value_counts: (
        "column_name in ('heart_rate', 'glucose', 'admissionheight')",
        "column_name total_rows missing_rows missing_stays",
        [
            ("heart_rate", 233, 2, 1),
            ("glucose", 233, 232, 3),
            ("admissionheight", 233, 203, 2),
        ],
    ),
    completeness.coverage_by_hospital: (
        "itemname == 'GCS Total'",
        "hospitalid stays bins measured_stays measured_bins coverage",
        [(10, 3, 231, 0, 0, 0), (None, 1, 2, 1, 1, 0.5)],
    ),
    completeness.measurement_intervals: (
        "itemname in ('Heart Rate', 'Eyes', 'glucose')",
        "itemname intervals within_hour median_minutes max_minutes",
        [("Heart Rate", 14 + 16 + 200, 230, 60, 60), ("Eyes", 1, 0, 100, 100)],
    ),
    quality.item_catalog: (
        "raw_name in ('Heart Rate', 'sodium', 'bedside glucose')",
        "raw_name event_rows numeric_rows stays selected itemname",
        [
            ("Heart Rate", 237, 233, 4, True, "Heart Rate"),
            ("sodium", 4, 3, 1, False, None),
            ("bedside glucose", 1, 1, 1, True, "glucose"),
        ],
    ),
    quality.unparseable_values: (
        "place > 0",
        "place raw_value occurrences",
        [(1, "off", 2), (2, "?", 1)],
    ),
    quality.merged_source_agreement: (
        "pairs > 0",
        "itemname pairs mean_difference a_higher b_higher",
        [("glucose", 1, 12, 1, 0)],
    ),
    quality.out_of_range_report: (
        "itemname == 'Heart Rate'",
        "hospitalid readings too_low too_high stays_affected lowest highest",
        [(10, 233, 0, 1, 1, 60, 400)],
    ),
    quality.coma_score_consistency: (
        "parts_sum > 0",
        "itemoffset parts_sum charted_total problem",
        [(0, 12, 15, "mismatch"), (100, 12, None, "no_total")],
    ),
    clinical.trajectories_by_outcome: (
        "itemoffset < 2",
        "itemoffset stays mean_value median_value lowest highest",
        [(0, 2, 205, 205, 60, 350), (1, 2, 80, 80, 61, 99)],
    ),
    series.daily_lab_panel: (
        "lab_day >= 0",
        "lab_day sodium lactate albumin",
        [(0, 135, 3, None)],
    ),
    series.observation_times: (
        "patientunitstayid in (3, 6)",
        "itemoffset",
        [(0,), (30,), (50,), (100,)],
    ),
    # The value at minute 50 is dropped because its row has no other values.
    series.bin_unlisted_items: (
        "itemoffset >= 0",
        "itemoffset itemname itemvalue",
        [(0, "Pupils", 2)],
    ),
    # 400 is out of range, 99 is entered exactly at the cutoff, and 95 is superseded by the time it is entered.
    hindsight.values_known_each_hour: (
        "patientunitstayid == 2 and itemoffset < 4",
        "cutoff heart_rate",
        [(59, None), (119, 99), (179, 90), (239, 90)],
    ),
    backfill.stream_lab_revisions: (
        "labresultoffset >= 200",
        "labname labid labresult",
        [("lactate", -1, "2"), ("sodium", -4, "clotted")],
    ),
    backfill.stream_feed_quality: (
        "received > 0",
        "source load_day received selected unplaced no_value out_of_range",
        [
            ("lab", date(2024, 1, 1), 7, 2, 0, 0, 0),
            ("lab", date(2024, 1, 2), 1, 0, 0, 0, 0),
            ("nurse", date(2024, 1, 1), 245, 245, 0, 3, 1),
            ("nurse", date(2024, 1, 2), 1, 1, 1, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("ward"),
        patient=PATIENTS,
        lab=LAB,
        nursecharting=CHARTING,
    )
    yield from submit_selected_jobs(request, spark, input_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(results, job):
    condition, columns, expected_rows = EXPECTED[job]
    table = results[job].result()
    filtered_table = table.take(
        table.to_pandas().query(condition).index.to_numpy()
    ).select(columns.split())
    actual_rows = [tuple(row.values()) for row in filtered_table.to_pylist()]
    assert len(actual_rows) == len(expected_rows) and set(actual_rows) == set(
        expected_rows
    )
