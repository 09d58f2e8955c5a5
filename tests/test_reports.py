"""Edge-case tests for the reports, with hand-computed expected results."""

import pytest

from stayline import Study, rules
from stayline.operators.cohort import encode_stays
from stayline.reports import clinical, cohort, completeness, quality
from stayline.schema import EVENTS, ITEM, OFFSET, STAY_ID, series_columns
from tests.records import (
    INFINITY,
    make_dataframe,
    make_heart_rate_row,
    stay,
    table,
    to_sorted_tuples,
)


def hours(spark, offsets, **variables):
    """Build a single-stay series in which all but the given variables are null."""
    columns = [
        variables.get(name, [None] * len(offsets)) for name in rules.VARIABLE_COLUMNS
    ]
    return make_dataframe(
        spark,
        series_columns(rules.VARIABLE_COLUMNS),
        zip([1] * len(offsets), offsets, *columns),
    )


def events(spark, *rows):
    """Build a single-stay events DataFrame from (offset, item, value) tuples."""
    return make_dataframe(spark, EVENTS, [(1, *row) for row in rows])


def test_expected_deaths_use_stratum_mortality_rates(spark):
    outcomes = [(1, "51", "Expired"), (1, "59", "Alive"), (2, "55", "Alive")]
    outcomes += [(None, "60", "Alive"), (2, "55", "unknown")]
    stays = [
        stay(stay_id, hospitalid=hospital_id, age=age, hospitaldischargestatus=status)
        for stay_id, (hospital_id, age, status) in enumerate(outcomes)
    ]
    assert to_sorted_tuples(
        cohort.compute_mortality_ratios(encode_stays(table(spark, "patient", stays)))
    ) == [
        (None, 1, 0, 0, None),
        pytest.approx((1, 2, 1, 2 / 3, 1.5)),
        pytest.approx((2, 1, 0, 1 / 3, 0)),
    ]


def test_bin_values_are_classified_as_last_mean_or_imputed(spark):
    minute_rows = [(0, 7.4, None), (60, 7.1, None), (70, None, 4.0)]
    minute_rows += [(120, INFINITY, None), (121, -INFINITY, None), (122, None, 4.0)]
    observations_df = make_dataframe(
        spark, series_columns(["ph", "eyes"]), [(1, *row) for row in minute_rows]
    )
    source_counts_df = completeness.count_bins_by_value_source(
        observations_df, Study(items=("pH", "Eyes"), shifted=(), min_bins=1)
    )
    assert to_sorted_tuples(source_counts_df) == [
        (1, "Eyes", 2, 0, 1),
        (1, "pH", 1, 1, 1),
    ]


def test_held_out_value_is_excluded_from_its_own_imputation(spark):
    scores_df = completeness.compare_fills(
        hours(spark, [0, 1, 9000], heart_rate=[80.0, None, 100.0])
    )
    assert dict(to_sorted_tuples(scores_df, "strategy", "mae")) == {
        "zero": 90,
        "normal": 10,
        "forward": 13,
        "back": 17,
    }


def test_duplicates_conflict_if_they_differ_or_one_is_null(spark):
    duplicate_groups = [
        [7.0, 7.0005],
        [7.0, 7.1],
        [7.0, None],
        [None, None],
        [INFINITY, INFINITY],
    ]
    events_df = events(
        spark,
        *(
            (offset, "pH", v)
            for offset, values in enumerate(duplicate_groups)
            for v in values
        )
    )
    assert to_sorted_tuples(quality.find_conflicts(events_df), OFFSET, "erased") == [
        (1, False),
        (2, True),
    ]


def test_shift_audit_classifies_values_as_lost_same_hour_or_earlier_hour(spark):
    observations_df = hours(
        spark, [-59, 59, 60, 61], glucose=[100.0, 110.0, 120.0, None]
    )
    assert to_sorted_tuples(
        quality.audit_offset_shift(observations_df, "glucose", 60),
        OFFSET,
        "minutes_early",
        "fate",
    ) == [
        (-59, None, "lost"),
        (59, 118, "same_hour"),
        (60, 1, "earlier_hour"),
    ]


def test_delay_summary_counts_duplicate_rows_once(spark):
    rows = [
        make_heart_rate_row(1, 100, nursingchartentryoffset=entry_offset)
        for entry_offset in (95, 160, 161, 1541, None)
    ]
    charting_df = table(
        spark,
        "nursecharting",
        [*rows, *rows[2:], make_heart_rate_row(2, 0, nursingchartentryoffset=0)],
    )
    delays_df = quality.summarise_delays(
        charting_df, table(spark, "patient", [stay(1)])
    )
    assert to_sorted_tuples(delays_df) == [(None, 4, 1, 2, 1, 60, 1441)]


def test_rolling_window_spans_hours_not_rows(spark):
    rolling_df = clinical.compute_rolling_vitals(
        hours(spark, [4091, 4096, 4097], heart_rate=[60.0, 100.0, None])
    )
    assert to_sorted_tuples(rolling_df, OFFSET, "window_bins", "heart_rate_mean") == [
        (4091, 1, 60),
        (4096, 2, 80),
        (4097, 2, 100),
    ]


def test_lab_results_join_only_recent_in_range_vitals(spark):
    vitals = [
        (0, "Heart Rate", 70.0),
        (100, "Heart Rate", 900.0),
        (242, "Heart Rate", 90.0),
    ]
    joined_df = clinical.attach_latest_vitals(
        events(spark, *vitals, *((t, "pH", 7.4) for t in (0, 240, 241)))
    )
    assert to_sorted_tuples(joined_df, OFFSET, "heart_rate", "heart_rate_age") == [
        (0, 70, 0),
        (240, 70, 240),
        (241, None, None),
    ]


def test_episode_ends_at_normal_value_or_long_gap(spark):
    readings = [(4000, 60.0), (4120, 50.0), (4241, 64.0), (4250, 65.0), (4260, 40.0)]
    episodes_df = clinical.find_low_episodes(
        events(spark, *((t, "MAP (mmHg)", v) for t, v in readings))
    )
    assert to_sorted_tuples(episodes_df.drop(STAY_ID)) == [
        (1, 4000, 4120, 2, 50),
        (2, 4241, 4241, 1, 64),
        (3, 4260, 4260, 1, 40),
    ]


def test_correlation_is_null_for_constant_variable(spark):
    series_df = hours(
        spark, [0, 1, 2], eyes=[1.0, 2.0, 3.0], motor=[6.0, 4.0, None], ph=[7.4] * 3
    )
    assert to_sorted_tuples(
        clinical.correlate_variables(series_df).where("bins > 0")
    ) == [
        ("Eyes", "Motor", 2, pytest.approx(-1)),
        ("Eyes", "pH", 3, None),
        ("Motor", "pH", 2, None),
    ]


def test_first_24_hours_end_at_minute_1439(spark):
    scores = [(-1, 5.0), (0, 3.0), (9, 6.0), (1439, 1.0), (1440, 5.0)]
    readings_df = events(spark, *((offset, "Eyes", score) for offset, score in scores))
    assert to_sorted_tuples(
        clinical.summarise_first_24_hours(readings_df).drop(STAY_ID, ITEM)
    ) == [(2, 3, 1, 1, 3, 2)]
