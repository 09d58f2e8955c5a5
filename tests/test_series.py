import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline import Extraction, Study
from stayline.operators import unlisted
from stayline.operators.filling import fill_missing_bins, clip, impute
from stayline.operators.series import (
    bin_observations,
    count_verdicts,
    merge_partials,
    pivot,
    pivot_partial,
)
from stayline.schema import (
    EVENTS,
    ITEM,
    OFFSET,
    STAY_ID,
    dataset_columns,
    series_columns,
)
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.records import (
    INFINITY,
    make_charting_row,
    make_dataframe,
    make_hourly_heart_rates,
    make_heart_rate_row,
    make_records,
    result,
    stay,
    to_sorted_tuples,
)

ITEMS = ["glucose", "pH"]
EVENT_LISTS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, None]),
        st.builds(
            int.__add__,
            st.sampled_from([-7680, 0, 60, 7680, 10**6]),
            st.integers(-2, 2),
        ),
        st.sampled_from([*ITEMS, "other", None]),
        st.sampled_from([None, INFINITY, -INFINITY, 1.0, 2.0, 4.0, 8.0]),
    ),
    min_size=60,
    max_size=200,
)


def test_single_stay_extraction_end_to_end(spark):
    heart_rates = [(-70, 70), (-30, 80), (10, 100), (10, 90), (125, 60), (130, 400)]
    charting_rows = [
        *(make_heart_rate_row(1, *reading) for reading in heart_rates),
        make_charting_row(1, 50, "Temperature", "Temperature (F)", 98.6),
        make_charting_row(1, 50, "Temperature", "Temperature (C)", 36.5),
        make_charting_row(1, 130, "O2 Saturation", "O2 Saturation", 95),
        make_charting_row(1, 130, "O2 Saturation", "O2 Saturation", "error"),
        make_charting_row(1, 190, "O2 Saturation", "O2 Saturation", "error"),
        make_charting_row(1, 250, "Non-Invasive BP", "Non-Invasive BP Systolic", 120),
        make_charting_row(1, 250, "Invasive BP", "Invasive BP Systolic", 110),
        make_charting_row(1, 250, "Arterial Line MAP (mmHg)", "Value", 65),
        make_charting_row(1, 310, "Pain Score", "Value", 3),
    ]
    lab_results = [
        (-70, "glucose", 100),
        (70, "bedside glucose", 150),
        (130, "FiO2", 40),
        (250, "pH", 7.31),
    ]
    records = make_records(
        spark,
        [stay(1, admissionweight=300.0)],
        [result(1, *lab) for lab in lab_results],
        charting_rows,
    )
    study = Study(min_bins=1)
    dataset_df = Extraction(records, study).dataset.rows

    assert dataset_df.dtypes == list(dataset_columns(study.variables).items())
    columns = [
        "glucose",
        "heart_rate",
        "temperature_c",
        "o2_saturation",
        "fio2",
        "invasive_bp_systolic",
    ]
    assert to_sorted_tuples(
        dataset_df,
        OFFSET,
        *columns,
        "map_mmhg",
        "ph",
        "admissionheight",
        "admissionweight",
    ) == [
        (-1, 128, 70, 36, 98, 15, 118, 77, 7.4, 170, 250),
        (0, 150, 90, 37, 98, 15, 118, 77, 7.4, 170, 250),
        (2, 128, 350, 36, 98, 40, 118, 77, 7.4, 170, 250),
        (4, 128, 86, 36, 98, 15, 120, 65, 7.31, 170, 250),
    ]


def test_length_bounds_are_inclusive_and_count_non_empty_bins(spark):
    lengths = [0, 14, 15, 200, 201]
    charting_rows = [
        row for n in lengths for row in make_hourly_heart_rates(n, range(0, 3 * n, 3))
    ]
    dataset = Extraction(
        make_records(spark, list(map(stay, lengths)), nursecharting=charting_rows)
    ).dataset
    assert to_sorted_tuples(dataset.rows.groupBy(STAY_ID).count()) == [
        (15, 15),
        (200, 200),
    ]
    assert to_sorted_tuples(count_verdicts(dataset.stays.where("bins <> 14"))) == [
        ("kept", 2, 215, 15, 200),
        ("long", 1, 201, 201, 201),
        ("none", 1, 0, 0, 0),
        ("short", 0, 0, None, None),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    events=EVENT_LISTS,
    width=st.sampled_from([60, 60, 7]),
    shift=st.sampled_from([True, True, False]),
)
def test_binning_matches_brute_force(spark, events, width, shift):
    shifted_items = ["glucose"] if shift else []
    actual_df = bin_observations(
        pivot(make_dataframe(spark, EVENTS, events), ITEMS), width, shifted_items
    )
    expected_rows = brute_force.compute_expected_bins(
        events, ITEMS, width, shifted_items
    )
    assert_same_rows(
        actual_df,
        make_dataframe(spark, series_columns(["glucose", "ph"]), expected_rows),
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(events=EVENT_LISTS)
def test_merging_overlapping_partial_pivots_matches_full_pivot(spark, events):
    first_df, second_df = (
        pivot_partial(make_dataframe(spark, EVENTS, batch), ITEMS)
        for batch in (events[:40], events[20:])
    )
    assert_same_rows(
        merge_partials(second_df.union(first_df)),
        pivot(make_dataframe(spark, EVENTS, events), ITEMS),
    )


def test_pivot_accepts_custom_item_column(spark):
    events_df = make_dataframe(
        spark, EVENTS, [(1, 0, "A (x)", 1.0), (1, 5, "B", 2.0)]
    ).withColumnRenamed(ITEM, "code")
    wide_df = pivot(events_df, ["A (x)", "Never seen"], item_column="code")
    assert wide_df.columns == [STAY_ID, OFFSET, "a_x", "never_seen"]
    assert to_sorted_tuples(wide_df) == [(1, 0, 1, None), (1, 5, None, None)]


@pytest.mark.parametrize(
    ("strategy", "heart_rates", "other"),
    [
        ("zero", [0, 70, 0, 90, 0, 0], [0, 0, 5, 0, 0, 0]),
        ("normal", [60, 70, 60, 90, 60, 60], [None, None, 5, None, None, None]),
        ("forward", [60, 70, 70, 90, 90, 60], [None, None, 5, 5, 5, None]),
        ("back", [70, 70, 90, 90, 60, 60], [5, 5, 5, None, None, None]),
    ],
)
def test_imputation_strategies(spark, strategy, heart_rates, other):
    sparse_rows = [
        (1, -9000, None, None),
        (1, 0, 70.0, None),
        (1, 9000, None, 5),
        (1, 9001, 90.0, None),
    ]
    sparse_rows += [(1, 10**6, None, None), (2, 0, None, None)]
    series_df = make_dataframe(
        spark, {**series_columns(["heart_rate"]), "other": "bigint"}, sparse_rows
    )
    imputed_rows = to_sorted_tuples(
        impute(series_df, strategy, normals={"heart_rate": 60})
    )
    assert [row[2:] for row in imputed_rows] == list(zip(heart_rates, other))


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="mean"):
        impute(make_dataframe(spark, series_columns(["ph"]), []), "mean")


def test_clip_bounds_can_be_overridden(spark):
    series_df = make_dataframe(
        spark, series_columns(["ph", "fio2", "other"]), [(1, 0, 9.0, 0.21, -1.0)]
    )
    assert to_sorted_tuples(clip(series_df, {"ph": (7, 8)})) == [(1, 0, 8, 15, -1)]


def test_only_short_gaps_are_filled(spark):
    series_df = make_dataframe(
        spark, series_columns(["ph"]), [(1, 4094, 7.0), (1, 4097, 7.1), (1, 4101, 7.2)]
    )
    assert to_sorted_tuples(
        fill_missing_bins(series_df, max_gap=3), OFFSET, "added", "ph"
    ) == [
        (4094, False, 7.0),
        (4095, True, 7.0),
        (4096, True, 7.0),
        (4097, False, 7.1),
        (4101, False, 7.2),
    ]


def test_unlisted_items_get_unique_columns_in_one_table(spark):
    names = [
        "Site",
        "ph",
        "site",
        *(f"{'z' * 70}{suffix}" for suffix in range(100, 397)),
    ]
    values_df = make_dataframe(
        spark, EVENTS, [(1, 0, name, float(i)) for i, name in enumerate(names)]
    )
    series_df = make_dataframe(
        spark, series_columns(["ph"]), [(1, 0, 7.0), (1, 1, 7.1)]
    )
    columns = unlisted.assign_column_names(values_df)
    wide_df = unlisted.add_item_columns(series_df, values_df, columns)
    assert len(wide_df.columns) == 3 + 300
    actual_rows = to_sorted_tuples(
        wide_df,
        "ph",
        "extra_0_site",
        "extra_1_ph",
        "extra_2_site",
        f"extra_299_{names[-1]}",
    )
    assert actual_rows == [(7, 0, 1, 2, 299), (7.1, None, None, None, None)]
    with pytest.raises(ValueError, match="do not fit one table"):
        unlisted.add_item_columns(series_df, values_df, columns, max_columns=299)
