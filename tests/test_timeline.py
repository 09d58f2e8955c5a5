"""Compare bucketed Timeline operations with plain window functions, using tiny buckets so most rows are near a boundary."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, lag, last

from stayline.operators.timeline import Timeline
from stayline.schema import OFFSET, STAY_ID, series_columns
from tests.comparison import assert_same_rows
from tests.records import make_dataframe

pytestmark = pytest.mark.parametrize("descending", [False, True])


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = [
        (stay_id, offset)
        for stay_id, num_rows in enumerate([1, 8, 40, 110])
        for offset in rng.sample(range(-60, 60), num_rows)
    ]
    records = [
        (*key, rng.choice([None, None, rng.random()]), rng.choice([True, False, None]))
        for key in keys
    ]
    return make_dataframe(
        spark, {**series_columns(["value"]), "flag": "boolean"}, records
    )


def unbucketed_window(descending):
    return Window.partitionBy(STAY_ID).orderBy(desc(OFFSET) if descending else OFFSET)


def test_previous_matches_lag(rows, descending):
    actual_df = Timeline(block_span=4, descending=descending).previous(
        rows, {"value": "value", "at": OFFSET}
    )
    lag_columns = {
        "value": lag("value").over(unbucketed_window(descending)),
        "at": lag(OFFSET).over(unbucketed_window(descending)),
    }
    assert_same_rows(actual_df, rows.withColumns(lag_columns))


def test_last_known_matches_last_preceding_non_null(rows, descending):
    actual_df = Timeline(block_span=4, descending=descending).last_known(
        rows, {"known": "value"}
    )
    preceding_window = unbucketed_window(descending).rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        actual_df,
        rows.withColumn(
            "known", last("value", ignorenulls=True).over(preceding_window)
        ),
    )


def test_running_count_matches_windowed_count_if(rows, descending):
    actual_df = Timeline(block_span=4, descending=descending).running_count(
        rows, "count", "flag"
    )
    assert_same_rows(
        actual_df,
        rows.withColumn("count", count_if("flag").over(unbucketed_window(descending))),
    )


@pytest.mark.parametrize(("before", "after"), [(3, 0), (2, 9)])
def test_nearby_matches_range_window(rows, descending, before, after):
    def rolling_sum(window):
        return {"total": F.sum("value").over(window.rangeBetween(-before, after))}

    actual_df = Timeline(block_span=4, descending=descending).nearby(
        rows, rolling_sum, before, after
    )
    assert_same_rows(
        actual_df, rows.withColumns(rolling_sum(unbucketed_window(descending)))
    )
