from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stayline import Extraction
from stayline.operators.joins import EventFilter
from stayline.schema import EVENTS, OFFSET, STAY_ID, VALUE
from stayline.sources import filesystem, table_store
from stayline.streaming import backfill, by_stay, keyed, live
from stayline.streaming.feeds import StagedLoad, open_feeds
from tests.records import (
    make_charting_row,
    make_dataframe,
    make_hourly_heart_rates,
    make_heart_rate_row,
    make_records,
    result,
    stay,
    table,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def feeds(spark, tmp_path):
    for name in ("lab", "nursecharting"):
        (tmp_path / "landing" / name).mkdir(parents=True)
    return open_feeds(spark, f"{tmp_path}/landing")


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that writes rows to the landing directory, taking one keyword argument per feed."""
    load_ids = count()

    def write_to_feeds(**rows_by_feed):
        for name, rows in rows_by_feed.items():
            StagedLoad(
                table(spark, name, rows),
                f"{tmp_path}/landing",
                name,
                f"load-{next(load_ids)}",
            ).release()

    return write_to_feeds


def crash_once(job, monkeypatch, after_storing):
    """Run a stream and inject a failure just before or just after its next micro-batch is committed."""
    original_create_marker = filesystem.create_marker

    def failing_create_marker(spark, path):
        if after_storing:
            original_create_marker(spark, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "create_marker", failing_create_marker)
        job.catch_up()


@pytest.mark.parametrize("after_storing", [False, True])
def test_batch_replay_is_idempotent(
    spark, tmp_path, feeds, send, monkeypatch, after_storing
):
    stays_df = make_dataframe(spark, {STAY_ID: "bigint"}, [(1,)])
    events = keyed.live_events(feeds, stays_df, f"{tmp_path}/events")
    resolved_events = keyed.live_resolved_events(
        feeds, stays_df, f"{tmp_path}/resolved"
    )
    duplicate_row = make_heart_rate_row(1, 0, 70)

    send(
        nursecharting=[
            duplicate_row,
            make_heart_rate_row(1, 5, "error"),
            make_heart_rate_row(2, 0),
        ]
    )
    for job in (events, resolved_events):
        crash_once(job, monkeypatch, after_storing)
    send(
        nursecharting=[
            duplicate_row,
            make_heart_rate_row(1, 0, 90),
            make_heart_rate_row(1, 5, 60),
        ]
    )
    for job in (events, resolved_events):
        job.catch_up()

    assert to_sorted_tuples(events.read(), OFFSET, VALUE) == [
        (0, 70),
        (0, 90),
        (5, None),
        (5, 60),
    ]
    assert to_sorted_tuples(resolved_events.read(), OFFSET, VALUE, "copies") == [
        (0, 90, 3),
        (5, None, 2),
    ]


def test_late_row_merges_two_sessions(tmp_path, feeds, send, monkeypatch):
    monkeypatch.setattr(table_store, "COMMITS_BEFORE_COMPACTION", 2)
    sessions = by_stay.live_sessions(feeds, str(tmp_path))
    send(
        nursecharting=[
            make_heart_rate_row(1, -179),
            make_heart_rate_row(1, 0),
            make_heart_rate_row(1, 180),
            make_heart_rate_row(2, 0),
        ]
    )
    crash_once(sessions, monkeypatch, after_storing=True)
    assert to_sorted_tuples(sessions.read()) == [
        (1, -179, 0, 2),
        (1, 180, 180, 1),
        (2, 0, 0, 1),
    ]
    send(nursecharting=[make_heart_rate_row(1, 1, None)])
    sessions.catch_up()
    assert to_sorted_tuples(sessions.read()) == [(1, -179, 180, 4), (2, 0, 0, 1)]
    assert len(sessions.store.segments()) == 1


def test_live_dataset_is_correct_after_each_batch(spark, tmp_path, feeds, send):
    cohort = Extraction(make_records(spark, [stay(1), stay(2)])).cohort
    dataset = by_stay.live_dataset(feeds, cohort, f"{tmp_path}/live")

    def ingest_and_get_hours(*rows):
        send(nursecharting=rows)
        dataset.catch_up()
        stored_rows = to_sorted_tuples(dataset.read(), STAY_ID, OFFSET)
        return [
            [hour for row_stay_id, hour in stored_rows if row_stay_id == stay_id]
            for stay_id in (1, 2)
        ]

    assert ingest_and_get_hours(
        *make_hourly_heart_rates(1, range(14)), *make_hourly_heart_rates(2, range(200))
    ) == [[], [*range(200)]]
    # Stay 1 reaches the 15-hour minimum and is included; stay 2 exceeds the 200-hour maximum and is dropped.
    assert ingest_and_get_hours(
        make_heart_rate_row(1, 14 * 60), make_heart_rate_row(2, 200 * 60)
    ) == [[*range(15)], []]
    # A late non-numeric value nulls out the only measurement in its hour, so stay 2 is eligible again.
    assert ingest_and_get_hours(make_heart_rate_row(2, 0, "error")) == [
        [*range(15)],
        [*range(1, 201)],
    ]


def test_late_saturation_updates_existing_oxygen_pair(tmp_path, feeds, send):
    def make_saturation_row(offset, value):
        return make_charting_row(1, offset, "O2 Saturation", "O2 Saturation", value)

    pairs = by_stay.live_oxygen_pairs(feeds, str(tmp_path))
    send(
        lab=[result(1, 0, "FiO2", 40)],
        nursecharting=[make_saturation_row(30, 91), make_saturation_row(530, 92)],
    )
    pairs.catch_up()
    assert to_sorted_tuples(pairs.read()) == [(1, 0, 40, 30, 91)]
    send(lab=[result(1, 500, "FiO2", 50), result(1, 561, "FiO2", 60)])
    send(nursecharting=[make_saturation_row(-30, 93), make_saturation_row(0, 101)])
    pairs.catch_up()
    assert to_sorted_tuples(pairs.read()) == [
        (1, 0, 40, -30, 93),
        (1, 500, 50, 530, 92),
    ]


def test_late_rows_do_not_overwrite_newer_values_in_running_stream(
    tmp_path, feeds, send
):
    latest_values = keyed.live_latest_values(feeds, str(tmp_path))
    query = latest_values.start()
    try:
        for rows in (
            [make_heart_rate_row(1, 60, 70)],
            [
                make_heart_rate_row(1, 0, 99),
                make_heart_rate_row(1, 60, 75),
                make_heart_rate_row(1, 120, 999),
            ],
        ):
            send(nursecharting=rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(latest_values.read()) == [(1, "Heart Rate", 60, 75)]


def test_cohort_above_broadcast_threshold_uses_salted_join(
    spark, tmp_path, feeds, send
):
    send(
        lab=[
            result(stay_id, offset, "pH", 7)
            for stay_id in (1, 2)
            for offset in range(100)
        ]
    )
    events_df = feeds.lab.selectExpr(
        STAY_ID, "labresultoffset", "labname", "double(labresult)"
    ).toDF(*EVENTS)
    filtered_df = EventFilter(
        make_dataframe(spark, {STAY_ID: "bigint"}, [(1,), (3,)]), max_broadcast=1
    )(events_df)
    counts = live.define_upsert_table(
        filtered_df.groupBy(STAY_ID).count(), str(tmp_path), "counts", [STAY_ID]
    )
    counts.catch_up()
    assert to_sorted_tuples(counts.read()) == [(1, 100)]


def test_backfill_rerun_does_not_duplicate_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "history", patient=[stay(1), stay(2), stay(3, uniquepid="person-2")]
    )
    original_conf = spark.conf.getAll
    for _ in range(2):
        cohort_df = backfill.stream_cohort(spark, data_dir, f"{tmp_path}/live")
        assert to_sorted_tuples(cohort_df) == [
            ("person-1", 1, True, 1),
            ("person-2", 2, False, None),
        ]
    assert spark.conf.getAll == original_conf
