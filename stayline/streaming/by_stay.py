"""Live tables whose rows depend on neighbouring events within a stay; see `define_stay_rebuild_table`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, pmod, struct, when

from stayline.operators import events, series
from stayline.operators.joins import filter_by_stays
from stayline.operators.timeline import Timeline
from stayline.plans.incremental import dataset_table, minutes_table, rebuild_stays
from stayline.schema import OFFSET, STAY_ID, series_columns
from stayline.sources.scratch import materialize
from stayline.sources.table_store import MinutesTable, StayTable, Table
from stayline.sources.tables import Records
from stayline.streaming.live import LiveTable, define_stay_rebuild_table
from stayline.study import DEFAULT_STUDY, Study

_SPAN_COLUMNS = {
    STAY_ID: "bigint",
    "start_offset": "bigint",
    "end_offset": "bigint",
    "event_rows": "bigint",
}
_OXYGEN_PAIR_COLUMNS = {
    **series_columns(["fio2"]),
    "saturation_offset": "bigint",
    "saturation": "double",
}


def live_dataset(
    feeds: Records, cohort: DataFrame, root: str, study: Study = DEFAULT_STUDY
) -> LiveTable:
    """Maintain the model-ready feature table for a fixed cohort.

    A stay is added once its series reaches the minimum length, and removed entirely if it exceeds the maximum.
    """
    cohort_df = materialize(cohort, "cohort")
    return define_stay_rebuild_table(
        events.select_study_events(feeds.lab, feeds.charting, study),
        root,
        digests=minutes_table(study),
        digest=lambda batch_df: filter_by_stays(
            series.pivot_partial(batch_df, study.items), cohort_df
        ),
        result=dataset_table(study),
        rebuild=partial(rebuild_stays, members=cohort_df, study=study),
    )


def session_fragments(placed: DataFrame, gap: int) -> DataFrame:
    """Aggregate each stay's events into `gap`-minute buckets, which cannot contain a session boundary."""
    bucket_start = col(OFFSET) - pmod(OFFSET, lit(gap))
    return placed.groupBy(STAY_ID, bucket_start.alias("slot")).agg(
        F.min(OFFSET).alias("start_offset"),
        F.max(OFFSET).alias("end_offset"),
        count("*").alias("event_rows"),
    )


def join_fragments(fragments: DataFrame, gap: int) -> DataFrame:
    """Merge `session_fragments` less than `gap` minutes apart into sessions, across any number of batches."""
    span_aggs = (
        F.min("start_offset").alias("start_offset"),
        F.max("end_offset").alias("end_offset"),
        F.sum("event_rows").alias("event_rows"),
    )

    def flag_session_start(window: WindowSpec) -> dict[str, Column]:
        idle_minutes = col("start_offset") - lag("end_offset").over(window)
        return {"opens": idle_minutes.isNull() | (idle_minutes >= gap)}

    timeline = Timeline(time="slot", block_span=gap * 1024)
    buckets_df = timeline.nearby(
        fragments.groupBy(STAY_ID, "slot").agg(*span_aggs),
        flag_session_start,
        before=gap,
    )
    sessionized_df = timeline.running_count(buckets_df, "session", "opens")
    return sessionized_df.groupBy(STAY_ID, "session").agg(*span_aggs).drop("session")


def live_sessions(feeds: Records, root: str, gap: int = 180) -> LiveTable:
    """Maintain each stay's charting sessions, split by inactivity of at least `gap` minutes.

    Spark's `session_window` would either require a watermark or emit every session in every batch.
    """
    return define_stay_rebuild_table(
        events.clean_charting(feeds.charting).where(events.has_stay_and_offset()),
        root,
        digests=Table(
            "fragments", {**_SPAN_COLUMNS, "slot": "bigint"}, by_stay=True, time="slot"
        ),
        digest=partial(session_fragments, gap=gap),
        result=StayTable("sessions", _SPAN_COLUMNS),
        rebuild=partial(join_fragments, gap=gap),
    )


def match_fio2_to_saturation(wide_df: DataFrame, reach: int) -> DataFrame:
    """Match each FiO2 value to the nearest saturation within `reach` minutes; ties go to the earlier one."""
    offset = col(OFFSET)
    reading = when(
        col("o2_saturation").isNotNull(),
        struct(
            offset.alias("saturation_offset"), col("o2_saturation").alias("saturation")
        ),
    )

    def find_nearest_saturation(window: WindowSpec) -> dict[str, Column]:
        earlier = F.max(reading).over(window.rangeBetween(-reach, 0))
        later = F.min(reading).over(window.rangeBetween(1, reach))
        later_is_nearer = (
            later["saturation_offset"] - offset < offset - earlier["saturation_offset"]
        )
        return {
            "nearest": when(later_is_nearer, later).otherwise(coalesce(earlier, later))
        }

    paired_df = Timeline().nearby(
        wide_df, find_nearest_saturation, before=reach, after=reach
    )
    return paired_df.dropna(subset=["fio2", "nearest"]).select(
        STAY_ID, OFFSET, "fio2", "nearest.*"
    )


def live_oxygen_pairs(feeds: Records, root: str, reach: int = 30) -> LiveTable:
    """Maintain plausible FiO2 results, each paired with the nearest plausible charted saturation."""
    fio2_df = events.clean_lab(feeds.lab, ["FiO2"])
    saturation_df = events.filter_by_items(
        events.clean_charting(feeds.charting), ["O2 Saturation"]
    )
    return define_stay_rebuild_table(
        events.filter_plausible(fio2_df.unionByName(saturation_df)),
        root,
        digests=MinutesTable("minutes", series_columns(["fio2", "o2_saturation"])),
        digest=partial(series.pivot_partial, items=["FiO2", "O2 Saturation"]),
        result=StayTable("oxygen_pairs", _OXYGEN_PAIR_COLUMNS),
        rebuild=lambda partials_df: match_fio2_to_saturation(
            series.merge_partials(partials_df), reach
        ),
    )
