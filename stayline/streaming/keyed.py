"""Live tables with one small state entry per key.

All are streaming aggregations, so each task partially aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from stayline.functions.measures import is_plausible
from stayline.operators import cohort, events
from stayline.operators.joins import EventFilter
from stayline.schema import EVENTS, ITEM, LOADED_AT, OFFSET, PERSON_ID, STAY_ID, VALUE
from stayline.sources.table_store import Table
from stayline.sources.tables import Records
from stayline.streaming.live import LiveTable, define_upsert_table
from stayline.study import DEFAULT_STUDY, Study


def live_events(
    feeds: Records, stays: DataFrame, root: str, study: Study = DEFAULT_STUDY
) -> LiveTable:
    """Append the cleaned events of `stays`, deduplicating redeliveries no matter how late they arrive."""
    table = Table("events", {"source": "string", "row_id": "bigint", **EVENTS})
    events_df = events.select_study_events(feeds.lab, feeds.charting, study).where(
        events.has_stay_and_offset()
    )
    deduplicated_df = EventFilter(stays)(
        events_df.select(*table.columns)
    ).dropDuplicates(["source", "row_id"])
    return LiveTable(
        deduplicated_df,
        root,
        table,
        lambda commit, batch_df: commit.write(table, batch_df),
    )


def live_resolved_events(
    feeds: Records, stays: DataFrame, root: str, study: Study = DEFAULT_STUDY
) -> LiveTable:
    """Maintain the output of `resolve_duplicates` for the events of `stays`."""
    events_df = events.select_study_events(feeds.lab, feeds.charting, study).where(
        events.has_stay_and_offset()
    )
    resolved_df = events.resolve_duplicates(events_df.transform(EventFilter(stays)))
    return define_upsert_table(
        resolved_df, root, "resolved_events", [STAY_ID, OFFSET, ITEM]
    )


def live_membership(
    feeds: Records, root: str, study: Study = DEFAULT_STUDY
) -> LiveTable:
    """Maintain each person's count of age-eligible stays. A second one excludes them from the cohort."""
    eligible_df = cohort.filter_by_age(
        cohort.encode_stays(feeds.patient), study.min_age, study.max_age
    )
    has_single_stay = count("*") == 1
    membership_df = (
        eligible_df.dropna(subset=PERSON_ID)
        .groupBy(PERSON_ID)
        .agg(
            count("*").alias("adult_stays"),
            has_single_stay.alias("in_cohort"),
            when(has_single_stay, F.max(STAY_ID)).alias(STAY_ID),
        )
    )
    return define_upsert_table(membership_df, root, "membership", [PERSON_ID])


def live_latest_values(feeds: Records, root: str) -> LiveTable:
    """Maintain the latest plausible value per stay and variable, breaking ties by the largest value."""
    events_df = events.select_study_events(feeds.lab, feeds.charting).where(
        events.has_stay_and_offset()
    )
    latest_df = (
        events_df.groupBy(STAY_ID, ITEM)
        .agg(F.max(when(is_plausible(), struct(OFFSET, VALUE))).alias("latest"))
        .dropna(subset="latest")
        .select(STAY_ID, ITEM, "latest.*")
    )
    return define_upsert_table(latest_df, root, "latest_values", [STAY_ID, ITEM])


def live_lab_results(feeds: Records, root: str) -> LiveTable:
    """Maintain the latest revision of each lab result, breaking ties by the largest `labid`."""
    key_columns = [STAY_ID, "labresultoffset", "labname"]
    latest_df = (
        feeds.lab.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.max(struct("labresultrevisedoffset", "labid", "labresult")).alias("last")
        )
        .select(
            *key_columns, "last.labid", "last.labresultrevisedoffset", "last.labresult"
        )
    )
    return define_upsert_table(latest_df, root, "lab_results", key_columns)


def live_feed_quality(feeds: Records, root: str) -> LiveTable:
    """Maintain daily counts per feed: rows received, rows selected, and selected rows failing each quality check."""
    is_selected = col("selected")
    counts_df = (
        events.annotate_events(feeds.lab, feeds.charting)
        .groupBy("source", col(LOADED_AT).cast("date").alias("load_day"))
        .agg(
            count("*").alias("received"),
            count_if(is_selected).alias("selected"),
            count_if(is_selected & ~events.has_stay_and_offset()).alias("unplaced"),
            count_if(is_selected & col(VALUE).isNull()).alias("no_value"),
            count_if(is_selected & ~is_plausible()).alias("out_of_range"),
        )
    )
    return define_upsert_table(counts_df, root, "feed_quality", ["source", "load_day"])
