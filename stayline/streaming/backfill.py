"""Jobs that backfill a live table by replaying the stored raw tables as feeds.

Rows from `data_dir` are landed one period at a time, in arrival order. After each period the
stream resumes from its checkpoint, processes the available data and stops, like a scheduled run.
`<output_dir>/landing` can keep receiving files after the backfill. Each job returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayline.plans.stages import Extraction
from stayline.schema import LOADED_AT
from stayline.session import run_concurrently
from stayline.sources.scratch import create_scratch_folder
from stayline.sources.tables import CHARTING, LAB, PATIENT, RawTable, Records
from stayline.streaming import by_stay, keyed
from stayline.streaming.feeds import FEED_COLUMNS, StagedLoad, open_feeds
from stayline.streaming.live import LiveTable

DEFAULT_NUM_PERIODS = 3
_EVENT_TABLES = (LAB, CHARTING)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Sequence[RawTable],
    table_factory: Callable[..., LiveTable],
    num_periods: int = DEFAULT_NUM_PERIODS,
) -> DataFrame:
    """Replay `tables` into the live table returned by `table_factory(feeds, root=...)`.

    An interrupted backfill resumes when rerun with the same input data and output directory.
    """
    root = output_dir or create_scratch_folder(spark, "live")
    records = Records.read(spark, data_dir)
    landing_dir = f"{root}/landing"
    history_dfs = {
        t.name: records.open_table(t).select(*FEED_COLUMNS[t.name]) for t in tables
    }

    staging_tasks = [
        partial(
            StagedLoad,
            df.where(period_filter),
            landing_dir,
            table_name,
            f"history-{period_index}",
        )
        for period_index, period_filter in enumerate(
            _build_period_filters(list(history_dfs.values()), num_periods)
        )
        for table_name, df in history_dfs.items()
    ]
    staged_loads = run_concurrently(spark, *staging_tasks)

    live_table = table_factory(open_feeds(spark, landing_dir), root=root)
    for start in range(0, len(staged_loads), len(tables)):
        for load in staged_loads[start : start + len(tables)]:
            load.release()
        live_table.catch_up()
    return live_table.read()


def _build_period_filters(dfs: Sequence[DataFrame], num_periods: int) -> list[str]:
    """Build SQL predicates that split the load time range into `num_periods` roughly equal periods."""
    load_date = col(LOADED_AT).cast("date")
    dates_df = reduce(
        DataFrame.union, (df.select(load_date.alias("day")) for df in dfs)
    )
    min_date, max_date = dates_df.agg(F.min("day"), F.max("day")).first()
    if min_date is None:
        return ["true"]
    cutoffs = sorted(
        {
            min_date + (max_date - min_date) * step / num_periods
            for step in range(1, num_periods)
        }
    )
    cutoff_filters = [
        "false",
        *(f"{LOADED_AT} < TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs),
        "true",
    ]
    return [
        f"NOT ({before_start}) AND {before_end}"
        for before_start, before_end in pairwise(cutoff_filters)
    ]


def stream_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the cohort's cleaned, deduplicated events; see `live_events`."""
    table_factory = partial(
        keyed.live_events, stays=Extraction.read(spark, data_dir).stays
    )
    return backfill(spark, data_dir, output_dir, _EVENT_TABLES, table_factory)


def stream_resolve_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill one value per cohort stay, minute and item; see `live_resolved_events`."""
    table_factory = partial(
        keyed.live_resolved_events, stays=Extraction.read(spark, data_dir).stays
    )
    return backfill(spark, data_dir, output_dir, _EVENT_TABLES, table_factory)


def stream_hourly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the model-ready hourly feature table; see `live_dataset`."""
    table_factory = partial(
        by_stay.live_dataset, cohort=Extraction.read(spark, data_dir).cohort
    )
    return backfill(spark, data_dir, output_dir, _EVENT_TABLES, table_factory)


def stream_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill cohort membership, including people who were later excluded; see `live_membership`."""
    return backfill(spark, data_dir, output_dir, [PATIENT], keyed.live_membership)


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the latest plausible value per stay and variable; see `live_latest_values`."""
    return backfill(
        spark, data_dir, output_dir, _EVENT_TABLES, keyed.live_latest_values
    )


def stream_lab_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the latest revision of each lab result; see `live_lab_results`."""
    return backfill(spark, data_dir, output_dir, [LAB], keyed.live_lab_results)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily volume and data quality metrics for both event feeds; see `live_feed_quality`."""
    return backfill(spark, data_dir, output_dir, _EVENT_TABLES, keyed.live_feed_quality)


def stream_charting_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill charting sessions, which are separated by monitoring gaps; see `live_sessions`."""
    return backfill(spark, data_dir, output_dir, [CHARTING], by_stay.live_sessions)


def stream_oxygen_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill FiO2 results paired with the nearest oxygen saturation; see `live_oxygen_pairs`."""
    return backfill(
        spark, data_dir, output_dir, _EVENT_TABLES, by_stay.live_oxygen_pairs
    )
