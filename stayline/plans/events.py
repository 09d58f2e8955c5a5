"""Jobs that produce events in long format: one row per stay, minute, item and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stayline.operators.events import has_stay_and_offset, resolve_duplicates
from stayline.operators.joins import MAX_BROADCAST_STAYS, EventFilter
from stayline.plans.stages import Extraction
from stayline.schema import EVENTS, ITEM, OFFSET, STAY_ID
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import scratch_scope
from stayline.study import DEFAULT_STUDY, Study

QUARANTINE = "quarantined_events"


def clean_lab_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study's lab tests for all stays, with normalized names and parsed values."""
    return Extraction.read(spark, data_dir, study).lab_events


def clean_nurse_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study's vital signs and coma scores for all stays, with normalized names and units."""
    return Extraction.read(spark, data_dir, study).nurse_events


def cohort_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the cohort's lab and nurse events that have an offset, tagged with their `source`."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.cohort_filter(
        extraction.events.where(has_stay_and_offset()).select(*EVENTS, "source")
    )


def resolve_duplicate_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Deduplicate the cohort's events by stay, minute and item, with the source row count in `copies`."""
    extraction = Extraction.read(spark, data_dir, study)
    return extraction.of_cohort(resolve_duplicates(extraction.wanted_events))


def find_unmatched_events(
    events_df: DataFrame,
    patient_df: DataFrame,
    max_broadcast: int = MAX_BROADCAST_STAYS,
) -> DataFrame:
    """Return events with a null stay ID, null offset or unknown stay, with the first matching `reason`.

    Events with a null stay ID or offset need no join. For the rest, unknown stays are identified first using
    only the IDs. That set is usually small enough to broadcast, even when the set of known stays is not.
    """
    keyed_events_df = events_df.where(has_stay_and_offset())
    # Avoid an anti join: Catalyst would push it below the `distinct` and shuffle one ID per event.
    event_stays_df = (
        keyed_events_df.select(STAY_ID)
        .distinct()
        .join(patient_df.select(STAY_ID, lit(True).alias("known")), STAY_ID, "left")
    )
    unknown_stays_df = event_stays_df.where(col("known").isNull())
    null_key_reason = when(col(STAY_ID).isNull(), "no_stay").otherwise("no_offset")
    unmatched_df = EventFilter(unknown_stays_df, max_broadcast)(
        keyed_events_df
    ).withColumn("reason", lit("unknown_stay"))
    return (
        events_df.where(~has_stay_and_offset())
        .withColumn("reason", null_key_reason)
        .unionByName(unmatched_df)
    )


@scratch_scope()
def quarantine_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the study's unmatched events to `quarantined_events` so they can be fixed upstream.

    Extraction skips these rows individually, so an invalid row never excludes the rest of its stay.
    """
    extraction = Extraction.read(spark, data_dir, study)
    events_df = extraction.events.select(
        "source", "row_id", STAY_ID, OFFSET, ITEM, "raw_value"
    )
    unmatched_df = find_unmatched_events(events_df, extraction.records.patient)
    return OutputFolder(spark, output_dir).write_parquet(QUARANTINE, unmatched_df)
