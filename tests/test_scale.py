"""Physical plan tests covering scans, shuffle counts and the handling of skewed stays."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, when

from stayline import Extraction, Records
from stayline.operators.joins import EventFilter
from stayline.operators.timeline import Timeline
from stayline.plans import events, series, stages
from stayline.reports import clinical, completeness, quality
from stayline.schema import STAY_ID
from tests.records import make_records, stay


def executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    monkeypatch.setattr(stages, "MAX_BROADCAST_STAYS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_cleaning_prunes_columns_and_pushes_filters_without_shuffle(spark, data_dir):
    plan = executed_plan(events.clean_nurse_events(spark, data_dir))
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*In\(nursingchartcelltypevallabel", plan)
    assert "loadedat" not in plan and "nursingchartid" not in plan


def test_binning_shuffles_by_minute_and_block_and_only_summaries_by_stay(
    spark, data_dir
):
    plan = executed_plan(Extraction.read(spark, data_dir).bins)
    shuffle_keys = re.findall(
        r"[-:] Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert sorted(shuffle_keys) == [
        STAY_ID,
        f"{STAY_ID}, _block",
        f"{STAY_ID}, _block",
        f"{STAY_ID}, itemoffset",
    ]


@pytest.mark.parametrize(
    "job",
    [
        series.impute_normal,
        completeness.cell_provenance,
        quality.glucose_shift_audit,
        clinical.rolling_vitals,
        clinical.labs_with_latest_vitals,
        clinical.low_pressure_episodes,
        clinical.variable_correlations,
    ],
    ids=lambda job: job.__name__,
)
def test_events_are_scanned_once_and_processed_in_jvm(spark, data_dir, job):
    plan = executed_plan(job(spark, data_dir))
    assert len(re.findall(r"FileScan parquet .*nursecharting", plan)) == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_top_n_uses_partial_window_group_limit(spark, data_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        executed_plan(quality.unparseable_values(spark, data_dir)),
    )


@pytest.fixture
def skewed(spark):
    """An extraction in which stay 0 holds half of all rows, each at a distinct minute offset."""
    base_records = make_records(spark, [stay(i) for i in range(200)])
    charting_df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        f"IF(id < 200000, 0, id div 2000) AS {STAY_ID}",
        "id * 10 AS nursingchartoffset",
        "'Heart Rate' AS nursingchartcelltypevallabel",
        "'Value' AS nursingchartcelltypevalname",
        "'80' AS nursingchartvalue",
    )
    return Extraction(Records.of(base_records.patient, base_records.lab, charting_df))


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_binning_distributes_skewed_stay_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert largest_partition_share(skewed.bins) < 0.2


def test_window_redistributes_skewed_stay_from_single_partition(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partitioned_df = skewed.nurse_events.repartition(STAY_ID)
    lagged_df = Timeline().nearby(
        partitioned_df, lambda window: {"lag": lag("itemvalue").over(window)}, before=10
    )
    assert largest_partition_share(lagged_df.where("lag > 0")) < 0.2


def test_small_cohort_filters_events_without_shuffle(skewed):
    filtered_df = EventFilter(skewed.stays.where(col(STAY_ID) == 0)).thin(
        skewed.nurse_events
    )
    assert filtered_df.count() == 200_000
    assert "hashpartitioning" not in executed_plan(filtered_df.agg(F.max("itemoffset")))


def test_large_cohort_event_join_distributes_skewed_stay(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    filtered_df = EventFilter(skewed.stays, max_broadcast=0)(skewed.nurse_events)
    assert filtered_df.count() == 400_000
    assert largest_partition_share(filtered_df) < 0.25


def test_quarantine_distributes_skewed_unknown_and_null_stay_ids(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    events_with_nulls_df = skewed.nurse_events.withColumn(
        STAY_ID, when(col(STAY_ID) < 150, col(STAY_ID))
    )
    unmatched_df = events.find_unmatched_events(
        events_with_nulls_df,
        skewed.records.patient.where(col(STAY_ID) > 0),
        max_broadcast=0,
    )
    assert unmatched_df.count() == 300_000
    assert largest_partition_share(unmatched_df) < 0.25


def test_observation_cohort_join_splits_skewed_partition(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    assert "skew=true" in executed_plan(
        skewed.of_cohort(skewed.observations).agg(F.max("itemoffset"))
    )
