"""The number of rows per task stays constant as the input grows."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    input_file_name,
    lit,
    spark_partition_id,
)

from stayline import partitioning, rules
from stayline.models.forecasts import build_hourly_features
from stayline.operators.cohort import encode_stays
from stayline.operators.series import bin_observations, merge_partials, pivot
from stayline.partitioning import hash_join, repartition_by_input_size
from stayline.plans import stages
from stayline.plans.comparison import differences
from stayline.plans.hindsight import get_point_in_time_values
from stayline.reports import completeness
from stayline.schema import ENTRY_OFFSET, ITEM, OFFSET, STAY_ID, VALUE
from stayline.sources.scratch import materialize
from stayline.sources.table_store import MinutesTable, TableStore
from stayline.sources.tables import Records
from stayline.study import DEFAULT_STUDY
from tests.comparison import assert_same_rows
from tests.records import make_records, stay


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    monkeypatch.setattr(partitioning, "PARQUET_BYTES_PER_TASK", 32 << 10)
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def sizes(spark):
    """Two materialized series, of 1,000 and 6,000 stays, with 20 rows per stay."""
    columns = (
        f"id div 20 AS {STAY_ID}",
        f"id % 20 * 60 AS {OFFSET}",
        "rand(1) AS glucose",
    )
    return [
        materialize(spark.range(0, num_rows, 1, 1).selectExpr(*columns), "series")
        for num_rows in (20_000, 120_000)
    ]


def measure_max_task_growth(transform, sizes):
    """Return the ratio of the largest output partition's row count on the large input to that on the small input."""
    small, large = (
        transform(source)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        for source in sizes
    )
    return large / small


def test_binning_task_size_is_bounded(sizes):
    assert measure_max_task_growth(bin_observations, sizes) < 1.5


def test_csv_input_is_partitioned_by_equivalent_parquet_size(spark, sizes, tmp_path):
    sizes[1].write.csv(f"{tmp_path}/text")
    csv_df = spark.read.schema(sizes[1].schema).csv(f"{tmp_path}/text")
    assert (
        2
        < repartition_by_input_size(csv_df, STAY_ID).rdd.getNumPartitions()
        <= repartition_by_input_size(sizes[1], STAY_ID).rdd.getNumPartitions()
    )


def test_input_of_unknown_size_uses_default_partitioning(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)], 1), f"{STAY_ID} bigint"
    )
    assert repartition_by_input_size(df, STAY_ID).rdd.getNumPartitions() == 1


def test_hourly_features_task_size_is_bounded(spark, sizes):
    stay_template_df = encode_stays(make_records(spark, [stay(0)]).patient).withColumn(
        "unitdischargeoffset", lit(10**6)
    )

    def build_features(df):
        bins_df = df.withColumns(dict.fromkeys(rules.VARIABLE_COLUMNS, col("glucose")))
        stays_df = (
            df.select(STAY_ID)
            .distinct()
            .crossJoin(broadcast(stay_template_df.drop(STAY_ID)))
        )
        return build_hourly_features(
            SimpleNamespace(stored_bins=bins_df, kept_stays=stays_df)
        )

    assert measure_max_task_growth(build_features, sizes) < 1.5


def test_point_in_time_lookup_task_size_is_bounded(sizes):
    def look_up_values(df):
        events_df = df.withColumns(
            {ENTRY_OFFSET: col(OFFSET), ITEM: lit("glucose"), VALUE: col("glucose")}
        )
        return get_point_in_time_values(events_df, df)

    assert measure_max_task_growth(look_up_values, sizes) < 1.5


def test_dataset_diff_task_size_is_bounded(sizes):
    def measure_rows_per_task(df):
        diff_df = differences(df, df.withColumn("glucose", col("glucose") + 1))
        plan = diff_df._jdf.queryExecution().executedPlan().toString()
        return diff_df.count() / min(
            map(
                int,
                re.findall(rf"hashpartitioning\({STAY_ID}\S+ {OFFSET}\S+ (\d+)", plan),
            )
        )

    small, large = map(measure_rows_per_task, sizes)
    assert large / small < 1.5


def test_pivot_task_size_is_bounded(sizes):
    def pivot_glucose(df):
        return pivot(
            df.withColumns({ITEM: lit("glucose"), VALUE: col("glucose")}), ["glucose"]
        )

    assert measure_max_task_growth(pivot_glucose, sizes) < 1.5


def test_minutes_merge_task_size_is_bounded(sizes):
    assert measure_max_task_growth(merge_partials, sizes) < 1.5
    assert (
        measure_max_task_growth(
            MinutesTable("minutes", dict(sizes[0].dtypes)).compacted, sizes
        )
        < 1.5
    )


def test_minutes_write_task_size_is_bounded(spark, sizes, tmp_path):
    table = MinutesTable("minutes", dict(sizes[0].dtypes))

    def measure_max_rows_per_file(df):
        with TableStore(spark, str(tmp_path), [table]).commit() as commit:
            written_df = commit.write(table, df)
        return (
            written_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        )

    small, large = map(measure_max_rows_per_file, sizes)
    assert large / small < 1.5


def test_materialized_series_size_estimate_includes_nulls(sizes):
    null_columns = dict.fromkeys(
        set(rules.VARIABLE_COLUMNS) - {"glucose"}, lit(None).cast("double")
    )
    wide_df = materialize(sizes[0].withColumns(null_columns), "series")
    assert (
        repartition_by_input_size(wide_df, STAY_ID).rdd.getNumPartitions()
        > 2 * repartition_by_input_size(sizes[0], STAY_ID).rdd.getNumPartitions()
    )


def test_hash_join_still_broadcasts_small_table(spark, sizes, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    joined_df = hash_join(sizes[1], spark.range(10).toDF(STAY_ID), [STAY_ID])
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_hash_join_still_splits_skewed_partition(spark, configure):
    aqe_key_prefixes = (
        "spark.sql.adaptive.skewJoin.skewedPartitionThreshold",
        "spark.sql.adaptive.advisoryPartitionSize",
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            **{f"{prefix}InBytes": "100k" for prefix in aqe_key_prefixes},
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        f"IF(id % 10 > 0, 0, id div 1000) AS {STAY_ID}", f"id AS {OFFSET}"
    )
    joined_df = hash_join(
        materialize(skewed_df, "series"), spark.range(200).toDF(STAY_ID), [STAY_ID]
    ).agg(count(OFFSET))
    assert joined_df.collect()[0][0] == 200_000
    assert (
        "ShuffledHashJoin(skew=true)"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture
def full_splits(configure):
    """Use full-size file splits, as Spark does when the input has more splits than there are cores."""
    configure({"spark.sql.files.minPartitionNum": "1"})


@pytest.fixture(scope="module")
def raw_folders(sizes, tmp_path_factory):
    """One input folder per DataFrame in `sizes`, holding it as a single charting file with many row groups."""
    folders = [str(tmp_path_factory.mktemp("raw")) for _ in sizes]
    for df, folder in zip(sizes, folders):
        df.coalesce(1).write.option("parquet.block.size", 16 << 10).parquet(
            f"{folder}/nursecharting.parquet"
        )
    return folders


def test_event_scan_task_size_is_bounded(spark, raw_folders, full_splits):
    assert (
        measure_max_task_growth(
            lambda folder: Records.read(spark, folder).charting, raw_folders
        )
        < 1.5
    )


def test_small_split_scan_preserves_rows_pushdown_and_session(
    spark, sizes, raw_folders
):
    original_conf = spark.conf.getAll
    charting_df = Records.read(spark, raw_folders[1]).charting
    assert charting_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        SparkSession.builder.getOrCreate().conf.getAll
        == SparkSession.active().conf.getAll
        == original_conf
    )
    assert charting_df.schema == sizes[1].schema
    assert_same_rows(charting_df, sizes[1])
    plan = (
        charting_df.where(col(STAY_ID) == 7)
        .select(OFFSET)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert f"EqualTo({STAY_ID},7)" in plan and not re.search("Union|glucose", plan)


def test_small_split_scan_respects_session_config(
    spark, raw_folders, full_splits, configure
):
    def count_partitions():
        return Records.read(spark, raw_folders[1]).charting.rdd.getNumPartitions()

    baseline = count_partitions()
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    assert count_partitions() > 3 * baseline
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "128m",
            "spark.sql.files.maxPartitionNum": "2",
        }
    )
    assert count_partitions() <= 3 < baseline


def test_stored_bins_scan_task_size_is_bounded(spark, sizes, full_splits):
    def materialize_bins(df):
        extraction = stages.Extraction(make_records(spark, [stay(0)]))
        extraction.bins = df.coalesce(1)
        return extraction.stored_bins

    assert measure_max_task_growth(materialize_bins, sizes) < 1.5
    assert_same_rows(materialize_bins(sizes[1]), sizes[1])


def test_imputation_comparison_scan_task_size_is_bounded(
    spark, sizes, full_splits, monkeypatch
):
    monkeypatch.setattr(completeness, "compare_fills", lambda clipped_df: clipped_df)

    def run_comparison(df):
        in_range_df = df.withColumn("glucose", 100 + col("glucose"))
        extraction = SimpleNamespace(
            bins=in_range_df, of_cohort=lambda bins: bins.coalesce(1)
        )
        monkeypatch.setattr(stages.Extraction, "read", lambda *_: extraction)
        return completeness.imputation_comparison(spark, "")

    assert measure_max_task_growth(run_comparison, sizes) < 1.5


def test_exported_event_bins_scan_task_size_is_bounded(sizes, full_splits, monkeypatch):
    monkeypatch.setattr(stages, "bin_events", lambda events, study: events.coalesce(1))
    monkeypatch.setattr(
        stages, "assemble_dataset", lambda bins, demographics, study: bins
    )
    assert (
        measure_max_task_growth(
            lambda df: stages.dataset_from_events(df, df, DEFAULT_STUDY), sizes
        )
        < 1.5
    )
