"""Test that, on large inputs, jobs return the same rows and scale time series partition counts with input size."""

import re

import pytest

from stayline import partitioning
from stayline.models.chained import impute_chained
from stayline.models.forecasts import predict_missing_pressure, predict_remaining_stay
from stayline.models.hidden_states import learn_hidden_states
from stayline.plans import series
from stayline.plans.combination import combine_batches
from stayline.plans.incremental import refresh_dataset
from stayline.reports.clinical import variable_correlations
from stayline.reports.completeness import imputation_comparison
from stayline.schema import OFFSET, STAY_ID
from stayline.sources.outputs import csv_writer
from stayline.sql_statements import build_statement
from tests.comparison import assert_same_rows, run_sql


def find_auto_partitioned_operators(node):
    """Yield a plan's sorts and aggregates that read a time series from a shuffle with no explicit partition count."""
    children = node.children()
    for child in map(children.apply, range(children.size())):
        if child.nodeName() == "Exchange" and re.search(
            "Sort|Aggregate", node.nodeName()
        ):
            shuffle = child.simpleString(10)
            if (
                OFFSET in list(child.schema().fieldNames())
                and "REPARTITION_BY_NUM" not in shuffle
            ):
                yield f"{node.nodeName()} after {shuffle}"
        yield from find_auto_partitioned_operators(child)


@pytest.fixture
def run_as_large(spark, data_dir, configure, monkeypatch):
    """Return a job runner that fails if `find_auto_partitioned_operators` flags the result or any written DataFrame."""
    monkeypatch.setattr(partitioning, "PARQUET_BYTES_PER_TASK", 24 << 10)
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_write(df):
        written_dfs.append(df)
        return original_write(df)

    def run_job(job, input_dir=data_dir):
        monkeypatch.setattr(df_class, "write", property(record_write))
        result_df = job(spark, input_dir)
        plans = (
            df._jdf.queryExecution().executedPlan() for df in (*written_dfs, result_df)
        )
        initial_plans = (
            plan.initialPlan()
            for plan in plans
            if plan.nodeName() == "AdaptiveSparkPlan"
        )
        assert [
            operator
            for plan in initial_plans
            for operator in find_auto_partitioned_operators(plan)
        ] == []
        return result_df

    return run_job


@pytest.fixture
def expected(data_dir):
    """Return a function that runs a named SQL statement to get the expected rows."""
    return lambda name: run_sql(build_statement(name), data_dir)


def test_refresh_dataset(run_as_large, expected):
    assert_same_rows(run_as_large(refresh_dataset), expected("refreshed_dataset"))


def test_impute_chained(run_as_large, expected):
    keys_df = run_as_large(impute_chained).select(STAY_ID, OFFSET)
    assert_same_rows(keys_df, expected("hourly_series").select(keys_df.columns))


def test_learn_hidden_states(run_as_large, expected):
    keys_df = run_as_large(learn_hidden_states).select(STAY_ID, OFFSET)
    assert_same_rows(keys_df, expected("hourly_series").select(keys_df.columns))


def test_variable_correlations(run_as_large, expected):
    assert_same_rows(
        run_as_large(variable_correlations), expected("pairwise_correlations")
    )


def test_predict_missing_pressure(run_as_large, expected):
    assert_same_rows(
        run_as_large(predict_missing_pressure).drop("estimate"),
        expected("observed_pressures"),
    )


def test_imputation_comparison(run_as_large, expected):
    assert_same_rows(run_as_large(imputation_comparison), expected("fill_errors"))


def test_bin_series(run_as_large, expected):
    assert_same_rows(run_as_large(series.bin_series), expected("hourly_series"))


def test_impute_normal(run_as_large, expected):
    assert_same_rows(
        run_as_large(series.impute_normal), expected("normal_filled_series")
    )


def test_impute_zero(run_as_large, expected):
    assert_same_rows(run_as_large(series.impute_zero), expected("zero_filled_series"))


def test_combine_batches(spark, run_as_large, tmp_path):
    df = spark.range(30_000).selectExpr(
        f"id % 1000 AS {STAY_ID}", f"id div 1000 AS {OFFSET}", "sqrt(id) AS glucose"
    )
    csv_writer(df).save(f"{tmp_path}/batch")
    combined_df = run_as_large(combine_batches, str(tmp_path))
    assert_same_rows(combined_df.select(*df.columns), df)

    file_dfs = (
        spark.read.csv(path, combined_df.schema, header=True)
        for path in sorted(combined_df.inputFiles())
    )
    keys = [
        key for file_df in file_dfs for key in file_df.select(STAY_ID, OFFSET).collect()
    ]
    assert keys == sorted(keys)


def test_filter_series_length(run_as_large, expected):
    assert_same_rows(run_as_large(series.filter_series_length), expected("kept_values"))


def test_predict_remaining_stay(run_as_large, expected):
    assert_same_rows(
        run_as_large(predict_remaining_stay).drop("predicted_hours"),
        expected("remaining_hours"),
    )
