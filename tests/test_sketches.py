"""Compare the approximate reports against exact counts."""

import numpy as np
import pytest

from stayline import rules
from stayline.reports import sketches
from stayline.schema import ITEM, LABEL, OFFSET, STAY_ID, VALUE
from stayline.sql_statements import build_statement
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, samples, data_dir):
    return data_dir if request.param == "odd" else str(samples / request.param)


@pytest.fixture(scope="module")
def raw(folder):
    return run_sql(build_statement("annotated_events"), folder).to_pandas()


@pytest.fixture(scope="module")
def variables(raw):
    return raw[raw["selected"] & raw[ITEM].isin(rules.VARIABLE_ITEMS)]


def test_approx_quantiles_are_within_rank_tolerance(spark, folder, variables):
    estimates = sketches.approx_variable_quantiles(spark, folder).collect()
    assert len(estimates) == len(rules.VARIABLES) * len(sketches.PERCENTS)
    finite_values_by_item = dict(
        list(variables[np.isfinite(variables[VALUE])].groupby(ITEM)[VALUE])
    )
    for item, percentile, reading_count, estimate in estimates:
        values = finite_values_by_item[item]
        tolerance = 0.001 * reading_count + 1
        assert reading_count == len(values) and (values == estimate).any()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        assert (
            min_rank - tolerance
            <= reading_count * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_close_to_exact_counts(spark, folder, raw):
    valid_events = (
        raw[raw["source"] == "nurse"]
        .dropna(subset=[STAY_ID, OFFSET])
        .fillna({LABEL: "", "raw_name": ""})
    )
    events_by_item = dict(
        list(
            valid_events.assign(hour=np.trunc(valid_events[OFFSET] / 60)).groupby(
                [LABEL, "raw_name"]
            )
        )
    )
    estimates = sketches.approx_item_reach(spark, folder).fillna("").collect()
    assert len(estimates) == len(events_by_item)
    for label, name, event_count, *approx_counts in estimates:
        item_events = events_by_item[label, name]
        exact_counts = [
            item_events[STAY_ID].nunique(),
            len(item_events.drop_duplicates([STAY_ID, "hour"])),
        ]
        assert event_count == len(item_events)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_values_are_reported_and_rare_values_excluded(
    spark, folder, variables
):
    counts = variables.groupby([ITEM, "raw_value"]).size()
    totals = counts.groupby(ITEM).transform("sum")
    estimates = (
        sketches.approx_frequent_values(spark, folder)
        .toPandas()
        .set_index([ITEM, "raw_value"])
    )
    assert set(counts.index[counts >= 0.02 * totals]) <= set(estimates.index)
    assert set(estimates.index) <= set(counts.index[counts >= 0.015 * totals])
    assert (estimates["total_rows"] == totals[estimates.index]).all()
    assert (
        (estimates["occurrences"] - counts[estimates.index]).abs()
        <= 0.005 * estimates["total_rows"]
    ).all()


def test_frequent_value_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 4000 THEN '９８' WHEN id < 6900 THEN 'rarer' ELSE string(id) END"
    events_df = spark.range(200_000).selectExpr(
        f"'pH' AS {ITEM}", f"{value_expr} AS raw_value"
    )
    assert sketches.estimate_frequent_values(events_df).collect() == [
        ("pH", "９８", pytest.approx(4000, abs=200), 200_000)
    ]
