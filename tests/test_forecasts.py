"""Tests for holdout accuracy on the largest sample and for data leakage in predictions."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayline import OutputFolder
from stayline.models import forecasts, supervised
from stayline.schema import OFFSET, STAY_ID
from stayline.sql_statements import build_statement
from tests.comparison import assert_same_rows, run_sql
from tests.records import make_dataframe, to_sorted_tuples

HOLDOUT_CONDITION = "coalesce(hospitaldischargeyear >= 2024, false)"
EXAMPLE_COLUMNS = {"held_out": "boolean", "label": "double", "x": "double"}


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def run(job, spark, input_dir, statement_name):
    """Run a job, check it against the reference SQL, and return its training rows, holdout rows and reported score."""
    output = OutputFolder(spark)
    predictions = job(spark, input_dir, output.root).toArrow()
    assert_same_rows(
        predictions.select(predictions.column_names[:-1]),
        run_sql(build_statement(statement_name), input_dir),
    )
    pdf = predictions.to_pandas()
    assert np.isfinite(pdf.iloc[:, -1]).all() and (pdf.iloc[:, -1] >= 0).all()
    metrics = (
        output.current().read_csv(forecasts.QUALITY, supervised.QUALITY_COLUMNS).first()
    )
    return pdf[~pdf["held_out"]], pdf[pdf["held_out"]], metrics["model"]


def area_under_roc(labels, scores):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("job", "examples", "label", "at_least"),
    [
        (forecasts.predict_hospital_death, "hospital_deaths", "died", 0.75),
        (forecasts.predict_deterioration, "imminent_deaths", "dies_soon", 0.7),
    ],
)
def test_risk_models_meet_minimum_holdout_auc(
    spark, large, job, examples, label, at_least
):
    _, test, reported_auc = run(job, spark, large, examples)
    auc = area_under_roc(test[label], test["risk"])
    assert auc >= at_least
    assert reported_auc == pytest.approx(auc, abs=0.002)


def test_remaining_stay_model_beats_median_baseline(spark, large):
    train, test, reported_rmsle = run(
        forecasts.predict_remaining_stay, spark, large, "remaining_hours"
    )
    log_actual = np.log1p(test["remaining_hours"])
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((np.log1p(predicted) - log_actual) ** 2))
        for predicted in (test["predicted_hours"], train["remaining_hours"].median())
    )
    assert model_rmsle <= 0.97 * baseline_rmsle
    assert reported_rmsle == pytest.approx(model_rmsle)


def test_pressure_model_beats_normal_value_baseline(spark, large):
    _, test, reported_mae = run(
        forecasts.predict_missing_pressure, spark, large, "observed_pressures"
    )
    mae = (test["estimate"] - test["observed"]).abs().mean()
    assert test["estimate"].between(14, 330).all()
    assert mae <= 0.7 * (77 - test["observed"]).abs().mean()
    assert reported_mae == pytest.approx(mae)


@pytest.fixture(scope="module")
def other_future(data_dir, tmp_path_factory):
    """Copy the tables, flipping the outcomes of holdout stays and altering their charted values after 24 hours."""
    output_dir = tmp_path_factory.mktemp("future")
    flipped_statuses = ", ".join(
        f"CASE WHEN {HOLDOUT_CONDITION} AND {status} = 'Alive' THEN 'Expired' "
        f"WHEN {HOLDOUT_CONDITION} AND {status} = 'Expired' THEN 'Alive' ELSE {status} END AS {status}"
        for status in ("hospitaldischargestatus", "unitdischargestatus")
    )
    is_future = f"nursingchartoffset >= 1440 AND {STAY_ID} IN (SELECT {STAY_ID} FROM patient WHERE {HOLDOUT_CONDITION})"
    altered_value = f"if({is_future}, replace(nursingchartvalue, '8', '3'), nursingchartvalue) AS nursingchartvalue"
    projections = {
        "patient": f"* REPLACE ({flipped_statuses})",
        "lab": "*",
        "nursecharting": f"* REPLACE ({altered_value})",
    }
    for name, columns in projections.items():
        pq.write_table(
            run_sql(f"SELECT {columns} FROM {name}", data_dir),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def test_mortality_risk_has_no_future_data_leakage(spark, data_dir, other_future):
    risk_dfs = (
        forecasts.predict_hospital_death(spark, input_dir)
        for input_dir in (data_dir, other_future)
    )
    assert_same_rows(*(df.select(STAY_ID, "risk") for df in risk_dfs))


def test_deterioration_risk_has_no_future_data_leakage(spark, data_dir, other_future):
    risk_dfs = (
        forecasts.predict_deterioration(spark, input_dir)
        for input_dir in (data_dir, other_future)
    )
    assert_same_rows(
        *(df.where(f"{OFFSET} < 24").select(STAY_ID, OFFSET, "risk") for df in risk_dfs)
    )


@pytest.mark.parametrize("training", [[], [(False, 0.0, 1.0), (False, 0.0, None)]])
def test_predictions_are_constant_for_empty_or_single_label_training_set(
    spark, training
):
    examples_df = make_dataframe(
        spark, EXAMPLE_COLUMNS, [*training, (True, 1.0, 5.0), (True, 0.0, None)]
    )
    risks_df = supervised.fit_predict_logistic(examples_df, ["x"], penalty=0.1)
    assert set(to_sorted_tuples(risks_df, "prediction")) == {
        (0.25 if training else 0.5,)
    }
    estimates_df = supervised.fit_predict_linear(
        examples_df, ["x"], penalty=0.1, default=77
    )
    assert set(to_sorted_tuples(estimates_df, "prediction")) == {
        (0 if training else 77,)
    }


@pytest.mark.parametrize("x", [7.4, None])
def test_predicts_mean_label_for_constant_feature(spark, x):
    training = [(False, label, x) for label in (0.0, 0.0, 0.0, 1.0)]
    examples_df = make_dataframe(spark, EXAMPLE_COLUMNS, [*training, (True, 1.0, 9.0)])
    for scored_df in (
        supervised.fit_predict_logistic(examples_df, ["x"], 0.1),
        supervised.fit_predict_linear(examples_df, ["x"], 0.1, 77),
    ):
        assert (
            to_sorted_tuples(scored_df, "prediction")
            == [(pytest.approx(0.25, abs=1e-3),)] * 5
        )
