"""Training on earlier years, scoring every row, and measuring the result on the later years.

The examples have a `held_out` flag, a numeric `label` and numeric inputs that may be null. They are
read several times, so they should be stored. Nothing about a held-out row reaches the training,
not even through the scaling of the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from stayline.functions.templates import apply_template, literal, quoted
from stayline.models.scaling import OUTLIER_LIMIT, Scale
from stayline.sources.scratch import single_row_frame

FIRST_HELD_OUT_YEAR = 2024
QUALITY_COLUMNS = {
    "metric": "string",
    "held_out_rows": "bigint",
    "model": "double",
    "baseline": "double",
}
_IS_TRAINING = "NOT held_out AND label IS NOT NULL"
_IS_TEST = "held_out AND label IS NOT NULL"


def held_out(first_year: int = FIRST_HELD_OUT_YEAR) -> Column:
    """Whether a stay ended in the years kept for testing. Splitting by time mirrors real use."""
    return expr(f"coalesce(hospitaldischargeyear >= {first_year:d}, false) AS held_out")


def fit_predict_logistic(
    examples: DataFrame, inputs: Sequence[str], penalty: float
) -> DataFrame:
    """Add `prediction`, the probability of label 1 by a ridge logistic regression.

    Unless the training rows hold both labels, it is their smoothed share for every row.
    """
    rows, positives = (
        examples.where(_IS_TRAINING)
        .selectExpr("count(*)", "count_if(label = 1)")
        .first()
    )
    if positives in (0, rows):
        return examples.withColumn("prediction", lit((positives + 1) / (rows + 2)))
    log_odds = _fit_and_score(
        LogisticRegression(regParam=penalty, tol=1e-4), examples, inputs
    )
    return log_odds.withColumn("prediction", expr("1 / (1 + exp(-prediction))"))


def fit_predict_linear(
    examples: DataFrame, inputs: Sequence[str], penalty: float, default: float
) -> DataFrame:
    """Add `prediction`, the label by a ridge linear regression; `default` without training rows."""
    lowest, highest = (
        examples.where(_IS_TRAINING).selectExpr("min(label)", "max(label)").first()
    )
    if lowest == highest:
        return examples.withColumn(
            "prediction", lit(float(default if lowest is None else lowest))
        )
    return _fit_and_score(
        LinearRegression(regParam=penalty, solver="normal"), examples, inputs
    )


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """One row: the held-out area under the ROC curve, null unless both labels occur there."""
    test = scored.where(_IS_TEST)
    rows, positives = test.selectExpr("count(*)", "count_if(label = 1)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction", numBins=0)
    area = evaluator.evaluate(test) if 0 < positives < rows else None
    return single_row_frame(scored.sparkSession).select(
        lit("area_under_roc").alias("metric"),
        lit(rows).cast("bigint").alias("held_out_rows"),
        lit(area).cast("double").alias("model"),
        lit(0.5).alias("baseline"),
    )


def evaluate_regression(scored: DataFrame, metric: str, guess: float) -> DataFrame:
    """One row: the held-out `mae` or `rmse` of the model, and of always predicting `guess`."""
    error = {"mae": "avg(abs({0} - label))", "rmse": "sqrt(avg(pow({0} - label, 2)))"}[
        metric
    ]
    rivals = {"model": col("prediction"), "baseline": lit(guess)}
    return (
        scored.where(_IS_TEST)
        .withColumns(rivals)
        .agg(
            lit(metric).alias("metric"),
            count("*").alias("held_out_rows"),
            *apply_template(rivals, error),
        )
    )


def training_median(examples: DataFrame, default: float) -> float:
    """The approximate median label of the training rows; `default` if there are none."""
    median = (
        examples.where(_IS_TRAINING).agg(percentile_approx("label", 0.5)).first()[0]
    )
    return default if median is None else median


def _fit_and_score(
    learner: LinearRegression | LogisticRegression,
    examples: DataFrame,
    inputs: Sequence[str],
) -> DataFrame:
    """Fit a linear model to the training rows, and add its linear term to all as `prediction`."""
    terms = _feature_expressions(Scale.of(examples.where(_IS_TRAINING), inputs))
    # Knowing the vectors' size spares the learner a job to find it.
    size = {"ml_attr": {"num_attrs": len(terms)}}
    features = array_to_vector(expr(f"array({', '.join(terms)})")).alias(
        "features", metadata=size
    )
    model = learner.fit(examples.where(_IS_TRAINING).select("label", features))
    weighted = (
        f"{term} * {literal(weight)}"
        for term, weight in zip(terms, model.coefficients.toArray())
    )
    return examples.withColumn(
        "prediction", expr(" + ".join([literal(model.intercept), *weighted]))
    )


def _feature_expressions(scale: Scale) -> list[str]:
    """As SQL: each input that varies, with outliers limited and its mean for a gap; and gap flags."""
    values = [
        f"least(greatest(coalesce({quoted(name)}, {literal(mean)}), {literal(mean - reach)}), "
        f"{literal(mean + reach)})"
        for name, mean, reach in zip(
            scale.columns, scale.means, OUTLIER_LIMIT * scale.deviations
        )
        if reach > 0
    ]
    flags = [f"double({quoted(name)} IS NULL)" for name in scale.with_gaps]
    return [*values, *flags] or ["0D"]
