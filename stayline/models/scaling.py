"""Feature standardisation (z-score scaling)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, expr, isnull, stddev_pop

from stayline import rules
from stayline.functions.measures import clamp
from stayline.functions.templates import array_sql, apply_template, literal, quoted
from stayline.operators.filling import clip, impute
from stayline.plans.stages import Extraction
from stayline.schema import STAY_ID
from stayline.sources.scratch import materialize

# Clipping threshold in standard deviations. Bounds the influence of data entry errors on a model.
OUTLIER_LIMIT = 3.0
# A variable with a standard deviation below this is treated as constant.
_CONSTANT_DEVIATION = 1e-6


class Scale(NamedTuple):
    """Per-column mean and population standard deviation. Constant columns have a deviation of 0."""

    columns: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    with_gaps: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Scale:
        """Compute statistics over non-null values. An all-null column is treated as constant at its normal value."""
        # Unpivot to long format so the aggregation stays narrow regardless of the number of columns.
        long_df = df.selectExpr(f"posexplode({array_sql(columns)}) AS (index, x)")
        stats_df = long_df.groupBy("index").agg(
            avg("x"), stddev_pop("x"), bool_or(isnull("x"))
        )
        means = np.array([rules.NORMAL_VALUES.get(name, 0.0) for name in columns])
        deviations = np.zeros(len(columns))
        columns_with_nulls = []
        for index, mean, deviation, has_nulls in sorted(stats_df.collect()):
            if mean is not None:
                means[index] = mean
                deviations[index] = deviation if deviation >= _CONSTANT_DEVIATION else 0
            if has_nulls:
                columns_with_nulls.append(columns[index])
        return cls(tuple(columns), means, deviations, tuple(columns_with_nulls))

    @property
    def factors(self) -> np.ndarray:
        """Multipliers that scale each centred column to unit variance; 0 for constant columns."""
        return 1 / np.where(self.deviations > 0, self.deviations, np.inf)

    def standardise(self, df: DataFrame, limited: bool = False) -> DataFrame:
        """Scale the columns to zero mean and unit variance, clipping to +/- `OUTLIER_LIMIT` if `limited`."""
        scaled_df = df.withColumns(
            {
                name: expr(f"({quoted(name)} - {literal(mean)}) * {literal(factor)}")
                for name, mean, factor in zip(self.columns, self.means, self.factors)
            }
        )
        if not limited:
            return scaled_df
        return scaled_df.withColumns(
            {name: clamp(name, -OUTLIER_LIMIT, OUTLIER_LIMIT) for name in self.columns}
        )


def stay_profiles(extraction: Extraction) -> DataFrame:
    """Return the mean of each variable for every stay in the dataset, standardised across stays."""
    study = extraction.study
    imputed_df = clip(impute(extraction.bins, study.fill, study.normals), study.bounds)
    means_df = imputed_df.groupBy(STAY_ID).agg(
        count("*").alias("bins"), *apply_template(study.variables, "avg({0})")
    )
    eligible_df = means_df.where(
        col("bins").between(study.min_bins, study.max_bins)
    ).drop("bins")
    profiles_df = materialize(extraction.of_cohort(eligible_df), "profiles")
    return Scale.of(profiles_df, study.variables).standardise(profiles_df)
