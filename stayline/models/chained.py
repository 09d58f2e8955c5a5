"""Iterative regression imputation in a fixed number of passes over the data.

Each missing value is predicted from the row's other variables, and the regressions are refitted on the
imputed rows until convergence. Each refit accounts for the uncertainty of the imputed values, which makes
this expectation maximisation (Dempster, Laird and Rubin, 1977). Without that correction, values imputed
from each other would count as evidence and progressively inflate the correlations.

An imputed value is a linear function of the row's observed values, and all rows with the same
missingness pattern share that function. The iterations therefore need only each pattern's sums of
products, which Spark computes once; 14 variables have at most 16,384 patterns, regardless of row count.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayline import rules
from stayline.functions.templates import quoted
from stayline.models.scaling import OUTLIER_LIMIT, Scale
from stayline.operators.filling import clip
from stayline.plans.stages import Extraction
from stayline.schema import to_ddl
from stayline.sources.scratch import materialize_series

log = logging.getLogger(__name__)

_MAX_VARIABLES = 15


def impute_by_regression(
    df: DataFrame,
    variables: Sequence[str] = rules.VARIABLE_COLUMNS,
    ridge: float = 0.01,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Impute all missing values in `variables` and add `filled_cells`, the number imputed per row.

    Observed values must be finite. `df` is scanned three times, so materialize it first. `ridge`
    regularises the regressions of nearly collinear variables. The fit converges when an iteration changes
    the imputed values by less than `tolerance` standard deviations, and raises `RuntimeError` if that takes
    more than `max_iterations`. A variable that is never observed is imputed with its normal value.
    """
    if len(variables) > _MAX_VARIABLES:
        raise ValueError(
            f"more than {_MAX_VARIABLES} variables have too many patterns of gaps"
        )
    scale = Scale.of(df, variables)
    patterns, products = _sum_outer_products(
        scale.standardise(df, limited=True), variables
    )
    imputation_matrices = _fit_imputation_matrices(
        patterns, products, ridge, tolerance, max_iterations
    )
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (patterns, imputation_matrices)
    )
    columns = list(variables)
    means = scale.means
    deviations = scale.deviations
    factors = scale.factors

    def impute_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_patterns, matrices = broadcast_model.value
        for batch in batches:
            values = batch[columns].to_numpy(dtype=float)
            is_missing = np.isnan(values)
            scaled = np.nan_to_num((values - means) * factors).clip(
                -OUTLIER_LIMIT, OUTLIER_LIMIT
            )
            row_matrices = matrices[
                np.searchsorted(
                    known_patterns, is_missing @ (1 << np.arange(len(columns)))
                )
            ]
            predictions = np.einsum(
                "rij,rj->ri", row_matrices, np.c_[scaled, np.ones(len(batch))]
            )[:, :-1]
            batch[columns] = np.where(
                is_missing, means + predictions * deviations, values
            )
            yield batch.assign(filled_cells=is_missing.sum(axis=1, dtype=np.int32))

    return df.mapInPandas(
        impute_batches, to_ddl({**dict(df.dtypes), "filled_cells": "int"})
    )


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's clipped hourly series, imputing missing values from each hour's other variables."""
    extraction = Extraction.read(spark, data_dir)
    return clip(
        impute_by_regression(
            materialize_series(clip(extraction.of_cohort(extraction.bins)), "bins")
        )
    )


def _sum_outer_products(
    scaled_df: DataFrame, variables: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted missingness bitmasks and, for each, the sum of the outer products of `x`.

    `x` is a row's values, with nulls replaced by 0, followed by a constant 1 for the intercept.
    """
    columns = list(map(quoted, variables))
    pattern_sql = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    terms = [*(f"coalesce({name}, 0)" for name in columns), "1D"]
    vectors_df = scaled_df.selectExpr(
        f"{pattern_sql} AS pattern",
        *(f"{term} AS x{i}" for i, term in enumerate(terms)),
    )
    row_idx, col_idx = np.triu_indices(len(terms))
    sums_sql = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(row_idx, col_idx))
    pattern_sums = sorted(
        vectors_df.groupBy("pattern").agg(expr(f"array({sums_sql}) AS sums")).collect()
    )

    products = np.zeros((len(pattern_sums), len(terms), len(terms)))
    for matrix, (_, upper_triangle) in zip(products, pattern_sums):
        matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = upper_triangle
    return np.array([bitmask for bitmask, _ in pattern_sums], dtype=np.int64), products


def _fit_imputation_matrices(
    patterns: np.ndarray,
    products: np.ndarray,
    ridge: float,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Fit one matrix per missingness pattern that maps a row's `x` to the imputed row."""
    num_terms = products.shape[1]
    row_counts = products[:, -1, -1]
    is_missing = (patterns[:, None] >> np.arange(num_terms)) & 1 == 1
    both_missing = is_missing[:, :, None] & is_missing[:, None, :]
    identity = np.eye(num_terms)
    penalty = ridge * np.diag([1.0] * (num_terms - 1) + [0.0])

    moments = identity
    matrices = np.zeros_like(products)
    for iteration in range(1, max_iterations + 1):
        # The inverse of the moment matrix encodes each variable's regression on all the others.
        precision = np.linalg.inv(moments + penalty)
        conditional_cov = (
            np.linalg.inv(np.where(both_missing, precision, identity)) * both_missing
        )
        delta = identity - conditional_cov @ precision - matrices
        matrices += delta
        if np.sum((delta @ products) * delta) <= tolerance**2 * (
            row_counts @ is_missing.sum(axis=1)
        ):
            log.info("the fills settled after %d iterations", iteration)
            return matrices
        expected_products = (
            matrices @ products @ matrices.swapaxes(1, 2)
            + row_counts[:, None, None] * conditional_cov
        )
        moments = expected_products.sum(axis=0) / row_counts.sum()
    raise RuntimeError(f"the fills have not settled after {max_iterations} iterations")
