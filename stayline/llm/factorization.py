"""A factorization machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a low-dimensional latent vector. A pairwise interaction is weighted
by the dot product of the two vectors, so all pairs are scored in time linear in a row's feature count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stayline.llm.arrays import ranges


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row `i` is `edges[i]:edges[i + 1]` of `columns` and `values`."""

    edges: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.edges[row_indices + 1] - self.edges[row_indices]
        entry_indices = ranges(self.edges[row_indices], lengths)
        return SparseRows(
            np.append(0, np.cumsum(lengths)),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Compute row-wise sums of an array with one element per stored entry."""
        nonempty_rows = np.flatnonzero(np.diff(self.edges))
        totals = np.zeros((len(self.edges) - 1, *entries.shape[1:]))
        totals[nonempty_rows] = np.add.reduceat(entries, self.edges[nonempty_rows])
        return totals


class FactorizationMachine(NamedTuple):
    """Model parameters: the intercept, plus a linear weight and a latent vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _forward(self, rows)[0]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimising logistic loss with mini-batch Adam and a fixed seed.

    Attributes:
        penalty: L2 strength: the coefficient on half the squared norm, relative to the summed loss.
        dropout: Fraction of a row's features dropped per step, so the model learns to predict from a few.
        balance: Degree of class balancing when sampling batches, from 0 (none) to 1 (fully balanced).
    """

    factors: int = 8
    penalty: float = 1.0
    dropout: float = 0.3
    balance: float = 0.5
    steps: int = 600
    batch_rows: int = 96
    rate: float = 0.05


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model to 0/1 `labels`. With no features, return an intercept-only model of the class prior."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels, minlength=2)
    bias = np.log([(class_counts[1] + 0.5) / (class_counts[0] + 1)])
    model = FactorizationMachine(
        bias, np.zeros(features), rng.normal(0, 0.01, (features, config.factors))
    )
    if not features:
        return model
    sample_weights = class_counts[labels] ** -float(config.balance)
    batches = rng.choice(
        len(labels),
        (config.steps, config.batch_rows),
        p=sample_weights / sample_weights.sum(),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step, batch_indices in enumerate(batches, 1):
        batch = rows.take(batch_indices)
        batch = batch._replace(
            values=batch.values * (rng.random(len(batch.values)) >= config.dropout)
        )
        gradients = _compute_gradients(
            model, batch, labels[batch_indices], config.penalty / len(labels)
        )
        step_size = (
            config.rate
            * (1 - step / (config.steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _forward(
    model: FactorizationMachine, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, each entry's scaled latent vector, and the row-wise sums of those vectors."""
    scaled_vectors = model.vectors[rows.columns] * rows.values[:, None]
    vector_sums = rows.sums(scaled_vectors)
    unary_terms = rows.sums(
        model.weights[rows.columns] * rows.values
        - np.square(scaled_vectors).sum(axis=1) / 2
    )
    logits = model.bias + unary_terms + np.square(vector_sums).sum(axis=1) / 2
    return (1 + np.tanh(logits / 2)) / 2, scaled_vectors, vector_sums


def _compute_gradients(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray, decay: float
) -> FactorizationMachine:
    probabilities, scaled_vectors, vector_sums = _forward(model, rows)
    logit_grads = (probabilities - labels) / len(labels)
    lengths = np.diff(rows.edges)
    entry_grads = np.repeat(logit_grads, lengths) * rows.values
    vector_grads = decay * model.vectors
    for factor, cross_terms in enumerate(
        (np.repeat(vector_sums, lengths, axis=0) - scaled_vectors).T
    ):
        vector_grads[:, factor] += np.bincount(
            rows.columns, entry_grads * cross_terms, len(vector_grads)
        )
    weight_grads = decay * model.weights + np.bincount(
        rows.columns, entry_grads, len(vector_grads)
    )
    return FactorizationMachine(
        logit_grads.sum(keepdims=True), weight_grads, vector_grads
    )
