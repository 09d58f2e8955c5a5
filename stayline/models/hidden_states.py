"""Hidden Markov model of illness states, trained on the hourly series.

Within a state the variables are independent Gaussians, so an hour's likelihood uses only its observed
variables and no imputation is needed. Each transition goes from one hour with data to the stay's next
one. Training uses expectation maximisation (Rabiner, 1989): tasks sum expected counts over their
partitions, Spark aggregates the partial sums, and the parameters are re-estimated from the totals.

Long stays are split into segments so that a stay need not fit in one task. Each segment is reduced to a
state-to-state transfer matrix. These matrices give every segment exact forward and backward messages
from the rest of its stay, so the results do not depend on the segment boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stayline import rules
from stayline.functions.templates import quoted
from stayline.models.scaling import Scale
from stayline.operators.filling import nullify_implausible
from stayline.operators.timeline import BLOCK, Timeline
from stayline.partitioning import hash_join
from stayline.plans.stages import Extraction
from stayline.schema import OFFSET, STAY_ID, to_ddl, value_columns
from stayline.session import register_module_by_value
from stayline.sources.outputs import OutputFolder
from stayline.sources.scratch import materialize, materialize_series

log = logging.getLogger(__name__)
register_module_by_value(__name__)

STATES = "hidden_states"
_LABEL_COLUMNS = {
    STAY_ID: "bigint",
    OFFSET: "bigint",
    "state": "int",
    "probability": "double",
}
_BOUNDARY_COLUMNS = {
    STAY_ID: "bigint",
    BLOCK: "bigint",
    "before": "array<double>",
    "after": "array<double>",
}
# Floor, as a fraction of a variable's variance. Prevents a state from collapsing onto one value of a score.
_MIN_VARIANCE = 0.2


class HiddenMarkovModel(NamedTuple):
    """Initial and transition probabilities, and each state's standardised means and variances."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


class HiddenStateResult(NamedTuple):
    """Each hour's most likely `state` with its `probability`, and a summary of every state."""

    labels: DataFrame
    states: DataFrame


def fit_hidden_states(
    bins_df: DataFrame,
    states: int = 4,
    tolerance: float = 2e-3,
    segment_hours: int = 256,
) -> HiddenStateResult:
    """Fit a model with `states` hidden states to a materialized series and label its rows.

    States are numbered by the distance of their means from the normal values, so 0 is the least abnormal.
    Training stops when an iteration improves the log-likelihood per hour by less than `tolerance`. The
    likelihood is bounded, so training always terminates.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    scale = Scale.of(bins_df, value_columns(bins_df))
    scaled_df = scale.standardise(bins_df, limited=True)
    segments_df = materialize(_build_segments(scaled_df, segment_hours), "segments")

    model, log_likelihood = _initial_model(scaled_df, states), -np.inf
    for iteration in count(1):
        prev_log_likelihood, (model, log_likelihood) = log_likelihood, _run_em_step(
            segments_df, model
        )
        log.info(
            "iteration %d: log-likelihood per hour %.4f", iteration, log_likelihood
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    model = _sort_states_by_abnormality(model, scale)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = _SegmentBatch.of(batch)
            posterior = _forward_backward(segments, _BoundaryMessages.of(batch), model)[
                0
            ]
            columns = [
                segments.stays,
                segments.offsets,
                posterior.argmax(axis=1).astype(np.int32),
                posterior.max(axis=1),
            ]
            yield pa.record_batch(columns, names=list(_LABEL_COLUMNS))

    states_df = bins_df.sparkSession.createDataFrame(_describe_states(model, scale))
    return HiddenStateResult(
        _with_boundary_messages(segments_df, model).mapInArrow(
            label_batches, to_ddl(_LABEL_COLUMNS)
        ),
        states_df,
    )


def learn_hidden_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every cohort hour that has data with one of four learned illness states.

    Writes each state's mean values and transition probabilities to `hidden_states`.
    """
    extraction = Extraction.read(spark, data_dir)
    result = fit_hidden_states(
        materialize_series(
            nullify_implausible(extraction.of_cohort(extraction.bins)), "bins"
        )
    )
    OutputFolder(spark, output_dir).write_parquet(STATES, result.states)
    return result.labels


def _build_segments(scaled_df: DataFrame, segment_hours: int) -> DataFrame:
    """Build one row per stay and time block with its sorted `hours`; `cut` flags multi-segment stays."""
    values_sql = ", ".join(
        f"coalesce({quoted(name)}, double('NaN'))" for name in value_columns(scaled_df)
    )
    sorted_hours = expr(
        f"sort_array(collect_list(struct({OFFSET}, array({values_sql}) AS values)))"
    )
    blocks_df = Timeline(block_span=segment_hours).in_blocks(scaled_df)
    has_multiple_segments = F.count("*").over(Window.partitionBy(STAY_ID)) > 1
    split_flags_df = (
        blocks_df.select(STAY_ID, BLOCK)
        .distinct()
        .withColumn("cut", has_multiple_segments)
    )
    return (
        blocks_df.groupBy(STAY_ID, BLOCK)
        .agg(sorted_hours.alias("hours"))
        .join(split_flags_df, [STAY_ID, BLOCK])
    )


def _with_boundary_messages(
    segments_df: DataFrame, model: HiddenMarkovModel
) -> DataFrame:
    """Add the `_BoundaryMessages` columns. Only the segments' transfer matrices are grouped by stay."""
    num_states = len(model.start)

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = _transfer_matrices(_SegmentBatch.of(batch), model).reshape(
                len(batch), -1
            )
            yield batch.select([STAY_ID, BLOCK]).append_column(
                "transfer", pa.array(matrices.tolist())
            )

    def compute_messages(stay: pa.Table) -> pa.Table:
        stay = stay.sort_by(BLOCK)
        before, after = _propagate_messages(
            np.reshape(stay["transfer"].to_pylist(), (-1, num_states, num_states)),
            model,
        )
        return pa.table(
            [stay[STAY_ID], stay[BLOCK], before, after], names=list(_BOUNDARY_COLUMNS)
        )

    split_df = segments_df.where("cut")
    transfers_df = split_df.mapInArrow(
        compute_transfers, f"{STAY_ID} bigint, {BLOCK} bigint, transfer array<double>"
    )
    messages_df = transfers_df.groupBy(STAY_ID).applyInArrow(
        compute_messages, to_ddl(_BOUNDARY_COLUMNS)
    )
    unsplit_df = segments_df.where("NOT cut").withColumns(
        {"before": lit([0.0] * num_states), "after": lit([1.0] * num_states)}
    )
    return unsplit_df.unionByName(hash_join(split_df, messages_df, [STAY_ID, BLOCK]))


def _initial_model(scaled_df: DataFrame, states: int) -> HiddenMarkovModel:
    """Initialise with high self-transition probabilities and means spaced along the first principal component."""
    columns = list(map(quoted, value_columns(scaled_df)))
    row_idx, col_idx = np.tril_indices(len(columns))
    sums_sql = ", ".join(
        f"coalesce(sum({columns[i]} * {columns[j]}), 0)"
        for i, j in zip(row_idx, col_idx)
    )
    scatter = np.zeros((len(columns), len(columns)))
    scatter[row_idx, col_idx] = scaled_df.selectExpr(f"array({sums_sql})").first()[0]
    means = np.outer(
        np.linspace(-2, 2, states), np.linalg.eigh(scatter).eigenvectors[:, -1]
    )
    uniform = np.full(states, 1 / states)
    return HiddenMarkovModel(
        uniform, 0.9 * np.eye(states) + 0.1 * uniform, means, np.ones_like(means)
    )


def _run_em_step(
    segments_df: DataFrame, model: HiddenMarkovModel
) -> tuple[HiddenMarkovModel, float]:
    """Run one EM iteration and return the updated model and the input model's log-likelihood per hour."""
    num_states, num_variables = model.means.shape
    shapes = [
        (1,),
        (1,),
        (num_states,),
        (num_states, num_states),
        *[(num_states, num_variables)] * 3,
    ]
    sizes = [int(np.prod(shape)) for shape in shapes]

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(sum(sizes))
        for batch in batches:
            counts += np.concatenate(
                _expected_counts(
                    _SegmentBatch.of(batch), _BoundaryMessages.of(batch), model
                ),
                axis=None,
            )
        yield pa.record_batch({"slot": np.arange(len(counts)), "amount": counts})

    totals = np.zeros(sum(sizes))
    partial_sums_df = _with_boundary_messages(segments_df, model).mapInArrow(
        sum_counts, "slot bigint, amount double"
    )
    for slot, amount in partial_sums_df.groupBy("slot").sum("amount").collect():
        totals[slot] = amount
    sufficient_stats = (
        part.reshape(shape)
        for part, shape in zip(np.split(totals, np.cumsum(sizes)), shapes)
    )
    (
        log_likelihood,
        num_hours,
        start_counts,
        transition_counts,
        weights,
        sums,
        sum_squares,
    ) = sufficient_stats

    # Smooth with one average pseudo-observation so the estimates stay defined for an empty state.
    means = sums / (weights + 1)
    variances = np.maximum((sum_squares + 1) / (weights + 1) - means**2, _MIN_VARIANCE)
    updated_model = HiddenMarkovModel(
        _normalise_weights(start_counts + 1),
        _normalise_weights(transition_counts + 1),
        means,
        variances,
    )
    return updated_model, log_likelihood.item() / max(num_hours.item(), 1)


class _SegmentBatch(NamedTuple):
    """The concatenated hourly observations of a batch of segments, with each segment's length."""

    stays: np.ndarray
    offsets: np.ndarray
    values: np.ndarray
    measured: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _SegmentBatch:
        lengths = batch["hours"].value_lengths().to_numpy()
        hours = batch["hours"].flatten()
        values = hours.field("values").flatten().to_numpy().reshape(len(hours), -1)
        return cls(
            np.repeat(batch[STAY_ID].to_numpy(), lengths),
            hours.field(OFFSET).to_numpy(),
            np.nan_to_num(values),
            (~np.isnan(values)).astype(float),
            lengths,
        )

    @property
    def firsts(self) -> np.ndarray:
        """The index of each segment's first hour."""
        return np.cumsum(self.lengths) - self.lengths


class _BoundaryMessages(NamedTuple):
    """Forward and backward messages from the rest of the stay, indexed by segment and state.

    `before` is the filtered state distribution of the preceding hour, or zero if there is none.
    `after` is proportional to the likelihood of all later hours, given the segment's last state.
    """

    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _BoundaryMessages:
        return cls(
            *(
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in cls._fields
            )
        )

    @property
    def opens_stay(self) -> np.ndarray:
        """Whether each segment is the first of its stay."""
        return ~self.before.any(axis=1)


def _emission_densities(
    segments: _SegmentBatch, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hour's per-state emission densities divided by their maximum, and the log of that maximum."""
    precision = 1 / model.variances
    constant = model.means**2 * precision + np.log(2 * np.pi * model.variances)
    log_density = segments.values @ (model.means * precision).T
    log_density -= (
        segments.values**2 @ precision.T + segments.measured @ constant.T
    ) / 2
    max_log_density = log_density.max(axis=1)
    return np.exp(log_density - max_log_density[:, None]), max_log_density


def _transfer_matrices(segments: _SegmentBatch, model: HiddenMarkovModel) -> np.ndarray:
    """Compute P(observations, last state | first state) for each segment, up to a constant factor."""
    density = _emission_densities(segments, model)[0]
    starts = segments.firsts
    matrices = density[starts, None, :] * np.eye(len(model.start))
    for step in range(1, segments.lengths.max()):
        is_active = segments.lengths > step
        unnormalised = (
            matrices[is_active]
            @ model.transitions
            * density[starts[is_active] + step, None, :]
        )
        matrices[is_active] = unnormalised / unnormalised.sum(
            axis=(1, 2), keepdims=True
        )
    return matrices


def _propagate_messages(
    transfers: np.ndarray, model: HiddenMarkovModel
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute the boundary messages of one stay's segments from their time-ordered transfer matrices."""

    def forward(before: np.ndarray, transfer: np.ndarray) -> np.ndarray:
        return _normalise_weights(
            (before @ model.transitions if before.any() else model.start) @ transfer
        )

    def backward(after: np.ndarray, transfer: np.ndarray) -> np.ndarray:
        return _normalise_weights(model.transitions @ transfer @ after)

    before = accumulate(transfers[:-1], forward, initial=np.zeros_like(model.start))
    after = accumulate(transfers[:0:-1], backward, initial=np.ones_like(model.start))
    return list(before), list(after)[::-1]


def _forward_backward(
    segments: _SegmentBatch, messages: _BoundaryMessages, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorised over all segments in the batch.

    Returns each hour's state posterior and log-likelihood, and the expected transition counts into these hours.
    """
    (density, max_log_density), starts = (
        _emission_densities(segments, model),
        segments.firsts,
    )
    step_indices = [
        starts[segments.lengths > step] + step
        for step in range(1, segments.lengths.max())
    ]
    prev_alpha, prior, beta = (np.empty_like(density) for _ in range(3))
    prev_alpha[starts], beta[starts + segments.lengths - 1] = messages
    prior[starts] = np.where(
        messages.opens_stay[:, None], model.start, messages.before @ model.transitions
    )
    for idx in step_indices:
        prev_alpha[idx] = _normalise_weights(prior[idx - 1] * density[idx - 1])
        prior[idx] = prev_alpha[idx] @ model.transitions
    for idx in reversed(step_indices):
        beta[idx - 1] = _normalise_weights(
            (density[idx] * beta[idx]) @ model.transitions.T
        )

    joint = prior * density
    posterior = _normalise_weights(joint * beta)
    return (
        posterior,
        np.log(joint.sum(axis=1)) + max_log_density,
        prev_alpha.T @ (posterior / prior) * model.transitions,
    )


def _expected_counts(
    segments: _SegmentBatch, messages: _BoundaryMessages, model: HiddenMarkovModel
) -> tuple:
    """Return the batch's log-likelihood and sufficient statistics in the order `_run_em_step` expects."""
    posterior, log_likelihood, transition_counts = _forward_backward(
        segments, messages, model
    )
    return (
        log_likelihood.sum(),
        len(posterior),
        posterior[segments.firsts[messages.opens_stay]].sum(axis=0),
        transition_counts,
        posterior.T @ segments.measured,
        posterior.T @ segments.values,
        posterior.T @ segments.values**2,
    )


def _sort_states_by_abnormality(
    model: HiddenMarkovModel, scale: Scale
) -> HiddenMarkovModel:
    normals = np.array(
        [
            rules.NORMAL_VALUES.get(name, mean)
            for name, mean in zip(scale.columns, scale.means)
        ]
    )
    scaled_normals = (normals - scale.means) * scale.factors
    order = np.argsort(np.linalg.norm(model.means - scaled_normals.clip(-1, 1), axis=1))
    start, transitions, means, variances = (parameter[order] for parameter in model)
    return HiddenMarkovModel(start, transitions[:, order], means, variances)


def _describe_states(model: HiddenMarkovModel, scale: Scale) -> pa.Table:
    unscaled_means = scale.means + model.means * scale.deviations
    return pa.table(
        {
            "state": np.arange(len(unscaled_means), dtype=np.int32),
            "start_probability": model.start,
            "next_state_probabilities": model.transitions.tolist(),
            **dict(zip(scale.columns, unscaled_means.T)),
        }
    )


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
