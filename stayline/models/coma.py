"""Glasgow Coma Scale (GCS) scores as a Markov chain with discharge and death as absorbing states."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint

from stayline import rules
from stayline.operators.events import filter_by_items, resolve_duplicates
from stayline.operators.timeline import Timeline
from stayline.plans.stages import Extraction
from stayline.schema import OFFSET, STAY_ID, UNIT_STATUS, VALUE
from stayline.study import DEFAULT_STUDY, Study

LOWEST_SCORE, HIGHEST_SCORE = 3, 15


def count_transitions(nurse_events_df: DataFrame, stays: DataFrame) -> DataFrame:
    """Count transitions from each valid `score` to each `target` in stays with a known outcome.

    The target is the stay's next score or, after the last score, its unit outcome code.
    Outcome codes are lower than any valid score.
    """
    value = col(VALUE)
    scores_df = (
        resolve_duplicates(filter_by_items(nurse_events_df, ["GCS Total"]))
        .where(value.between(LOWEST_SCORE, HIGHEST_SCORE) & (value == rint(value)))
        .select(STAY_ID, OFFSET, value.try_cast("int").alias("score"))
    )
    outcomes_df = stays.where(col(UNIT_STATUS) != rules.UNKNOWN_STATUS).select(
        STAY_ID, UNIT_STATUS
    )
    return (
        Timeline(descending=True)
        .previous(scores_df, {"next_score": "score"})
        .groupBy(STAY_ID, "score", "next_score")
        .agg(F.count("*").alias("moves"))
        .join(outcomes_df, STAY_ID)
        .groupBy("score", coalesce("next_score", UNIT_STATUS).alias("target"))
        .agg(F.sum("moves").alias("moves"))
    )


def solve_absorbing_chain(transitions_df: DataFrame) -> DataFrame:
    """Compute each score's death probability and expected steps to absorption from `count_transitions` output.

    There are at most 13 by 15 counts, so both linear systems are solved directly on the driver.
    """
    counts = np.zeros((HIGHEST_SCORE + 1, HIGHEST_SCORE + 1), dtype=np.int64)
    for score, target, count in transitions_df.collect():
        counts[score, target] = count
    scores = np.flatnonzero(counts.any(axis=1))
    totals = counts[scores].sum(axis=1)
    transition_probs = counts[scores] / totals[:, None]
    # Every stay ends, so every score reaches an absorbing state and the matrix is invertible.
    fundamental_matrix = np.linalg.inv(
        np.eye(len(scores)) - transition_probs[:, scores]
    )
    result_columns = {
        "score": scores.astype(np.int32),
        "moves": totals,
        "death_probability": np.clip(
            fundamental_matrix @ transition_probs[:, rules.EXPIRED], 0, 1
        ),
        "expected_moves": fundamental_matrix.sum(axis=1),
    }
    return transitions_df.sparkSession.createDataFrame(pa.table(result_columns))


def coma_state_outcomes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the probability of ICU death for each GCS score from the cohort's observed transitions."""
    extraction = Extraction.read(spark, data_dir, study)
    return solve_absorbing_chain(
        count_transitions(extraction.nurse_events, extraction.stays)
    )
