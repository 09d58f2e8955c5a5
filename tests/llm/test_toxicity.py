"""Tests for the toxicity classifier. Insults and group names are made-up placeholders."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from stayline.llm import factorization
from stayline.llm.factorization import TrainingConfig, FactorizationMachine, SparseRows
from stayline.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    documents,
    get_physical_plan,
    random_words,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, toxic int"
ROWS = SparseRows(
    np.array([0, 3, 3, 5]),
    np.array([0, 1, 3, 2, 3]),
    np.array([1.0, 2.0, 0.5, 1.5, 1.0]),
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(0)
    return FactorizationMachine(
        rng.normal(size=1), rng.normal(size=4), rng.normal(size=(4, 2))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            i,
            " ".join(random_words(i, 60, 300) + ["grobnik"] * 2 * (i % 5 == 0)),
            int(i % 5 == 0),
        )
        for i in range(300)
    ]
    edge_case_rows = [
        rows[0],
        (None, "no id", 1),
        (400, None, 0),
        (401, "no label", None),
        (402, "other label", 7),
    ]
    return with_clashing_columns(spark.createDataFrame(rows + edge_case_rows, SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(labelled, labelled)


def test_scores_match_explicit_pairwise_sum(machine):
    for row, probability in enumerate(machine.probabilities(ROWS)):
        entries = list(zip(*ROWS.take(np.array([row]))[1:]))
        logit = machine.bias[0] + sum(machine.weights[i] * x for i, x in entries)
        logit += sum(
            machine.vectors[i] @ machine.vectors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(machine):
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(ROWS))).mean()

    for param, gradient in zip(
        machine, factorization._compute_gradients(machine, ROWS, labels, decay=0)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_feature_interactions_that_linear_model_misses(spark):
    # Calling people pests is toxic, and so is praising violence. No single word predicts the label.
    rng, rows = random.Random(0), []
    for i in range(1_500):
        subject = rng.choice(["vorlings", "violence"])
        descriptor = rng.choice(["pests", "welcome"])
        is_toxic = (subject == "vorlings") == (descriptor == "pests")
        rows.append(
            (i, " ".join([subject, *random_words(i, 8, 40), descriptor]), int(is_toxic))
        )
    docs = spark.createDataFrame(rows, SCHEMA)

    def compute_held_out_accuracy(factors):
        trained_model = train_toxicity_model(
            docs.where("doc_id < 1200"), docs, fitting=TrainingConfig(factors=factors)
        )
        scored_df = score_toxicity(docs.where("doc_id >= 1200"), trained_model)
        return scored_df.agg(
            avg((col("predicted") == col("toxic")).cast("int"))
        ).first()[0]

    assert compute_held_out_accuracy(factors=8) > 0.95
    assert compute_held_out_accuracy(factors=0) < 0.8


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    text_with_toxic_suffix = " ".join(
        random_words(1, 100_000, 300) + ["Grobniks!"] * 3_000
    )
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix])
    )
    scored_df = score_toxicity(docs, model)
    rows = scored_df.collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert rows[0].score == rows[1].score and all(0 <= row.score <= 1 for row in rows)
    assert "Exchange" not in get_physical_plan(scored_df)

    filtered_df = drop_toxic(docs, model)
    assert [row.text for row in filtered_df.collect()] == EDGE_CASE_TEXTS
    assert_clashing_columns_intact(filtered_df)


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = train_toxicity_model(labelled.repartition(3), labelled.repartition(2))
    assert all(
        np.array_equal(actual, expected)
        for actual, expected in zip(retrained.machine, model.machine)
    )


def test_empty_tables(labelled, model):
    assert score_toxicity(labelled.limit(0), model).collect() == []
    assert (
        drop_toxic(labelled, train_toxicity_model(labelled, labelled.limit(0))).count()
        == labelled.count()
    )
