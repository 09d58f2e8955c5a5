import numpy as np
import pandas as pd
import pytest

from stayline import Extraction, OutputFolder, rules
from stayline.models import chained, clusters, coma, hidden_states, similar
from stayline.schema import OFFSET, STAY_ID
from stayline.sql_statements import build_statement
from tests.comparison import assert_same_rows, run_sql
from tests.records import make_dataframe, to_sorted_tuples

VARIABLES = list(rules.VARIABLE_COLUMNS)


def make_points_df(spark, values, **keys):
    """Build a DataFrame with columns `x0`, `x1`, ..., converting NaN to null. Defaults to one stay per row."""
    points_pdf = (
        pd.DataFrame(values)
        .add_prefix("x")
        .assign(**{STAY_ID: np.arange(len(values)), **keys})
    )
    schema = {
        name: "double" if name.startswith("x") else "bigint" for name in points_pdf
    }
    return make_dataframe(
        spark,
        schema,
        points_pdf.astype(object)
        .where(points_pdf.notna(), None)
        .itertuples(index=False),
    )


def distances(a, b):
    return np.linalg.norm(np.asarray(a)[:, None] - np.asarray(b), axis=2)


def load_standardised_profiles(data_dir):
    means = (
        run_sql(build_statement("hourly_dataset"), data_dir)
        .to_pandas()
        .groupby(STAY_ID)[VARIABLES]
        .mean()
    )
    return (means - means.mean()) / means.std(ddof=0)


@pytest.fixture(scope="module")
def profiles(data_dir):
    return load_standardised_profiles(data_dir)


def validate_and_compute_recall(neighbours, profiles):
    """Validate a neighbour list's structure and distances, and return its recall against exact k-NN."""
    exact_distances = distances(profiles, profiles)
    k = min(5, len(profiles) - 1)
    neighbours = neighbours.toPandas().sort_values(
        [STAY_ID, "distance", "similar_stay"]
    )
    query_idx, neighbour_idx = (
        profiles.index.get_indexer(neighbours[name])
        for name in (STAY_ID, "similar_stay")
    )
    assert list(neighbours["place"]) == list(range(1, k + 1)) * len(profiles)
    assert (query_idx != neighbour_idx).all() and not neighbours.duplicated(
        [STAY_ID, "similar_stay"]
    ).any()
    np.testing.assert_allclose(
        neighbours["distance"], exact_distances[query_idx, neighbour_idx], atol=1e-9
    )
    return np.mean(
        exact_distances[query_idx, neighbour_idx]
        <= np.sort(exact_distances, axis=1)[query_idx, k]
    )


def test_similar_stays_recall_on_dataset(spark, data_dir, profiles):
    assert (
        validate_and_compute_recall(
            similar.approx_similar_stays(spark, data_dir), profiles
        )
        >= 0.9
    )


def test_similar_stays_recall_on_largest_sample(spark, samples):
    sample_dir = str(samples / "sf0.1")
    assert (
        validate_and_compute_recall(
            similar.approx_similar_stays(spark, sample_dir),
            load_standardised_profiles(sample_dir),
        )
        >= 0.9
    )


def test_finds_neighbours_across_cells_with_duplicate_profiles(spark):
    values = np.random.default_rng(0).normal(size=(900, 14))
    values[:300] = values[0]
    assert (
        validate_and_compute_recall(
            similar.nearest_stays(make_points_df(spark, values), cell_size=128),
            pd.DataFrame(values),
        )
        > 0.85
    )


def test_handles_fewer_stays_than_requested_neighbours(spark):
    assert (
        validate_and_compute_recall(
            similar.nearest_stays(make_points_df(spark, np.eye(3))),
            pd.DataFrame(np.eye(3)),
        )
        == 1
    )


def best_k_means_cost(values, k, runs):
    rng, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centroids = rng.choice(values, k, replace=False)
        for _ in range(100):
            assignments = distances(values, centroids).argmin(axis=1)
            centroids = pd.DataFrame(values).groupby(assignments).mean()
        costs.append((distances(values, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_cluster_stays_produces_consistent_low_cost_clusters(spark, data_dir, profiles):
    output = OutputFolder(spark)
    assignments = (
        clusters.cluster_stays(spark, data_dir, output.root)
        .toPandas()
        .set_index(STAY_ID)
        .sort_index()
    )
    centroids = profiles.groupby(assignments["cluster_no"]).mean()
    assert list(assignments["cluster_no"].unique()) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        assignments["distance"], distances(profiles, centroids).min(axis=1), atol=1e-9
    )
    stored_centroids = (
        output.current()
        .read_parquet(clusters.CLUSTER_MEANS)
        .orderBy("cluster_no")
        .toPandas()
    )
    np.testing.assert_allclose(stored_centroids[VARIABLES], centroids, atol=1e-9)
    assert (assignments["distance"] ** 2).sum() <= 1.25 * best_k_means_cost(
        profiles.to_numpy(), 5, runs=10
    )


@pytest.mark.parametrize(
    ("values", "numbers"), [([0.3, 0.1, 0.3, 0.1, 0.1], [0, 1, 0, 1, 1]), ([0.0], [0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, values, numbers):
    assignments_df = clusters.cluster_profiles(make_points_df(spark, values)).members
    assert to_sorted_tuples(assignments_df) == [
        (stay_id, cluster_id, pytest.approx(0))
        for stay_id, cluster_id in enumerate(numbers)
    ]


def test_coma_markov_chain_matches_fixed_point_iteration(spark, data_dir):
    extraction = Extraction.read(spark, data_dir)
    transitions = run_sql(build_statement("coma_score_moves"), data_dir)
    assert_same_rows(
        coma.count_transitions(extraction.nurse_events, extraction.stays), transitions
    )

    counts = np.zeros((16, 16))
    counts[transitions["score"].to_numpy(), transitions["target"].to_numpy()] = (
        transitions["moves"].to_numpy()
    )
    totals, death_probs, expected_steps = counts.sum(axis=1), np.zeros(16), np.zeros(16)
    transition_probs = counts / np.maximum(totals, 1)[:, None]
    for _ in range(20_000):
        death_probs, expected_steps = transition_probs @ death_probs + transition_probs[
            :, rules.EXPIRED
        ], transition_probs @ (expected_steps + 1)
    expected = [
        pytest.approx((score, totals[score], death_probs[score], expected_steps[score]))
        for score in np.flatnonzero(totals)
    ]
    assert to_sorted_tuples(coma.coma_state_outcomes(spark, data_dir)) == expected


def test_chained_imputation_matches_row_wise_regression(spark):
    rng, ridge = np.random.default_rng(0), 0.05
    ground_truth = 50 + 10 * rng.normal(size=(600, 1)) + 3 * rng.normal(size=(600, 4))
    missing_mask = rng.random(ground_truth.shape) < 0.3
    observed = np.where(missing_mask, np.nan, ground_truth)
    feature_columns = ["x0", "x1", "x2", "x3"]
    imputed = chained.impute_by_regression(
        make_points_df(spark, observed), feature_columns, ridge, tolerance=1e-9
    )
    imputed = imputed.orderBy(STAY_ID).toPandas()

    mean = np.nanmean(observed, axis=0)
    std = np.nanstd(observed, axis=0)
    design_matrix = np.c_[((observed - mean) / std).clip(-3, 3), np.ones(600)]
    moments = np.eye(5)
    for _ in range(150):
        regularised = moments + ridge * np.diag([1, 1, 1, 1, 0])
        moments = np.zeros((5, 5))
        for row, missing in zip(
            design_matrix, np.c_[missing_mask, np.zeros(600, bool)]
        ):
            weights = np.linalg.solve(
                regularised[~missing][:, ~missing], regularised[~missing][:, missing]
            )
            row[missing] = row[~missing] @ weights
            residual_cov = (
                regularised[missing][:, missing]
                - regularised[missing][:, ~missing] @ weights
            )
            moments += np.outer(row, row) / 600
            moments[np.ix_(missing, missing)] += residual_cov / 600

    np.testing.assert_allclose(
        imputed[feature_columns],
        np.where(missing_mask, mean + design_matrix[:, :4] * std, observed),
        atol=1e-6,
    )
    assert list(imputed["filled_cells"]) == list(missing_mask.sum(axis=1))
    assert (
        np.abs(imputed[feature_columns].to_numpy() - ground_truth)[missing_mask].mean()
        < 0.5 * np.abs(mean - ground_truth)[missing_mask].mean()
    )


def test_fitting_raises_when_not_converged(spark, monkeypatch):
    values = np.random.default_rng(0).normal(size=(50, 2))
    with pytest.raises(RuntimeError, match="not settled"):
        chained.impute_by_regression(
            make_points_df(spark, np.where(values > 1, np.nan, values)),
            ["x0", "x1"],
            max_iterations=1,
        )
    monkeypatch.setattr(clusters, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        clusters._fill_empty_clusters(make_points_df(spark, values), values[:2], k=2)


def test_chained_imputation_preserves_observed_values_and_fills_all_nulls(
    spark, data_dir
):
    observed = (
        run_sql(build_statement("clipped_series"), data_dir)
        .to_pandas()
        .set_index([STAY_ID, OFFSET])[VARIABLES]
    )
    imputed = (
        chained.impute_chained(spark, data_dir)
        .toPandas()
        .set_index([STAY_ID, OFFSET])[VARIABLES]
    )
    pd.testing.assert_frame_equal(
        imputed.where(observed.notna()).sort_index(), observed.sort_index()
    )
    assert all(imputed[name].between(*rules.BOUNDS[name]).all() for name in VARIABLES)


def test_recovers_true_hidden_states_regardless_of_segment_length(spark):
    rng = np.random.default_rng(0)
    stay_ids = np.repeat(np.arange(21), [1000, *[100] * 20])
    true_states = np.cumsum(rng.random(3000) < 0.04) % 2
    values = true_states[:, None] * [2.0, -1.0, 1.0] + rng.normal(size=(3000, 3))
    values[rng.random(values.shape) < 0.4] = np.nan
    offsets = np.cumsum(rng.choice([1, 1, 1, 1, 30, 200], 3000)) - 500
    hourly_df = make_points_df(spark, values, **{STAY_ID: stay_ids, OFFSET: offsets})

    unsegmented, segmented = (
        hidden_states.fit_hidden_states(hourly_df, states=2, segment_hours=hours)
        .labels.orderBy(OFFSET)
        .toPandas()
        for hours in (10**6, 7)
    )
    assert list(segmented[OFFSET]) == list(offsets)
    # Classifying each hour independently achieves only about 81% accuracy.
    assert (
        max(
            np.mean(segmented["state"] == true_states),
            np.mean(segmented["state"] != true_states),
        )
        > 0.93
    )
    assert list(segmented["state"]) == list(unsegmented["state"])
    np.testing.assert_allclose(
        segmented["probability"], unsegmented["probability"], rtol=0, atol=1e-9
    )


def test_assigns_hidden_state_to_every_cohort_hour(spark, data_dir):
    output = OutputFolder(spark)
    labels = hidden_states.learn_hidden_states(spark, data_dir, output.root).toArrow()
    hourly_values = run_sql(build_statement("hourly_values"), data_dir)
    assert_same_rows(
        labels.select([STAY_ID, OFFSET]), hourly_values.select([STAY_ID, OFFSET])
    )
    assert labels.to_pandas()["probability"].between(0.25, 1).all()
    states = output.current().read_parquet(hidden_states.STATES).toPandas()
    assert set(labels["state"].to_pylist()) == set(states["state"]) == {0, 1, 2, 3}
    np.testing.assert_allclose(states["next_state_probabilities"].map(sum), 1)
