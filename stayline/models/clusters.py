"""K-means clustering of stays by physiological profile."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, count, expr, max_by

from stayline.functions.templates import array_sql, apply_template, literal
from stayline.models.scaling import stay_profiles
from stayline.plans.stages import Extraction
from stayline.schema import STAY_ID, value_columns
from stayline.session import run_concurrently
from stayline.sources.outputs import OutputFolder
from stayline.study import DEFAULT_STUDY, Study

CLUSTER_MEANS = "cluster_means"
_MAX_ITERATIONS = 100
# Centroids have converged once they move less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_SAME_PROFILE_TOLERANCE = 1e-9


class Clustering(NamedTuple):
    """Each stay's `cluster_no` and `distance` to its cluster mean, plus each cluster's size and mean."""

    members: DataFrame
    means: DataFrame


def cluster_profiles(
    profiles_df: DataFrame, k: int = 5, num_runs: int = 4
) -> Clustering:
    """Group profiles into `k` non-empty clusters, or one per distinct profile if there are fewer.

    Keeps the k-means run with the lowest training cost. Clusters are numbered by their smallest stay id.
    """
    features = value_columns(profiles_df)
    if profiles_df.isEmpty():
        centroids = means = np.zeros((1, len(features)))
    else:
        vectors_df = VectorAssembler(
            inputCols=features, outputCol="features"
        ).transform(profiles_df)
        estimators = (
            KMeans(k=k, seed=s, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE)
            for s in range(num_runs)
        )
        models = run_concurrently(
            profiles_df.sparkSession,
            *(partial(kmeans.fit, vectors_df) for kmeans in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids, means = _fill_empty_clusters(
            profiles_df, np.array(best_model.clusterCenters()), k
        )

    assigned_df = _assign_clusters(profiles_df, centroids)
    distance = expr(_distance_sql(f"{literal(means)}[cluster_no]")).alias("distance")
    return Clustering(
        assigned_df.select(STAY_ID, "cluster_no", distance),
        assigned_df.groupBy("cluster_no").agg(
            count("*").alias("stays"), *apply_template(features, "avg({0})")
        ),
    )


def cluster_stays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Group the dataset's stays into five clusters and write their standardised `cluster_means`."""
    clustering = cluster_profiles(
        stay_profiles(Extraction.read(spark, data_dir, study))
    )
    OutputFolder(spark, output_dir).write_parquet(CLUSTER_MEANS, clustering.means)
    return clustering.members


def _fill_empty_clusters(
    profiles_df: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centroids that leave no cluster empty, and the exact cluster means, in cluster order.

    If k-means found too few clusters, the farthest profile seeds a new one. If it stopped
    before converging, the centroid updates continue here.
    """
    aggregations = (
        F.min(STAY_ID).alias("first_stay"),
        array(*apply_template(value_columns(profiles_df), "avg({0})")).alias("mean"),
        max_by("profile", "distance").alias("outlier"),
    )
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            _assign_clusters(profiles_df, centroids)
            .groupBy("cluster_no")
            .agg(*aggregations)
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster["first_stay"])
        active_centroids = centroids[[cluster["cluster_no"] for cluster in clusters]]
        means = np.array([cluster["mean"] for cluster in clusters])
        outliers = np.array([cluster["outlier"] for cluster in clusters])
        outlier_distances = np.linalg.norm(outliers - means, axis=1)
        if len(clusters) < k and outlier_distances.max() > _SAME_PROFILE_TOLERANCE:
            centroids = np.vstack([means, outliers[outlier_distances.argmax()]])
        elif (
            np.linalg.norm(means - active_centroids, axis=1).max()
            > 2 * _CONVERGENCE_TOLERANCE
        ):
            centroids = means
        else:
            return active_centroids, means
    raise RuntimeError(
        f"the clusters have not settled after {_MAX_ITERATIONS} further iterations"
    )


def _assign_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `profile` array, its nearest centroid's `cluster_no`, and the `distance` to that centroid."""
    distances = expr(
        f"transform({literal(centroids)}, centre -> {_distance_sql('centre')})"
    )
    assignment_columns = {
        "cluster_no": expr("int(array_position(distances, array_min(distances))) - 1"),
        "distance": array_min("distances"),
    }
    vectors_df = profiles_df.withColumn(
        "profile", expr(array_sql(value_columns(profiles_df)))
    )
    return vectors_df.withColumn("distances", distances).withColumns(assignment_columns)


def _distance_sql(point_sql: str) -> str:
    squared_diffs_sql = f"zip_with(profile, {point_sql}, (x, y) -> (x - y) * (x - y))"
    return (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
