"""K-means clustering of areas by their mean mobility profiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from areapulse.functions.numbers import subtotal
from areapulse.run import Run
from areapulse.session import materialize, create_small_df
from areapulse.sources.mobility import MEASURES, PLACE_KEYS, filter_area_reports

NUM_CLUSTERS = 4
NUM_INITIALIZATIONS = 12
NUM_SEED_CANDIDATES = 200
MAX_PASSES = 100
# Stop iterating when the relative reduction in squared error is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-6


def compute_mean_profiles(reports_df: DataFrame) -> DataFrame:
    """Average each measure per place, keeping only places with all six measures."""
    return (
        filter_area_reports(reports_df)
        .groupBy(*PLACE_KEYS)
        .agg(*(avg(name).alias(name) for name in MEASURES))
        .dropna()
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, np.ndarray]:
    """Return each place's ``cluster_no`` and ``distance`` to its centroid, along with the centroids.

    K-means can converge to a poor local optimum, so each pass over the profiles updates several initializations.
    Only per-cluster aggregates are collected. The half with the highest error is dropped after each iteration.
    """
    profiles_df = materialize(profiles_df)
    initializer = _CentroidInitializer(profiles_df)
    centroid_sets = np.array(
        [initializer.complete([], num_clusters) for _ in range(NUM_INITIALIZATIONS)]
    )
    for _ in range(MAX_PASSES):
        means, errors, improvements = _run_kmeans_iteration(
            profiles_df, centroid_sets, initializer
        )
        ranking = np.argsort(errors, kind="stable")
        centroids = centroid_sets[ranking[0]]
        best_means = means[ranking[0]]
        if np.all(improvements <= CONVERGENCE_TOLERANCE * errors):
            break
        centroid_sets = means[ranking[: (len(ranking) + 1) // 2]]
    else:
        raise ArithmeticError(
            f"the clusters have not settled after {MAX_PASSES} passes"
        )
    distance = sqrt(_squared_distance(get(lit(best_means.tolist()), "cluster_no")))
    assignments_df = profiles_df.withColumn(
        "cluster_no", _assign_cluster(lit(centroids.tolist()))
    )
    return (
        assignments_df.select(*PLACE_KEYS, "cluster_no", distance.alias("distance")),
        best_means,
    )


def mobility_area_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group areas into four clusters by mobility, and save each cluster's centroid."""
    run = Run(spark, input_dir, output_dir)
    assignments_df, centroids = cluster_profiles(
        compute_mean_profiles(run.source("mobility_reports"))
    )
    schema = ", ".join(["cluster_no int", *(f"{name} double" for name in MEASURES)])
    rows = [
        (cluster_no, *centroid)
        for cluster_no, centroid in enumerate(centroids.tolist())
    ]
    run.table("cluster_profiles", "models").replace(
        create_small_df(spark, rows, schema)
    )
    return assignments_df


def _squared_distance(centroid: Column) -> Column:
    return subtotal(
        *(F.pow(col(name) - centroid[index], 2) for index, name in enumerate(MEASURES))
    )


def _assign_cluster(centroids: Column) -> Column:
    distances = transform(
        centroids,
        lambda centroid, i: struct(_squared_distance(centroid), i.alias("cluster_no")),
    )
    return array_min(distances)["cluster_no"]


class _CentroidInitializer:
    """K-means++ initializer that draws well-separated centroids from a small sample of distinct profiles."""

    def __init__(self, profiles_df: DataFrame):
        sample_rows = (
            profiles_df.select(*MEASURES)
            .distinct()
            .orderBy(xxhash64(*MEASURES))
            .limit(NUM_SEED_CANDIDATES)
            .collect()
        )
        self._points = np.array(sample_rows or [[0.0] * len(MEASURES)])
        self._random = np.random.default_rng(0)

    def complete(
        self, centroids: Sequence[np.ndarray], num_clusters: int
    ) -> list[np.ndarray]:
        """Add centroids until there are ``num_clusters``, capped at the number of sampled profiles."""
        centroids = list(centroids) or [self._random.choice(self._points)]
        while len(centroids) < min(num_clusters, len(self._points)):
            squared_distances = (
                ((self._points[:, None] - np.array(centroids)) ** 2)
                .sum(axis=2)
                .min(axis=1)
            )
            centroids.append(
                self._random.choice(
                    self._points, p=squared_distances / squared_distances.sum()
                )
            )
        return centroids


def _run_kmeans_iteration(
    profiles_df: DataFrame, centroid_sets: np.ndarray, initializer: _CentroidInitializer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one iteration for each centroid set and return the new means, their squared error and the error reduction."""
    centroid_sets_col = from_json(
        lit(str(centroid_sets.tolist())), "array<array<array<double>>>"
    )
    cluster_stats_df = (
        profiles_df.select(
            *MEASURES, posexplode(centroid_sets_col).alias("start", "centres")
        )
        .groupBy("start", _assign_cluster(col("centres")))
        .agg(count("*"), array(*map(avg, MEASURES)), subtotal(*map(var_pop, MEASURES)))
    )
    means = centroid_sets.copy()
    sizes = np.zeros(centroid_sets.shape[:2])
    errors = np.zeros(len(centroid_sets))
    for set_index, cluster_no, size, mean, variance in cluster_stats_df.collect():
        means[set_index, cluster_no], sizes[set_index, cluster_no] = mean, size
        errors[set_index] += size * variance
    improvements = (sizes * ((means - centroid_sets) ** 2).sum(axis=2)).sum(axis=1)
    # Reinitialize empty clusters and mark their centroid sets as not converged.
    for set_index in np.flatnonzero(sizes.any(axis=1) & ~sizes.all(axis=1)):
        means[set_index], improvements[set_index] = (
            initializer.complete(
                means[set_index][sizes[set_index] > 0], centroid_sets.shape[1]
            ),
            np.inf,
        )
    return means, errors, improvements
