"""Reproducible k-means over standardised features."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

# Initialisations run in parallel within the same aggregations, and the one with the lowest inertia is selected.
_NUM_INITS = 4
# The fit has converged when no centroid coordinate moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 2e-3
# Partial sums are merged in arbitrary order; rounding masks the resulting floating-point differences.
_DECIMALS = 9

# Indexed by initialisation, cluster and feature.
Centroids = list[list[list[float]]]


class KMeansResult(NamedTuple):
    """The input rows with their ``cluster`` id, and each cluster's centroid in standardised units."""

    rows: DataFrame
    centres: list[dict[str, float]]

    def by_falling(self, feature: str) -> list[int]:
        """Return the cluster ids in descending order of their centroid's ``feature`` value."""
        return sorted(
            range(len(self.centres)),
            key=lambda cluster_id: -self.centres[cluster_id][feature],
        )

    def labelled(
        self, column_name: str, labels: Mapping[int, object], data_type: str
    ) -> DataFrame:
        """Return the rows with the ``cluster`` column replaced by a label column named ``column_name``."""
        label_array = F.lit(
            [labels[cluster_id] for cluster_id in range(len(self.centres))]
        ).cast(f"array<{data_type}>")
        return self.rows.withColumn(column_name, F.get(label_array, "cluster")).drop(
            "cluster"
        )


def k_means(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, Column], k: int
) -> KMeansResult:
    """Group rows into ``k`` clusters, or one per distinct point if there are fewer than ``k``.

    The algorithm does not depend on the partitioning or size of the input.
    """
    features_df = materialize(df.withColumn("point", F.array(*features.values())))
    feature_cols = [F.col("point")[i] for i in range(len(features))]
    n_rows, *feature_stats = features_df.agg(
        F.count("*"), *(F.struct(F.avg(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    if not n_rows:
        return KMeansResult(df.withColumn("cluster", F.lit(0)), [])
    standardised = (
        F.round((col - mean) / (stddev or 1), _DECIMALS)
        for col, (mean, stddev) in zip(feature_cols, feature_stats)
    )
    points = materialize(features_df.withColumn("point", F.array(*standardised)))
    init_id = F.explode(F.lit(list(range(_NUM_INITS)))).alias("start")
    trials = points.select("point", F.xxhash64(*keys).alias("key"), init_id)
    centroids = _run_lloyd_iterations(trials, _init_centroids(trials, k))
    assigned = _with_nearest_centroid(
        points.withColumn("start", F.lit(0)), [centroids]
    ).select(*df.columns, "cluster")
    return KMeansResult(
        assigned, [dict(zip(features, centroid)) for centroid in centroids]
    )


def _with_nearest_centroid(trials: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster`` for the row's initialisation (``start``), and the squared ``distance`` to it."""
    centroids_sql = (
        f"from_json('{json.dumps(centroids)}', 'array<array<array<double>>>')"
    )
    k, n_features = np.shape(centroids[0])
    squared_distances = (
        " + ".join(
            f"pow(point[{i}] - own[{cluster_id}][{i}], 2)" for i in range(n_features)
        )
        for cluster_id in range(k)
    )
    return (
        trials.selectExpr("*", f"{centroids_sql}[start] AS own")
        .selectExpr("*", f"array({', '.join(squared_distances)}) AS squares")
        .selectExpr("*", "array_min(squares) AS distance")
        .selectExpr("*", "int(array_position(squares, distance)) - 1 AS cluster")
    )


def _select_best_points(trials: DataFrame, score_sql: str) -> list[list[float]]:
    best = trials.groupBy("start").agg(F.expr(f"max(struct({score_sql}, point)).point"))
    return [point for _, point in sorted(best.collect())]


def _init_centroids(trials: DataFrame, k: int) -> Centroids:
    """Initialise centroids with k-means++, sampling each in proportion to its squared distance.

    The weighted sampling uses exponential variates derived from row hashes, which makes it deterministic.
    """
    centroids = [
        [point] for point in _select_best_points(trials, "xxhash64(key, start)")
    ]
    for cluster_id in range(1, k):
        exponential_sql = f"-ln((shiftrightunsigned(xxhash64(key, start, {cluster_id}), 12) + 0.5D) / {2**52})"
        sampled = _select_best_points(
            _with_nearest_centroid(trials, centroids).where("distance > 0"),
            f"distance / {exponential_sql}",
        )
        if not sampled:
            break
        centroids = [[*existing, point] for existing, point in zip(centroids, sampled)]
    return centroids


def _run_lloyd_iterations(trials: DataFrame, centroids: Centroids) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the point furthest from any centroid."""
    mean_sql = ", ".join(
        f"round(avg(point[{i}]), {_DECIMALS})" for i in range(len(centroids[0][0]))
    )
    while True:
        assigned = _with_nearest_centroid(trials, centroids)
        clusters = assigned.groupBy("start", "cluster").agg(
            F.expr(f"array({mean_sql})"), F.sum("distance")
        )
        new_centroids = np.full(np.shape(centroids), np.nan)
        costs = np.zeros(_NUM_INITS)
        for init_id, cluster_id, centroid, cost in sorted(clusters.collect()):
            new_centroids[init_id, cluster_id] = centroid
            costs[init_id] += cost
        empty_clusters = np.argwhere(np.isnan(new_centroids[:, :, 0]))
        if len(empty_clusters):
            new_centroids[tuple(empty_clusters.T)] = np.array(
                _select_best_points(assigned, "distance")
            )[empty_clusters[:, 0]]
        else:
            best_init = np.argmax(costs <= costs.min() * (1 + 1e-9))
            if (
                np.abs(new_centroids[best_init] - centroids[best_init]).max()
                <= _CONVERGENCE_TOLERANCE
            ):
                return centroids[best_init]
        centroids = new_centroids.tolist()
