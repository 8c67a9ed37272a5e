"""Fit small models to large tables. Every pass over the data runs in Spark; only summaries reach the driver."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    greatest,
    lit,
    log1p,
    max_by,
)

from wickwatch.functions.numeric import uniform
from wickwatch.kernels.clustering import find_nearest_centroids, initialize_centroids

# Number of candidates sampled per requested centroid in each seeding pass.
_OVERSAMPLING = 4

# Squared errors below this are floating-point noise: the vector is treated as equal to its centroid.
_ERROR_EPSILON = 1e-12


@dataclass(frozen=True)
class KMeansConfig:
    """Cluster count and iteration limits. Lloyd's algorithm stops once relative improvement drops to `tolerance`."""

    size: int = 32
    seeding_passes: int = 4
    max_passes: int = 20
    tolerance: float = 0.005


def fit_centres(
    vectors: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    config: KMeansConfig,
    seed: int,
) -> np.ndarray:
    """Fit k-means on all rows and return up to `config.size` centroids, one per array row.

    Seeding follows k-means||. Each pass samples candidates from all rows in proportion to their squared distance from
    the existing candidates. The candidates are then weighted by cluster size and reduced to the initial centroids.
    Sampling uses hashes of `keys`, so unlike in MLlib it does not depend on how the table is partitioned.
    """
    candidates = np.zeros((1, len(features)))
    error = col("squared_error")
    for pass_index in range(config.seeding_passes):
        sampling_key = -log1p(-uniform(lit(seed), lit(pass_index), *keys)) / greatest(
            error, lit(_ERROR_EPSILON)
        )
        sorted_df = (
            with_nearest_centre(vectors, features, candidates)
            .orderBy(sampling_key)
            .select(*features)
        )
        sampled_rows = sorted_df.take(_OVERSAMPLING * config.size)
        if not sampled_rows:
            return candidates
        candidates = np.unique(
            np.vstack([candidates, _round_for_determinism(np.array(sampled_rows))]),
            axis=0,
        )
    clusters = _summarise_clusters(vectors, features, candidates)
    means, cluster_sizes = (
        np.array([cluster[name] for cluster in clusters])
        for name in ("mean", "members")
    )
    centroids = _round_for_determinism(
        initialize_centroids(
            _round_for_determinism(means), cluster_sizes, config.size, seed
        )
    )
    for _ in range(config.max_passes):
        centroids, improvement = _run_lloyd_iteration(
            vectors, features, centroids, config.size
        )
        if improvement <= config.tolerance:
            break
    return centroids


def with_nearest_centre(
    vectors: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add `code`, the index of the nearest centroid, and `squared_error`, the squared distance to it."""

    def assign_clusters(*columns):
        matrix = np.column_stack([column.to_numpy() for column in columns])
        return pa.StructArray.from_arrays(
            find_nearest_centroids(matrix, centroids), ["code", "squared_error"]
        )

    nearest = arrow_udf(assign_clusters, "code int, squared_error double")(*features)
    return vectors.withColumn("nearest", nearest).select(*vectors.columns, "nearest.*")


def fit_linear(
    training_df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float]:
    """Return least-squares coefficients by feature, plus the `intercept`. All are 0 if the input is empty.

    A single aggregation computes the covariances; the size of the normal equations depends only on the feature count.
    """
    names = [*features, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    count, means, products = training_df.select(
        F.count("*"),
        array(*(avg(name) for name in names)),
        array(*(avg(col(names[row]) * col(names[column])) for row, column in pairs)),
    ).first()
    if count == 0:
        return dict.fromkeys([*features, "intercept"], 0.0)
    covariance = np.zeros((len(names), len(names)))
    for (row, column), product in zip(pairs, products):
        covariance[row, column] = covariance[column, row] = (
            product - means[row] * means[column]
        )
    # Zero out floating-point noise so that the spurious variance of a constant feature is not fitted.
    covariance[np.abs(covariance) <= 1e-12 * np.abs(np.outer(means, means))] = 0.0
    weights = _round_for_determinism(
        np.linalg.lstsq(covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-12)[0]
    )
    intercept = round(float(means[-1] - weights @ means[:-1]), 15)
    return {**dict(zip(features, weights.tolist())), "intercept": intercept}


def linear_prediction(coefficients: dict[str, float]) -> Column:
    """Apply the coefficients from `fit_linear` to the feature columns of the same names."""
    terms = (
        col(name) * weight
        for name, weight in coefficients.items()
        if name != "intercept"
    )
    return sum(terms, lit(coefficients["intercept"]))


def compute_model_version(model_type: str, parameters: Sequence | bytes) -> str:
    """Hash a model's parameters or file contents into a version string, so identical models share a version."""
    content = (
        parameters
        if isinstance(parameters, bytes)
        else np.asarray(parameters, dtype="<f8").tobytes()
    )
    return f"{model_type}-{hashlib.sha256(content).hexdigest()[:12]}"


def _summarise_clusters(
    vectors: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, sorted by `code`."""
    clusters = (
        with_nearest_centre(vectors.select(*features), features, centroids)
        .groupBy("code")
        .agg(
            F.count("*").alias("members"),
            F.sum("squared_error").alias("error"),
            array(*(avg(name) for name in features)).alias("mean"),
            F.max("squared_error").alias("worst_error"),
            array(*(max_by(name, "squared_error") for name in features)).alias("worst"),
        )
        .collect()
    )
    return sorted(clusters, key=lambda cluster: cluster.code)


def _run_lloyd_iteration(
    vectors: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    num_clusters: int,
) -> tuple[np.ndarray, float]:
    """Return the updated centroids (the cluster means) and the relative reduction in error.

    Centroids missing due to too few distinct candidates or an empty cluster are reseeded from the farthest vectors.
    """
    clusters = _summarise_clusters(vectors, features, centroids)
    total_error = sum(cluster.error for cluster in clusters)
    error_reduction = sum(
        cluster.members * ((centroids[cluster.code] - cluster.mean) ** 2).sum()
        for cluster in clusters
    )
    clusters_with_error = [
        cluster for cluster in clusters if cluster.worst_error > _ERROR_EPSILON
    ]
    clusters_with_error.sort(key=lambda cluster: -cluster.worst_error)
    reseeded_centroids = [
        cluster.worst for cluster in clusters_with_error[: num_clusters - len(clusters)]
    ]
    updated_centroids = _round_for_determinism(
        np.array([cluster.mean for cluster in clusters] + reseeded_centroids)
    )
    if reseeded_centroids:
        return updated_centroids, 1.0
    return updated_centroids, (
        error_reduction / total_error if clusters_with_error else 0.0
    )


def _round_for_determinism(values: np.ndarray) -> np.ndarray:
    """Round off the least significant digits, which depend on the order in which partial sums are merged."""
    return values.round(10) + 0.0
