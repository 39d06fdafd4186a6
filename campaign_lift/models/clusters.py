"""Segment customers by purchase behaviour using k-means clustering.

A single k-means run often converges to a poor local optimum, and restarts over all customers would
take hundreds of passes. Spark therefore aggregates the customers into a grid of bounded size, the
restarts run on that summary, and Lloyd's algorithm refines the best result over all customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
)

from campaign_lift.functions.arithmetic import safe_divide
from campaign_lift.functions.statistics import variance
from campaign_lift.models.features import log_scale
from campaign_lift.operators.lifecycle import compute_rfm_metrics
from campaign_lift.periods import Span
from campaign_lift.sources.workspace import materialize

CLUSTER_FEATURES = ("recency_days", "orders", "ticket")
CONVERGENCE_THRESHOLD = 0.005
"""Clustering has converged once another iteration would reassign at most this fraction of customers."""

_STANDARDIZED_COLUMNS = tuple(f"standard_{name}" for name in CLUSTER_FEATURES)
_CELLS_PER_STDDEV = 5
_MAX_CELL_INDEX = 20
_RESTARTS = 20
_MAX_ITERATIONS = 50


def cluster_buyers(
    orders: DataFrame, span: Span, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each buyer in ``span`` a k-means ``cluster`` based on standardized log ``CLUSTER_FEATURES``.

    Clusters are numbered from the most to the least recently active.
    """
    buyers = compute_rfm_metrics(orders, span).withColumn(
        "ticket", safe_divide("gmv", "orders")
    )
    points = _standardize_features(
        materialize(buyers.select("customer_id", *CLUSTER_FEATURES))
    )
    cells, sizes = _summarize_grid(points)
    if not len(cells):
        return points.drop(*_STANDARDIZED_COLUMNS).withColumn("cluster", lit(0))
    rng = np.random.default_rng(seed)
    candidates = [
        _weighted_k_means(cells, sizes, min(num_clusters, len(cells)), rng)
        for _ in range(_RESTARTS)
    ]
    centres = _refine_centres(
        points,
        min(
            candidates,
            key=lambda candidate: sizes
            @ _squared_distances(cells, candidate).min(axis=1),
        ),
    )
    return points.withColumn(
        "cluster", _nearest_centre(centres[centres[:, 0].argsort()])
    ).drop(*_STANDARDIZED_COLUMNS)


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add the z-scores of the log features as ``_STANDARDIZED_COLUMNS``. Constant features become zero."""
    log_features = [log_scale(col(name)) for name in CLUSTER_FEATURES]
    means, variances = buyers.agg(
        array(*map(avg, log_features)), array(*map(variance, log_features))
    ).first()
    z_scores = [
        (feature - mean) / var**0.5 if var else lit(0.0)
        for feature, mean, var in zip(log_features, means, variances, strict=True)
    ]
    return buyers.withColumns(dict(zip(_STANDARDIZED_COLUMNS, z_scores, strict=True)))


def _summarize_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of each non-empty grid cell, with at most 41 cells per dimension."""
    low = lit(-_MAX_CELL_INDEX)
    high = lit(_MAX_CELL_INDEX)
    cell_keys = [
        greatest(low, least(high, floor(col(name) * _CELLS_PER_STDDEV)))
        for name in _STANDARDIZED_COLUMNS
    ]
    rows = sorted(
        points.groupBy(*cell_keys)
        .agg(array(*map(avg, _STANDARDIZED_COLUMNS)), count("*"))
        .collect()
    )
    return np.array([row[-2] for row in rows]), np.array([row[-1] for row in rows])


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm over all customers, with one aggregation per iteration."""
    previous_centres = centres
    for iteration in range(_MAX_ITERATIONS):
        assigned = points.withColumns(
            {
                "cluster": _nearest_centre(centres),
                "previous": _nearest_centre(previous_centres),
            }
        )
        num_reassigned = count_if(col("cluster") != col("previous"))
        rows = (
            assigned.groupBy("cluster")
            .agg(array(*map(avg, _STANDARDIZED_COLUMNS)), num_reassigned, count("*"))
            .collect()
        )
        cluster_ids, means, reassignments, sizes = zip(*rows, strict=True)
        if iteration and sum(reassignments) <= CONVERGENCE_THRESHOLD * sum(sizes):
            return previous_centres
        previous_centres = centres
        centres = centres.copy()
        centres[list(cluster_ids)] = means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _nearest_centre(centres: np.ndarray) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        offsets = [
            col(name) - coordinate
            for name, coordinate in zip(_STANDARDIZED_COLUMNS, centre, strict=True)
        ]
        return sum(offset * offset for offset in offsets)

    distances = array(*map(squared_distance, centres.tolist()))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _weighted_k_means(
    cells: np.ndarray, sizes: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means once on the grid summary, initialized with k-means++ (Arthur and Vassilvitskii, 2007)."""
    seed_indices, sampling_weights = [], sizes
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = sizes * _squared_distances(cells, cells[seed_indices]).min(
            axis=1
        )
    centres = cells[seed_indices]
    for _ in range(_MAX_ITERATIONS):
        weights = (
            _squared_distances(cells, centres).argmin(axis=1)
            == np.arange(num_clusters)[:, None]
        ) * sizes
        totals = weights.sum(axis=1, keepdims=True)
        previous_centres = centres
        centres = np.where(totals > 0, weights @ cells / np.maximum(totals, 1), centres)
        if np.allclose(previous_centres, centres, atol=1e-3):
            break
    return centres


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(cell_coords, centre_coords) ** 2
        for cell_coords, centre_coords in zip(cells.T, centres.T, strict=True)
    )
