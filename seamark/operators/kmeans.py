"""K-means on the unit sphere in two or three passes over the data.

A good fit needs several restarts of many iterations, which would take hundreds of passes. Instead, each Spark pass
aggregates the points into a grid around each current centroid, scaled to the cluster's spread. The grid size is
independent of the number of points, and the restarts run on the aggregated cells. Passes stop once the within-cell
variance, the only information lost by aggregating, is a small fraction of the total cost.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamark.functions.sphere import AXES

logger = logging.getLogger(__name__)

_GRID_RADIUS_CELLS = 8
_CELLS_PER_SPREAD = 2
_MIN_CELL_SIZE = 1e-18
_UNSEEN_SHARE = 0.1
_MAX_PASSES = 30
_RESTARTS = 10
_MAX_ITERATIONS = 50


class _CellStats(NamedTuple):
    """Statistics per grid cell: point count, mean, sum of squared distances to the mean, and a representative point."""

    weights: np.ndarray
    means: np.ndarray
    scatter: np.ndarray
    members: np.ndarray


def fit_centroids(points: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Fit `k` unit-vector centroids to the points (`x`, `y`, `z`), with no empty clusters.

    Returns fewer than `k` centroids only if there are fewer than `k` distinct points.
    """
    rng = np.random.default_rng(seed)
    centroids = np.zeros((1, 3))
    cell_sizes = np.array([1 / _GRID_RADIUS_CELLS])
    for _ in range(_MAX_PASSES):
        cells = _aggregate_cells(points, centroids, cell_sizes)
        if len(cells.weights) <= k and not cells.scatter.any():
            return cells.members
        centroids = _relocate_empty_clusters(
            _best_centroids(cells, k, centroids, rng), cells.members
        )
        assignments, costs = _assign_clusters(cells, centroids)
        if len(centroids) == k and cells.scatter.sum() <= _UNSEEN_SHARE * costs.sum():
            break
        cluster_sizes = np.maximum(
            np.bincount(assignments, cells.weights, len(centroids)), 1
        )
        spreads = np.sqrt(
            np.bincount(assignments, costs, len(centroids)) / cluster_sizes
        )
        cell_sizes = np.maximum(spreads / _CELLS_PER_SPREAD, _MIN_CELL_SIZE)
    else:
        logger.warning(
            "k-means stopped after %d passes with a grid that was still coarse",
            _MAX_PASSES,
        )
    return centroids


def with_nearest_centroid(
    points: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the 1-based index of each point's nearest centroid as `output_col`."""

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"({axis} - ({coord!r}D)) * ({axis} - ({coord!r}D))"
            for axis, coord in zip(AXES, centroid, strict=True)
        )

    distances_expr = f"array({', '.join(map(squared_distance_sql, centroids.tolist())) or '0D'}) as _distances"
    nearest_expr = (
        f"int(array_position(_distances, array_min(_distances))) as {output_col}"
    )
    return points.selectExpr("*", distances_expr).selectExpr(
        "* except (_distances)", nearest_expr
    )


def centroid_value_sql(values: np.ndarray, index_col: str) -> str:
    """Build a SQL expression that selects from `values` by the 1-based centroid index in `index_col`."""
    return f"element_at(array({', '.join(f'{value!r}D' for value in values.tolist()) or '0D'}), {index_col})"


def _aggregate_cells(
    points: DataFrame, centroids: np.ndarray, cell_sizes: np.ndarray
) -> _CellStats:
    """Aggregate points into grid cells in one pass.

    Distant points are clamped to the outermost cells, so each centroid has at most 17^3 cells.
    """

    def cell_index_sql(axis: str, centroid_coords: np.ndarray) -> str:
        offset = f"({axis} - {centroid_value_sql(centroid_coords, 'centre')}) / {centroid_value_sql(cell_sizes, 'centre')}"
        return f"floor(greatest(-{_GRID_RADIUS_CELLS}D, least({_GRID_RADIUS_CELLS}D, {offset}))) as cell_{axis}"

    keys = ["centre", *(f"cell_{axis}" for axis in AXES)]
    binned = with_nearest_centroid(
        points.select(*AXES), centroids, "centre"
    ).selectExpr("*", *map(cell_index_sql, AXES, centroids.T))
    point_hash = "xxhash64(x, y, z)"
    agg_exprs = [
        "double(count(*))",
        *(f"avg({axis})" for axis in AXES),
        f"if(min({point_hash}) = max({point_hash}), 0, count(*) * ({' + '.join(f'var_pop({axis})' for axis in AXES)}))",
        *(f"min_by({axis}, {point_hash})" for axis in AXES),
    ]
    table = (
        binned.groupBy(keys)
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    values = np.column_stack(
        [column.to_numpy() for column in table.columns[len(keys) :]]
    )
    return _CellStats(values[:, 0], values[:, 1:4], values[:, 4], values[:, 5:8])


def _best_centroids(
    cells: _CellStats, k: int, current: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    if len(cells.weights) <= k:
        return _normalize_vectors(cells.means, cells.members)
    inits = [_init_kmeans_plus_plus(cells, k, rng) for _ in range(_RESTARTS)] + [
        current
    ] * (len(current) == k)
    return min(
        (_run_lloyd(cells, init) for init in inits),
        key=lambda centroids: _assign_clusters(cells, centroids)[1].sum(),
    )


def _init_kmeans_plus_plus(
    cells: _CellStats, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++, picking each centroid as the best of a few cells sampled in proportion to current cost."""
    costs, selected = 4 * cells.weights, []
    for _ in range(k):
        candidates = rng.choice(len(costs), 5, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs,
            cells.weights
            * _squared_distances(cells.members[candidates], cells.members),
        )
        best = candidate_costs.sum(axis=1).argmin()
        costs = candidate_costs[best]
        selected.append(candidates[best])
    return cells.members[selected]


def _run_lloyd(cells: _CellStats, centroids: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        assignments, _ = _assign_clusters(cells, centroids)
        sums = np.column_stack(
            [
                np.bincount(assignments, cells.weights * coords, len(centroids))
                for coords in cells.means.T
            ]
        )
        centroids, previous = _normalize_vectors(sums, centroids), centroids
        if np.array_equal(centroids, previous):
            break
    else:
        logger.info(
            "a start of k-means had not settled after %d iterations", _MAX_ITERATIONS
        )
    return centroids


def _relocate_empty_clusters(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Move each empty cluster's centroid to the point farthest from its nearest centroid."""
    centroids = centroids.copy()
    while True:
        distances = _squared_distances(points, centroids)
        empty_clusters = np.setdiff1d(
            np.arange(len(centroids)), distances.argmin(axis=1)
        )
        if not len(empty_clusters) or not distances.min(axis=1).any():
            return np.delete(centroids, empty_clusters, axis=0)
        centroids[empty_clusters[0]] = points[distances.min(axis=1).argmax()]


def _assign_clusters(
    cells: _CellStats, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's nearest centroid index and the sum of squared distances from its points to that centroid."""
    distances = _squared_distances(centroids, cells.means)
    return (
        distances.argmin(axis=0),
        cells.weights * distances.min(axis=0) + cells.scatter,
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(3))


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)
