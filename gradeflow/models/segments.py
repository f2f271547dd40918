"""Segment students by their exam and assignment results using k-means clustering."""

import logging
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    struct,
    when,
)

from gradeflow.functions.grading import null_if_out_of_range
from gradeflow.functions.numbers import exact_mean
from gradeflow.schemas import STUDENT_KEY
from gradeflow.scheme import ASSIGNMENTS, DEFAULT_SCHEME, EXAMS, GradingScheme
from gradeflow.sources.workspace import materialize

log = logging.getLogger(__name__)

_AXES = ("exam_mean", "task_mean")

# Grid resolution per axis, independent of the number of students.
_GRID_STEPS = 200
_RANDOM_STARTS = 4
_MAX_ITERATIONS = 100

# Maximum centroid shift at convergence, as a fraction of the minimum distance between centroids.
_TOLERANCE = 0.01


def student_segments(
    assessments: DataFrame, segments: int = 4, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each student's mean exam grade, mean assignment grade and assigned ``segment``.

    Segments are k-means clusters, numbered by ascending mean exam grade. The centroids are first
    fitted to student counts on a fine grid. With this warm start, one pass over the students is
    usually enough to converge, where a cold start would need dozens.
    """
    grade = null_if_out_of_range(col("nota_obtida"), scheme)
    means = [
        exact_mean(when(col("prova").isin(*labels), grade)).alias(axis)
        for axis, labels in zip(_AXES, (EXAMS, ASSIGNMENTS), strict=True)
    ]
    students = materialize(assessments.groupBy(*STUDENT_KEY).agg(*means).dropna())
    cells = _aggregate_grid_cells(students, float(scheme.top_grade) / _GRID_STEPS)
    if not len(cells):
        return students.withColumn("segment", lit(1))
    initial_centroids = _fit_to_cells(
        cells[:, :2], cells[:, 2], min(segments, len(cells))
    )
    centroids, cluster_order = _refine_centroids(students, initial_centroids, segments)
    segment = array_position(
        lit(cluster_order), _nearest_centroid(centroids)["cluster"]
    )
    return students.withColumn("segment", segment.cast("int"))


def _aggregate_grid_cells(students: DataFrame, cell_size: float) -> np.ndarray:
    """Return the mean point and student count of each non-empty cell, by ascending exam mean."""
    cell = array(*(floor(col(axis) / cell_size) for axis in _AXES))
    cells = students.groupBy(cell).agg(*map(avg, _AXES), count("*"))
    return np.array(sorted(row[1:] for row in cells.collect()), dtype=float)


def _fit_to_cells(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids of several k-means runs, one seeded at first-axis quantiles."""
    quantile_ranks = (np.arange(k) + 0.5) / k * weights.sum()
    init_indices = [np.searchsorted(np.cumsum(weights), quantile_ranks)]
    rng = np.random.default_rng(0)
    init_indices += [
        rng.choice(len(points), k, replace=False) for _ in range(_RANDOM_STARTS)
    ]
    runs = [_k_means(points, weights, points[indices]) for indices in init_indices]
    return min(runs, key=lambda run: run[0])[1]


def _k_means(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm, reseeding empty clusters at the highest-cost point."""
    for _ in range(_MAX_ITERATIONS):
        sq_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
        costs = weights * sq_distances.min(axis=1)
        cluster_weights = (
            sq_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        new_centroids = np.array(
            [
                w @ points / w.sum() if w.any() else points[costs.argmax()]
                for w in cluster_weights
            ]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return costs.sum(), centroids


def _refine_centroids(
    students: DataFrame, seeds: np.ndarray, k: int
) -> tuple[np.ndarray, list[int]]:
    """Run Lloyd's algorithm on all students; return the centroids and their order by exam mean.

    If the grid was too coarse to yield ``k`` clusters, the point farthest from its centroid
    seeds a new cluster.
    """
    point, nearest = array(*_AXES), col("nearest")
    for _ in range(_MAX_ITERATIONS):
        centroids = seeds
        summary = (
            students.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.cluster")
            .agg(
                array(*map(avg, _AXES)).alias("mean"),
                F.max(struct(nearest["distance"], point)).alias("farthest"),
                (F.min(point) != F.max(point)).alias("divisible"),
            )
        )
        clusters = sorted(summary.collect(), key=lambda row: row.mean)
        order, seeds = [row.cluster for row in clusters], np.array(
            [row.mean for row in clusters]
        )
        outliers = [row.farthest for row in clusters if row.divisible]
        min_distance = min(
            (np.linalg.norm(a - b) for a, b in combinations(seeds, 2)), default=np.inf
        )
        if len(clusters) < k and outliers:
            seeds = np.vstack([seeds, max(outliers)[1]])
        elif (
            np.linalg.norm(seeds - centroids[order], axis=1).max()
            <= _TOLERANCE * min_distance
        ):
            break
    else:
        log.warning("The segments were still moving after %d passes", _MAX_ITERATIONS)
    return centroids, order


def _nearest_centroid(centroids: np.ndarray) -> Column:
    exam, task = map(col, _AXES)
    candidates = [
        struct(hypot(exam - x, task - y).alias("distance"), lit(index).alias("cluster"))
        for index, (x, y) in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))
