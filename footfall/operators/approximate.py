"""Approximate k-center on weighted summaries, for when ``k`` or ``z`` is too large for the exact algorithms.

A summary row is an input point that represents a total ``weight`` of points, all within its
``cluster_radius``. Centers selected from a summary are within three times the optimal objective, plus
a small multiple of the radii of the rows that are inliers in the optimal solution.
:func:`search_centers` reduces those radii by refining the summary in dense regions.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer, require_percent
from footfall.functions.arrays import (
    distance_matrix,
    squared_norms,
    to_matrix,
    with_columns,
)
from footfall.functions.grid import grid_cell_columns
from footfall.functions.searches import select_separated_rows
from footfall.operators import greedy
from footfall.operators.assignment import assign_nearest
from footfall.operators.greedy import Cover
from footfall.operators.points import earliest_point_aggs
from footfall.operators.scoring import objective
from footfall.operators.traversal import as_summary, summarize
from footfall.plans.bounded import lookup_join, union_all
from footfall.plans.parallel import apply_per_group
from footfall.plans.ranking import log_band, first_rows, top_rows
from footfall.plans.scratch import materialize, materialize_with_count

# Grid cell sizes used in each refinement round, as multiples of the current objective.
_CELL_SIZE_FACTORS = (2, 1 / 2, 1 / 8)
# Grid boundaries may split one dense region into about this many high-weight cells.
_CELLS_PER_DENSE_POINT = 128
# Stop when a refinement fails to bring the objective below this fraction of the best so far.
_STALL_RATIO = 0.8
# Number of candidate radii between the minimum and maximum distance in a summary.
_RADIUS_SEARCH_STEPS = 2047
_CENTERS_SCHEMA = (
    "center_rank bigint, point_id bigint, coords array<double>, objective_bound double"
)


def select_covering_centers(points: DataFrame, dim: int, k: int) -> DataFrame:
    """Select ``k`` centers within four times the optimal radius in one scan, ranked by ``point_id``."""
    centers = summarize(points.select("point_id", "coords"), dim, k).select(
        "point_id", "coords"
    )
    return materialize(top_rows(centers, ["point_id"], k, "center_rank"))


def weighted_cutoff(values: np.ndarray, weights: np.ndarray, z: int) -> float:
    """Return the largest value after trimming a weight of ``z`` from the top, or 0 if none remains."""
    order = np.argsort(-values)
    cutoff_index = np.searchsorted(np.cumsum(weights[order]), z, side="right")
    return float(values[order[cutoff_index]]) if cutoff_index < len(order) else 0.0


class SummaryBlock:
    """An in-memory summary for one task: distinct points, pairwise distances, and row weights and radii."""

    def __init__(self, rows: pa.Table, dim: int):
        _, first_indices, self.point_of_row = np.unique(
            rows["point_id"].to_numpy(), return_index=True, return_inverse=True
        )
        self.points = rows.select(["point_id", "coords"]).take(first_indices)
        self.weights = rows["weight"].to_numpy()
        self.radii = rows["cluster_radius"].to_numpy()
        locations = to_matrix(self.points["coords"], dim)
        self.distance = np.minimum(distance_matrix(locations), 1e150)

    def weights_within(self, radius: float) -> np.ndarray:
        """Sum each point's weight over its rows with a ``cluster_radius`` of at most ``radius``."""
        totals = np.zeros(self.points.num_rows, np.int64)
        np.add.at(totals, self.point_of_row, self.weights * (self.radii <= radius))
        return totals

    def objective_bound(self, centers: Sequence[int], z: int) -> float:
        """Return a radius within which ``centers`` cover all but ``z`` of the summarized points."""
        return weighted_cutoff(
            self.distance[centers].min(axis=0)[self.point_of_row] + self.radii,
            self.weights,
            z,
        )

    def choose_centers(self, k: int, z: int) -> list[int]:
        """Binary search for the smallest radius with a feasible greedy cover and return the best centers found.

        Covering three times the radius gives the approximation guarantee. Covering just the radius
        has no guarantee, but is usually closer to the optimum.
        """
        distances = np.append(self.distance, np.minimum(self.radii, 1e150))
        max_radius = distances.max(initial=1e-150) * 1.01
        candidate_radii = [
            0.0,
            *np.geomspace(
                distances.min(where=distances > 0, initial=max_radius),
                max_radius,
                _RADIUS_SEARCH_STEPS,
            ),
        ]
        solutions = [[self.weights_within(np.inf).argmax()]]

        def is_feasible(cover_factor: int, radius: float) -> bool:
            weights = self.weights_within(radius)
            center_indices, _, uncovered_weight = Cover(
                radius, cover_factor * radius, "all"
            ).of_matrix(self.distance, weights, k)
            if center_indices:
                solutions.append(center_indices)
            return bool(self.weights.sum() - weights.sum() + uncovered_weight <= z)

        for cover_factor in (1, 3):
            bisect_left(candidate_radii, True, key=partial(is_feasible, cover_factor))
        return min(solutions, key=lambda centers: self.objective_bound(centers, z))


class Clustering(NamedTuple):
    """Centers, the summary they were selected from, and quality metrics over all but ``z`` input points.

    ``radius`` is at most about 1% above the objective, and ``cost`` approximates the sum of squared distances.
    """

    centers: DataFrame
    summary: DataFrame
    radius: float
    cost: float


CenterSelector = Callable[[SummaryBlock, int, int], Sequence[int]]


def search_centers(
    points: DataFrame,
    dim: int,
    k: int,
    z: int,
    selector: CenterSelector = SummaryBlock.choose_centers,
) -> list[Clustering]:
    """Return clusterings on successively refined summaries of ``points``, which may itself be a summary.

    The first summary is a farthest-first coreset. Too many outliers can fill that coreset, leaving
    real clusters undetected. Each round therefore counts all points in grid cells about the size of
    the current objective, and adds the densest regions that the summary does not yet resolve. This
    detects a cluster that would lower the objective, however small a fraction of the table it is.
    Summary size depends only on ``k``, and each round is linear in the number of points.
    """
    require_integer("k", k, 1)
    require_integer("z", z, 0)
    weighted_points = as_summary(points)
    n_dense_points = 2 * k + 64
    clusterings = []
    representatives = summarize(
        weighted_points, dim, min(k + z + 1, 4 * n_dense_points)
    )
    while True:
        representatives, n_representatives = materialize_with_count(
            representatives.selectExpr("point_id AS center_rank", "coords").distinct()
        )
        assigned = materialize(
            assign_nearest(weighted_points, representatives, dim).drop(
                "squared_distance"
            )
        )
        # Bucket by log distance so that an outlier does not inflate the radius of a dense group.
        distance_bands = assigned.groupBy(
            "center_rank", F.expr("ceil(log2(distance + cluster_radius))")
        ).agg(
            F.expr("sum(weight) AS weight"),
            F.expr("max(distance + cluster_radius) AS cluster_radius"),
        )
        distance_bands = lookup_join(
            distance_bands, representatives, n_representatives, ["center_rank"], dim=dim
        )
        summary = materialize(
            as_summary(distance_bands.withColumnRenamed("center_rank", "point_id"))
        )
        centers = _select_centers_in_task(summary, dim, k, z, selector)
        radius, cost = _compute_trimmed_metrics(
            assign_nearest(weighted_points, centers, dim), z
        )
        stalled = any(
            radius >= _STALL_RATIO * previous.radius for previous in clusterings
        )
        clusterings.append(Clustering(centers, summary, radius, cost))
        if stalled or not radius:
            return clusterings
        point_weights = (
            summary.filter(F.col("cluster_radius") <= radius)
            .groupBy("point_id", "coords")
            .sum("weight")
        )
        top_points = first_rows(
            point_weights, [F.desc("sum(weight)"), "point_id"], 4 * n_dense_points
        )
        dense_points = (
            _find_dense_points(
                assigned, dim, factor * min(radius, 1e150), n_dense_points
            )
            for factor in _CELL_SIZE_FACTORS
        )
        representatives = union_all([top_points, centers, *dense_points])


def _find_dense_points(
    assigned: DataFrame, dim: int, cell_size: float, n: int
) -> DataFrame:
    """Return a point from each of the ``n`` highest-weight cells separated from the summary and each other."""

    def select_separated_cells(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("weight", "descending"), ("draw", "ascending")])
        return cells.select(["point_id", "coords"]).take(
            select_separated_rows(to_matrix(cells["coords"], dim), cell_size / 2, n)
        )

    cells = (
        assigned.filter(F.col("distance") > cell_size / 4)
        .groupBy(*grid_cell_columns("coords", dim, cell_size))
        .agg(*earliest_point_aggs(dim), F.expr("sum(weight) AS weight"))
        .selectExpr("point_id", "coords", "weight", "xxhash64(point_id) AS draw")
    )
    top_cells = first_rows(
        cells, [F.desc("weight"), "draw"], _CELLS_PER_DENSE_POINT * n
    )
    return apply_per_group(
        top_cells, [], select_separated_cells, "point_id bigint, coords array<double>"
    )


def _compute_trimmed_metrics(assigned: DataFrame, z: int) -> tuple[float, float]:
    """Compute the ``radius`` and ``cost`` of a :class:`Clustering` from a histogram of all distances."""
    distance_bounds = assigned.selectExpr(
        "distance + cluster_radius AS reach", "weight"
    )
    histogram = distance_bounds.groupBy(log_band("reach")).agg(
        F.expr("max(reach) AS reach"), F.expr("sum(weight) AS weight")
    )
    histogram = histogram.toArrow().sort_by([("reach", "descending")])
    distance_bounds = histogram["reach"].to_numpy()
    weights = histogram["weight"].to_numpy()
    inlier_weights = np.clip(np.cumsum(weights) - z, 0, weights)
    return weighted_cutoff(distance_bounds, weights, z), float(
        np.minimum(distance_bounds, 1e140) ** 2 @ inlier_weights
    )


def _select_centers_in_task(
    summary: DataFrame, dim: int, k: int, z: int, selector: CenterSelector
) -> DataFrame:
    def select_centers(rows: pa.Table) -> pa.Table:
        block = SummaryBlock(rows, dim)
        centers = sorted(selector(block, k, z))
        bound = block.objective_bound(centers, z)
        return with_columns(
            block.points.take(centers),
            center_rank=np.arange(len(centers)),
            objective_bound=bound,
        )

    return materialize(apply_per_group(summary, [], select_centers, _CENTERS_SCHEMA))


def select_centers_from_summary(
    summary: DataFrame, n_rows: int, dim: int, k: int, z: int
) -> DataFrame:
    """Select up to ``k`` centers from a summary of at most ``n_rows`` rows, ranked by ``point_id``.

    ``objective_bound`` is an upper bound on the objective of those centers on the summarized points.
    """
    if n_rows <= greedy.MATRIX_ROWS:
        return _select_centers_in_task(summary, dim, k, z, SummaryBlock.choose_centers)
    return select_robust_centers(summary, dim, k, z)


def select_robust_centers(points: DataFrame, dim: int, k: int, z: int) -> DataFrame:
    """Select up to ``k`` centers for any outlier count ``z``, ranked by ``point_id``, with an ``objective_bound``."""
    best = min(
        search_centers(points, dim, k, z), key=lambda clustering: clustering.radius
    )
    return best.centers.withColumn("objective_bound", F.lit(best.radius))


def kcenter_with_outlier_percent(
    points: DataFrame, dim: int, k: int, outlier_percent: int
) -> DataFrame:
    """Select up to ``k`` centers, allowing a percentage of the points to be outliers.

    Each center row also includes the run's ``n_points``, ``z`` and exact ``objective``.
    """
    require_percent("outlier_percent", outlier_percent)
    unweighted_points = points.select("point_id", "coords")
    n_points = unweighted_points.count()
    z = n_points * outlier_percent // 100
    centers = select_robust_centers(unweighted_points, dim, k, z)
    objective_col = F.lit(
        objective(assign_nearest(unweighted_points, centers, dim), z)
    ).cast("double")
    result = centers.selectExpr(
        "center_rank", "point_id", "coords", f"{n_points}L AS n_points", f"{z}L AS z"
    )
    return result.withColumn("objective", objective_col)


def merge_summaries(
    summaries: DataFrame, dim: int, capacity: int, by: Sequence[str] = ()
) -> DataFrame:
    """Merge a small number of summaries into at most ``capacity`` rows per group.

    A row is merged into another only if all its points stay within a shared tolerance, which grows
    only when needed to fit the capacity. The error therefore does not accumulate across merges, as
    in the doubling algorithm of Charikar, Chekuri, Feder and Motwani (1997).
    """

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("cluster_radius", "descending"), ("point_id", "ascending")]
        )
        locations = to_matrix(group["coords"], dim)
        radii = group["cluster_radius"].to_numpy()
        tolerance = radii.max()
        while True:
            assignments = np.arange(len(radii))
            distance_bounds = radii.copy()
            min_rejected_radius = np.inf
            pending = assignments.copy()
            pending_locations = locations
            while len(pending):
                merged_radii = (
                    np.sqrt(squared_norms(pending_locations - pending_locations[0]))
                    + radii[pending]
                )
                can_merge = merged_radii <= tolerance
                assignments[pending[can_merge]], distance_bounds[pending[can_merge]] = (
                    pending[0],
                    merged_radii[can_merge],
                )
                min_rejected_radius = merged_radii.min(
                    where=~can_merge, initial=min_rejected_radius
                )
                pending = pending[~can_merge]
                pending_locations = pending_locations.T.compress(~can_merge, axis=1).T
            representatives, cluster_indices = np.unique(
                assignments, return_inverse=True
            )
            if len(representatives) <= capacity:
                break
            tolerance = max(1.25 * tolerance, min_rejected_radius)
        cluster_weights = np.zeros(len(representatives), np.int64)
        cluster_radii = np.zeros(len(representatives))
        np.add.at(cluster_weights, cluster_indices, group["weight"].to_numpy())
        np.maximum.at(cluster_radii, cluster_indices, distance_bounds)
        return with_columns(
            group.take(representatives),
            weight=cluster_weights,
            cluster_radius=cluster_radii,
        )

    summary_rows = summaries.select(
        *by, "point_id", "coords", "weight", "cluster_radius"
    )
    return apply_per_group(
        summary_rows, by, merge_group, summary_rows.schema.simpleString()
    )
