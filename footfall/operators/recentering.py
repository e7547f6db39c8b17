"""Iteratively move each center to the center of its cluster's minimum enclosing circle."""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import (
    rebatch,
    squared_distances,
    squared_norms,
    to_matrix,
)
from footfall.functions.searches import CenterIndex
from footfall.operators.assignment import assign_nearest, collect_centers
from footfall.operators.points import earliest_point_aggs, with_unit_weights
from footfall.operators.scoring import flag_outliers
from footfall.plans.parallel import apply_per_group
from footfall.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A cluster is approximated by its extreme points in these directions. Any other point lies outside
# their minimum enclosing circle by less than 0.5% of its radius.
_DIRECTION_ANGLES = np.linspace(0, 2 * np.pi, 32, endpoint=False)
# A center has converged once its cluster radius is within this factor of that circle's radius.
CONVERGENCE_RATIO = 1.008
# The coarse phase uses a tighter threshold to allow for the grid's discretization error.
_COARSE_CONVERGENCE_RATIO = 1.002
_CELLS_PER_RADIUS = 1024
# Cell and round limits for the coarse phase. Rounds on the full data finish any unconverged centers.
REHEARSAL_CELLS = 50_000
_MAX_COARSE_ROUNDS = 300
_BLOCK_ROWS = 50_000
_EXTREME_POINTS_SCHEMA = "center_rank bigint, heading bigint, x double, y double, reach double, n_kept bigint, distance double"


class _RoundState(NamedTuple):
    """Centers with exact cluster metrics and, for those not yet converged, a proposed position in ``middle``."""

    clusters: DataFrame
    objective: float | None
    n_moving: int


def recenter(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Refine 2D centers to reduce their objective with ``z`` outliers.

    Each round assigns all points and moves every unconverged center to the center of the minimum
    enclosing circle of its inliers. This shrinks the cluster radius, so the objective never increases.
    Returns ``center_rank`` and the final ``coords``, with the exact ``n_kept``, ``cluster_radius``,
    ``objective_before`` and ``objective_after``. A round shuffles only the extreme points of each block.

    Neighbouring centers can keep displacing each other for dozens of rounds, so a coarse phase first runs on
    a bounded-size grid of all points. Its result is used as a warm start unless it scores worse on the full data.
    """
    point_coords = points.select("point_id", "coords")
    centers = centers.select("center_rank", "coords")
    initial = current = _round(point_coords, centers, z)
    if initial.n_moving and (local_centers := collect_centers(centers, 2)) is not None:
        warm_start = _round(
            point_coords,
            _rehearsed(
                _aggregate_to_grid(point_coords, initial.objective / _CELLS_PER_RADIUS),
                local_centers,
                z,
            ),
            z,
        )
        current = warm_start if warm_start.objective <= initial.objective else initial
    while current.n_moving:
        current = _round(
            point_coords,
            current.clusters.selectExpr(
                "center_rank", "coalesce(middle, coords) AS coords"
            ),
            z,
        )
    before, after = (
        F.lit(state.objective).cast("double") for state in (initial, current)
    )
    objective_columns = {"objective_before": before, "objective_after": after}
    return (
        current.clusters.drop("middle")
        .fillna({"n_kept": 0})
        .withColumns(objective_columns)
    )


def _round(points: DataFrame, centers: DataFrame, z: int) -> _RoundState:
    inliers = flag_outliers(assign_nearest(points, centers, 2), z).filter(
        "NOT is_outlier"
    )
    extreme_points = (
        inliers.select("center_rank", "coords", "distance")
        .mapInArrow(_extreme_points_per_block, _EXTREME_POINTS_SCHEMA)
        .groupBy("center_rank", "heading")
        .agg(
            F.expr("array(max_by(x, reach), max_by(y, reach)) AS coords"),
            F.expr("sum(n_kept) AS n_kept"),
            F.expr("max(distance) AS cluster_radius"),
        )
    )
    schema = (
        "center_rank bigint, n_kept bigint, cluster_radius double, middle array<double>"
    )
    circles = apply_per_group(extreme_points, ["center_rank"], _propose_center, schema)
    clusters, metrics = materialize_with_metrics(
        centers.join(circles, "center_rank", "left"),
        "max(cluster_radius)",
        "count_if(middle != coords)",
    )
    return _RoundState(clusters, *metrics)


def _aggregate_to_grid(points: DataFrame, width: float) -> DataFrame:
    """Aggregate to one weighted point per cell, coarsening the grid to at most ``REHEARSAL_CELLS`` cells."""
    cells = with_unit_weights(points)
    while True:
        grouped = cells.groupBy(
            *(F.floor(F.col("coords")[axis] / width) for axis in range(2))
        )
        aggregated = grouped.agg(
            *earliest_point_aggs(2), F.expr("sum(weight) AS weight")
        )
        cells, n_cells = materialize_with_count(aggregated.select(*cells.columns))
        if n_cells <= REHEARSAL_CELLS:
            return cells
        width *= 2 * (n_cells / REHEARSAL_CELLS) ** 0.5


def _rehearsed(cells: DataFrame, centers: pa.Table, z: int) -> DataFrame:
    """Run the coarse phase: recenter on the weighted grid ``cells`` and return the updated centers."""
    ranks = centers["center_rank"].to_numpy()
    initial_coords = to_matrix(centers["coords"], 2)

    def run_coarse_rounds(block: pa.Table) -> pa.Table:
        block = block.sort_by("point_id")
        center_coords = initial_coords
        locations = to_matrix(block["coords"], 2)
        weights = block["weight"].to_numpy()
        for _ in range(_MAX_COARSE_ROUNDS):
            center_coords, previous_coords = (
                _recenter_locally(center_coords, locations, weights, z),
                center_coords,
            )
            if np.array_equal(center_coords, previous_coords):
                break
        return pa.table(
            {
                "center_rank": pa.array(ranks, pa.int64()),
                "coords": center_coords.tolist(),
            }
        )

    return materialize(
        apply_per_group(
            cells, [], run_coarse_rounds, "center_rank bigint, coords array<double>"
        )
    )


def _recenter_locally(
    center_coords: np.ndarray, locations: np.ndarray, weights: np.ndarray, z: int
) -> np.ndarray:
    labels, sq_distances, _ = CenterIndex(center_coords).nearest(locations, False)
    farthest_first = np.argsort(-sq_distances, kind="stable")
    inliers = farthest_first[np.cumsum(weights[farthest_first]) > z]
    inliers = inliers[np.argsort(labels[inliers], kind="stable")]
    updated_coords = center_coords.copy()
    active_centers, offsets = np.unique(labels[inliers], return_index=True)
    for center, rows in zip(active_centers, np.split(inliers, offsets[1:])):
        projections = locations[rows] @ [
            np.cos(_DIRECTION_ANGLES),
            np.sin(_DIRECTION_ANGLES),
        ]
        circle_center, radius = min_enclosing_circle(
            locations[rows[projections.argmax(axis=0)]]
        )
        if np.sqrt(sq_distances[rows[0]]) > _COARSE_CONVERGENCE_RATIO * radius:
            updated_coords[center] = circle_center
    return updated_coords


def _extreme_points_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch(batches, _BLOCK_ROWS):
        block = block.sort_by("center_rank")
        ranks, offsets, sizes = np.unique(
            block["center_rank"].to_numpy(), return_index=True, return_counts=True
        )
        (x, y), radii = to_matrix(block["coords"], 2).T, np.maximum.reduceat(
            block["distance"].to_numpy(), offsets
        )
        for direction, angle in enumerate(_DIRECTION_ANGLES):
            projections = np.cos(angle) * x + np.sin(angle) * y
            max_indices = np.flatnonzero(
                projections
                == np.repeat(np.maximum.reduceat(projections, offsets), sizes)
            )
            rows = max_indices[np.searchsorted(max_indices, offsets)]
            columns = {
                "center_rank": ranks,
                "heading": np.full(len(rows), direction),
                "x": x[rows],
                "y": y[rows],
            }
            yield pa.record_batch(
                {
                    **columns,
                    "reach": projections[rows],
                    "n_kept": sizes,
                    "distance": radii,
                }
            )


def _propose_center(outermost: pa.Table) -> pa.Table:
    circle_center, radius = min_enclosing_circle(to_matrix(outermost["coords"], 2))
    cluster = outermost.select(["center_rank", "n_kept", "cluster_radius"]).slice(0, 1)
    should_move = cluster["cluster_radius"][0].as_py() > CONVERGENCE_RATIO * radius
    return cluster.append_column(
        "middle",
        pa.array([circle_center if should_move else None], pa.list_(pa.float64())),
    )


def min_enclosing_circle(locations: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the center and radius of the minimum enclosing circle of a few dozen points.

    The circle is defined by two or three of the points, so all pairs and triples are tried.
    """
    locations = np.unique(locations, axis=0)
    first, second, third = locations[
        np.array(list(combinations(range(len(locations)), 3)), int).reshape(-1, 3).T
    ]
    u, v = second - first, third - first
    with np.errstate(all="ignore"):
        normal = squared_norms(u)[:, None] * v - squared_norms(v)[:, None] * u
        circumcenters = first + normal[:, ::-1] * [1, -1] / (
            2 * (u[:, :1] * v[:, 1:] - u[:, 1:] * v[:, :1])
        )
    candidate_centers = np.vstack(
        [(locations[:, None] / 2 + locations / 2).reshape(-1, 2), circumcenters]
    )
    candidate_centers = candidate_centers[np.isfinite(candidate_centers).all(axis=1)]
    squared_radii = squared_distances(candidate_centers, locations).max(axis=1)
    return candidate_centers[squared_radii.argmin()], float(
        np.sqrt(squared_radii.min())
    )
