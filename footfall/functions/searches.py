"""Exact spatial searches within one bounded block of points, for use inside Arrow tasks."""

from typing import NamedTuple

import numpy as np

from footfall.functions.arrays import (
    min_squared_box_distance,
    squared_distances,
    squared_norms,
)

# Maximum number of box pairs to compare by brute force.
_MAX_BRUTE_FORCE_PAIRS = 1 << 16


def _split_at_median(rows: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Split row indices at the median of the axis on which their points have the widest range."""
    split_axis = np.argmax(points.max(axis=0) / 2 - points.min(axis=0) / 2)
    return np.split(
        rows[points[:, split_axis].argpartition(len(rows) // 2)], [len(rows) // 2]
    )


def farthest_first_block(
    points: np.ndarray, n_centers: int
) -> tuple[list[int], list[float], np.ndarray, np.ndarray]:
    """Select centers by farthest-first traversal, starting from row 0 and breaking ties by lowest row index.

    Returns the centers' row indices, the maximum remaining squared distance after each selection,
    each row's nearest center (the earliest on ties), and the squared distance to that center.
    """
    min_sq_dists = squared_norms(points - points[0])
    assignments = np.zeros(len(points), np.int64)
    # One matrix product gives a lower bound on all distances to a new center, as |x|^2 - 2 x.p + |p|^2 with
    # a safety margin. Exact distances are then computed only for the few rows that may be closer to it.
    bound_matrix = np.zeros((len(points), points.shape[1] + 1), order="F")
    if min_sq_dists.max() < 1e300:
        bound_matrix[:, :-1] = points - points[0]
    sq_norms = squared_norms(bound_matrix) * (1 - 1e-10) - 1e-300
    bound_matrix[:, -1] = sq_norms - min_sq_dists
    center_rows, sq_radii = [0], []
    while True:
        farthest = int(min_sq_dists.argmax())
        sq_radii.append(min_sq_dists[farthest])
        if len(center_rows) == n_centers or not min_sq_dists[farthest]:
            return center_rows, sq_radii, assignments, min_sq_dists
        rows = np.flatnonzero(
            bound_matrix @ np.append(-2 * bound_matrix[farthest, :-1], 1)
            < -sq_norms[farthest]
        )
        sq_dists = squared_norms(points.T.take(rows, axis=1).T - points[farthest])
        is_closer = sq_dists < min_sq_dists[rows]
        rows = rows[is_closer]
        sq_dists = sq_dists[is_closer]
        min_sq_dists[rows], assignments[rows], bound_matrix[rows, -1] = (
            sq_dists,
            len(center_rows),
            sq_norms[rows] - sq_dists,
        )
        center_rows.append(farthest)


def select_separated_rows(
    points: np.ndarray, radius: float, max_rows: int
) -> list[int]:
    """Greedily select up to ``max_rows`` rows in order, each more than ``radius`` from those already selected."""
    candidates, selected = np.arange(len(points)), []
    while len(candidates) and len(selected) < max_rows:
        selected.append(candidates[0])
        is_separated = np.sqrt(squared_norms(points - points[0])) > radius
        candidates = candidates[is_separated]
        points = points.T.compress(is_separated, axis=1).T
    return selected


class CenterIndex:
    """Spatial index that groups nearby centers so that searches can prune groups by bounding box."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self.groups = [np.arange(len(centers))]
        while len(self.groups[0]) > max(32, 2 * len(centers) ** 0.5):
            self.groups = [
                np.sort(half)
                for group in self.groups
                for half in _split_at_median(group, centers[group])
            ]
        self.boxes = [
            (centers[group].min(axis=0), centers[group].max(axis=0))
            for group in self.groups
        ]

    def nearest(
        self, points: np.ndarray, runner_up: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each point's nearest center, breaking ties by lowest index.

        Returns the center indices, their squared distances and, if ``runner_up`` is set, the squared
        distances to the second-nearest centers.
        """
        nearest_idx = np.full(len(points), len(self.centers))
        best_sq, second_sq = np.full((2, len(points)), np.inf)

        def search_group(group: np.ndarray, rows: np.ndarray) -> None:
            sq_dists = squared_distances(points[rows], self.centers[group])
            local_idx = sq_dists.argmin(axis=1)
            candidate_idx = group[local_idx]
            candidate_sq = sq_dists[np.arange(len(rows)), local_idx]
            if runner_up:
                sq_dists[np.arange(len(rows)), local_idx] = np.maximum(
                    candidate_sq, best_sq[rows]
                )
                second_sq[rows] = np.minimum(second_sq[rows], sq_dists.min(axis=1))
            is_better = (candidate_sq < best_sq[rows]) | (
                (candidate_sq == best_sq[rows]) & (candidate_idx < nearest_idx[rows])
            )
            nearest_idx[rows[is_better]], best_sq[rows[is_better]] = (
                candidate_idx[is_better],
                candidate_sq[is_better],
            )

        lower_bounds = np.array(
            [min_squared_box_distance(low, high, points) for low, high in self.boxes]
        )
        nearest_group = lower_bounds.argmin(axis=0)
        for group_idx, group in enumerate(self.groups):
            search_group(group, np.flatnonzero(nearest_group == group_idx))
        for group_idx, group in enumerate(self.groups):
            search_group(
                group,
                np.flatnonzero(
                    (lower_bounds[group_idx] <= (second_sq if runner_up else best_sq))
                    & (nearest_group != group_idx)
                ),
            )
        return nearest_idx, best_sq, second_sq


class Boxes(NamedTuple):
    """Axis-aligned bounding boxes, one per row."""

    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> "Boxes":
        return Boxes(self.low.T.take(rows, axis=1).T, self.high.T.take(rows, axis=1).T)

    def hull(self) -> "Boxes":
        return Boxes(
            self.low.min(axis=0, keepdims=True), self.high.max(axis=0, keepdims=True)
        )

    def gaps(self, other: "Boxes") -> np.ndarray:
        """Return the pairwise minimum distances between these boxes and ``other``."""
        total = np.zeros((len(self.low), len(other.low)))
        with np.errstate(over="ignore"):
            for low, high, other_low, other_high in zip(
                self.low.T, self.high.T, other.low.T, other.high.T
            ):
                term = np.maximum(low[:, None] - other_high, other_low - high[:, None])
                total += np.square(np.maximum(term, 0, out=term), out=term)
        return np.sqrt(total, out=total)

    def spans(self, other: "Boxes") -> np.ndarray:
        """Return the pairwise maximum distances between these boxes and ``other``."""
        return Boxes(self.high, self.low).gaps(Boxes(other.high, other.low))


def sum_weights_within_radius(
    representatives: np.ndarray | None,
    queries: Boxes,
    targets: Boxes,
    weights: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the total target weight within ``radius`` of each query.

    The lower bound counts targets entirely within ``radius`` of the query's representative point; the
    upper bound counts those at least partly within ``radius`` of its box. Without ``representatives``,
    all boxes are points. Queries are split recursively, and each half keeps only the targets that
    may lie on the boundary of one of its balls.
    """
    lower_bounds, upper_bounds = np.zeros((2, len(queries.low)), np.int64)
    stack = (
        [(np.arange(len(lower_bounds)), np.arange(len(weights)))]
        if len(lower_bounds)
        else []
    )
    while stack:
        query_rows, target_rows = stack.pop()
        query_boxes, target_boxes = queries.take(query_rows), targets.take(target_rows)
        if (
            len(query_rows) > 1
            and len(query_rows) * len(target_rows) > _MAX_BRUTE_FORCE_PAIRS
        ):
            hull = query_boxes.hull()
            is_inside = hull.spans(target_boxes)[0] <= radius
            min_weight = max_weight = weights[target_rows[is_inside]].sum()
            target_rows = target_rows[
                ~is_inside & (hull.gaps(target_boxes)[0] <= radius)
            ]
            stack += [
                (half, target_rows)
                for half in _split_at_median(query_rows, query_boxes.low)
            ]
        elif representatives is None:
            min_weight = max_weight = (
                np.sqrt(squared_distances(query_boxes.low, target_boxes.low)) <= radius
            ) @ weights[target_rows]
        else:
            min_weight = (
                Boxes(representatives[query_rows], representatives[query_rows]).spans(
                    target_boxes
                )
                <= radius
            ) @ weights[target_rows]
            max_weight = (query_boxes.gaps(target_boxes) <= radius) @ weights[
                target_rows
            ]
        lower_bounds[query_rows] += min_weight
        upper_bounds[query_rows] += max_weight
    return lower_bounds, upper_bounds
