"""Brute-force reference implementations of the clustering algorithms, independent of the library."""

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Points(NamedTuple):
    """The valid rows of a table, sorted by ID, with their coordinates."""

    rows: list[dict]
    ids: list[int]
    at: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return np.array([row[name] for row in self.rows])

    def of(self, ids) -> np.ndarray:
        """Return the coordinates for the given IDs, all of which must belong to valid rows."""
        indices = [bisect_left(self.ids, point_id) for point_id in ids]
        assert [self.ids[index] for index in indices] == list(ids)
        return self.at[indices]

    def groups(self, key_fn) -> dict:
        """Group row indices by key, in key order, skipping null keys."""
        indices_by_key = {}
        for index, row in enumerate(self.rows):
            indices_by_key.setdefault(key_fn(row), []).append(index)
        indices_by_key.pop(None, None)
        return {key: np.array(indices_by_key[key]) for key in sorted(indices_by_key)}


def _parse_numbers(line: str) -> list[float] | None:
    try:
        return (
            [float(field) for field in line.split(",")]
            if set(line) <= set("0123456789+-.eE, ")
            else None
        )
    except ValueError:
        return None


def read_points(folder: str, table: str, dim: int, keep=lambda row: True) -> Points:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for row in rows:
        row["id"] = row.get("center_rank", next(iter(row.values())))
        row["at"] = (
            _parse_numbers(row["raw_line"])
            if "raw_line" in row
            else row.get("coords", row.get("embedding"))
        )
    complete_rows = (
        row
        for row in rows
        if row["at"] and len(row["at"]) == dim and None not in row["at"]
    )
    valid_rows = (
        row for row in complete_rows if all(map(math.isfinite, row["at"])) and keep(row)
    )
    rows = sorted(valid_rows, key=lambda row: row["id"])
    return Points(
        rows,
        [row["id"] for row in rows],
        np.array([row["at"] for row in rows]).reshape(-1, dim),
    )


def read_weighted_points(folder: str) -> Points:
    return read_points(
        folder, "weighted_points", 3, keep=lambda row: (row["weight"] or 0) > 0
    )


def read_purchases(folder: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/retail_rows.parquet").to_pylist()
    return [
        row
        for row in rows
        if (row["quantity"] or 0) > 0
        and None not in (row["product_id"], row["customer_id"])
    ]


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return sum(
            np.subtract.outer(left[:, axis], right[:, axis]) ** 2
            for axis in range(left.shape[1])
        )


def _split_into_blocks(points: np.ndarray, n_targets: int) -> list[np.ndarray]:
    return np.array_split(points, 1 + len(points) * n_targets // 100_000)


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest center, breaking ties by lowest index."""
    matrices = (
        squared(block, centers) for block in _split_into_blocks(points, len(centers))
    )
    labels, min_sq_distances = zip(
        *((matrix.argmin(axis=1), matrix.min(axis=1)) for matrix in matrices)
    )
    return np.concatenate(labels), np.sqrt(np.concatenate(min_sq_distances))


def objective(points: np.ndarray, centers: np.ndarray, z: int) -> float | None:
    return (
        sorted(nearest(points, centers)[1], reverse=True)[z]
        if z < len(points)
        else None
    )


def farthest_first(points: np.ndarray, n: int) -> list[int]:
    selected = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(selected) < n and min_sq_distances.max() > 0:
        selected.append(int(min_sq_distances.argmax()))
        min_sq_distances = np.minimum(
            min_sq_distances, squared(points, points[selected[-1:]])[:, 0]
        )
    return selected


def traversal_radius(points: np.ndarray, n: int) -> float:
    return objective(points, points[farthest_first(points, n)], 0)


def shrink(
    points: np.ndarray, n: int, weights=None
) -> tuple[list[int], list[int], list[float]]:
    """Return the indices of the farthest-first centers, with each cluster's total weight and radius."""
    weights = np.ones(len(points), int) if weights is None else np.array(weights)
    selected = farthest_first(points, n)
    labels, distances = nearest(points, points[selected])
    masks = [labels == rank for rank in range(len(selected))]
    return (
        selected,
        [weights[mask].sum() for mask in masks],
        [distances[mask].max() for mask in masks],
    )


def coreset(points: Points, n_buckets: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and weights of the coreset points, ordered by bucket and then by selection order."""
    indices, weights = [], []
    for bucket_indices in points.groups(lambda row: row["id"] % n_buckets).values():
        selected, cluster_weights, _ = shrink(points.at[bucket_indices], n)
        indices += list(bucket_indices[selected])
        weights += cluster_weights
    return np.array(indices), np.array(weights)


def ball_weights(
    centers: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    blocks = _split_into_blocks(centers, len(points))
    return np.concatenate(
        [(np.sqrt(squared(block, points)) <= radius) @ weights for block in blocks]
    )


def greedy_cover(
    points,
    weights,
    k: int,
    ball_radius: float,
    cover_radius: float,
    candidates: str = "uncovered",
) -> list[tuple]:
    """Select centers greedily, returning (index, ball weight, covered weight, remaining weight) for each."""
    weights = np.array(weights)
    uncovered = np.ones(len(points), bool)
    steps = []
    while len(steps) < k and uncovered.any():
        candidate_indices = np.flatnonzero(uncovered | (candidates == "all"))
        totals = ball_weights(
            points[candidate_indices],
            points[uncovered],
            weights[uncovered],
            ball_radius,
        )
        center_index = int(candidate_indices[totals.argmax()])
        covered = uncovered & (
            nearest(points, points[[center_index]])[1] <= cover_radius
        )
        uncovered &= ~covered
        steps.append(
            (
                center_index,
                totals.max(),
                weights[covered].sum(),
                weights[uncovered].sum(),
            )
        )
    return steps


def half_closest_pair(points: np.ndarray) -> float:
    sq_distances = squared(points, points)[np.triu_indices(len(points), 1)]
    return math.sqrt(sq_distances.min()) / 2 if len(sq_distances) else 0.0


class KCenterSolution(NamedTuple):
    picks: list[int]
    initial_guess: float
    final_guess: float
    n_guesses: int
    uncovered_weight: int


def kcenter(
    points: np.ndarray,
    weights,
    k: int,
    z: int,
    alpha: int = 0,
    candidates: str = "uncovered",
) -> KCenterSolution:
    weights = np.ones(len(points), int) if weights is None else weights
    distinct = np.array(list(dict.fromkeys(map(tuple, points))))
    radii = [half_closest_pair(points[: k + z + 1])]
    while True:
        steps = greedy_cover(
            points,
            weights,
            k,
            (1 + 2 * alpha) * radii[-1],
            (3 + 4 * alpha) * radii[-1],
            candidates,
        )
        if steps[-1][3] <= z:
            return KCenterSolution(
                [step[0] for step in steps],
                radii[0],
                radii[-1],
                len(radii),
                steps[-1][3],
            )
        radii.append(2 * radii[-1] or half_closest_pair(distinct[: k + z + 1]))


def coreset_kcenter(
    points: Points, k: int, z: int, n_buckets: int
) -> tuple[KCenterSolution, int]:
    """Solve k-center on a coreset. Return the solution, with indices into ``points``, and the coreset size."""
    indices, weights = coreset(points, n_buckets, k + z + 1)
    solution = kcenter(points.at[indices], weights, k, z, alpha=2)
    return solution._replace(picks=list(indices[solution.picks])), len(indices)


def optimum_is_at_least(points: np.ndarray, k: int, z: int, radius: float) -> bool:
    """Return True if ``radius`` is a provable lower bound for ``k`` input points as centers and ``z`` outliers.

    With all points as candidates, the greedy cover succeeds at any radius at or above the optimum,
    so a failure proves the bound.
    """
    return (
        not radius
        or greedy_cover(
            points, np.ones(len(points), int), k, radius, 3 * radius, "all"
        )[-1][3]
        > z
    )


def local_search_trimmed_cost(points: np.ndarray, k: int, z: int) -> float:
    """Return the trimmed cost after repeatedly swapping each of ``k`` centers for the best sampled input point."""
    sq_distances = squared(points[:: 1 + len(points) // 300], points)
    selected, n_inliers = [0] * k, len(points) - z
    for i in list(range(k)) * 3:
        min_to_others = sq_distances[selected[:i] + selected[i + 1 :]].min(axis=0)
        costs = np.partition(
            np.minimum(sq_distances, min_to_others), n_inliers - 1, axis=1
        )[:, :n_inliers].sum(axis=1)
        selected[i] = costs.argmin()
    return costs.min()


def enclosing_radius_lower_bound(points: np.ndarray, n_steps: int = 3000) -> float:
    """Return a close lower bound on the radius of the minimum enclosing circle.

    Repeatedly select the point farthest from the running mean, then take the RMS distance of the
    selected points from their mean.
    """
    selected, centroid = [], points[0]
    for step in range(1, n_steps + 1):
        selected.append(points[squared(points, centroid[None]).argmax()])
        centroid = centroid + (selected[-1] - centroid) / step
    return math.sqrt(squared(np.array(selected), centroid[None]).mean())
