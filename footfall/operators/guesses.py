"""Generate radius guesses for a k-center search and prune those that are provably infeasible."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.arrays import (
    distance_matrix,
    squared_norms,
    to_matrix,
    with_columns,
)
from footfall.functions.keys import keys_not_null
from footfall.functions.vectors import euclidean
from footfall.operators.greedy import Cover
from footfall.operators.neighbours import approx_nearest_neighbours
from footfall.operators.points import merge_locations
from footfall.operators.proximity import join_within_radius
from footfall.operators.traversal import summarize
from footfall.plans import ranking
from footfall.plans.parallel import MAX_CONCURRENT_JOBS
from footfall.plans.scratch import materialize

# Number of points in the summary used to prove that a guess is infeasible.
PROOF_POINTS = 1024
# Distinct locations can be closer than this, but their computed distance then underflows to 0.
_MIN_DISTANCE = math.sqrt(math.ulp(0.0))


def half_min_pairwise_distance(locations: np.ndarray) -> float | None:
    """Return half the minimum distance between two rows, or ``None`` if there are fewer than two.

    Rows are sorted along their widest axis and compared at increasing lags, until the gap on that
    axis alone is at least the minimum distance found so far.
    """
    if len(locations) < 2:
        return None
    axis = np.argmax(locations.max(axis=0) / 2 - locations.min(axis=0) / 2)
    sorted_locations = locations[np.argsort(locations[:, axis])]
    min_sq_distance = np.inf
    for lag in range(1, len(sorted_locations)):
        offsets = sorted_locations[lag:] - sorted_locations[:-lag]
        if squared_norms(offsets[:, [axis]]).min() >= min_sq_distance:
            break
        min_sq_distance = min(min_sq_distance, squared_norms(offsets).min())
    return math.sqrt(min_sq_distance) / 2


def compute_radius_lower_bound(points: DataFrame, dim: int, n: int) -> float | None:
    """Compute :func:`half_min_pairwise_distance` of the first ``n`` points by ``point_id``, for any ``n``.

    If ``n`` is too large to rank in one task, approximate nearest neighbours give an upper bound on
    the distance, and a join within that bound finds the exact value.
    """
    unweighted_points = points.select("point_id", "coords")
    if n <= ranking.TASK_TOP_ROWS:
        return half_min_pairwise_distance(
            to_matrix(
                ranking.first_rows(unweighted_points, ["point_id"], n).toArrow()[
                    "coords"
                ],
                dim,
            )
        )
    first_points = materialize(
        ranking.top_rows(unweighted_points, ["point_id"], n, "place").drop("place")
    )
    (min_distance,) = (
        approx_nearest_neighbours(first_points, dim, n_curves=1)
        .agg(F.min("distance"))
        .first()
    )
    if min_distance and math.isfinite(min_distance):
        pairs = join_within_radius(
            first_points, first_points, dim, min_distance, n, n
        ).filter("probe_id < point_id")
        (min_distance,) = pairs.agg(
            F.min(euclidean("probe_coords", "coords", dim))
        ).first()
    return None if min_distance is None else min_distance / 2


class RadiusGuess(NamedTuple):
    """One search iteration: its 1-based number, its radius and the cover that tests it."""

    number: int
    radius: float
    cover: Cover


def radius_guesses(
    first: float, fallback: Callable[[], float | None]
) -> Iterator[float]:
    """Yield ``first``, then keep doubling. A first guess of 0 cannot grow, so continue from ``fallback``."""
    radius = first
    if not radius:
        yield 0.0
        radius = fallback() or _MIN_DISTANCE
    while True:
        yield radius
        radius *= 2


def initial_radii(
    points: DataFrame, dim: int, k: int, z: int, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_points``, initial radius guess, and the fallback used if that guess is 0.

    ``initial_guess`` is half the minimum distance among the group's first ``k + z + 1`` points, two
    of which must share a center. ``fallback_guess`` is computed the same way over distinct locations.
    """
    n_first = k + z + 1
    keyed_points = points.select(*by, "point_id", "coords").filter(keys_not_null(by))

    def group_first_points(df: DataFrame) -> GroupedData:
        return (
            ranking.top_per_group(df, by, ["point_id"], n_first, "_place")
            .select(*by, "coords")
            .groupBy(*by)
        )

    def compute_guesses(first_points: pa.Table, first_sites: pa.Table) -> pa.Table:
        return with_columns(
            first_points.select(by).slice(0, 1),
            initial_guess=half_min_pairwise_distance(
                to_matrix(first_points["coords"], dim)
            )
            or 0.0,
            fallback_guess=pa.array(
                [half_min_pairwise_distance(to_matrix(first_sites["coords"], dim))],
                pa.float64(),
            ),
        )

    group_counts = keyed_points.groupBy(*by).agg(F.expr("count(*) AS n_points"))
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in group_counts.dtypes[:-1]
    )
    # toDF gives the right side new column IDs; Spark cannot cogroup a DataFrame with itself otherwise.
    sites = merge_locations(keyed_points.toDF(*keyed_points.columns), dim, by)
    cogrouped = group_first_points(keyed_points).cogroup(group_first_points(sites))
    return group_counts.join(
        cogrouped.applyInArrow(
            compute_guesses,
            f"{key_schema}, initial_guess double, fallback_guess double",
        ),
        list(by),
    )


class GuessPruner:
    """Use a small summary to decide which radius guesses need a full pass over the data.

    A search starts far below its final radius. Provably infeasible guesses still count as
    iterations, but require no pass over the data.
    """

    def __init__(self, points: DataFrame, dim: int, k: int, z: int):
        summary = summarize(points, dim, PROOF_POINTS).toArrow()
        locations = to_matrix(summary["coords"], dim)
        cluster_radii = summary["cluster_radius"].to_numpy()
        self.k, self.z = k, z
        self.weights = summary["weight"].to_numpy()
        self.apart = np.minimum(distance_matrix(locations), 1e150) * (1 - 1e-9)
        self.cluster_gaps = self.apart - (cluster_radii[:, None] + cluster_radii)

    def next_to_run(self, guesses: Iterator[RadiusGuess]) -> list[RadiusGuess]:
        """Return the next batch of unpruned guesses, stopping after the first that succeeds on the summary."""
        batch = []
        unpruned = (
            guess for guess in guesses if not self.rules_out(guess.cover.cover_radius)
        )
        for guess in islice(unpruned, MAX_CONCURRENT_JOBS):
            batch.append(guess)
            _, _, uncovered_weight = guess.cover.of_matrix(
                self.apart, self.weights, self.k
            )
            if uncovered_weight <= self.z:
                break
        return batch

    def rules_out(self, cover_radius: float) -> bool:
        """Return True only if ``k`` balls of this radius must leave over ``z`` uncovered. False is inconclusive."""
        # A ball only intersects clusters near its center's cluster, and cannot cover points over a diameter apart.
        return self._strands_too_much(
            self.cluster_gaps <= cover_radius, self.weights
        ) or (
            self._strands_too_much(
                self.apart <= 2 * cover_radius, np.ones_like(self.weights)
            )
        )

    def _strands_too_much(self, adjacency: np.ndarray, weights: np.ndarray) -> bool:
        """Check whether a packing lower bound on the uncovered weight exceeds ``z``.

        Weight is packed so that no ball covers more than ``capacity``, so ``k`` balls cover at most
        ``k * capacity`` of it.
        """
        clusters_by_degree = np.argsort(adjacency.sum(axis=1))
        capacity = self.z + 1
        while capacity:
            ball_weights = np.zeros(len(weights), np.int64)
            is_blocked = np.zeros(len(weights), bool)
            packed_weight = 0
            for cluster in clusters_by_degree:
                if is_blocked[cluster]:
                    continue
                balls = np.flatnonzero(adjacency[cluster])
                added_weight = min(
                    weights[cluster], capacity - ball_weights[balls].max()
                )
                ball_weights[balls] += added_weight
                is_blocked |= adjacency[balls[ball_weights[balls] == capacity]].any(
                    axis=0
                )
                packed_weight += added_weight
                if packed_weight - self.k * capacity > self.z:
                    return True
            capacity //= 2
        return False
