"""Greedy cover for a fixed radius (Charikar, Khuller, Mount and Narasimhan, 2001).

Each of up to ``k`` iterations selects the candidate with the most uncovered weight within the ball
radius, then covers every point within the larger cover radius. Ties go to the earliest candidate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer, require_non_negative
from footfall.functions.arrays import (
    distance_matrix,
    squared_norms,
    to_matrix,
    with_columns,
)
from footfall.functions.searches import Boxes, sum_weights_within_radius
from footfall.functions.vectors import (
    coordinate_exprs,
    coordinate_literals,
    double_literal,
    squared_distance_sql,
)
from footfall.operators.heaviest import Ball, BallSearch
from footfall.operators.points import Sites, with_default_weights
from footfall.operators.shortlist import Shortlist, build_shortlists
from footfall.plans.bounded import create_local_df
from footfall.plans.parallel import apply_per_group, map_concurrently

# Centers are selected either from the uncovered points or from all points.
CANDIDATE_RULES = ("uncovered", "all")
# Maximum number of points in a single task's distance matrix (200 MB).
MATRIX_ROWS = 5_000
# Maximum total center coordinates in the filter that removes covered points from a materialized table.
MAX_FILTER_COORDINATES = 80


@dataclass(frozen=True)
class Cover:
    """The radii and the candidate rule of one greedy pass."""

    ball_radius: float
    cover_radius: float
    candidates: str = "uncovered"

    def __post_init__(self):
        if self.candidates not in CANDIDATE_RULES:
            raise ValueError(
                f"candidates must be one of {CANDIDATE_RULES}, not {self.candidates!r}"
            )

    @classmethod
    def for_guess(
        cls, radius: float, alpha: float = 0, candidates: str = "uncovered"
    ) -> "Cover":
        """Create the cover that tests a radius guess. ``alpha`` widens both radii to allow for coreset error."""
        require_non_negative("alpha", alpha)
        return cls((1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius, candidates)

    def of_matrix(
        self, distance: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[list, list, int]:
        """Return the center indices, their ball weights and the uncovered weight for a distance matrix."""
        in_ball = distance <= self.ball_radius
        return self._run(
            weights,
            k,
            lambda row: distance[row],
            lambda rows: np.einsum("i,ij->j", weights[rows], in_ball[rows]),
        )

    def of_locations(
        self, locations: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[list, list, int]:
        """Compute the same result as :meth:`of_matrix` using memory linear in the number of points."""
        points = Boxes(locations, locations)
        return self._run(
            weights,
            k,
            lambda row: np.sqrt(squared_norms(locations - locations[row])),
            lambda rows: sum_weights_within_radius(
                None, points, points.take(rows), weights[rows], self.ball_radius
            )[0],
        )

    def _run(
        self,
        weights: np.ndarray,
        k: int,
        distances_from: Callable,
        sum_ball_weights: Callable,
    ) -> tuple[list, list, int]:
        """Run the greedy loop. ``sum_ball_weights`` returns the weight the given rows add to each row's ball."""
        remaining_weights = weights.copy()
        ball_weights = sum_ball_weights(np.arange(len(remaining_weights)))
        center_indices = []
        selected_weights = []
        while len(center_indices) < k and remaining_weights.any():
            best_index = (
                ball_weights
                if self.candidates == "all"
                else ball_weights * (remaining_weights > 0)
            ).argmax()
            center_indices.append(best_index)
            selected_weights.append(ball_weights[best_index])
            covered = np.flatnonzero(
                (distances_from(best_index) <= self.cover_radius)
                & (remaining_weights > 0)
            )
            remaining_weights[covered] = 0
            uncovered = np.flatnonzero(remaining_weights)
            ball_weights = (
                sum_ball_weights(uncovered)
                if len(uncovered) < len(covered)
                else ball_weights - sum_ball_weights(covered)
            )
        return center_indices, selected_weights, int(remaining_weights.sum())

    def of_sites(self, sites: Sites, dim: int, k: int) -> list[Ball]:
        """Run the greedy cover on a table of any size and return the balls in selection order.

        A search may return balls out of order. Ball weights never increase, so sorting restores
        the order, and the position of any ball that outranks the search's upper bound is final.
        Uncovered points are rematerialized only once their count has halved or their filter is too large.
        """
        use_all_points = self.candidates == "all"
        search = BallSearch(
            dim,
            self.ball_radius,
            influence=(self.ball_radius + self.cover_radius) * (1 + 1e-9),
            exclusion=(
                (self.cover_radius - self.ball_radius) * (1 - 1e-9)
                if use_all_points
                else self.cover_radius
            ),
        )
        selected, n_finalized, uncovered = [], 0, sites
        n_materialized, n_filter_centers = sites.n_rows, 0
        while uncovered.n_rows:
            if uncovered.n_rows <= MATRIX_ROWS and not (use_all_points and selected):
                new_balls, upper_bound = (
                    self._in_one_task(uncovered, dim, k - n_finalized),
                    None,
                )
            else:
                new_balls, upper_bound = search.leading(
                    sites if use_all_points else uncovered, uncovered, k - n_finalized
                )
            selected = sorted(selected + new_balls, key=lambda ball: ball.rank)
            n_finalized = sum(
                upper_bound is None or ball.rank <= upper_bound.rank
                for ball in selected
            )
            if upper_bound is None or n_finalized >= k:
                break
            remaining = uncovered.rows.filter(
                self.first_covering(new_balls, dim).isNull()
            )
            n_filter_centers = n_filter_centers + len(new_balls)
            if (
                2 * uncovered.n_rows > n_materialized
                and n_filter_centers * dim <= MAX_FILTER_COORDINATES
            ):
                uncovered = Sites.counted(remaining)
            else:
                uncovered = Sites.stored(remaining)
                n_materialized = uncovered.n_rows
                n_filter_centers = 0
        return selected[:k]

    def _in_one_task(self, sites: Sites, dim: int, k: int) -> list[Ball]:
        def select_centers(table: pa.Table) -> pa.Table:
            table = table.sort_by("point_id")
            locations = to_matrix(table["coords"], dim)
            center_indices, weights, _ = self.of_matrix(
                distance_matrix(locations), table["weight"].to_numpy(), k
            )
            return with_columns(table.take(center_indices), weight=weights)

        centers = apply_per_group(
            sites.rows,
            [],
            select_centers,
            "point_id bigint, coords array<double>, weight bigint",
        )
        return [Ball(*row) for row in centers.collect()]

    def first_covering(self, balls: Sequence[Ball], dim: int) -> Column:
        """Return a column with the index of the first ball that covers each row's ``coords``, or null."""
        when_clauses = " ".join(
            f"WHEN sqrt({squared_distance_sql(coordinate_exprs('coords', dim), coordinate_literals(ball.coords))})"
            f" <= {double_literal(self.cover_radius)} THEN {index}"
            for index, ball in enumerate(balls)
        )
        return F.expr(f"CASE {when_clauses} END" if balls else "int(NULL)")

    def covered_weights(
        self, sites: Sites, balls: Sequence[Ball], dim: int
    ) -> list[int]:
        """Sum the weight covered by each ball, counting each point toward the first ball that covers it."""
        totals = dict(
            sites.rows.groupBy(self.first_covering(balls, dim).alias("ball"))
            .sum("weight")
            .collect()
        )
        return [totals.get(index, 0) for index in range(len(balls))]


def greedy_cover(
    points: DataFrame,
    dim: int,
    k: int,
    radius: float,
    alpha: float = 0,
    candidates: str = "uncovered",
) -> DataFrame:
    """Run the greedy cover for one radius and return each center with its ball, covered and uncovered weights."""
    require_integer("k", k, 1)
    require_non_negative("radius", radius)
    cover = Cover.for_guess(radius, alpha, candidates)
    sites = Sites.merged(points, dim)
    balls = cover.of_sites(sites, dim, k)
    rows, uncovered_weight = [], sites.weight
    for rank, (ball, covered_weight) in enumerate(
        zip(balls, cover.covered_weights(sites, balls, dim))
    ):
        uncovered_weight -= covered_weight
        rows.append((rank, *ball, covered_weight, uncovered_weight))
    schema = (
        "center_rank bigint, point_id bigint, coords array<double>, "
        "ball_weight bigint, covered_weight bigint, uncovered_weight bigint"
    )
    return create_local_df(points.sparkSession, rows, schema)


def heaviest_balls(points: DataFrame, dim: int, radii: Sequence[float]) -> DataFrame:
    """For each radius, return the center, weight and point count of the maximum-weight ball."""
    for radius in radii:
        require_non_negative("radius", radius)
    weighted_points = Sites.stored(
        with_default_weights(points).selectExpr(
            "point_id", "coords", "bigint(weight) AS weight"
        )
    )
    rows = []
    if weighted_points.n_rows and radii:
        best_balls = _find_heaviest_balls(weighted_points, dim, radii)
        membership_cols = (
            Cover(radius, radius).first_covering([ball], dim)
            for radius, ball in zip(radii, best_balls)
        )
        sizes = weighted_points.rows.agg(
            *(F.count(column) for column in membership_cols)
        ).first()
        rows = [
            (float(r), ball.point_id, ball.weight, size)
            for r, ball, size in zip(radii, best_balls, sizes)
        ]
    schema = "radius double, point_id bigint, ball_weight bigint, ball_size bigint"
    return create_local_df(points.sparkSession, rows, schema)


def _find_heaviest_balls(points: Sites, dim: int, radii: Sequence[float]) -> list[Ball]:
    """Find the maximum-weight ball for each radius. Radii with no pruning share one merged table of all points."""
    shortlists = build_shortlists(points, dim, radii)
    all_sites = (
        Sites.merged(points.rows, dim)
        if any(shortlist.points is None for shortlist in shortlists)
        else None
    )

    def search_shortlist(shortlist: Shortlist) -> Ball:
        candidates = sources = all_sites
        if shortlist.points is not None:
            sources = Sites.merged(shortlist.points, dim, by=["is_open"])
            candidates = Sites.counted(sources.rows.filter("is_open"))
        balls, _ = BallSearch(dim, shortlist.radius, floor=shortlist.floor).leading(
            candidates, sources, 1
        )
        return balls[0]

    return list(
        map_concurrently(points.rows.sparkSession, search_shortlist, shortlists)
    )
