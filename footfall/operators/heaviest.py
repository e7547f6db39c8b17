"""Exact search for maximum-weight balls, without enumerating every pair of nearby points.

The search is a branch and bound over grid cells. Each cell of candidates gets an upper bound
(``most``) on the weight of a ball around any of its points, and a lower bound (``least``) on the
weight of the ball around its lowest-id point. Cells that cannot contain a maximum are pruned, the
others are subdivided, and exact weights are computed only for the remaining candidates.

Balls rank by weight descending, then ``point_id``. A ball that outranks all others near enough to
affect it is selected by a greedy cover regardless of other selections, so one search can return many.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import (
    min_squared_box_distance,
    max_squared_box_distance,
    to_matrix,
)
from footfall.functions.grid import cell_column_names, grid_cell_columns
from footfall.functions.vectors import (
    coordinate_exprs,
    bounding_box,
    min_squared_box_distance_sql,
    coordinate_literals,
    double_literal,
)
from footfall.operators.points import Sites, earliest_point_aggs
from footfall.operators.weighing import as_boxes, compute_weight_bounds
from footfall.plans.bounded import lookup_join, union_all
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import materialize, materialize_with_count

# Compute exact weights once the candidate count or the worst-case pair count is within these limits.
EXACT_CANDIDATES = 2_000
EXACT_PAIRS = 5_000_000_000
# Each search level divides the cell side length by this factor, starting from the radius.
CELL_SPLIT = 8
MAX_LEVELS = 12
# Below this average number of candidates per cell, cell bounds are no cheaper than exact weights.
MIN_POINTS_PER_CELL = 2
# Maximum number of top regions collected to the driver; all others rank below them.
LISTED_REGIONS = 1000


class Ball(NamedTuple):
    """A center and the total weight within the search radius of it."""

    point_id: int
    coords: list[float]
    weight: int

    @property
    def rank(self) -> tuple[int, int]:
        """Sort key that orders by weight descending, then by ``point_id``."""
        return -self.weight, self.point_id


class _Regions(NamedTuple):
    """The top-ranked cell of each region, in rank order.

    ``low`` and ``high`` are the bounding box of the whole region, and ``assured`` is its largest
    lower bound (``least``).
    """

    point_id: np.ndarray
    most: np.ndarray
    least: np.ndarray
    assured: np.ndarray
    coords: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def ball(self, index: int) -> Ball:
        return Ball(
            int(self.point_id[index]),
            self.coords[index].tolist(),
            int(self.most[index]),
        )

    def within(self, index: int, reach: float) -> np.ndarray:
        """Return a mask of the regions whose best point is within ``reach`` of region ``index``."""
        return (
            np.sqrt(
                min_squared_box_distance(self.low[index], self.high[index], self.coords)
            )
            <= reach
        )


@dataclass(frozen=True)
class BallSearch:
    """A search for maximum-weight balls of a fixed ``radius``.

    Selecting a ball can reduce the weight of balls centered within ``influence`` of its center, and
    excludes the candidates within ``exclusion``. Balls with a weight below ``floor`` are ignored.
    """

    dim: int
    radius: float
    influence: float = 0.0
    exclusion: float = 0.0
    floor: int = 0

    def leading(
        self, candidates: Sites, sources: Sites, n: int
    ) -> tuple[list[Ball], Ball | None]:
        """Return up to ``n`` balls that no nearby ball outranks, starting with the global maximum.

        Also returns an upper bound: once those balls are selected, no remaining ball outranks it.
        The bound is ``None`` if no candidates remain.
        """
        regions = self._search(candidates, sources, n)
        selected, upper_bound = [], None
        has_conflict, is_excluded = np.zeros((2, len(regions.most)), bool)
        # In rank order, a ball can be selected if its weight is exact and no higher-ranked region is near it.
        for index in range(len(regions.most)):
            if is_excluded[index]:
                continue
            if (
                len(selected) < n
                and not has_conflict[index]
                and regions.least[index] == regions.most[index]
            ):
                selected.append(regions.ball(index))
                max_squared_dists = max_squared_box_distance(
                    regions.low, regions.high, regions.coords[index]
                )
                is_excluded |= np.sqrt(max_squared_dists) <= self.exclusion
            if not is_excluded[index]:
                upper_bound = upper_bound or regions.ball(index)
            has_conflict |= regions.within(index, self.influence)
        if upper_bound is None and len(regions.most) == LISTED_REGIONS:
            upper_bound = regions.ball(-1)
        return selected, upper_bound

    def _search(self, candidates: Sites, sources: Sites, n: int) -> _Regions:
        dim, cell_size = self.dim, self.radius
        remaining = candidates.rows
        n_remaining = candidates.n_rows
        pruned_cells = []
        for _ in range(MAX_LEVELS):
            if (
                n_remaining <= EXACT_CANDIDATES
                or n_remaining * sources.n_rows <= EXACT_PAIRS
            ):
                break
            cell_size /= CELL_SPLIT
            cell_columns = grid_cell_columns("coords", dim, cell_size)
            box_aggs = bounding_box("coords", "coords", dim)
            probes, n_cells = materialize_with_count(
                remaining.groupBy(*cell_columns).agg(
                    *earliest_point_aggs(dim), *box_aggs
                )
            )
            if n_cells * MIN_POINTS_PER_CELL > n_remaining:
                break
            cell_weights = sources.rows.groupBy(*cell_columns).agg(
                F.expr("sum(weight) AS weight"), *box_aggs
            )
            cell_weights = cell_weights.repartition(parallelism(cell_weights), "low")
            cells = materialize(
                compute_weight_bounds(
                    probes, n_cells, cell_weights, dim, self.radius, cell_size
                )
            )
            needs_refinement = self._may_win(
                self._best_regions([*pruned_cells, cells]), n
            )
            pruned_cells.append(cells.filter(~needs_refinement))
            active_cells = cells.filter(needs_refinement).select(*cell_columns)
            active_candidates = lookup_join(
                remaining.select("*", *cell_columns),
                active_cells,
                n_cells,
                cell_column_names(dim),
                "semi",
            )
            remaining, n_remaining = materialize_with_count(
                active_candidates.select("point_id", "coords")
            )
        exact_weights = compute_weight_bounds(
            as_boxes(remaining), n_remaining, as_boxes(sources.rows), dim, self.radius
        )
        return self._best_regions([*pruned_cells, exact_weights])

    def _best_regions(self, cells: list[DataFrame]) -> _Regions:
        table = (
            union_all(cells)
            .filter(f"most >= {self.floor}L")
            .groupBy(*grid_cell_columns("coords", self.dim, self.radius / 2))
            .agg(
                F.expr(
                    "min(struct(-most AS lightness, point_id, least, coords)) AS best"
                ),
                F.expr("max(least) AS assured"),
                *bounding_box("low", "high", self.dim),
            )
            .selectExpr("best.*", "-best.lightness AS most", "assured", "low", "high")
            .orderBy("lightness", "point_id")
            .limit(LISTED_REGIONS)
            .toArrow()
        )
        return _Regions(
            *(
                table[name].to_numpy()
                for name in ("point_id", "most", "least", "assured")
            ),
            *(to_matrix(table[name], self.dim) for name in ("coords", "low", "high")),
        )

    def _may_win(self, regions: _Regions, n: int) -> Column:
        """Build a predicate for inexact cells that may reach the best lower bound, globally or at a nearby peak."""
        thresholds = [f"{regions.assured.max(initial=self.floor)}L"]
        is_suppressed = np.zeros(len(regions.most), bool)
        for index in np.argsort(-regions.assured, kind="stable"):
            if not is_suppressed[index] and len(thresholds) <= n:
                peak_coords = coordinate_literals(regions.coords[index])
                squared_dist_sql = min_squared_box_distance_sql(
                    (
                        coordinate_exprs("low", self.dim),
                        coordinate_exprs("high", self.dim),
                    ),
                    (peak_coords, peak_coords),
                )
                thresholds.append(
                    f"if(sqrt({squared_dist_sql}) <= {double_literal(self.influence)}, {regions.assured[index]}L, NULL)"
                )
            is_suppressed |= regions.within(index, self.influence)
        return F.expr(
            f"most > least AND most >= array_min(array({', '.join(thresholds)}))"
        )
