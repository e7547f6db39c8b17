"""Prune the search space for the maximum-weight ball before shuffling any points.

The total weight within range of a grid cell is an upper bound for any ball centered in it. A cell is a
candidate (``is_open``) if that bound is at least the weight of some actual ball. Only candidate cells can
contain the best center, and only they and their neighbours can contain the points of its ball.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.grid import (
    grid_cell_columns,
    join_key_names,
    explode_neighbor_keys,
    with_cell_key,
)
from footfall.functions.vectors import bounding_box, double_literal
from footfall.operators.points import Sites
from footfall.operators.weighing import as_boxes, compute_weight_bounds
from footfall.plans.bounded import lookup_join
from footfall.plans.parallel import map_concurrently
from footfall.plans.ranking import first_rows, top_rows
from footfall.plans.scratch import materialize, materialize_with_count

# Allowed cell side lengths, in multiples of the radius. At 2 or more, a ball only extends into adjacent cells.
CELL_RADII = (2, 4, 8, 16)
# The lower bound comes from TRIAL_BALLS balls centered in the top TRIAL_CELLS cells.
TRIAL_BALLS = 256
TRIAL_CELLS = 8


class Shortlist(NamedTuple):
    """A lower bound on the maximum ball weight for a radius, and the points that ball may contain.

    Only points flagged ``is_open`` can be its center. If ``points`` is ``None``, nothing was pruned.
    """

    radius: float
    floor: int
    points: DataFrame | None = None


def build_shortlists(
    points: Sites, dim: int, radii: Sequence[float]
) -> list[Shortlist]:
    """Shortlist candidates for the maximum-weight ball at each radius, including ties. Expects at least one point."""
    if _has_id_at_multiple_locations(points.rows, dim):
        return [Shortlist(radius, floor=0) for radius in radii]
    return list(
        map_concurrently(
            points.rows.sparkSession,
            lambda radius: _prune_candidates(points, dim, radius),
            radii,
        )
    )


def _has_id_at_multiple_locations(points: DataFrame, dim: int) -> bool:
    """Check whether any id occurs at multiple locations.

    The search sums ball weights by id, so no single cell gives an upper bound for such an id.
    """
    by_id = points.groupBy("point_id")
    # Avoid shuffling coordinates unless there are duplicate ids.
    if by_id.count().filter("count > 1").isEmpty():
        return False
    return (
        not by_id.agg(*bounding_box("coords", "coords", dim))
        .filter("low != high")
        .isEmpty()
    )


def _prune_candidates(points: Sites, dim: int, radius: float) -> Shortlist:
    join_keys = join_key_names(dim)
    cell_side = _cell_side_sql(points, dim, radius)
    replicated_points = explode_neighbor_keys(
        points.rows, "coords", dim, cell_side, double_literal(radius)
    )
    cells = materialize(
        replicated_points.groupBy(*join_keys).agg(
            F.expr("sum(weight) AS most"), F.expr("count(*) AS n")
        )
    )
    lower_bound = _ball_weight_lower_bound(points, cells, dim, radius, cell_side)
    is_candidate = f"most >= {lower_bound}L"
    n_candidate_cells, candidate_fraction = cells.selectExpr(
        f"count_if({is_candidate})", f"sum(if({is_candidate}, n, 0)) / sum(n)"
    ).first()
    # The lookup join is not worth its cost if the cells contain most of the points or outnumber them.
    if (
        candidate_fraction > 0.5
        or n_candidate_cells * 3 ** len(join_keys) > points.n_rows
    ):
        return Shortlist(radius, lower_bound)
    return Shortlist(
        radius,
        lower_bound,
        _points_in_neighbouring_cells(
            cells.filter(is_candidate), points, dim, cell_side
        ),
    )


def _cell_side_sql(points: Sites, dim: int, radius: float) -> str:
    """Return SQL for the smallest cell side that yields at most one partial aggregate per two points.

    Falls back to the largest side if none qualifies.
    """
    n_axes = len(join_key_names(dim))
    partial_agg_keys = (
        F.xxhash64("task", *grid_cell_columns("coords", n_axes, scale * radius))
        for scale in CELL_RADII
    )
    counts = (
        points.rows.withColumn("task", F.spark_partition_id())
        .agg(*map(F.approx_count_distinct, partial_agg_keys))
        .first()
    )
    # Along each axis, a point is within range of 1 + 2 / scale cells on average.
    valid_scales = (
        scale
        for scale, n in zip(CELL_RADII, counts)
        if 2 * n * (1 + 2 / scale) ** n_axes <= points.n_rows
    )
    return double_literal(next(valid_scales, CELL_RADII[-1]) * radius)


def _ball_weight_lower_bound(
    points: Sites, cells: DataFrame, dim: int, radius: float, cell_side: str
) -> int:
    """Compute a lower bound on the maximum ball weight, using the heaviest points in the top cells as centers."""
    top_cells = first_rows(cells, [F.desc("most"), *join_key_names(dim)], TRIAL_CELLS)
    nearby_points = materialize(
        _points_in_neighbouring_cells(top_cells, points, dim, cell_side)
    )
    centers = top_rows(
        nearby_points,
        [F.desc("is_open"), F.desc("weight"), F.xxhash64("point_id")],
        TRIAL_BALLS,
        "trial",
    )
    # Ball weights are aggregated by id, so assign unique ids to avoid double-counting duplicate rows.
    trials = as_boxes(centers.selectExpr("trial AS point_id", "coords"))
    return (
        compute_weight_bounds(trials, TRIAL_BALLS, as_boxes(nearby_points), dim, radius)
        .agg(F.max("least"))
        .first()[0]
        or 0
    )


def _points_in_neighbouring_cells(
    candidate_cells: DataFrame, points: Sites, dim: int, cell_side: str
) -> DataFrame:
    """Return the points in ``candidate_cells`` (flagged ``is_open``) and in their adjacent cells."""
    join_keys = join_key_names(dim)
    cells = candidate_cells.selectExpr(*join_keys, "true AS is_open")
    for key in join_keys:
        shifted_columns = {
            key: F.try_add(key, "step"),
            "is_open": F.expr("is_open AND step = 0"),
        }
        cells = cells.withColumn(
            "step", F.expr("explode(array(-1, 0, 1))")
        ).withColumns(shifted_columns)
    cells, n_cells = materialize_with_count(
        cells.groupBy(*join_keys).agg(F.expr("any(is_open) AS is_open"))
    )
    return lookup_join(
        with_cell_key(points.rows, "coords", dim, cell_side), cells, n_cells, join_keys
    ).drop(*join_keys)
