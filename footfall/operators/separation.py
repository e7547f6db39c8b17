"""Cover all points at a given radius, using as many centers as needed."""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_non_negative
from footfall.functions.arrays import to_matrix
from footfall.functions.grid import cell_column_names, grid_cell_columns
from footfall.functions.searches import select_separated_rows
from footfall.operators.assignment import uncovered_points
from footfall.operators.points import earliest_point_aggs
from footfall.operators.proximity import join_within_radius
from footfall.plans.parallel import apply_per_group
from footfall.plans.scratch import materialize, materialize_with_count

# Maximum number of candidates in a tile, which is processed by a single task.
TILE_ROWS = 16_384
# Number of grid cells spanning the radius. Each iteration considers one point per cell.
CELLS_PER_RADIUS = 4

_SCHEMA = "point_id bigint, coords array<double>"


def separated_centers(points: DataFrame, dim: int, radius: float) -> DataFrame:
    """Select centers from ``points`` that are more than ``radius`` apart and cover every point within ``radius``.

    Each iteration selects centers in all spatial tiles in parallel, then drops one center of each pair that
    conflicts across a tile boundary. Covered points are removed and the tiles are shifted for the next iteration.
    """
    require_non_negative("radius", radius)

    def select_tile_centers(block: pa.Table) -> pa.Table:
        block = block.select(["point_id", "coords"]).sort_by("point_id")
        return block.take(
            select_separated_rows(
                to_matrix(block["coords"], dim), radius, block.num_rows
            )
        )

    uncovered = points.select("point_id", "coords")
    centers = uncovered.limit(0)
    for iteration in count():
        proposed = apply_per_group(
            _tiled_candidates(uncovered, dim, radius, iteration),
            cell_column_names(dim),
            select_tile_centers,
            _SCHEMA,
        )
        accepted = _drop_conflicting_centers(
            *materialize_with_count(proposed), dim, radius
        )
        uncovered, n_uncovered = materialize_with_count(
            uncovered_points(
                uncovered, accepted.toDF("center_rank", "coords"), dim, radius
            )
        )
        centers = centers.union(accepted)
        if not n_uncovered:
            return centers


def _tiled_candidates(
    points: DataFrame, dim: int, radius: float, iteration: int
) -> DataFrame:
    """Return the earliest point in each cell, keyed by its tile index on each axis."""
    cells_per_side = int(TILE_ROWS ** (1 / dim))
    offset = iteration * (cells_per_side // 3 + 1)
    return (
        points.groupBy(*grid_cell_columns("coords", dim, radius / CELLS_PER_RADIUS))
        .agg(*earliest_point_aggs(dim))
        .withColumns(
            {
                name: F.expr(f"floor(({name} + {offset}) / {cells_per_side})")
                for name in cell_column_names(dim)
            }
        )
    )


def _drop_conflicting_centers(
    proposed: DataFrame, n_proposed: int, dim: int, radius: float
) -> DataFrame:
    # Prioritize by hash to keep conflict chains short even when ids correlate with location.
    rejected = join_within_radius(
        proposed, proposed, dim, radius, n_proposed, n_proposed
    ).filter(
        "array(xxhash64(probe_id), probe_id) < array(xxhash64(point_id), point_id)"
    )
    return materialize(
        proposed.join(rejected.select("point_id"), "point_id", "left_anti")
    )
