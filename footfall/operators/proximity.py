"""Distance joins and aggregations. Balls are closed: a point exactly on the boundary is included.

Each join is an equi-join on grid cells followed by an exact distance filter. A side is broadcast if its
row count is small enough; otherwise both sides are shuffled and skewed cells are split into tiles.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import (
    require_group_columns,
    require_integer,
    require_non_negative,
)
from footfall.functions.grid import (
    cell_column_names,
    grid_cell_columns,
    join_key_names,
    explode_neighbor_keys,
    with_cell_key,
)
from footfall.functions.vectors import (
    bounding_box,
    euclidean,
    double_literal,
    map_coordinates,
    squared_euclidean,
)
from footfall.operators.points import merge_locations, with_default_weights
from footfall.operators.weighing import as_boxes, compute_weight_bounds
from footfall.plans.bounded import fits_broadcast, lookup_join, union_all
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from footfall.plans.skew import tiled_join, unordered_pairs

# A grid of level n has cells of side 4**n. The finest level also handles a radius of 0.
_FINEST_LEVEL = -15


def filter_valid_radius(probes: DataFrame) -> DataFrame:
    """Return the probes with a finite, non-negative ``radius``."""
    return probes.filter("radius >= 0 AND radius < double('inf')")


def _cell_side_for_diagonal(diagonal: float, dim: int) -> float:
    """Return a cell side length that keeps any two locations in a cell at most ``diagonal`` apart."""
    return diagonal / math.sqrt(dim) * (1 - 1e-6)


def join_within_radius(
    probes: DataFrame,
    points: DataFrame,
    dim: int,
    radius: float,
    n_probes: int | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Join probes to the points within a fixed ``radius``.

    The probes' ``point_id`` and ``coords`` are renamed to ``probe_id`` and ``probe_coords``.
    ``n_probes`` and ``n_points`` are upper bounds on the row counts, if known.
    """
    probes = probes.withColumnsRenamed(
        {"point_id": "probe_id", "coords": "probe_coords"}
    )
    join_keys = join_key_names(dim)
    can_broadcast_points = fits_broadcast(
        n_points, dim + len(points.columns) + len(join_keys)
    )
    can_broadcast_probes = fits_broadcast(
        n_probes, (dim + len(probes.columns) + len(join_keys)) * 3 ** len(join_keys)
    )
    # Smaller cells yield fewer candidate pairs; larger cells yield fewer probe replicas to shuffle.
    cell_side = double_literal(
        radius if can_broadcast_points or can_broadcast_probes else 2 * radius
    )
    if can_broadcast_points:
        probes = probes.repartition(parallelism(probes), "probe_id")
    keyed_probes = explode_neighbor_keys(
        probes, "probe_coords", dim, cell_side, double_literal(radius)
    )
    keyed_points = with_cell_key(points, "coords", dim, cell_side)
    if can_broadcast_points:
        candidates = keyed_probes.join(F.broadcast(keyed_points), join_keys)
    elif can_broadcast_probes:
        candidates = keyed_points.join(F.broadcast(keyed_probes), join_keys)
    else:
        candidates = tiled_join(keyed_probes, keyed_points, join_keys)
    return candidates.drop(*join_keys).filter(
        euclidean("probe_coords", "coords", dim) <= radius
    )


def radius_join(probes: DataFrame, points: DataFrame, dim: int) -> DataFrame:
    """Return ``(probe_id, point_id, distance)`` for all points within each probe's own ``radius``.

    Probes up to the median radius share a grid. Larger radii use separate grids, each four times as
    coarse as the previous one, so a few large radii do not coarsen the grid for the other probes.
    The coarsest levels are broadcast as long as they fit, so they add no shuffle either.
    """
    level_expr = F.expr(f"greatest(int(ceil((log2(radius) + 1) / 2)), {_FINEST_LEVEL})")
    # The exponent range of a double bounds the number of levels collected.
    level_counts = dict(probes.groupBy(level_expr).count().collect()) or {0: 0}
    levels = sorted(level_counts)
    median = levels[
        bisect_left(
            list(accumulate(level_counts[level] for level in levels)),
            sum(level_counts.values()) / 2,
        )
    ]
    levels = {level for level in levels if level >= median}
    probes_with_level = probes.selectExpr(
        "probe_id", "coords AS probe_coords", "radius"
    ).withColumn("_level", F.greatest(level_expr, F.lit(median)))
    join_keys = ["_level", *join_key_names(dim)]
    cell_side = "pow(4, _level)"

    def count_probes_from(min_level: int) -> int:
        return sum(
            n for level, n in level_counts.items() if max(level, median) >= min_level
        )

    def build_join_sides(selected_levels: set[int]) -> tuple[DataFrame, DataFrame]:
        replicated_points = points.select(
            "point_id",
            "coords",
            F.explode(F.lit(sorted(selected_levels))).alias("_level"),
        )
        keyed_probes = explode_neighbor_keys(
            probes_with_level.filter(F.col("_level").isin(selected_levels)),
            "probe_coords",
            dim,
            cell_side,
            "radius",
        )
        return with_cell_key(replicated_points, "coords", dim, cell_side), keyed_probes

    broadcast_levels = {
        level
        for level in levels
        if fits_broadcast(count_probes_from(level), (dim + 2) * 2 ** len(join_keys))
    }
    candidates = (
        [tiled_join(*build_join_sides(levels - broadcast_levels), join_keys)]
        if levels - broadcast_levels
        else []
    )
    if broadcast_levels:
        keyed_points, keyed_probes = build_join_sides(broadcast_levels)
        candidates.append(keyed_points.join(F.broadcast(keyed_probes), join_keys))
    return (
        union_all(candidates)
        .withColumn("distance", euclidean("probe_coords", "coords", dim))
        .filter("distance <= radius")
        .select("probe_id", "point_id", "distance")
    )


def pairwise_distances(points: DataFrame, dim: int, by: Sequence[str]) -> DataFrame:
    """Compute pairwise distances within each group, with one row per unordered pair.

    The output is inherently quadratic in the group size, so no other operator depends on
    it. Large groups are split into tiles that are computed by separate tasks.
    """
    require_group_columns(by)
    pairs = unordered_pairs(points.select(*by, "point_id", "coords"), by, "point_id")
    return pairs.withColumn(
        "squared_distance", squared_euclidean("one.coords", "other.coords", dim)
    ).selectExpr(
        *by,
        "least(one.point_id, other.point_id) AS left_id",
        "greatest(one.point_id, other.point_id) AS right_id",
        "squared_distance",
        "sqrt(squared_distance) AS distance",
    )


def ball_totals(
    centers: DataFrame,
    points: DataFrame,
    dim: int,
    radius: float,
    n_centers: int | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Compute ``ball_size`` and ``ball_weight`` for each ``(point_id, coords)`` center with a non-empty ball."""
    count_expr = "n_points" if "n_points" in points.columns else "1L AS n_points"
    weighted_points = with_default_weights(points).selectExpr(
        "point_id", "coords", "weight", count_expr
    )
    return (
        join_within_radius(
            centers.select("point_id", "coords"),
            weighted_points,
            dim,
            radius,
            n_centers,
            n_points,
        )
        .groupBy("probe_id")
        .agg(
            map_coordinates("first({})", "probe_coords", dim).alias("coords"),
            F.expr("sum(n_points) AS ball_size"),
            F.expr("sum(weight) AS ball_weight"),
        )
        .withColumnRenamed("probe_id", "point_id")
    )


def ball_weights(points: DataFrame, dim: int, radius: float) -> DataFrame:
    """Return ``(point_id, ball_size, ball_weight)`` for the ball around each point, including the point itself."""
    require_non_negative("radius", radius)
    sites, n_sites = materialize_with_count(merge_locations(points, dim))
    totals = ball_totals(sites, sites, dim, radius, n_sites, n_sites).drop("point_id")
    return lookup_join(
        points.select("point_id", "coords"), totals, n_sites, ["coords"], dim=dim
    ).drop("coords")


def estimated_ball_weights(
    points: DataFrame, dim: int, radius: float, slack: float
) -> DataFrame:
    """Estimate each point's ball weight, bounded by the exact weights at ``radius - slack`` and ``radius + slack``.

    Points are aggregated into cells of diagonal ``slack`` and ball weights are computed per cell, so
    the cost stops growing once all cells are occupied.
    """
    require_non_negative("radius", radius)
    require_non_negative("slack", slack)
    cell_columns = grid_cell_columns("coords", dim, _cell_side_for_diagonal(slack, dim))
    cells, n_cells = materialize_with_count(
        with_default_weights(points)
        .groupBy(*cell_columns)
        .agg(
            F.expr("min(point_id) AS point_id"),
            map_coordinates(
                "min({0}) + (max({0}) - min({0})) / 2", "coords", dim
            ).alias("coords"),
            F.expr("sum(weight) AS weight"),
        )
        .repartition(parallelism(points), "point_id")
    )
    totals = compute_weight_bounds(
        as_boxes(cells), n_cells, as_boxes(cells), dim, radius
    ).select(*cell_columns, "most")
    estimated = lookup_join(
        points.select("point_id", *cell_columns),
        totals,
        n_cells,
        cell_column_names(dim),
    )
    return estimated.selectExpr("point_id", "most AS estimated_weight")


def sparse_points(
    points: DataFrame, dim: int, radius: float, fewer_than: int
) -> DataFrame:
    """Return ``(point_id, n_neighbours)`` for points whose neighbour count within ``radius`` is below ``fewer_than``.

    All points in a cell of diagonal ``radius`` are neighbours, so dense cells are pruned by row count.
    Only the few points in the remaining cells are used as probes, which keeps the join linear.
    """
    require_non_negative("radius", radius)
    require_integer("fewer_than", fewer_than, 1)
    point_coords = points.select("point_id", "coords")
    keyed_points = point_coords.select(
        "*", *grid_cell_columns("coords", dim, _cell_side_for_diagonal(radius, dim))
    )
    sparse_cells, (n_cells, n_candidates) = materialize_with_metrics(
        keyed_points.groupBy(*cell_column_names(dim))
        .agg(F.expr("count(*) AS n"), *bounding_box("coords", "coords", dim))
        .filter(F.expr(f"n <= {fewer_than}") | (euclidean("low", "high", dim) > radius))
        .drop("low", "high"),
        "count(*)",
        "coalesce(sum(n), 0)",
    )
    candidates = lookup_join(
        keyed_points, sparse_cells, n_cells, cell_column_names(dim), "semi"
    )
    return (
        ball_totals(candidates, point_coords, dim, radius, n_centers=n_candidates)
        .selectExpr("point_id", "ball_size - 1 AS n_neighbours")
        .filter(f"n_neighbours < {fewer_than}")
    )


def uncovered_weight(
    points: DataFrame,
    probes: DataFrame,
    dim: int,
    allowance: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's weight not covered by any probe's ball, and whether it is within ``allowance``."""
    sites = materialize(merge_locations(points, dim, by))
    deduplicated_probes = materialize(
        probes.groupBy("coords").agg(
            F.expr("min(probe_id) AS probe_id"), F.expr("max(radius) AS radius")
        )
    )
    covered = (
        radius_join(deduplicated_probes, sites, dim)
        .selectExpr("point_id", "true AS covered")
        .distinct()
    )
    return (
        sites.join(covered, "point_id", "left")
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(weight), 0) AS total_weight"),
            F.expr(
                "coalesce(sum(weight) FILTER (WHERE covered IS NULL), 0) AS uncovered_weight"
            ),
        )
        .withColumn("within_allowance", F.col("uncovered_weight") <= allowance)
    )


def catchments(
    points: DataFrame, centers: DataFrame, dim: int, radius: float
) -> DataFrame:
    """Count the points within ``radius`` of each center, and how many of them no other center covers."""
    center_sites, n_center_sites = materialize_with_count(
        merge_locations(
            centers.selectExpr("center_rank AS point_id", "coords"), dim
        ).selectExpr("point_id", "coords", "n_points AS n_centers")
    )
    point_sites = merge_locations(points.select("point_id", "coords"), dim)
    site_coverage = (
        join_within_radius(
            center_sites, point_sites, dim, radius, n_probes=n_center_sites
        )
        .selectExpr(
            "probe_id",
            "n_points",
            "sum(n_centers) OVER (PARTITION BY point_id) AS n_reaching",
        )
        .groupBy(F.expr("probe_id AS point_id"))
        .agg(
            F.expr("sum(n_points) AS n_reached"),
            F.expr("sum(if(n_reaching = 1, n_points, 0)) AS n_exclusive"),
        )
    )
    center_coverage = lookup_join(
        centers,
        site_coverage.join(center_sites, "point_id"),
        n_center_sites,
        ["coords"],
        "left",
        dim,
    )
    return center_coverage.select("center_rank", "n_reached", "n_exclusive").fillna(0)
