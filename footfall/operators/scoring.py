"""Score a set of centers, allowing some points to be excluded as outliers.

Points are ranked by ``distance`` descending, then ``point_id``. The first ``z`` are the outliers, and the
distance of the next point is the objective. Functions that take ``assigned`` expect the result of
:func:`footfall.operators.assignment.assign_nearest`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer, require_percent
from footfall.functions.arrays import rebatch, to_matrix
from footfall.functions.keys import keys_not_null
from footfall.functions.searches import CenterIndex
from footfall.functions.vectors import double_literal
from footfall.operators.assignment import assign_nearest, collect_centers
from footfall.plans.bounded import union_all
from footfall.plans.ranking import (
    nth_largest,
    nth_largest_per_group,
    top_per_group,
    top_rows,
    with_row_number,
)
from footfall.plans.scratch import materialize

# Number of points that a task scores against all plans at a time.
_SCORING_BLOCK_ROWS = 20_000


def outlier_sort_order(distance_column: str = "distance") -> list[Column | str]:
    """Return the sort order for selecting outliers: farthest first, with ties broken by ``point_id``."""
    return [F.desc(distance_column), "point_id"]


def objective(assigned: DataFrame, z: int) -> float | None:
    """Return the maximum distance after excluding ``z`` outliers, or ``None`` if no points remain."""
    require_integer("z", z, 0)
    farthest_inlier = nth_largest(assigned, "distance", "point_id", z)
    return farthest_inlier.distance if farthest_inlier else None


def flag_outliers(assigned: DataFrame, z: int) -> DataFrame:
    """Add ``is_outlier``, true for exactly ``z`` points, using the farthest inlier as the threshold."""
    require_integer("z", z, 0)
    farthest_inlier = nth_largest(assigned, "distance", "point_id", z)
    if farthest_inlier is None:
        return assigned.withColumn("is_outlier", F.lit(True))
    threshold = double_literal(farthest_inlier.distance)
    outlier_condition = f"if(point_id < {farthest_inlier.point_id}L, distance >= {threshold}, distance > {threshold})"
    return assigned.withColumn("is_outlier", F.expr(outlier_condition))


def rank_by_distance(assigned: DataFrame) -> DataFrame:
    """Assign each point a zero-based ``distance_rank``, farthest first."""
    return with_row_number(
        assigned.select("point_id", "distance"), outlier_sort_order(), "distance_rank"
    )


def objective_per_group(
    assigned: DataFrame, by: Sequence[str], outlier_percent: int
) -> DataFrame:
    """Compute ``n_points``, ``z`` and ``objective`` for each group, treating ``outlier_percent`` of it as outliers."""
    require_percent("outlier_percent", outlier_percent)
    n_outliers = F.expr(f"n_rows * {outlier_percent} div 100")
    scored = nth_largest_per_group(
        assigned.filter(keys_not_null(by)), by, "distance", "point_id", n_outliers
    )
    return scored.toDF(*by, "n_points", "z", "objective")


def estimated_objectives(
    assigned: DataFrame, per_mille: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Estimate the objective for each outlier rate in a single pass that shuffles only quantile sketches.

    Each estimate is an observed distance with a rank error of at most ``n_points / accuracy``.
    """
    rates_sql = ", ".join(f"{rate}L" for rate in per_mille)
    quantiles = [1 - rate / 1000 for rate in per_mille]
    return (
        assigned.agg(
            F.expr("count(*) AS n_points"),
            F.percentile_approx("distance", quantiles, accuracy).alias("estimates"),
        )
        .filter("n_points > 0")
        .selectExpr(
            "*", f"posexplode(array({rates_sql})) AS (index, outliers_per_mille)"
        )
        .selectExpr(
            "outliers_per_mille",
            "n_points",
            "n_points * outliers_per_mille div 1000 AS z",
            "estimates[index] AS estimated_objective",
        )
    )


def cluster_profile(
    points: DataFrame, centers: DataFrame, dim: int, z: int
) -> DataFrame:
    """Compute inlier and outlier counts and the maximum and mean inlier distance for each center."""
    clusters = (
        flag_outliers(assign_nearest(points, centers, dim), z)
        .groupBy("center_rank")
        .agg(
            F.expr("count_if(NOT is_outlier) AS n_kept"),
            F.expr("count_if(is_outlier) AS n_outliers"),
            F.expr("max(distance) FILTER (WHERE NOT is_outlier) AS cluster_radius"),
            F.expr("avg(distance) FILTER (WHERE NOT is_outlier) AS mean_distance"),
        )
    )
    profile = centers.select("center_rank").join(clusters, "center_rank", "left")
    return profile.fillna(0, ["n_kept", "n_outliers"])


def reassignment(
    points: DataFrame, current: DataFrame, proposed: DataFrame, dim: int
) -> DataFrame:
    """Summarize how points are reassigned from the current centers to the proposed ones, in a single scan."""
    current_assignments = assign_nearest(
        points.select("point_id", "coords"), current, dim
    ).selectExpr(
        "point_id",
        "coords",
        "center_rank AS current_rank",
        "squared_distance AS current_squared",
    )
    return (
        assign_nearest(current_assignments, proposed, dim)
        .groupBy("current_rank", F.expr("center_rank AS proposed_rank"))
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("count_if(squared_distance < current_squared) AS n_closer"),
            F.expr("sqrt(max(current_squared)) AS current_radius"),
            F.expr("max(distance) AS proposed_radius"),
        )
    )


def removal_impact(
    points: DataFrame, centers: DataFrame, dim: int, z: int
) -> DataFrame:
    """For each center, compute the reassigned point count and the objective if only that center were removed.

    Removing a center only reassigns its points to their second-nearest center. Each objective can
    therefore be derived from that center's ``z + 1`` largest second-nearest distances and the ``z + 1``
    largest distances overall, which avoids a separate scan per center.
    """
    require_integer("z", z, 0)
    assigned = assign_nearest(
        points.select("point_id", "coords"), centers, dim, runner_up=True
    )
    assigned = materialize(assigned.drop("coords", "distance"))
    farthest = top_rows(
        assigned, outlier_sort_order("squared_distance"), z + 1, "place"
    )
    farthest_subquery = farthest.agg(
        F.expr("collect_list(struct(center_rank, squared_distance))")
    ).scalar()
    reassigned_distances = (
        top_per_group(
            assigned,
            ["center_rank"],
            outlier_sort_order("runner_up_squared"),
            z + 1,
            "place",
        )
        .groupBy("center_rank")
        .agg(F.expr("collect_list(runner_up_squared) AS moving"))
    )
    unaffected_sql = (
        "filter(staying, point -> point.center_rank != center_rank).squared_distance"
    )
    return (
        centers.select("center_rank")
        .join(assigned.groupBy("center_rank").count(), "center_rank", "left")
        .join(reassigned_distances, "center_rank", "left")
        .withColumn("staying", farthest_subquery)
        .selectExpr(
            "center_rank",
            "coalesce(count, 0) AS n_moved",
            f"sqrt(get(sort_array(coalesce(moving, array()) || {unaffected_sql}, false), {z})) AS objective_without",
        )
    )


def farthest_points_per_plan(
    points: DataFrame, plans: DataFrame, dim: int, n: int
) -> DataFrame:
    """For each ``plan_name``, return the ``n`` points farthest from its centers, ranked from 0 in ``place``.

    All plans are scored in a single scan, and each block emits only its ``n`` farthest points per plan.
    If the combined plans are too large to send to every task, they are scored sequentially.
    """
    require_integer("n", n, 1)
    point_coords = points.select("point_id", "coords")
    local_centers = collect_centers(
        plans.select("plan_name", "center_rank", "coords"), dim
    )
    if local_centers is None:
        candidates = _farthest_scan_per_plan(point_coords, plans, dim, n)
    else:
        candidates = _farthest_single_scan(point_coords, local_centers, dim, n)
    farthest = top_per_group(
        candidates, ["plan_name"], outlier_sort_order("squared_distance"), n, "place"
    )
    return farthest.selectExpr(
        "plan_name",
        "place",
        "point_id",
        "center_rank",
        "sqrt(squared_distance) AS distance",
    )


def _farthest_single_scan(
    points: DataFrame, centers: pa.Table, dim: int, n: int
) -> DataFrame:
    ranks = centers["center_rank"].to_numpy()
    locations = to_matrix(centers["coords"], dim)
    rows_by_plan = {}
    for row, name in enumerate(centers["plan_name"].to_pylist()):
        rows_by_plan.setdefault(name, []).append(row)
    plans = [
        (name, ranks[rows], CenterIndex(locations[rows]))
        for name, rows in rows_by_plan.items()
    ]

    def score_blocks(batches):
        for block in rebatch(batches, _SCORING_BLOCK_ROWS):
            ids = block["point_id"].to_numpy()
            matrix = to_matrix(block["coords"], dim)
            kth = max(0, len(ids) - n)
            for name, plan_ranks, plan_centers in plans:
                labels, sq_distances, _ = plan_centers.nearest(matrix)
                farthest = np.flatnonzero(
                    sq_distances >= np.partition(sq_distances, kth)[kth]
                )
                farthest = farthest[
                    np.lexsort((ids[farthest], -sq_distances[farthest]))[:n]
                ]
                columns = {
                    "point_id": ids[farthest],
                    "center_rank": plan_ranks[labels[farthest]],
                    "squared_distance": sq_distances[farthest],
                }
                yield pa.record_batch({**columns, "plan_name": [name] * len(farthest)})

    schema = (
        "point_id bigint, center_rank bigint, squared_distance double, plan_name string"
    )
    return points.mapInArrow(score_blocks, schema)


def _farthest_scan_per_plan(
    points: DataFrame, plans: DataFrame, dim: int, n: int
) -> DataFrame:
    plan_results = []
    for (name,) in plans.select("plan_name").distinct().toLocalIterator():
        assigned = assign_nearest(points, plans.filter(F.col("plan_name") == name), dim)
        farthest = top_rows(
            assigned, outlier_sort_order("squared_distance"), n, "place"
        )
        plan_results.append(
            materialize(farthest.drop("place").withColumn("plan_name", F.lit(name)))
        )
    return union_all(plan_results)


def plan_objectives(
    points: DataFrame, plans: DataFrame, dim: int, outlier_counts: Sequence[int]
) -> DataFrame:
    """Return ``(plan_name, z, objective)`` for every combination of plan and outlier count."""
    for z in outlier_counts:
        require_integer("z", z, 0)
    farthest = farthest_points_per_plan(points, plans, dim, max(outlier_counts) + 1)
    z_values = F.explode(F.lit(list(outlier_counts)).cast("array<bigint>"))
    plan_z_pairs = plans.select("plan_name").distinct().withColumn("z", z_values)
    objectives = farthest.selectExpr("plan_name", "place AS z", "distance AS objective")
    return plan_z_pairs.join(objectives, ["plan_name", "z"], "left")
