"""Queries that evaluate site plans against pickup locations."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.outliers import write_clusters, write_trimmed
from footfall.operators import assignment, scoring
from footfall.operators.proximity import catchments
from footfall.operators.recentering import recenter
from footfall.plans.scratch import new_scratch_path
from footfall.queries.inputs import (
    PICKUP_DIM,
    PICKUPS_SQL,
    CURRENT_ASSIGNMENTS_SQL,
    PROPOSED_ASSIGNMENTS_SQL,
    valid_points_sql,
    nearest_center_sql,
    read_pickups,
    read_plan,
    read_plans,
    squared_distance_sql,
)

_DISTANCE_SQL = f"sqrt({squared_distance_sql('p', 'c', PICKUP_DIM)})"
_CURRENT_CENTERS_SQL = valid_points_sql(
    "center_plans", PICKUP_DIM, "plan_name = 'current'"
)
_PROPOSED_CENTERS_SQL = valid_points_sql(
    "center_plans", PICKUP_DIM, "plan_name = 'proposed'"
)
_STANDS_SQL = valid_points_sql("center_plans", PICKUP_DIM, "plan_name = 'stands'")
_ALL_PLAN_ASSIGNMENTS_SQL = nearest_center_sql(PICKUPS_SQL, "true")
_DISTANCE_RANK_SQL = "row_number() OVER (ORDER BY distance DESC, point_id) - 1"


def _assign_pickups_to_plan(
    spark: SparkSession, folder: str, plan_name: str
) -> DataFrame:
    return assignment.assign_nearest(
        read_pickups(spark, folder), read_plan(spark, folder, plan_name), PICKUP_DIM
    )


CATCHMENTS_SQL = f"""
    SELECT center_rank, count(point_id) AS n_reached, count(*) FILTER (n_reaching = 1) AS n_exclusive
    FROM {_STANDS_SQL} LEFT JOIN (
        SELECT center_rank, point_id, count(*) OVER (PARTITION BY point_id) AS n_reaching
        FROM {PICKUPS_SQL} p JOIN {_STANDS_SQL} c ON {_DISTANCE_SQL} <= 0.00225) USING (center_rank)
    GROUP BY 1"""


def center_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pickups within 0.00225 of each stand, and those covered by that stand only."""
    return catchments(
        read_pickups(spark, folder),
        read_plan(spark, folder, "stands"),
        PICKUP_DIM,
        radius=0.00225,
    )


NEAREST_CENTERS_SQL = (
    f"SELECT point_id, center_rank, distance FROM {CURRENT_ASSIGNMENTS_SQL}"
)


def assign_nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to its nearest current center and write the result partitioned by center."""
    path = new_scratch_path(spark, "clusters")
    clusters = write_clusters(
        read_pickups(spark, folder),
        read_plan(spark, folder, "current"),
        PICKUP_DIM,
        path,
    )
    return clusters.select("point_id", "center_rank", "distance")


CENTER_DISTANCES_SQL = f"SELECT point_id, distance FROM {PROPOSED_ASSIGNMENTS_SQL}"


def distance_to_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance from each pickup to its nearest proposed center."""
    return _assign_pickups_to_plan(spark, folder, "proposed").select(
        "point_id", "distance"
    )


CENTER_WEIGHTS_SQL = f"""
    SELECT center_rank, count(point_id) AS weight
    FROM {_STANDS_SQL} LEFT JOIN {nearest_center_sql(PICKUPS_SQL, "plan_name = 'stands'")} USING (center_rank)
    GROUP BY 1"""


def center_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pickups nearest to each stand."""
    weighted_centers = assignment.center_weights(
        read_pickups(spark, folder), read_plan(spark, folder, "stands"), PICKUP_DIM
    )
    return weighted_centers.select("center_rank", "weight")


UNCOVERED_POINTS_SQL = f"""
    SELECT point_id, coords[1] AS latitude, coords[2] AS longitude
    FROM {PICKUPS_SQL} p ANTI JOIN {_CURRENT_CENTERS_SQL} c ON {_DISTANCE_SQL} <= 0.25"""


def uncovered_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickups that are more than 0.25 from every current center."""
    uncovered = assignment.uncovered_points(
        read_pickups(spark, folder),
        read_plan(spark, folder, "current"),
        PICKUP_DIM,
        0.25,
    )
    return uncovered.selectExpr(
        "point_id", "coords[0] AS latitude", "coords[1] AS longitude"
    )


FARTHEST_POINTS_SQL = f"""
    SELECT plan_name, point_id, center_rank, distance FROM {_ALL_PLAN_ASSIGNMENTS_SQL}
    QUALIFY row_number() OVER (PARTITION BY plan_name ORDER BY squared DESC, point_id) = 1"""


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup farthest from each plan's centers, a natural candidate for its next center."""
    return scoring.farthest_points_per_plan(
        read_pickups(spark, folder), read_plans(spark, folder), PICKUP_DIM, n=1
    ).drop("place")


DISTANCE_RANKS_SQL = f"SELECT point_id, distance, {_DISTANCE_RANK_SQL} AS distance_rank FROM {PROPOSED_ASSIGNMENTS_SQL}"


def rank_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pickups by descending distance to their nearest proposed center."""
    return scoring.rank_by_distance(_assign_pickups_to_plan(spark, folder, "proposed"))


TRIMMED_POINTS_SQL = f"SELECT point_id, distance FROM {CURRENT_ASSIGNMENTS_SQL} QUALIFY {_DISTANCE_RANK_SQL} >= 100"


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 100 pickups farthest from the current centers separately from the inliers, and return the inliers."""
    path = new_scratch_path(spark, "trimmed")
    inliers = write_trimmed(
        read_pickups(spark, folder),
        read_plan(spark, folder, "current"),
        PICKUP_DIM,
        100,
        path,
    )
    return inliers.select("point_id", "distance")


PLAN_OBJECTIVES_SQL = f"""
    SELECT plan_name, z, distance AS objective
    FROM (SELECT DISTINCT plan_name, unnest([0, 100, 200, 300])::BIGINT AS z
          FROM {valid_points_sql("center_plans", PICKUP_DIM)})
    LEFT JOIN (SELECT plan_name, distance, row_number() OVER (PARTITION BY plan_name ORDER BY distance DESC) - 1 AS z
               FROM {_ALL_PLAN_ASSIGNMENTS_SQL}) USING (plan_name, z)"""


def kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plan's k-center objective with 0, 100, 200 and 300 outliers."""
    return scoring.plan_objectives(
        read_pickups(spark, folder),
        read_plans(spark, folder),
        PICKUP_DIM,
        (0, 100, 200, 300),
    )


FLEET_OBJECTIVES_SQL = f"""
    SELECT fleet, count(*) AS n_points, count(*) // 100 AS z,
           list(distance ORDER BY distance DESC)[count(*) // 100 + 1] AS objective
    FROM {PROPOSED_ASSIGNMENTS_SQL} WHERE fleet IS NOT NULL GROUP BY 1"""


def objective_per_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proposed plan's objective per fleet, treating 1% of each fleet's pickups as outliers."""
    return scoring.objective_per_group(
        _assign_pickups_to_plan(spark, folder, "proposed"), ["fleet"], outlier_percent=1
    )


def approx_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the proposed plan's objective when 0.1%, 1%, 5% or 10% of the pickups are outliers."""
    return scoring.estimated_objectives(
        _assign_pickups_to_plan(spark, folder, "proposed"), per_mille=(1, 10, 50, 100)
    )


CLUSTER_PROFILE_SQL = f"""
    SELECT center_rank, count(*) FILTER (place >= 100) AS n_kept, count(*) FILTER (place < 100) AS n_outliers,
           max(distance) FILTER (place >= 100) AS cluster_radius, avg(distance) FILTER (place >= 100) AS mean_distance
    FROM {_PROPOSED_CENTERS_SQL} LEFT JOIN (SELECT *, {_DISTANCE_RANK_SQL} AS place FROM {PROPOSED_ASSIGNMENTS_SQL}) USING (center_rank)
    GROUP BY 1"""


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each proposed cluster's size, outlier count, radius and mean distance, with 100 outliers overall."""
    return scoring.cluster_profile(
        read_pickups(spark, folder),
        read_plan(spark, folder, "proposed"),
        PICKUP_DIM,
        z=100,
    )


REASSIGNMENT_SQL = f"""
    SELECT a.center_rank AS current_rank, b.center_rank AS proposed_rank, count(*) AS n_points,
           count(*) FILTER (b.squared < a.squared) AS n_closer,
           max(a.distance) AS current_radius, max(b.distance) AS proposed_radius
    FROM {CURRENT_ASSIGNMENTS_SQL} a JOIN {PROPOSED_ASSIGNMENTS_SQL} b USING (point_id) GROUP BY 1, 2"""


def plan_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how pickups are reassigned when the proposed plan replaces the current one."""
    current = read_plan(spark, folder, "current")
    proposed = read_plan(spark, folder, "proposed")
    return scoring.reassignment(
        read_pickups(spark, folder), current, proposed, PICKUP_DIM
    )


REMOVAL_IMPACT_SQL = f"""
    WITH without AS (
        SELECT closed.center_rank, point_id, min({_DISTANCE_SQL}) AS distance
        FROM {_PROPOSED_CENTERS_SQL} closed, {_PROPOSED_CENTERS_SQL} c, {PICKUPS_SQL} p
        WHERE c.center_rank != closed.center_rank GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY closed.center_rank ORDER BY distance DESC) = 101)
    SELECT center_rank, coalesce(n, 0) AS n_moved, distance AS objective_without
    FROM {_PROPOSED_CENTERS_SQL} LEFT JOIN without USING (center_rank)
    LEFT JOIN (SELECT center_rank, count(*) AS n FROM {PROPOSED_ASSIGNMENTS_SQL} GROUP BY 1) USING (center_rank)"""


def center_removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proposed plan's leave-one-out objective for each center, with 100 outliers."""
    return scoring.removal_impact(
        read_pickups(spark, folder),
        read_plan(spark, folder, "proposed"),
        PICKUP_DIM,
        z=100,
    )


def recenter_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively recenter each current center on its assigned pickups, allowing 100 outliers."""
    recentered = recenter(
        read_pickups(spark, folder), read_plan(spark, folder, "current"), z=100
    )
    return recentered.selectExpr(
        "center_rank",
        "coords[0] AS latitude",
        "coords[1] AS longitude",
        *recentered.columns[2:],
    )
