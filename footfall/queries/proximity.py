"""Proximity queries: point preprocessing, distance joins and ball weights."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import vectors
from footfall.operators import points, proximity
from footfall.operators.greedy import heaviest_balls
from footfall.operators.neighbours import approx_nearest_neighbours, nearest_center_join
from footfall.queries import inputs
from footfall.queries.inputs import (
    BATCH_POINTS_SQL,
    FEATURE_DIM,
    FEATURES_SQL,
    PICKUP_DIM,
    PICKUPS_SQL,
    WEIGHTED_DIM,
    WEIGHTED_POINTS_SQL,
    valid_points_sql,
    squared_distance_sql,
)

_SQUARED_DISTANCE_SQL = squared_distance_sql("a", "b", WEIGHTED_DIM)
_VALID_PROBES_SQL = valid_points_sql(
    "probe_points", WEIGHTED_DIM, "isfinite(radius) AND radius >= 0"
)

UNIT_WEIGHTS_SQL = f"SELECT point_id, 1::BIGINT AS weight FROM {PICKUPS_SQL}"


def unit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup a weight of 1 for use with the weighted solver."""
    return points.with_unit_weights(inputs.read_pickups(spark, folder)).select(
        "point_id", "weight"
    )


LOCATION_WEIGHTS_SQL = f"""
    SELECT min(point_id) AS point_id, coords[1] AS latitude, coords[2] AS longitude, count(*) AS weight
    FROM {PICKUPS_SQL} GROUP BY 2, 3"""


def weigh_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate pickups to one row per location, weighted by pickup count."""
    locations = points.merge_locations(inputs.read_pickups(spark, folder), PICKUP_DIM)
    return locations.selectExpr(
        "point_id", "coords[0] AS latitude", "coords[1] AS longitude", "weight"
    )


BUCKETS_SQL = (
    f"SELECT point_id, (point_id % 16 + 16) % 16 AS bucket FROM {FEATURES_SQL}"
)


def bucket_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feature vector to one of 16 buckets. Buckets are logical and can span any number of tasks."""
    return points.with_bucket(inputs.features(spark, folder), n_buckets=16).select(
        "point_id", "bucket"
    )


def _with_first_vector(spark: SparkSession, folder: str) -> DataFrame:
    features = inputs.features(spark, folder)
    return features.withColumn(
        "first", features.orderBy("point_id").limit(1).select("coords").scalar()
    )


SQUARED_FROM_FIRST_SQL = f"""
    SELECT a.point_id, {squared_distance_sql("a", "b", FEATURE_DIM)} AS squared_distance
    FROM {FEATURES_SQL} a, (SELECT coords FROM {FEATURES_SQL} ORDER BY point_id LIMIT 1) b"""


def squared_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vector's squared Euclidean distance to the vector with the lowest point ID."""
    squared_distance = vectors.squared_euclidean("coords", "first", FEATURE_DIM)
    return _with_first_vector(spark, folder).select(
        "point_id", squared_distance.alias("squared_distance")
    )


DISTANCE_FROM_FIRST_SQL = f"SELECT point_id, sqrt(squared_distance) AS distance FROM ({SQUARED_FROM_FIRST_SQL})"


def euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vector's Euclidean distance to the vector with the lowest point ID."""
    distance = vectors.euclidean("coords", "first", FEATURE_DIM)
    return _with_first_vector(spark, folder).select(
        "point_id", distance.alias("distance")
    )


BATCH_DISTANCES_SQL = f"""
    SELECT batch_id, a.point_id AS left_id, b.point_id AS right_id, {_SQUARED_DISTANCE_SQL} AS squared_distance,
           sqrt(squared_distance) AS distance
    FROM {BATCH_POINTS_SQL} a JOIN {BATCH_POINTS_SQL} b USING (batch_id) WHERE a.point_id < b.point_id"""


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between the points in each batch."""
    return proximity.pairwise_distances(
        inputs.read_batch_points(spark, folder), WEIGHTED_DIM, by=["batch_id"]
    )


RADIUS_JOIN_SQL = f"""
    SELECT probe_id, point_id, sqrt({_SQUARED_DISTANCE_SQL}) AS distance
    FROM {_VALID_PROBES_SQL} a JOIN {BATCH_POINTS_SQL} b ON sqrt({_SQUARED_DISTANCE_SQL}) <= radius"""


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each probe to all points within its search radius."""
    probes = proximity.filter_valid_radius(inputs.read_probes(spark, folder))
    return proximity.radius_join(
        probes, inputs.read_batch_points(spark, folder), WEIGHTED_DIM
    )


NEAREST_POINTS_SQL = f"""
    SELECT probe_id, best.point_id, sqrt(best.squared) AS distance
    FROM (SELECT probe_id, min({{'squared': {_SQUARED_DISTANCE_SQL}, 'point_id': point_id}}) AS best
          FROM {valid_points_sql("probe_points", WEIGHTED_DIM)} a, {BATCH_POINTS_SQL} b GROUP BY 1)"""


def nearest_point_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each probe to its exact nearest neighbour, with no distance limit."""
    probes = inputs.read_probes(spark, folder).selectExpr(
        "probe_id AS point_id", "coords"
    )
    candidates = inputs.read_batch_points(spark, folder).selectExpr(
        "point_id AS center_rank", "coords"
    )
    nearest = nearest_center_join(probes, candidates, WEIGHTED_DIM)
    return nearest.selectExpr(
        "point_id AS probe_id",
        "center_rank AS point_id",
        "sqrt(squared_distance) AS distance",
    )


BALL_WEIGHTS_SQL = f"""
    SELECT a.point_id, count(*) AS ball_size, sum(b.weight)::BIGINT AS ball_weight
    FROM {WEIGHTED_POINTS_SQL} a JOIN {WEIGHTED_POINTS_SQL} b ON sqrt({_SQUARED_DISTANCE_SQL}) <= 2.5 GROUP BY 1"""


def ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point count and total weight within radius 2.5 of each weighted point."""
    return proximity.ball_weights(
        inputs.weighted_points(spark, folder), WEIGHTED_DIM, radius=2.5
    )


def approx_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the total weight within radius 250 of each weighted point, with a 10% radius tolerance."""
    weighted_points = inputs.weighted_points(spark, folder)
    return proximity.estimated_ball_weights(
        weighted_points, WEIGHTED_DIM, radius=250, slack=25
    )


HEAVIEST_BALLS_SQL = " UNION ALL ".join(
    f"""(
    SELECT {radius}::DOUBLE AS radius, a.point_id, sum(b.weight)::BIGINT AS ball_weight, count(*) AS ball_size
    FROM {WEIGHTED_POINTS_SQL} a JOIN {WEIGHTED_POINTS_SQL} b ON sqrt({_SQUARED_DISTANCE_SQL}) <= {radius}
    GROUP BY a.point_id ORDER BY ball_weight DESC, a.point_id LIMIT 1)"""
    for radius in (2.5, 25, 250)
)


def heaviest_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Find the center with the maximum ball weight at each of the radii 2.5, 25 and 250."""
    return heaviest_balls(
        inputs.weighted_points(spark, folder), WEIGHTED_DIM, radii=(2.5, 25, 250)
    )


UNCOVERED_WEIGHT_SQL = f"""
    SELECT batch_id, sum(weight)::BIGINT AS total_weight,
           sum(if(point_id IN (SELECT point_id FROM ({RADIUS_JOIN_SQL})), 0, weight))::BIGINT AS uncovered_weight,
           sum(if(point_id IN (SELECT point_id FROM ({RADIUS_JOIN_SQL})), 0, weight)) <= 3 AS within_allowance
    FROM {WEIGHTED_POINTS_SQL} GROUP BY 1"""


def uncovered_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each batch's weight not covered by any probe's radius and check whether it is at most 3."""
    probes = proximity.filter_valid_radius(inputs.read_probes(spark, folder))
    weighted_points = inputs.weighted_points(spark, folder)
    return proximity.uncovered_weight(
        weighted_points, probes, WEIGHTED_DIM, allowance=3, by=["batch_id"]
    )


SPARSE_PICKUPS_SQL = f"""
    SELECT a.point_id, count(*) - 1 AS n_neighbours
    FROM {PICKUPS_SQL} a JOIN {PICKUPS_SQL} b ON b.coords[1] BETWEEN a.coords[1] - 0.006 AND a.coords[1] + 0.006
    WHERE sqrt({squared_distance_sql("a", "b", PICKUP_DIM)}) <= 0.00525 GROUP BY 1 HAVING count(*) <= 3"""


def sparse_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Find pickups with fewer than 3 neighbours within radius 0.00525, to help set the outlier budget."""
    return proximity.sparse_points(
        inputs.read_pickups(spark, folder), PICKUP_DIM, radius=0.00525, fewer_than=3
    )


def approx_nearest_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    """Find each feature vector's approximate nearest neighbour, to measure spacing and isolation."""
    return approx_nearest_neighbours(inputs.features(spark, folder), FEATURE_DIM)
