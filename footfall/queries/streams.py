"""Queries that read a table as a stream, process all available data and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.points import filter_valid_points
from footfall.plans.scratch import new_scratch_path
from footfall.queries.inputs import (
    DATED_PURCHASES_SQL,
    FEATURE_DIM,
    HOME_COUNTRY,
    PICKUP_DIM,
    PURCHASE_LINES_SQL,
    PURCHASES_SQL,
    CURRENT_ASSIGNMENTS_SQL,
    PROPOSED_ASSIGNMENTS_SQL,
    nearest_center_sql,
    numeric_lines_sql,
    read_plan,
)
from footfall.sources.store import Store
from footfall.sources.tables import stream_table
from footfall.streaming import monitoring, popularity, summaries
from footfall.streaming.runner import await_all


def _stream_valid_pickups(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_points(stream_table(spark, folder, "pickups"), PICKUP_DIM)


def _stream_valid_features(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_points(
        stream_table(spark, folder, "feature_points"), FEATURE_DIM
    )


LINE_POPULARITY_SQL = f"""
    SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASE_LINES_SQL} GROUP BY 1"""


def stream_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product popularity incrementally from a stream of raw transaction lines."""
    root = new_scratch_path(spark, "live-popularity")
    await_all(
        *popularity.track_popularity(stream_table(spark, folder, "retail_text"), root)
    )
    return Store(spark, root).read("popularity")


COUNTRY_PAIRS_SQL = f"""
    SELECT DISTINCT product_id, customer_id FROM {PURCHASES_SQL} WHERE country = '{HOME_COUNTRY}'"""


def stream_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home country's distinct product-customer pairs, each appended on first occurrence."""
    root = new_scratch_path(spark, "live-pairs")
    await_all(
        popularity.track_distinct_pairs(
            stream_table(spark, folder, "retail_rows"), root, HOME_COUNTRY
        )
    )
    return spark.read.schema("product_id string, customer_id bigint").parquet(
        f"{root}/pairs"
    )


ON_TIME_DAILY_POPULARITY_SQL = f"""
    SELECT sold_at::DATE AS sale_day, product_id, count(DISTINCT customer_id) AS popularity
    FROM {DATED_PURCHASES_SQL} WHERE loaded_at <= sold_at + INTERVAL 48 HOURS GROUP BY 1, 2"""


def stream_daily_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute popularity per sale date from purchases that arrived within 48 hours."""
    root = new_scratch_path(spark, "live-daily")
    await_all(
        popularity.track_daily_popularity(
            stream_table(spark, folder, "retail_rows"), 48, root
        )
    )
    return Store(spark, root).read("popularity")


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most popular products per country from the transaction stream."""
    root = new_scratch_path(spark, "live-top")
    await_all(
        popularity.track_top_products(
            stream_table(spark, folder, "retail_rows"), 5, root
        )
    )
    return Store(spark, root).read("top_products")


_PICKUP_LINES_SQL = f"""(
    SELECT line_id AS point_id, coords FROM {numeric_lines_sql("pickup_text")} WHERE len(coords) = {PICKUP_DIM})"""
OUTLIER_ALERTS_SQL = f"""
    SELECT point_id AS line_id, center_rank, distance
    FROM {nearest_center_sql(_PICKUP_LINES_SQL, "plan_name = 'current'")} WHERE distance > 0.25"""


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each raw pickup that is more than 0.25 from every current center."""
    root = new_scratch_path(spark, "live-alerts")
    lines = stream_table(spark, folder, "pickup_text")
    await_all(
        monitoring.emit_outlier_alerts(
            lines, read_plan(spark, folder, "current"), PICKUP_DIM, 0.25, root
        )
    )
    return (
        Store(spark, root).read("alerts").select("line_id", "center_rank", "distance")
    )


CENTER_LOAD_SQL = f"""
    SELECT picked_at::DATE AS pickup_day, center_rank, count(*) AS weight, max(distance) AS cluster_radius
    FROM {CURRENT_ASSIGNMENTS_SQL} WHERE picked_at IS NOT NULL GROUP BY 1, 2"""


def stream_center_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each current center's daily pickup count and radius, including late-arriving data."""
    root = new_scratch_path(spark, "live-load")
    centers = read_plan(spark, folder, "current")
    await_all(
        monitoring.track_center_load(
            _stream_valid_pickups(spark, folder), centers, PICKUP_DIM, "picked_at", root
        )
    )
    return Store(spark, root).read("load").withColumnRenamed("day", "pickup_day")


FARTHEST_PICKUPS_SQL = f"""
    SELECT row_number() OVER (ORDER BY distance DESC, point_id) - 1 AS distance_rank, point_id, distance
    FROM {PROPOSED_ASSIGNMENTS_SQL} QUALIFY distance_rank <= 100"""


def stream_farthest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the proposed plan's 100 outliers over the stream, plus the pickup that determines its objective."""
    root = new_scratch_path(spark, "live-farthest")
    centers = read_plan(spark, folder, "proposed")
    await_all(
        monitoring.track_farthest_points(
            _stream_valid_pickups(spark, folder), centers, PICKUP_DIM, 100, root
        )
    )
    return Store(spark, root).read("farthest")


def stream_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the vector stream as a weighted coreset of at most 210 vectors."""
    root = new_scratch_path(spark, "live-coreset")
    await_all(
        summaries.track_coreset(
            _stream_valid_features(spark, folder), FEATURE_DIM, 210, root
        )
    )
    return Store(spark, root).read("coreset").select("point_id", "weight")


def stream_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 9 centers with 200 outliers from the vector stream, without storing the full input."""
    root = new_scratch_path(spark, "live-centers")
    await_all(
        summaries.track_centers(
            _stream_valid_features(spark, folder), FEATURE_DIM, k=9, z=200, root=root
        )
    )
    return Store(spark, root).read("centers").select("center_rank", "point_id")


def stream_window_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 10 centers with 20 outliers for the latest seven-day window of the pickup stream."""
    root = new_scratch_path(spark, "live-window")
    pickups = _stream_valid_pickups(spark, folder)
    await_all(
        summaries.track_window_centers(
            pickups, PICKUP_DIM, 10, 20, "picked_at", days=7, root=root
        )
    )
    return Store(spark, root).read("window")
