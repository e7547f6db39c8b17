"""DataFrame readers and DuckDB subqueries for the valid rows of the standard input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.options import JobOptions
from footfall.operators.points import filter_valid_points
from footfall.sources.tables import read_table

PICKUP_DIM = 2
WEIGHTED_DIM = 3
FEATURE_DIM = 7
EMBEDDING_DIM = 64
# The country that the single-country queries report on.
HOME_COUNTRY = "Talvia"
# Raw text lines are stored as Parquet tables alongside the other standard tables.
LINE_TABLE_OPTIONS = JobOptions(input_format="parquet")


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the retail transactions table."""
    return read_table(spark, folder, "retail_rows")


def read_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Read ride pickups with valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "pickups"), PICKUP_DIM)


def features(spark: SparkSession, folder: str) -> DataFrame:
    """Read feature vectors with valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "feature_points"), FEATURE_DIM)


def read_batch_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read batched points with valid coordinates, dropping the weight column."""
    return filter_valid_points(
        read_table(spark, folder, "weighted_points"), WEIGHTED_DIM
    ).drop("weight")


def weighted_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read batched points with valid coordinates and a positive weight."""
    return filter_valid_points(
        read_table(spark, folder, "weighted_points"), WEIGHTED_DIM
    ).filter("weight > 0")


def read_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Read probes (search query points) with valid coordinates."""
    return filter_valid_points(read_table(spark, folder, "probe_points"), WEIGHTED_DIM)


def read_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Read centers with valid coordinates for all plans."""
    return filter_valid_points(read_table(spark, folder, "center_plans"), PICKUP_DIM)


def read_plan(spark: SparkSession, folder: str, plan_name: str) -> DataFrame:
    """Read centers with valid coordinates for the given plan."""
    return (
        read_plans(spark, folder)
        .filter(F.col("plan_name") == plan_name)
        .drop("plan_name")
    )


def valid_points_sql(table: str, dim: int, condition: str = "true") -> str:
    """Build a DuckDB subquery for rows that have ``dim`` finite coordinates and satisfy ``condition``."""
    finite_predicate = " AND ".join(
        f"isfinite(coords[{axis}])" for axis in range(1, dim + 1)
    )
    return f"(SELECT * FROM {table} WHERE len(coords) = {dim} AND {finite_predicate} AND {condition})"


def squared_distance_sql(left: str, right: str, dim: int) -> str:
    """Build a DuckDB expression for the squared Euclidean distance between the ``coords`` of two tables."""
    diffs = (
        f"({left}.coords[{axis}] - {right}.coords[{axis}])"
        for axis in range(1, dim + 1)
    )
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def numeric_lines_sql(table: str) -> str:
    """Build a DuckDB subquery that parses lines containing only finite numbers into ``(line_id, coords)``."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""(
        SELECT * FROM (
            SELECT line_id, list_transform(string_split(raw_line, ','),
                                           lambda field: try_cast(trim(field) AS DOUBLE)) AS coords
            FROM {table} WHERE regexp_full_match(raw_line, '{number_pattern}(,{number_pattern})*'))
        WHERE len(list_filter(coords, lambda value: isfinite(value))) = len(coords))"""


def nearest_center_sql(points_sql: str, condition: str) -> str:
    """Build a DuckDB subquery that assigns 2D points to their nearest center in each matching plan."""
    squared_distance = squared_distance_sql("p", "c", PICKUP_DIM)
    return f"""(
        SELECT p.*, plan_name, best.center_rank, best.squared, sqrt(best.squared) AS distance
        FROM (SELECT plan_name, point_id, min({{'squared': {squared_distance}, 'center_rank': center_rank}}) AS best
              FROM {points_sql} p, {valid_points_sql("center_plans", PICKUP_DIM, condition)} c GROUP BY ALL)
        JOIN {points_sql} p USING (point_id))"""


PICKUPS_SQL = valid_points_sql("pickups", PICKUP_DIM)
FEATURES_SQL = valid_points_sql("feature_points", FEATURE_DIM)
BATCH_POINTS_SQL = valid_points_sql("weighted_points", WEIGHTED_DIM)
WEIGHTED_POINTS_SQL = valid_points_sql("weighted_points", WEIGHTED_DIM, "weight > 0")
CURRENT_ASSIGNMENTS_SQL = nearest_center_sql(PICKUPS_SQL, "plan_name = 'current'")
PROPOSED_ASSIGNMENTS_SQL = nearest_center_sql(PICKUPS_SQL, "plan_name = 'proposed'")

PURCHASES_SQL = """(
    SELECT * FROM retail_rows WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL)"""

DATED_PURCHASES_SQL = f"""(
    SELECT * FROM (SELECT *, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS sold_at FROM {PURCHASES_SQL})
    WHERE strftime(sold_at, '%Y-%m-%d %H:%M:%S') = transaction_date AND year(sold_at) > 0)"""

VALIDATED_LINES_SQL = """(
    SELECT line_id, file_name, raw_line, nullif(f[1], '') AS transaction_id, nullif(f[2], '') AS product_id,
           nullif(f[3], '') AS description,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *') THEN try_cast(f[4] AS BIGINT) END AS quantity,
           nullif(f[5], '') AS transaction_date, nullif(f[6], '') AS price,
           CASE WHEN regexp_full_match(f[7], ' *[+-]?[0-9]+ *') THEN try_cast(f[7] AS BIGINT) END AS customer_id,
           nullif(f[8], '') AS country,
           CASE WHEN len(f) != 8 THEN 'fields' WHEN quantity IS NULL THEN 'quantity'
                WHEN customer_id IS NULL AND f[7] != '' THEN 'customer' END AS reason
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM retail_text))"""

PURCHASE_LINES_SQL = f"""(
    SELECT * FROM {VALIDATED_LINES_SQL}
    WHERE reason IS NULL AND quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL)"""
