"""Ingestion queries over raw text lines: loading, auditing, reporting and incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import text
from footfall.jobs import incremental, loading, withdrawals
from footfall.jobs.popularity import run_popularity_job
from footfall.operators import audit
from footfall.operators.popularity import ALL_COUNTRIES
from footfall.plans.bounded import union_all
from footfall.plans.parallel import map_concurrently
from footfall.plans.scratch import new_scratch_path
from footfall.queries.inputs import (
    VALIDATED_LINES_SQL,
    FEATURE_DIM,
    LINE_TABLE_OPTIONS,
    HOME_COUNTRY,
    PICKUP_DIM,
    PURCHASE_LINES_SQL,
    PURCHASES_SQL,
    WEIGHTED_DIM,
    read_transactions,
    numeric_lines_sql,
)
from footfall.sources.store import Store
from footfall.sources.tables import read_table, table_path

_POINT_FILES = ("pickup_text", "vector_text")
_POINT_TABLES = {
    "pickups": PICKUP_DIM,
    "feature_points": FEATURE_DIM,
    "weighted_points": WEIGHTED_DIM,
}

TOP_REPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY popularity DESC, product_id) AS pop_rank, product_id, popularity,
           (SELECT count(*) FROM retail_text) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
    FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASE_LINES_SQL} GROUP BY 1)
    QUALIFY pop_rank <= 5"""


def popularity_top_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 5 products by distinct customer count from the raw transaction files."""
    path = table_path(folder, "retail_text")
    report = run_popularity_job(spark, 0, 5, ALL_COUNTRIES, path, LINE_TABLE_OPTIONS)
    return report.select("pop_rank", "product_id", "popularity", "n_rows", "n_pairs")


LISTING_REPORT_SQL = f"""
    SELECT product_id, popularity, row_number() OVER (ORDER BY product_id) AS list_position,
           'Product: ' || product_id || ' Popularity: ' || popularity || ';' AS report_entry,
           (SELECT count(*) FROM retail_text) AS n_rows, (sum(popularity) OVER ())::BIGINT AS n_pairs
    FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASE_LINES_SQL}
          WHERE country = '{HOME_COUNTRY}' GROUP BY 1)"""


def popularity_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report each product's popularity in the home country from the raw files, ordered by product ID."""
    return run_popularity_job(
        spark, 0, 0, HOME_COUNTRY, table_path(folder, "retail_text"), LINE_TABLE_OPTIONS
    )


LOADED_TRANSACTIONS_SQL = f"""
    SELECT * EXCLUDE (file_name, raw_line, reason) FROM {VALIDATED_LINES_SQL} WHERE reason IS NULL"""


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw transaction files into a typed table and quarantine malformed lines."""
    return loading.load_transactions(
        spark, table_path(folder, "retail_text"), LINE_TABLE_OPTIONS
    )


PARSED_VECTORS_SQL = f"SELECT line_id, coords FROM {numeric_lines_sql('vector_text')}"


def parse_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each numeric line of the vector files into a coordinate array of any dimension."""
    parsed = text.parse_vector(read_table(spark, folder, "vector_text"), "raw_line")
    return parsed.select("line_id", "coords").filter("coords IS NOT NULL")


LOADED_POINTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS source_table, line_id, row_number() OVER (ORDER BY line_id) - 1 AS point_index, coords
    FROM {numeric_lines_sql(name)}
    WHERE len(coords) = (SELECT len(coords) FROM {numeric_lines_sql(name)}
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
    for name in _POINT_FILES
)


def load_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load both point datasets, inferring the dimension of each, and quarantine malformed lines."""

    def load_source(table_name: str) -> DataFrame:
        points = loading.load_points(
            spark, table_path(folder, table_name), LINE_TABLE_OPTIONS
        )
        return points.selectExpr(f"'{table_name}' AS source_table", "*")

    return union_all(map_concurrently(spark, load_source, _POINT_FILES))


FILE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (reason = 'fields') AS n_bad_fields,
           count(*) FILTER (reason = 'quantity') AS n_bad_quantity,
           count(*) FILTER (reason = 'customer') AS n_bad_customer, count(*) FILTER (reason IS NULL) AS n_good,
           count(*) FILTER (reason IS NULL AND occurrence > 1) AS n_repeats,
           min(place) FILTER (reason IS NOT NULL) AS first_bad_line
    FROM (SELECT *, row_number() OVER (PARTITION BY raw_line ORDER BY line_id) AS occurrence,
                 row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place FROM {VALIDATED_LINES_SQL})
    GROUP BY 1"""


def audit_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report validation counts per transaction file and the first line that would fail in strict mode."""
    return audit.audit_transaction_files(read_table(spark, folder, "retail_text"))


POINT_VALIDATION_SQL = f"""
    SELECT source_table,
           CASE WHEN coords IS NULL THEN 'null_coords' WHEN len(coords) != dim THEN 'wrong_dimension'
                WHEN list_count(coords) != dim THEN 'null_value'
                WHEN len(list_filter(coords, lambda value: isfinite(value))) != dim THEN 'not_finite'
                WHEN weight IS NULL OR weight < 1 THEN 'bad_weight' ELSE 'ok' END AS verdict,
           count(*) AS n_rows, min(point_id) AS first_point_id
    FROM (SELECT 'weighted_points' AS source_table, {WEIGHTED_DIM} AS dim, point_id, coords, weight FROM weighted_points
          UNION ALL SELECT 'pickups', {PICKUP_DIM}, point_id, coords, 1 FROM pickups
          UNION ALL SELECT 'feature_points', {FEATURE_DIM}, point_id, coords, 1 FROM feature_points)
    GROUP BY 1, 2"""


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid rows in the three point tables and quarantine the invalid ones."""
    tables = {
        name: (read_table(spark, folder, name), dim)
        for name, dim in _POINT_TABLES.items()
    }
    return loading.validate_points(tables, new_scratch_path(spark, "validation"))


MERGED_POPULARITY_SQL = f"""
    SELECT product_id, count(DISTINCT customer_id) FILTER (known) AS popularity_before,
           count(DISTINCT customer_id) AS popularity_after,
           CASE WHEN popularity_before = 0 THEN 'inserted'
                WHEN popularity_after > popularity_before THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM (SELECT product_id, customer_id, true AS known FROM {PURCHASES_SQL}
          UNION ALL SELECT product_id, customer_id, false FROM {PURCHASE_LINES_SQL})
    GROUP BY 1"""


def merge_popularity_update(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the popularity store from the transaction history, merge in the raw files and return the changes."""
    store = Store(spark, new_scratch_path(spark, "popularity-store"))
    incremental.seed_popularity_store(store, read_transactions(spark, folder))
    incremental.merge_transaction_files(store, read_table(spark, folder, "retail_text"))
    return incremental.get_popularity_changes(store)


_IN_NOVEMBER = "year(landed_at) = 2024 AND month(landed_at) = 11"
POPULARITY_WITHOUT_NOVEMBER_SQL = f"""
    SELECT product_id, count(DISTINCT customer_id) AS popularity_before,
           count(DISTINCT customer_id) FILTER (
               file_name NOT IN (SELECT file_name FROM retail_text WHERE {_IN_NOVEMBER})) AS popularity_after
    FROM {PURCHASE_LINES_SQL} GROUP BY 1"""


def withdraw_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all raw files, retract those that landed in November 2024 and return popularity before and after."""
    store_path = new_scratch_path(spark, "popularity-store")
    lines = read_table(spark, folder, "retail_text")
    withdrawals.ingest_files(Store(spark, store_path), lines)
    store = Store(spark, store_path)
    withdrawals.retract_files(
        store, lines.filter(_IN_NOVEMBER).select("file_name").distinct()
    )
    before = store.read("popularity", commit=0).toDF("product_id", "popularity_before")
    return before.join(
        store.read("popularity").toDF("product_id", "popularity_after"),
        "product_id",
        "left",
    ).fillna(0)


def update_coreset_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store a 210-point weighted coreset for each vector file and return the stored points."""
    store = Store(spark, new_scratch_path(spark, "coreset-store"))
    lines = read_table(spark, folder, "vector_text")
    incremental.update_coreset_store(store, lines, FEATURE_DIM, picks_per_file=210)
    return incremental.read_coreset_store(store).drop("coords")
