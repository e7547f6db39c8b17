"""Schemas and readers for the standard Parquet input tables, and a writer for output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"

# Read schema for each standard table, limited to the columns the library uses.
SCHEMAS = {
    "retail_rows": (
        "transaction_id string, product_id string, description string, quantity bigint, "
        "transaction_date string, price string, customer_id bigint, country string, "
        "loaded_at timestamp_ntz"
    ),
    "retail_text": f"{LINE_SCHEMA}, landed_at timestamp_ntz",
    "pickup_text": LINE_SCHEMA,
    "vector_text": LINE_SCHEMA,
    "pickups": "point_id bigint, coords array<double>, fleet string, picked_at timestamp_ntz",
    "feature_points": "point_id bigint, coords array<double>",
    "weighted_points": "point_id bigint, coords array<double>, weight bigint, batch_id bigint",
    "probe_points": "probe_id bigint, coords array<double>, radius double",
    "center_plans": "plan_name string, center_rank bigint, coords array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey bigint",
    "nation": "n_nationkey bigint, n_name string",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a standard table, which may be a single file or a directory."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a standard table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a standard table as a file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(table_path(folder, f"{{{table_name}}}"))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
