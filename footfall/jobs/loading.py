"""Load raw files into typed tables. Every line is either accepted or quarantined, never both."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.options import JobOptions
from footfall.operators.audit import with_validation_status
from footfall.plans.bounded import union_all
from footfall.plans.ranking import with_row_number
from footfall.sources.lines import read_lines
from footfall.sources.points import select_valid_points, load_validated_points
from footfall.sources.quarantine import (
    select_valid_rows,
    write_quarantine,
    select_rejected_lines,
    clear_text_on_valid_rows,
)
from footfall.sources.tables import write_table
from footfall.sources.transactions import FIELDS, parse_transactions


def load_transactions(
    spark: SparkSession, path: str, options: JobOptions = JobOptions()
) -> DataFrame:
    """Write ``transactions`` and ``quarantine`` to the output directory, and return the transactions."""
    output_dir = options.folder(spark, "transactions")
    validated_df = read_lines(
        spark,
        path,
        options.input_format,
        parse=lambda lines_df: clear_text_on_valid_rows(parse_transactions(lines_df)),
    )
    write_quarantine(
        select_rejected_lines(validated_df), f"{output_dir}/quarantine", options.strict
    )
    return write_table(
        select_valid_rows(validated_df).select("line_id", *FIELDS),
        f"{output_dir}/transactions",
    )


def ingest_points(
    spark: SparkSession,
    path: str,
    dim: int | None,
    output_dir: str,
    options: JobOptions,
) -> tuple[DataFrame, int, int]:
    """Parse point files once and quarantine invalid lines. Returns the valid points, their dimension and count."""
    validated_df, dim, n_points, _ = load_validated_points(
        spark, path, dim, options.input_format
    )
    write_quarantine(
        select_rejected_lines(validated_df), f"{output_dir}/quarantine", options.strict
    )
    return select_valid_points(validated_df).select("point_id", "coords"), dim, n_points


def load_points(
    spark: SparkSession,
    path: str,
    options: JobOptions = JobOptions(),
    dim: int | None = None,
) -> DataFrame:
    """Write ``points`` and ``quarantine`` to the output directory, and return the points.

    ``point_index`` numbers the points in input order. ``dim`` defaults to the most common dimension.
    """
    output_dir = options.folder(spark, "points")
    points_df, _, _ = ingest_points(spark, path, dim, output_dir, options)
    indexed_df = with_row_number(points_df, ["point_id"], "point_index")
    return write_table(
        indexed_df.selectExpr("point_id AS line_id", "point_index", "coords"),
        f"{output_dir}/points",
    )


def validate_points(
    tables: Mapping[str, tuple[DataFrame, int]], output_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each table against its dimension, quarantine invalid rows, and count rows by table and status."""
    validated_df = union_all(
        with_validation_status(df, dim).withColumn("source_table", F.lit(name))
        for name, (df, dim) in tables.items()
    )
    write_quarantine(
        validated_df.filter("verdict != 'ok'"), f"{output_dir}/quarantine", strict
    )
    return validated_df.groupBy("source_table", "verdict").agg(
        F.expr("count(*) AS n_rows"), F.expr("min(point_id) AS first_point_id")
    )
