"""Product popularity reports from raw transaction files, and per-country listings from loaded transactions."""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.jobs.options import JobOptions
from footfall.operators import popularity
from footfall.plans.bounded import create_local_df
from footfall.plans.scratch import materialize, materialize_with_metrics
from footfall.sources.files import move, list_subfolders
from footfall.sources.lines import read_lines, min_scan_partitions
from footfall.sources.quarantine import (
    select_valid_rows,
    write_quarantine,
    select_rejected_lines,
    clear_text_on_valid_rows,
)
from footfall.sources.reports import format_report_entry, write_report
from footfall.sources.transactions import parse_transactions

_LISTING_SCHEMA = "country string, product_id string, popularity bigint, list_position bigint, country_folder string"
_FOLDER_PREFIX = "country_folder="


def run_popularity_job(
    spark: SparkSession,
    partitions: int,
    top: int,
    country: str,
    path: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Count distinct customers per product in transaction files, and write a text report.

    Splittable input is read in at least ``partitions`` (K) partitions, which never changes the result.
    ``top`` (H) limits the report to that many products by ``pop_rank``; 0 lists all by ``list_position``.
    ``country`` is matched exactly, unless it is ``"all"``.

    Writes ``report`` and ``quarantine`` to the output directory. Returns the reported products,
    each with its ``report_entry`` and the run's ``n_rows`` and ``n_pairs``.
    """
    require_integer("K (partitions)", partitions, 0)
    require_integer("H (top)", top, 0)
    output_dir = options.folder(spark, "popularity")
    lines_df = read_lines(spark, path, options.input_format, numbering=None)

    # Parse the text once, materializing only malformed lines and three fields of the matching purchases.
    observation = Observation()
    row_filter = F.expr("reason IS NOT NULL") | (
        F.expr(popularity.IS_PURCHASE) & popularity.is_country(country)
    )
    parsed_df = parse_transactions(
        lines_df.observe(observation, F.expr("count(*) AS n_rows"))
    ).filter(row_filter)
    with min_scan_partitions(spark, partitions):
        validated_df = materialize(
            clear_text_on_valid_rows(parsed_df).select(
                *lines_df.columns, "reason", "quantity", *popularity.PAIR_COLUMNS
            )
        )
    n_rows = observation.get["n_rows"]
    write_quarantine(
        select_rejected_lines(validated_df), f"{output_dir}/quarantine", options.strict
    )

    products_df, (n_products, n_pairs) = materialize_with_metrics(
        popularity.product_popularity(select_valid_rows(validated_df)),
        "count(*)",
        "coalesce(sum(popularity), 0)",
    )
    if top:
        title = f"Top {min(top, n_products)} Products and their Popularities"
        order_col = "pop_rank"
        report_df = popularity.most_popular(products_df, top)
    else:
        title = "Popularity of every product"
        order_col = "list_position"
        report_df = popularity.with_list_position(products_df)
    report_df = report_df.withColumn("report_entry", format_report_entry())
    header = [
        f"Number of rows = {n_rows}",
        f"Product-Customer Pairs = {n_pairs}",
        title,
    ]
    write_report(
        spark,
        f"{output_dir}/report",
        header,
        report_df.select(order_col, "report_entry"),
    )
    return report_df.selectExpr("*", f"{n_rows}L AS n_rows", f"{n_pairs}L AS n_pairs")


def country_folder() -> Column:
    """Build a readable ASCII partition value from ``country``.

    The hash suffix prevents collisions between values that a file system or partition path would not
    distinguish: case, trailing spaces, Unicode normalization forms and the empty string.
    """
    slug_expr = "left(regexp_replace(country, '[^A-Za-z0-9]+', '_'), 40)"
    return F.expr(
        f"concat({slug_expr}, '-', left(sha2(country, 256), 16)) AS country_folder"
    )


def publish_country_listings(
    transactions_df: DataFrame, table_path: str, only_country: str | None = None
) -> None:
    """Publish the full product listing as one partition per country, or only for ``only_country``.

    ``table_path`` is a plain partitioned Parquet table. Listings are written to a staging directory and then
    swapped in one partition at a time; a country that no longer has purchases loses its partition.
    With ``only_country``, other partitions are untouched. No data is deleted: replaced partitions are
    archived under ``_editions``, which readers ignore. If a run is interrupted, rerun it to recover.
    """
    spark = transactions_df.sparkSession
    version_dir = f"{table_path}/_editions/{uuid.uuid4().hex}"
    stale_partitions = set(list_subfolders(spark, table_path, _FOLDER_PREFIX))
    if only_country is not None:
        transactions_df = transactions_df.filter(F.col("country") == only_country)
        (partition_value,) = (
            create_local_df(spark, [(only_country,)], "country string")
            .select(country_folder())
            .first()
        )
        stale_partitions &= {_FOLDER_PREFIX + partition_value}
    listings_df = popularity.with_list_position(
        popularity.popularity_per_group(transactions_df, ["country"]), ["country"]
    )
    listings_df.select("*", country_folder()).write.partitionBy(
        "country_folder"
    ).parquet(f"{version_dir}/new")
    staged_partitions = set(
        list_subfolders(spark, f"{version_dir}/new", _FOLDER_PREFIX)
    )
    for partition in stale_partitions | staged_partitions:
        if partition in stale_partitions:
            move(
                spark,
                f"{table_path}/{partition}",
                f"{version_dir}/replaced/{partition}",
            )
        if partition in staged_partitions:
            move(spark, f"{version_dir}/new/{partition}", f"{table_path}/{partition}")


def read_country_listings(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the published listings for all countries."""
    return spark.read.schema(_LISTING_SCHEMA).parquet(table_path).drop("country_folder")
