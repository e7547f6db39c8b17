"""Read raw input lines as ``(line_id, file_name, raw_line)`` from text files or a Parquet table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.plans.bounded import lookup_join
from footfall.plans.ranking import checkpoint_with_row_id, with_row_number
from footfall.plans.scratch import materialize_with_count
from footfall.sources.tables import LINE_SCHEMA

INPUT_FORMATS = ("text", "parquet")
_TEXT_COLUMNS = ("_metadata.file_path AS file_name", "value AS raw_line")


def read_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    numbering: Literal["overall", "per_file"] | None = "overall",
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Read headerless text files, or a Parquet table that already contains numbered lines.

    Text lines are numbered from 0 by file name and then by position in the file, regardless of how Spark
    splits the files. ``"per_file"`` restarts the numbering in each file, so ids remain stable when other
    files are added. ``None`` omits ``line_id`` and skips the checkpoint it requires.

    ``parse`` must return one row per line and pass unknown columns through. It runs before the
    checkpoint, so only its output is checkpointed.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"input_format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    if input_format == "parquet":
        return parse(spark.read.schema(LINE_SCHEMA).parquet(path))
    raw_lines = spark.read.text(path)
    if numbering is None:
        return parse(raw_lines.selectExpr(*_TEXT_COLUMNS))

    file_hash_expr = "xxhash64(_metadata.file_path) AS _file"
    split_start_expr = "_metadata.file_block_start AS _split"
    parsed = checkpoint_with_row_id(
        parse(raw_lines.selectExpr(*_TEXT_COLUMNS, file_hash_expr, split_start_expr))
    )
    file_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(file_hash_expr, "_metadata.file_path")
    )
    splits = parsed.groupBy("_file", "_split").agg(
        F.expr("count(*) AS n"), F.expr("max(_row) AS last")
    )
    splits, n_splits = materialize_with_count(splits.join(file_paths, "_file"))
    if numbering == "per_file":
        splits = splits.withColumn(
            "running_total",
            F.sum("n").over(Window.partitionBy("_file").orderBy("_split")),
        )
    else:
        splits = with_row_number(
            splits, ["file_path", "_split"], "place", running_total="n"
        )
    offsets = splits.selectExpr("_file", "_split", "running_total - last - 1 AS _shift")
    numbered = lookup_join(parsed, offsets, n_splits, ["_file", "_split"]).selectExpr(
        "_row + _shift AS line_id", "*"
    )
    return numbered.drop("_row", *offsets.columns)


@contextmanager
def min_scan_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Set the minimum partition count for scans of splittable files that run inside this context."""
    conf_overrides = {
        "spark.sql.files.minPartitionNum": max(
            partitions, spark.sparkContext.defaultParallelism
        ),
        # Spark uses the open cost as a lower bound on split size.
        "spark.sql.files.openCostInBytes": 1,
    }
    previous_conf = {
        key: spark.conf.get(key, None) for key in conf_overrides if partitions
    }
    try:
        for key in previous_conf:
            spark.conf.set(key, conf_overrides[key])
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a landing directory as ``(file_name, raw_line)``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).selectExpr(*_TEXT_COLUMNS)
