"""Read point files: one point per line as comma-separated decimal numbers, with no header or id."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import parse_vector
from footfall.plans.scratch import materialize
from footfall.sources.lines import read_lines
from footfall.sources.quarantine import (
    select_valid_rows,
    quarantine_or_fail,
    clear_text_on_valid_rows,
)

# Number of lines sampled to infer the dimension, which is then verified against the full input.
_GUESS_LINES = 1000


def infer_dimension(parsed: DataFrame) -> int:
    """Return the most common length of ``coords`` (the smallest on a tie), or 1 if there are no vectors."""
    lengths = parsed.selectExpr("array_size(coords) AS dim")
    most_common = (
        lengths.dropna().groupBy("dim").count().orderBy(F.desc("count"), "dim").first()
    )
    return most_common.dim if most_common else 1


def parse_points(lines: DataFrame, dim: int) -> DataFrame:
    """Parse ``raw_line`` into ``coords`` and add a rejection ``reason``, which is null for valid points."""
    return parse_vector(lines, "raw_line").selectExpr(
        "*",
        f"""CASE WHEN coords IS NULL THEN 'not_numeric'
                 WHEN size(coords) != {dim} THEN 'wrong_dimension' END AS reason""",
    )


def select_valid_points(validated: DataFrame) -> DataFrame:
    """Return the valid rows, with ``line_id`` renamed to ``point_id``."""
    return select_valid_rows(validated).withColumnRenamed("line_id", "point_id")


class ValidatedPoints(NamedTuple):
    """Parsed lines with their dimension, valid point count and numeric line count."""

    lines: DataFrame
    dim: int
    n_points: int
    n_numeric: int


def load_validated_points(
    spark: SparkSession, path: str, dim: int | None, input_format: str = "text"
) -> ValidatedPoints:
    """Parse point files into a single checkpoint that retains raw text only for malformed lines.

    Without ``dim``, the most common dimension is used. The files are read twice only if the dimension
    inferred from the first lines is wrong.
    """

    def parse_and_checkpoint(dim: int) -> ValidatedPoints:
        observation = Observation()
        metrics = (
            F.expr("count_if(reason IS NULL) AS points"),
            F.expr("count(coords) AS numeric"),
        )

        def parse(lines: DataFrame) -> DataFrame:
            return clear_text_on_valid_rows(parse_points(lines, dim)).observe(
                observation, *metrics
            )

        lines = read_lines(spark, path, input_format, parse=parse)
        lines = lines if input_format == "text" else materialize(lines)
        return ValidatedPoints(
            lines, dim, observation.get["points"], observation.get["numeric"]
        )

    if dim:
        return parse_and_checkpoint(dim)
    sample_lines = (
        read_lines(spark, path, input_format, numbering=None)
        .select("raw_line")
        .limit(_GUESS_LINES)
        .toArrow()
    )
    first_pass = parse_and_checkpoint(
        infer_dimension(
            parse_vector(spark.createDataFrame(sample_lines).coalesce(1), "raw_line")
        )
    )
    dim = (
        first_pass.dim
        if 2 * first_pass.n_points > first_pass.n_numeric
        else infer_dimension(first_pass.lines)
    )
    return first_pass if dim == first_pass.dim else parse_and_checkpoint(dim)


def read_points(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read point files as ``(point_id, coords)``, with ids assigned in input order.

    Malformed lines are written to the ``quarantine`` path if one is given; otherwise they fail the scan.
    """
    return quarantine_or_fail(
        load_validated_points(spark, path, dim).lines, quarantine
    ).selectExpr("line_id AS point_id", "coords")
