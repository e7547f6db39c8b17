"""Data quality checks for input transaction files and point tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.vectors import coordinate_error_reason
from footfall.plans.bounded import lookup_join
from footfall.plans.scratch import materialize_with_count
from footfall.sources.transactions import parse_transactions

_ERROR_REASONS = ("fields", "quantity", "customer")


def audit_transaction_files(lines: DataFrame) -> DataFrame:
    """Report each file's error counts by reason, duplicate count, and the line where a strict run would fail.

    Duplicates are valid lines whose text appeared earlier in any file. The first error's line number is
    the count of lines up to and including it. Both are aggregates, so no file or set of duplicates is
    sorted in a single task.
    """
    parsed = parse_transactions(lines)
    file_stats, n_files = materialize_with_count(
        parsed.groupBy("file_name").agg(
            F.expr("count(*) AS n_lines"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS n_bad_{reason}")
                for reason in _ERROR_REASONS
            ),
            F.expr("count_if(reason IS NULL) AS n_good"),
            F.expr("min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_id"),
        )
    )
    first_occurrence_counts = (
        parsed.filter("reason IS NULL")
        .groupBy("raw_line")
        .agg(F.expr("min_by(file_name, line_id) AS file_name"))
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_originals"))
    )
    first_error_ids = file_stats.select("file_name", "first_bad_id")
    first_error_lines = (
        lookup_join(
            lines.select("file_name", "line_id"),
            first_error_ids,
            n_files,
            ["file_name"],
        )
        .filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(F.expr("count(*) AS first_bad_line"))
    )
    return (
        file_stats.join(first_occurrence_counts, "file_name", "left")
        .withColumn("n_repeats", F.expr("n_good - coalesce(n_originals, 0)"))
        .join(first_error_lines, "file_name", "left")
        .drop("first_bad_id", "n_originals")
    )


def with_validation_status(points: DataFrame, dim: int) -> DataFrame:
    """Add a ``verdict`` column: ``ok``, a coordinate error reason, or ``bad_weight`` (weighted input only)."""
    error_reasons = [coordinate_error_reason("coords", dim)]
    if "weight" in points.columns:
        error_reasons.append(
            F.expr("CASE WHEN weight IS NULL OR weight < 1 THEN 'bad_weight' END")
        )
    return points.withColumn("verdict", F.coalesce(*error_reasons, F.lit("ok")))
