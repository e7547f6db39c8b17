"""Text reports, written in parallel as a directory of ordered part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.bounded import create_local_df
from footfall.sources.lines import read_lines

# Format string for one product entry in a popularity report.
ENTRY_FORMAT = "Product: %s Popularity: %d;"


def format_report_entry() -> Column:
    """Format ``product_id`` and ``popularity`` as a report entry."""
    return F.format_string(ENTRY_FORMAT, "product_id", "popularity")


def write_report(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    entries: DataFrame | None = None,
) -> None:
    """Write the header lines, followed by ``entries``, a DataFrame of zero-based ``position`` and ``text``."""
    header_lines = create_local_df(
        spark, enumerate(header, -len(header)), "position bigint, text string"
    )
    ordered = (
        header_lines.coalesce(1)
        if entries is None
        else header_lines.union(entries).orderBy("position")
    )
    ordered.select("text").write.text(path)


def read_report_head(spark: SparkSession, path: str, n_lines: int) -> list[str]:
    """Return the first ``n_lines`` lines of a report."""
    head = read_lines(spark, path).orderBy("line_id").limit(n_lines)
    return [row.raw_line for row in head.collect()]
