"""Options shared by all file-based jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from footfall.plans.scratch import new_scratch_path


@dataclass(frozen=True)
class JobOptions:
    """A job's output location, input format, and whether it fails on malformed lines.

    ``output`` must not contain the results of an earlier run; it defaults to a new directory under the
    shared checkpoint directory. ``input_format`` is ``"text"``, or ``"parquet"`` for a table of lines.
    """

    output: str | None = None
    input_format: str = "text"
    strict: bool = False

    def folder(self, spark: SparkSession, label: str) -> str:
        """Return the configured output directory, or a new scratch path if none is set."""
        return self.output or new_scratch_path(spark, label)
