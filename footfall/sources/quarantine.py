"""Quarantine malformed input. Validated rows have a rejection ``reason``, which is null for valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QUARANTINE_COLUMNS = ("line_id", "file_name", "raw_line", "reason")


class MalformedInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows without the quarantine-only columns."""
    return validated.filter("reason IS NULL").drop("raw_line", "reason")


def fail_on_malformed(validated: DataFrame) -> DataFrame:
    """Add a lazily evaluated assertion that fails the scan on the first malformed line."""
    message_expr = "concat('Malformed input (', reason, '): ', raw_line)"
    return validated.withColumn(
        "reason", F.expr(f"string(assert_true(reason IS NULL, {message_expr}))")
    )


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the malformed lines with their id, file name, raw text and rejection reason."""
    columns = [name for name in _QUARANTINE_COLUMNS if name in validated.columns]
    return validated.filter("reason IS NOT NULL").select(*columns)


def write_quarantine(rejected: DataFrame, path: str, strict: bool = False) -> None:
    """Write rejected rows to a new table or, in strict mode, raise if there are any."""
    if not strict:
        rejected.write.parquet(path)
    elif row := rejected.first():
        raise MalformedInputError(f"Malformed input: {row.asDict()}")


def quarantine_or_fail(validated: DataFrame, quarantine_path: str | None) -> DataFrame:
    """Return the valid rows. Malformed rows go to a new table at ``quarantine_path``, or fail the scan if it is None."""
    if quarantine_path is None:
        return select_valid_rows(fail_on_malformed(validated))
    write_quarantine(select_rejected_lines(validated), quarantine_path)
    return select_valid_rows(validated)


def clear_text_on_valid_rows(
    validated: DataFrame, columns: Sequence[str] = ("file_name", "raw_line")
) -> DataFrame:
    """Set ``columns`` to null on valid rows to reduce checkpoint size."""
    return validated.withColumns(
        {name: F.expr(f"if(reason IS NULL, NULL, {name})") for name in columns}
    )
