"""Strict parsers for the fields of transaction and point files. Malformed input yields null.

Spark's casts accept more than these formats allow (``1.5d``, ``NaN``, tabs, dates without a time), so
each cast is guarded by a regex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.reuse import pushdown_barrier
from footfall.functions.vectors import all_finite

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Restricted to these characters, the cast to double accepts exactly the valid decimal numbers.
NUMBER_LIST_PATTERN = r"\A[-+.,0-9eE ]*+\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _cast_if_matches(
    text: str, pattern: str, data_type: str, value_expr: str | None = None
) -> Column:
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({value_expr or text} AS {data_type}) END"
    )


def parse_integer(text: str) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign and surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, "BIGINT")


def parse_timestamp(text: str) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``, without a time zone."""
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")


def parse_vector(df: DataFrame, text: str, output_column: str = "coords") -> DataFrame:
    """Parse comma-separated decimals into an array column of any length. Each must be a finite double."""
    numbers = pushdown_barrier(
        _cast_if_matches(
            text, NUMBER_LIST_PATTERN, "ARRAY<DOUBLE>", f"split({text}, ',')"
        )
    )
    return df.withColumn(output_column, numbers).withColumn(
        output_column, F.when(all_finite(output_column), F.col(output_column))
    )
