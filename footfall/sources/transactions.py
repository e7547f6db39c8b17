"""Read transaction files: eight comma-separated fields per line, with no header, quoting or trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.reuse import pushdown_barrier
from footfall.functions.text import parse_integer
from footfall.sources.lines import read_lines
from footfall.sources.quarantine import quarantine_or_fail

# The fields of a transaction line, in file order.
FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "transaction_date",
    "price",
    "customer_id",
    "country",
)
_RAW_FIELD_EXPRS = {name: f"get(_fields, {index})" for index, name in enumerate(FIELDS)}
_INTEGER_FIELDS = ("quantity", "customer_id")


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check: ``fields`` (not exactly eight), ``quantity`` (not an integer) or
    ``customer`` (neither empty nor an integer). Empty fields become null; other text is kept as is.
    """
    parsed_integers = F.struct(
        *(parse_integer(_RAW_FIELD_EXPRS[name]).alias(name) for name in _INTEGER_FIELDS)
    )
    field_exprs = [
        (
            f"_integers.{name}"
            if name in _INTEGER_FIELDS
            else f"nullif({_RAW_FIELD_EXPRS[name]}, '') AS {name}"
        )
        for name in FIELDS
    ]
    reason_expr = f"""
        CASE WHEN size(_fields) != {len(FIELDS)} THEN 'fields'
             WHEN _integers.quantity IS NULL THEN 'quantity'
             WHEN _integers.customer_id IS NULL AND {_RAW_FIELD_EXPRS["customer_id"]} != '' THEN 'customer'
        END AS reason"""
    return (
        lines.withColumn(
            "_fields", pushdown_barrier(F.split("raw_line", ",", len(FIELDS) + 1))
        )
        .withColumn("_integers", pushdown_barrier(parsed_integers))
        .selectExpr(*lines.columns, *field_exprs, reason_expr)
    )


def read_transactions(
    spark: SparkSession, path: str, quarantine: str | None = None
) -> DataFrame:
    """Read transaction files. Malformed lines go to the ``quarantine`` path, or fail the scan if it is None."""
    return quarantine_or_fail(
        read_lines(spark, path, numbering=None, parse=parse_transactions), quarantine
    ).select(*FIELDS)
