"""Size checks for data that is collected, broadcast or processed in a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.plans.scratch import materialize_with_count
from footfall.plans.skew import salted_join

# Maximum number of eight-byte values that an operator broadcasts (tens of megabytes).
BROADCAST_VALUES = 3_000_000
# Estimated size, in eight-byte values, of a row's hash table overhead and of a string key.
_VALUES_PER_ROW = 4
_VALUES_PER_TEXT = 8


def fits_broadcast(n_rows: int | None, n_fields: int) -> bool:
    """Return whether a table is known to be small enough to broadcast."""
    return (
        n_rows is not None and n_rows * (n_fields + _VALUES_PER_ROW) <= BROADCAST_VALUES
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, which can be read without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    n_lookup: int,
    keys: Sequence[str],
    how: str = "inner",
    dim: int = 0,
) -> DataFrame:
    """Join a lookup table of at most ``n_lookup`` rows, broadcasting it if small and salting hot keys otherwise.

    ``dim`` is the length of the coordinate arrays in ``lookup``, if it has any.
    """
    n_fields = dim + sum(
        _VALUES_PER_TEXT if data_type == "string" else 1
        for _, data_type in lookup.dtypes
    )
    if fits_broadcast(n_lookup, n_fields):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def split_by_group_size(
    rows: DataFrame, by: Sequence[str], max_rows: int, n_rows: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``rows`` into groups with at most ``max_rows`` rows and larger groups.

    The second result has an added ``group_size`` column. A result known to be empty is ``None``.
    Group keys must not be null. Passing the total ``n_rows`` can avoid the counting pass.
    """
    if n_rows is None and not by:
        n_rows = rows.count()
    if n_rows is not None and n_rows <= max_rows:
        return rows, None
    if not by:
        return None, rows.withColumn("group_size", F.lit(n_rows))
    group_sizes = rows.groupBy(*by).agg(F.expr("count(*) AS group_size"))
    large_groups, n_large = materialize_with_count(
        group_sizes.where(f"group_size > {max_rows}")
    )
    if not n_large:
        return rows, None
    return lookup_join(rows, large_groups, n_large, by, "left_anti"), lookup_join(
        rows, large_groups, n_large, by
    )
