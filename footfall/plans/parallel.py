"""Parallelism helpers for compute-heavy workloads with few rows, groups or jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.types import IntegralType

# Maximum number of independent chains of Spark jobs that run concurrently.
MAX_CONCURRENT_JOBS = 3


def parallelism(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy step, which AQE would size by bytes alone."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by a new ``_task`` column that all rows of a group share.

    Hash partitioning distributes low-cardinality keys unevenly. Groups whose last key is a sequential
    integer, such as a bucket or shard id, are therefore assigned round-robin.
    """
    n_partitions, (*prefix_keys, last_key) = parallelism(df), by
    if isinstance(df.schema[last_key].dataType, IntegralType):
        partition_sql = f"bigint({last_key} % {n_partitions}) + hash({', '.join([*prefix_keys, f'{last_key} div {n_partitions}'])})"
    else:
        partition_sql = f"hash({', '.join(by)})"
    return df.selectExpr(
        "*", f"int(pmod({partition_sql}, {n_partitions})) AS _task"
    ).repartitionById(n_partitions, "_task")


def apply_per_group(
    df: DataFrame, by: Sequence[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a compute-heavy function to each group. The caller must bound the group size."""
    columns = df.columns
    groups = repartition_by_group(df, by).groupBy("_task", *by) if by else df.groupBy()
    return apply_in_arrow(groups, lambda group: func(group.select(columns)), schema)


def apply_in_arrow(
    groups: GroupedData | PandasCogroupedOps, func: Callable, schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with a function that may return its input's array columns.

    Spark marks the elements of some computed arrays as non-nullable, and would then reject them as ``array<...>``.
    """
    if isinstance(groups, PandasCogroupedOps):
        return groups.applyInArrow(
            lambda left, right: func(
                _normalize_list_types(left), _normalize_list_types(right)
            ),
            schema,
        )
    return groups.applyInArrow(lambda group: func(_normalize_list_types(group)), schema)


def _normalize_list_types(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type) and not field.type.value_field.nullable:
            table = table.set_column(
                index, field.name, table[index].cast(pa.list_(field.type.value_type))
            )
    return table


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> Iterator:
    """Map a function that runs Spark jobs over ``items`` in a bounded thread pool, preserving order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each call inherits its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            yield from (future.result() for future in futures)
        finally:
            pool.shutdown(cancel_futures=True)
