"""Row numbering, top-n and order statistics that never sort a whole table or group in one task.

Every ``order`` must uniquely order the rows of a group, usually by ending in an id.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from footfall.arguments import require_group_columns
from footfall.plans.bounded import lookup_join
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import materialize, materialize_with_count

Order = Sequence[Column | str]

# Up to this n, Spark keeps only each task's top n rows, overall or per group, before the shuffle.
TASK_TOP_ROWS = 1000
# Add an intermediate merge stage if the combined per-task top rows could exceed this count.
MERGED_ROWS = 250_000
_MERGE_PARTITIONS = 256
# monotonically_increasing_id stores the row number in these low bits and the partition id above them.
_ROW_BITS = 33
_PARTITION_ID_SQL = f"shiftright(_row, {_ROW_BITS})"
# Logarithmic histogram bins per power of two, used for order statistics.
BANDS_PER_DOUBLING = 64


def checkpoint_with_row_id(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with a ``_row`` id that is consecutive within each partition."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame,
    order: Order,
    name: str,
    start: int = 0,
    running_total: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ``order``, beginning at ``start``.

    The sort range-partitions the table, and each row's index in its partition is offset by the sizes
    of the preceding partitions. If ``running_total`` names a column, its cumulative sum is added as
    ``running_total``. Pass an empty ``order`` to skip the sort for input that is already sorted.
    """
    indexed = checkpoint_with_row_id(df.orderBy(*order) if order else df)
    totals = indexed.groupBy(F.expr(_PARTITION_ID_SQL)).agg(
        F.count("*"), F.expr(f"sum({running_total or 0})")
    )
    partition_totals = {
        partition_id: metrics for partition_id, *metrics in totals.collect()
    }

    def build_offset_sql(metric_index: int) -> str:
        values = (
            partition_totals.get(partition_id, (0, 0))[metric_index]
            for partition_id in range(max(partition_totals, default=0))
        )
        return f"get(array({', '.join(f'{n}L' for n in accumulate(values, initial=0))}), int({_PARTITION_ID_SQL}))"

    indexed = indexed.selectExpr(
        "*", f"{build_offset_sql(0)} + _row % {1 << _ROW_BITS} + {start} AS {name}"
    )
    if running_total:
        partition_sum_sql = f"sum({running_total}) OVER (PARTITION BY {_PARTITION_ID_SQL} ORDER BY _row)"
        indexed = indexed.selectExpr(
            "*", f"{build_offset_sql(1)} + {partition_sum_sql} AS running_total"
        )
    return indexed.drop("_row")


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order: Order, name: str, start: int = 0
) -> DataFrame:
    """Number the rows of each group from ``start``. Large groups span multiple range partitions."""
    sorted_df = df.repartitionByRange(
        parallelism(df), *by, *order
    ).sortWithinPartitions(*by, *order)
    indexed = checkpoint_with_row_id(sorted_df).withColumn(
        "_slice", F.expr(_PARTITION_ID_SQL)
    )
    join_keys = [*by, "_slice"]
    # The window runs over one aggregate row per group and partition, not over the input rows.
    cumulative_window = Window.partitionBy(*by).orderBy("_slice")
    offsets = (
        indexed.groupBy(*join_keys)
        .agg(F.expr("count(*) AS _n"), F.expr("max(_row) AS _last"))
        .select(
            *join_keys,
            (
                F.sum("_n").over(cumulative_window) - F.expr(f"_last + 1 - {start}")
            ).alias("_shift"),
        )
    )
    return indexed.join(offsets, join_keys).select(
        *df.columns, F.expr("_row + _shift").alias(name)
    )


def _top_n_by_window(
    df: DataFrame, by: Sequence[str], order: Order, n: int, name: str
) -> DataFrame:
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(f"{name} <= {n}")


def _prereduce_top_n(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Add a partial top-n stage on large clusters so the final task need not merge ``n`` rows from every task."""
    if n > TASK_TOP_ROWS or n * parallelism(df) <= MERGED_ROWS:
        return df
    bucketed = df.withColumn("_relay", F.spark_partition_id() % _MERGE_PARTITIONS)
    return _top_n_by_window(bucketed, [*by, "_relay"], order, n, "_turn").drop(
        "_relay", "_turn"
    )


def first_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order``. The result must fit in a single task."""
    return _prereduce_top_n(df, [], order, n).orderBy(*order).limit(n)


def top_rows(
    df: DataFrame, order: Order, n: int, name: str, start: int = 0
) -> DataFrame:
    """Return the first ``n`` rows in ``order``, numbered from ``start``."""
    if n > TASK_TOP_ROWS:
        return with_row_number(df, order, name, start).filter(f"{name} < {start + n}")
    rank = F.row_number().over(Window.orderBy(*order)).cast("long") + (start - 1)
    return first_rows(df, order, n).withColumn(name, rank)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int, name: str, start: int = 0
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order``, numbered from ``start``."""
    require_group_columns(by)
    if n > TASK_TOP_ROWS:
        return with_group_row_number(df, by, order, name, start).filter(
            f"{name} < {start + n}"
        )
    ranked = _top_n_by_window(_prereduce_top_n(df, by, order, n), by, order, n, name)
    return ranked.withColumn(name, F.expr(f"bigint({name}) + {start - 1}"))


def log_band(value_col: str) -> Column:
    """Return the logarithmic bin of a non-negative double. The mapping is monotonically non-decreasing."""
    return F.expr(
        f"floor(coalesce(log2({value_col}), double('-inf')) * {BANDS_PER_DOUBLING})"
    )


def nth_largest(
    df: DataFrame, value_col: str, tiebreak_col: str, rank: int
) -> Row | None:
    """Return the row at zero-based ``rank``, by ``value_col`` descending and ``tiebreak_col`` ascending.

    For large ranks, a histogram first narrows the search so that only one bin is sorted. The number
    of bins is bounded by the range of doubles.
    """
    order = [F.desc(value_col), tiebreak_col]
    df = df.select(value_col, tiebreak_col)
    if rank >= TASK_TOP_ROWS:
        for bin_id, n_rows in sorted(
            df.groupBy(log_band(value_col)).count().collect(), reverse=True
        ):
            if rank < n_rows:
                df = df.filter(log_band(value_col) == bin_id)
                break
            rank -= n_rows
        else:
            return None
    if rank >= TASK_TOP_ROWS:
        return (
            with_row_number(df, order, "_place")
            .filter(f"_place = {rank}")
            .drop("_place")
            .first()
        )
    leading_rows = first_rows(df, order, rank + 1).collect()
    return leading_rows[rank] if rank < len(leading_rows) else None


def nth_largest_per_group(
    df: DataFrame, by: Sequence[str], value_col: str, tiebreak_col: str, rank: Column
) -> DataFrame:
    """Find each group's value at zero-based descending ``rank``, which may depend on the group's ``n_rows``.

    Returns the keys, ``n_rows``, ``place`` (the rank) and ``value_col``. Groups with too few rows are omitted.
    """
    require_group_columns(by)
    binned = df.select(*by, value_col, tiebreak_col, log_band(value_col).alias("_band"))
    group_window = Window.partitionBy(*by)
    target_bins, n_target_bins = materialize_with_count(
        binned.groupBy(*by, "_band")
        .count()
        .withColumn(
            "_through", F.sum("count").over(group_window.orderBy(F.desc("_band")))
        )
        .withColumn("n_rows", F.sum("count").over(group_window))
        .withColumn("place", rank)
        .filter("place BETWEEN _through - count AND _through - 1")
        .selectExpr(
            *by, "_band", "n_rows", "place", "place - (_through - count) AS _wanted"
        )
    )
    candidates = lookup_join(binned, target_bins, n_target_bins, [*by, "_band"])
    ranked = with_group_row_number(
        candidates, by, [F.desc(value_col), tiebreak_col], "_place"
    )
    return ranked.filter("_place = _wanted").select(*by, "n_rows", "place", value_col)
