"""Checkpoint DataFrames and coalesce them to a partition count that suits their size."""

from pyspark.sql import DataFrame

from footfall.plans.scratch import materialize_with_metrics

TASK_BYTES = 4 << 20


def stored(df: DataFrame, row_bytes: str = "32") -> tuple[DataFrame, int]:
    """Checkpoint and coalesce ``df``, returning it with its row count.

    ``row_bytes`` is a SQL expression that estimates the size of each row.

    Tables derived from a corpus are often thousands of times smaller, yet inherit its partition
    count. Without coalescing, downstream steps would spend their time launching near-empty tasks.
    """
    df, (n_rows, n_bytes) = materialize_with_metrics(
        df, "count(*)", f"coalesce(sum({row_bytes}), 0)"
    )
    return df.coalesce(1 + n_bytes // TASK_BYTES), n_rows
