"""Helpers for starting streaming queries that keep output and checkpoints under one directory.

By default a query processes all available data and then stops, which suits scheduled jobs. Pass
``interval`` to keep it running on a processing-time trigger. A query restarted on the same
directory resumes from its checkpoint.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.files import exists, read_text
from footfall.sources.store import Commit, Store


def _build_stream_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_append_stream(
    stream: DataFrame, root: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append every row exactly once to the Parquet table ``root/table``."""
    return (
        _build_stream_writer(stream, f"{root}/_progress/{table}", interval)
        .format("parquet")
        .start(f"{root}/{table}")
    )


def start_commit_stream(
    stream: DataFrame,
    root: str,
    update_fn: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the store at ``root`` exactly once, using the batch ID as the commit number.

    Commit numbers only match batch IDs if this stream is the store's sole writer. The store is
    therefore rejected if a batch job or another stream has written to it, or if the checkpoint is lost.
    """
    checkpoint_path = f"{root}/_progress/store"

    def open_owned_store(spark: SparkSession) -> Store:
        metadata_path = f"{checkpoint_path}/metadata"
        store = Store(
            spark,
            root,
            (
                json.loads(read_text(spark, metadata_path))["id"]
                if exists(spark, metadata_path)
                else "new"
            ),
        )
        store.require_own()
        return store

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = open_owned_store(batch_df.sparkSession)
        if batch_id < store.n_commits:
            # Replay after a restart: the batch is already committed, but must run to rebuild Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            update_fn(batch_df, commit)

    open_owned_store(stream.sparkSession)
    return (
        _build_stream_writer(stream, checkpoint_path, interval)
        .outputMode(output_mode)
        .foreachBatch(apply_batch)
        .start()
    )


def union_with_stored(df: DataFrame, commit: Commit, table: str) -> DataFrame:
    """Union ``df`` with the table's contents before this commit, if the table exists."""
    return (
        df.union(commit.store.read(table).select(*df.columns))
        if table in commit.store
        else df
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
