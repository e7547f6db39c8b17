"""Incrementally maintained popularity counts that support retracting files delivered in error.

In addition to ``pairs`` and ``popularity``, the store tracks each pair's source files in ``file_pairs``, and
each pair has a reference count of files. A retraction therefore never rereads the raw text. Each run is one
commit, so it is safe to retry after any failure, and both ingestion and retraction are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.popularity import PAIR_COLUMNS, count_customers, distinct_pairs
from footfall.plans.bounded import lookup_join
from footfall.plans.scratch import materialize, materialize_with_count
from footfall.sources.quarantine import select_valid_rows, select_rejected_lines
from footfall.sources.store import Commit, Store
from footfall.sources.transactions import parse_transactions


def ingest_files(store: Store, lines_df: DataFrame) -> int:
    """Ingest new files, skipping names already ingested or retracted. Returns the number of files ingested."""
    file_names_df = lines_df.select("file_name").distinct()
    if "file_states" in store:
        file_names_df = file_names_df.join(
            store.read("file_states"), "file_name", "left_anti"
        )
    elif store.n_commits:
        raise ValueError(f"{store.root} does not record which file holds which pair")
    file_names_df, n_files = materialize_with_count(file_names_df)
    if n_files or not store.n_commits:
        validated_df = parse_transactions(
            lookup_join(lines_df, file_names_df, n_files, ["file_name"], "semi")
        )
        with store.commit() as commit:
            commit.append("quarantine", select_rejected_lines(validated_df))
            _apply_pair_deltas(
                commit,
                commit.append(
                    "file_pairs",
                    distinct_pairs(select_valid_rows(validated_df), by=["file_name"]),
                ),
                +1,
            )
            commit.upsert(
                "file_states",
                file_names_df.withColumn("withdrawn", F.lit(False)),
                ["file_name"],
            )
    return n_files


def retract_files(store: Store, file_names_df: DataFrame) -> int:
    """Retract the files in the ``file_name`` column that are still active. Returns the number of files retracted."""
    active_files_df = (
        store.read("file_states")
        .filter("NOT withdrawn")
        .join(file_names_df, "file_name", "semi")
    )
    file_names_df, n_files = materialize_with_count(active_files_df.select("file_name"))
    if n_files:
        with store.commit() as commit:
            _apply_pair_deltas(
                commit,
                lookup_join(
                    store.read("file_pairs"),
                    file_names_df,
                    n_files,
                    ["file_name"],
                    "semi",
                ),
                -1,
            )
            commit.upsert(
                "file_states",
                file_names_df.withColumn("withdrawn", F.lit(True)),
                ["file_name"],
            )
    return n_files


def reconcile_popularity(store: Store) -> DataFrame:
    """Return each product's stored ``popularity`` and a ``recount`` from the stored pairs, sorted by ``product_id``."""
    recount_df = count_customers(store.read("pairs")).withColumnRenamed(
        "popularity", "recount"
    )
    return (
        store.read("popularity")
        .join(recount_df, "product_id", "full")
        .fillna(0)
        .orderBy("product_id")
    )


def _apply_pair_deltas(commit: Commit, file_pairs_df: DataFrame, sign: int) -> None:
    """Increment or decrement pair reference counts. Popularity changes only when a count moves to or from zero."""
    pair_counts_df = _upsert_counts(
        commit, "pairs", file_pairs_df.select(*PAIR_COLUMNS), "n_files", sign
    )
    added_or_removed_df = pair_counts_df.filter("before = 0 OR n_files = 0").select(
        "product_id"
    )
    _upsert_counts(commit, "popularity", added_or_removed_df, "popularity", sign)


def _upsert_counts(
    commit: Commit, table: str, keys_df: DataFrame, count_col: str, sign: int
) -> DataFrame:
    """Add ``sign`` to the stored count for each row of ``keys_df``, deleting rows whose count reaches 0."""
    key_cols = keys_df.columns
    deltas_df, n_deltas = materialize_with_count(
        keys_df.groupBy(*key_cols).agg((sign * F.count("*")).alias("change"))
    )
    if table in commit.store:
        existing_df = lookup_join(
            commit.store.read(table), deltas_df, n_deltas, key_cols, "semi"
        ).toDF(*key_cols, "before")
        deltas_df = materialize(
            deltas_df.join(existing_df, key_cols, "left").fillna({"before": 0})
        )
    else:
        deltas_df = deltas_df.withColumn("before", F.lit(0))
    deltas_df = deltas_df.withColumn(count_col, F.col("before") + F.col("change"))
    commit.upsert(
        table, deltas_df.select(*key_cols, count_col), key_cols, live=f"{count_col} > 0"
    )
    return deltas_df
