"""Idempotent jobs that update stored results incrementally as files arrive, safe to rerun after any interruption.

The store records a fingerprint of each ingested file. Unchanged files are skipped, and files whose
content has changed are ingested again. Callers only need to pass the recent files.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.operators.popularity import count_customers, distinct_pairs
from footfall.operators.traversal import farthest_first
from footfall.plans.bounded import lookup_join
from footfall.plans.ranking import with_row_number
from footfall.plans.scratch import materialize, materialize_with_count
from footfall.sources.points import select_valid_points, parse_points
from footfall.sources.quarantine import (
    select_valid_rows,
    select_rejected_lines,
    clear_text_on_valid_rows,
)
from footfall.sources.store import Commit, Store
from footfall.sources.transactions import parse_transactions

_FILE_VERSION_KEYS = ["file_name", "fingerprint"]


def _find_new_files(store: Store, lines_df: DataFrame) -> tuple[DataFrame, int]:
    files_df = lines_df.groupBy("file_name").agg(
        F.expr("bit_xor(xxhash64(line_id, raw_line)) AS fingerprint")
    )
    if "files" in store:
        files_df = files_df.join(store.read("files"), _FILE_VERSION_KEYS, "left_anti")
    return materialize_with_count(files_df)


def merge_pairs(
    commit: Commit,
    pairs_df: DataFrame,
    by: Sequence[str] = (),
    scope: Column | None = None,
) -> None:
    """Insert the pairs not yet stored and increment their products' popularity. Input pairs must be distinct.

    ``scope`` is a predicate on ``by`` that all input pairs satisfy; it prunes scans of the stored tables.
    """
    store = commit.store
    key_columns = [*by, "product_id"]
    if "pairs" not in store:
        commit.upsert(
            "popularity",
            count_customers(commit.append("pairs", pairs_df), by),
            key_columns,
        )
        return
    scope = F.lit(True) if scope is None else scope
    # A small batch is broadcast in the semi join, so the stored pairs are scanned but not shuffled.
    pairs_df, n_pairs = materialize_with_count(pairs_df)
    existing_df = lookup_join(
        store.read("pairs").filter(scope), pairs_df, n_pairs, pairs_df.columns, "semi"
    )
    increments_df = count_customers(
        commit.append(
            "pairs", pairs_df.join(existing_df, pairs_df.columns, "left_anti")
        ),
        by,
    )
    previous_df = (
        store.read("popularity").filter(scope).withColumnRenamed("popularity", "before")
    )
    updated_df = increments_df.join(previous_df, key_columns, "left").selectExpr(
        *key_columns, "popularity + coalesce(before, 0) AS popularity"
    )
    commit.upsert("popularity", updated_df, key_columns)


def seed_popularity_store(store: Store, history_df: DataFrame) -> None:
    """Initialize the ``pairs`` and ``popularity`` tables from loaded transactions, unless they already exist."""
    if "pairs" not in store:
        with store.commit() as commit:
            merge_pairs(commit, distinct_pairs(history_df))


def merge_transaction_files(store: Store, lines_df: DataFrame) -> int:
    """Merge new or changed files into ``pairs`` and ``popularity``, and return the number of files merged."""
    files_df, n_files = _find_new_files(store, lines_df)
    if n_files:
        parsed_df = parse_transactions(
            lookup_join(lines_df, files_df, n_files, ["file_name"], "semi")
        )
        with store.commit() as commit:
            commit.append("quarantine", select_rejected_lines(parsed_df))
            merge_pairs(commit, distinct_pairs(select_valid_rows(parsed_df)))
            commit.upsert("files", files_df, ["file_name"])
    return n_files


def get_popularity_changes(store: Store, since_commit: int = 0) -> DataFrame:
    """Return each product's popularity as of ``since_commit``, its current popularity, and the change type."""
    previous_df = store.read("popularity", since_commit).toDF("product_id", "before")
    return (
        store.read("popularity")
        .join(previous_df, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(before, 0) AS popularity_before",
            "popularity AS popularity_after",
            """CASE WHEN before IS NULL THEN 'inserted' WHEN popularity > before THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
        )
    )


def _iter_file_batches(
    files_df: DataFrame, n_files: int, batch_size: int
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield batches of files in name order, each with a range predicate that lets scans skip other batches."""
    if n_files <= batch_size:
        yield files_df, F.lit(True)
        return
    numbered_df = with_row_number(files_df, ["file_name"], "turn")
    for start in range(0, n_files, batch_size):
        batch_df = numbered_df.filter(
            F.col("turn").between(start, start + batch_size - 1)
        ).drop("turn")
        yield batch_df, F.col("file_name").between(
            *batch_df.agg(F.min("file_name"), F.max("file_name")).first()
        )


def update_coreset_store(
    store: Store,
    lines_df: DataFrame,
    dim: int,
    picks_per_file: int,
    files_per_commit: int = 10_000,
) -> int:
    """Store a weighted coreset for each new or changed point file, and return the number of files processed.

    Files are committed in batches, and a restart resumes from the first uncommitted batch.
    """
    require_integer("files_per_commit", files_per_commit, 1)
    pending_df, n_pending = _find_new_files(store, lines_df)
    if not n_pending and "files" in store:
        return 0
    for files_df, name_filter in _iter_file_batches(
        pending_df, n_pending, files_per_commit
    ):
        batch_lines_df = lookup_join(
            lines_df.filter(name_filter),
            files_df,
            min(n_pending, files_per_commit),
            ["file_name"],
        )
        parsed_df = materialize(
            clear_text_on_valid_rows(parse_points(batch_lines_df, dim), ["raw_line"])
        )
        centers_df = farthest_first(
            select_valid_points(parsed_df), dim, picks_per_file, by=_FILE_VERSION_KEYS
        )
        coresets_df = centers_df.selectExpr(
            *_FILE_VERSION_KEYS, "pick_rank", "point_id AS line_id", "coords", "weight"
        )
        with store.commit() as commit:
            commit.append("quarantine", select_rejected_lines(parsed_df))
            commit.upsert("coresets", coresets_df, ["file_name"])
            commit.upsert("files", files_df, ["file_name"])
    return n_pending


def read_coreset_store(store: Store) -> DataFrame:
    """Read the coreset of each file's latest version. Files that no longer contain any points have no rows."""
    return (
        store.read("coresets")
        .join(store.read("files"), _FILE_VERSION_KEYS, "semi")
        .drop("fingerprint")
    )
