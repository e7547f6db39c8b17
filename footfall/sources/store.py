"""Versioned Parquet tables that persist a resumable job's state between runs.

A job updates its tables in numbered commits. Each change is written to a new directory, and a small
manifest, written last, lists the directories that make up each table. An interrupted run leaves the
previous manifest in effect, so it is safe to retry. Nothing is overwritten or deleted. A store supports
one writer at a time, and a store created by a stream is owned exclusively by that stream.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.files import exists, publish_text, read_text
from footfall.sources.tables import write_table

# Number of same-tier parts to compact into one, which limits read amplification in long-running jobs.
MERGE_WIDTH = 8
# Manifest key for the id of the stream that owns the store.
_OWNER_MARKER = "_stream_id"


class StoreOwnershipError(RuntimeError):
    """Raised when a job or stream tries to write to a store owned by another writer."""


class Store:
    """The committed tables under ``root``, opened by a batch job or by the stream with ``stream_id``."""

    def __init__(self, spark: SparkSession, root: str, stream_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_commits = self._count_commits()
        self._tables = self._manifest(self.n_commits - 1) if self.n_commits else {}
        self._stream_id, self._owner = stream_id, (
            self._tables.pop(_OWNER_MARKER, None) if self.n_commits else stream_id
        )

    def require_own(self) -> None:
        """Raise :class:`StoreOwnershipError` if the existing commits were made by another writer."""
        if self._owner != self._stream_id:
            writer = f"the stream {self._owner}" if self._owner else "batch jobs"
            raise StoreOwnershipError(
                f"{self.root} is written by {writer}; use a folder of its own for each stream"
            )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, commit: int | None = None) -> DataFrame:
        """Read a table as of the given zero-based ``commit``, defaulting to the latest."""
        table_metadata = (self._tables if commit is None else self._manifest(commit))[
            name
        ]
        return (
            _read_parts(self, table_metadata, table_metadata["parts"])
            .filter(table_metadata.get("live", "true"))
            .drop("_commit")
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and commit them atomically when the block exits without an error."""
        self.require_own()
        pending_commit = Commit(self, dict(self._tables))
        yield pending_commit
        manifest = json.dumps({**pending_commit.tables, _OWNER_MARKER: self._stream_id})
        publish_text(self.spark, self._manifest_path(self.n_commits), manifest)
        self._tables = pending_commit.tables
        self.n_commits += 1

    def _manifest_path(self, commit: int) -> str:
        return f"{self.root}/_commits/{commit:010d}.json"

    def _manifest(self, commit: int) -> dict:
        return json.loads(read_text(self.spark, self._manifest_path(commit)))

    def _count_commits(self) -> int:
        def is_missing(commit: int) -> bool:
            return not exists(self.spark, self._manifest_path(commit))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing)


class Commit:
    """Staged changes for one commit, at most one per table. Each write method returns the rows it wrote."""

    def __init__(self, store: Store, tables: dict):
        self.store = store
        self.tables = tables

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self.upsert(name, df, key=())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a table with ``df``."""
        self.tables.pop(name, None)
        return self.append(name, df)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], live: str = "true"
    ) -> DataFrame:
        """Upsert rows, superseding all earlier rows with the same key.

        Readers see only rows matching the SQL predicate ``live``, so a non-matching row is a tombstone for its key.
        """
        versioned = df.selectExpr("*", f"{self.store.n_commits}L AS _commit")
        part, written = self._write(name, versioned, tier=0)
        parts = [*self.tables.get(name, {}).get("parts", []), part]
        table_metadata = {
            "schema": written.schema.jsonValue(),
            "key": list(key),
            "live": live,
            "parts": parts,
        }
        while (
            len(parts) >= MERGE_WIDTH
            and parts[-MERGE_WIDTH]["tier"] == parts[-1]["tier"]
        ):
            compacted = _read_parts(self.store, table_metadata, parts[-MERGE_WIDTH:])
            parts[-MERGE_WIDTH:] = [
                self._write(name, compacted, parts[-1]["tier"] + 1)[0]
            ]
        self.tables[name] = table_metadata
        return written.drop("_commit")

    def _write(self, name: str, df: DataFrame, tier: int) -> tuple[dict, DataFrame]:
        folder = f"{name}/{self.store.n_commits:010d}-{uuid.uuid4().hex}"
        return {"folder": folder, "tier": tier}, write_table(
            df, f"{self.store.root}/{folder}"
        )


def _read_parts(store: Store, table_metadata: dict, parts: list[dict]) -> DataFrame:
    paths = [f"{store.root}/{part['folder']}" for part in parts]
    df = store.spark.read.schema(StructType.fromJson(table_metadata["schema"])).parquet(
        *paths
    )
    if not table_metadata["key"] or len(parts) == 1:
        return df
    latest_commit = F.max("_commit").over(Window.partitionBy(*table_metadata["key"]))
    return (
        df.withColumn("_latest", latest_commit)
        .filter("_commit = _latest")
        .drop("_latest")
    )
