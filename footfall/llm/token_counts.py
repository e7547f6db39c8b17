"""Per-document token counts for flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id after each document. Tasks
scan byte ranges of the files for separators independently. A prefix scan over one summary row per
block then computes the number of documents before each block and the start of its first document.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import materialize

BLOCK_TOKENS = 1 << 22
_BLOCK_SCHEMA = "path string, first bigint, ends array<bigint>, open_end boolean"


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of the files in a directory or glob without reading their contents."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    prefix, fs_path = re.fullmatch(r"(\w+:(?://[^/]*)?)?(.*)", path, re.DOTALL).groups(
        "file:"
    )
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", prefix) + quote(fs_path)
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in ``files``, a DataFrame of ``path`` and ``length`` in bytes.

    Returns one row per document: ``path``, the zero-based ``doc_index`` within the file, the ``start``
    token offset, ``n_tokens`` excluding the separator, and whether a separator ``terminated`` the document.
    Documents may be empty or span multiple blocks, but never cross files. Any data after a file's last
    separator forms an unterminated document; a truncated trailing token id is not counted.

    Empty files and rows with a null path or length are skipped. Duplicate paths are read only once.
    Other columns are ignored, and empty input produces an empty result.
    """
    require_integer("block_tokens", block_tokens, 1)
    require_integer("separator", separator, 0)
    if token_bytes not in (1, 2, 4, 8) or separator >= 256**token_bytes:
        raise ValueError(
            "token_bytes must be 1, 2, 4 or 8, and wide enough for the separator"
        )
    unique_files = (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    block_starts = F.expr(
        f"sequence(0, (length - 1) div {token_bytes}, {block_tokens})"
    )
    ranges = unique_files.withColumn("first", F.explode(block_starts)).repartition(
        parallelism(files), "path", "first"
    )
    find_ends = partial(
        _find_document_ends,
        separator=separator,
        token_bytes=token_bytes,
        block_tokens=block_tokens,
    )
    blocks = materialize(ranges.mapInArrow(find_ends, _BLOCK_SCHEMA))

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.selectExpr(
        "path", "first", "size(ends) AS n_ends", "array_max(ends) AS last_end"
    ).select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    blocks_with_offsets = blocks.join(block_offsets, ["path", "first"]).withColumn(
        "n_ends", F.size("ends")
    )
    bounds = F.expr(
        "transform(ends, (end, n) -> struct(coalesce(get(ends, n - 1), end_before) + 1 AS start, end))"
    )
    return blocks_with_offsets.select(
        "*", F.posexplode(bounds).alias("place", "bounds")
    ).selectExpr(
        "path",
        "n_before + place AS doc_index",
        "bounds.start",
        "bounds.end - bounds.start AS n_tokens",
        "NOT (open_end AND place = n_ends - 1) AS terminated",
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token_bytes: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per block with the file-relative token offsets at which documents end."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(block["path"])
        offset = block["first"] * token_bytes
        size = min(block_tokens * token_bytes, block["length"] - offset)
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(size, offset), f"<u{token_bytes}", size // token_bytes
            )
        ends = np.flatnonzero(tokens == separator)
        is_unterminated = offset + size == block["length"] and bool(
            size % token_bytes or tokens[-1] != separator
        )
        ends = block["first"] + (
            np.append(ends, len(tokens)) if is_unterminated else ends
        )
        summary = {
            "path": block["path"],
            "first": block["first"],
            "ends": ends,
            "open_end": is_unterminated,
        }
        yield pa.RecordBatch.from_pylist([summary])
