"""Deduplicate passages across documents by compacting a word-level De Bruijn graph.

Every window of words is an edge from its first to its last ``window - 1`` words. A node branches
unless all passages through it share one incoming and one outgoing edge; the end of a document counts
as a branch. A document that enters a nonbranching path therefore follows it to its end.

1. Candidate duplicate edges are bucketed by anchor. Each bucket keeps those found in multiple
   documents, with the location of their first occurrence, and links adjacent edges into chain segments.
2. A join on boundary nodes merges the segments into maximal nonbranching paths. Source locations
   order the segments of a path, so no pointer jumping is needed regardless of path length.
3. Each path's source words are hashed with SHA-256. If a later document contains the path's first
   edge and its words from that position have the same digest, that span is removed.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.anchors import (
    HOT_ANCHOR_THRESHOLD,
    Runs,
    compute_anchor_runs,
    classify_anchors,
)
from footfall.llm.shards import SHARD_BYTES, ShardedCorpus, doc_ids_nulls_last
from footfall.llm.spans import SPANS_TYPE, removed_spans
from footfall.llm.texts import (
    WordBatch,
    binary_array,
    range_coverage_mask,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    expand_ranges,
    segment_sum,
    window_hashes,
)

# Sentinel for an edge that has no neighbour, or more than one, on a given side.
_BRANCH = 0
# An edge with its unique neighbours, its first occurrence, and whether it also occurs in a later document.
_EDGE_DTYPE = np.dtype(
    [
        ("before", "<i8"),
        ("edge", "<i8"),
        ("after", "<i8"),
        ("position", "<u4"),
        ("doc_id", "<i8"),
        ("shared", "?"),
    ]
)
_CHAIN_SEGMENT_SCHEMA = (
    "before bigint, first_edge bigint, last_edge bigint, after bigint, "
    "source_id bigint, shard int, position bigint, n_edges bigint, holders array<int>"
)
_PATH_DIGEST_SCHEMA = (
    "first_edge bigint, source_id bigint, n_words bigint, digest binary"
)
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared exactly. Windows are matched against the original
    input. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    spans as word offsets, and ``text``, the remaining words joined by single spaces.

    A null text has no words, and long texts are never truncated or split. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Other columns
    are ignored, and empty input gives empty output. Edges are 64-bit hashes; if two collide
    within a bucket, the digests differ and the passage is kept.

    ``shard_bytes`` and ``hot_anchor`` affect only performance, never the result. A task needs up to about
    thirty times ``shard_bytes`` of memory, and larger shards make the shuffles cheaper.
    """
    require_integer("window", window, 1)
    shards = ShardedCorpus(docs, id_column, text_column, shard_bytes)
    anchor_classes = classify_anchors(
        shards, lambda shard: _ShardGraph(shard, window).runs(), hot_anchor
    )
    edges = shards.send(partial(_find_candidate_edges, window=window), anchor_classes)
    segments = _force_shuffle_reuse(
        shards.per_bucket(
            edges, _EDGE_DTYPE, _build_chain_segments, _CHAIN_SEGMENT_SCHEMA
        )
    )
    path_digests = shards.cogroup(
        _glue(segments, window), _hash_paths, _PATH_DIGEST_SCHEMA
    )
    shard_paths = path_digests.join(
        segments.select("first_edge", "holders"), "first_edge"
    )
    shard_paths = shard_paths.withColumn("shard", F.explode("holders")).drop("holders")
    return shards.cogroup(
        shard_paths, partial(_remove_passages, window=window), _RESULT_SCHEMA
    )


def _force_shuffle_reuse(pieces: DataFrame) -> DataFrame:
    """Repartition and add a no-op map that blocks column pruning, so consumers of different columns share one shuffle."""
    return pieces.repartition("first_edge").mapInArrow(
        lambda batches: batches, pieces.schema
    )


def _glue(pieces: DataFrame, window: int) -> DataFrame:
    """Merge chain segments into maximal nonbranching paths, each with its first edge, source location and word count."""
    predecessors = pieces.selectExpr(
        "last_edge AS before", "after AS first_edge", "true AS continues"
    )
    linked = pieces.drop("holders").join(predecessors, ["before", "first_edge"], "left")
    path_start = F.when(
        F.col("continues").isNull(), F.struct("position", "first_edge", "source_id")
    )
    head = F.last(path_start, ignorenulls=True).over(
        Window.partitionBy("shard").orderBy("position")
    )
    paths = (
        linked.withColumn("head", head)
        .groupBy("shard", "head")
        .agg(F.sum("n_edges").alias("n_edges"))
    )
    return paths.selectExpr("shard", "head.*", f"n_edges + {window - 1} AS n_words")


class _ShardGraph:
    """A shard's words and the De Bruijn graph edge starting at each word."""

    def __init__(self, docs: pa.Table, window: int):
        self.words = WordBatch(docs["text"])
        self.window = window
        self.symbols = self.words.hashes()

    def runs(self) -> Runs:
        return compute_anchor_runs(self.symbols, self.words.offsets, self.window)

    def edges(self) -> np.ndarray:
        """Return the edge starting at each word, or ``_BRANCH`` if the window extends past the end of the document."""
        edges = np.full(len(self.symbols), _BRANCH)
        offsets = self.words.offsets
        hashes = window_hashes(self.symbols, self.window).view(np.int64)
        edges[: len(hashes)] = np.where(hashes == _BRANCH, 1, hashes)
        n_incomplete = np.minimum(np.diff(offsets), self.window - 1)
        edges[expand_ranges(offsets[1:] - n_incomplete, n_incomplete)] = _BRANCH
        return edges


def _find_candidate_edges(
    docs: pa.Table, verdicts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    graph = _ShardGraph(docs, window)
    (starts, lengths, anchors), is_hot = graph.runs().candidates(verdicts)
    positions = expand_ranges(starts, lengths)
    edges = graph.edges()
    offsets = graph.words.offsets
    rows = np.repeat(np.searchsorted(offsets, starts, "right") - 1, lengths)
    records = np.zeros(len(positions), _EDGE_DTYPE)
    records["edge"], records["position"], records["doc_id"] = (
        edges[positions],
        positions,
        doc_ids_nulls_last(docs)[rows],
    )
    records["before"] = np.where(
        positions > offsets[rows], edges[positions - 1], _BRANCH
    )
    records["after"] = np.where(
        positions + 1 < offsets[rows + 1],
        edges.take(positions + 1, mode="clip"),
        _BRANCH,
    )
    merged, _, first_indices = _merge_edges(records)
    keys = np.where(
        np.repeat(is_hot, lengths)[first_indices],
        mix64(merged["edge"]),
        np.repeat(anchors, lengths)[first_indices],
    )
    order = np.argsort(keys, kind="stable")
    return keys[order], merged.take(order)


def _merge_edges(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge records sorted by document into one per edge. Also return the edges' ``factorize`` codes and first indices."""
    codes, first_indices = factorize(records["edge"])
    merged = records.take(first_indices)
    for side in ("before", "after"):
        merged[side][codes[records[side] != merged[side][codes]]] = _BRANCH
    merged["shared"][
        codes[records["shared"] | (records["doc_id"] != merged["doc_id"][codes])]
    ] = True
    return merged, codes, first_indices


def _build_chain_segments(records: np.ndarray, senders: np.ndarray) -> pa.Table:
    """Link a bucket's repeated edges into nonbranching chain segments and list the shards that contain each."""
    by_document = np.argsort(records["doc_id"], kind="stable")
    senders = senders[by_document]
    merged, codes, first_indices = _merge_edges(records.take(by_document))
    repeated = np.flatnonzero(merged["shared"])
    repeated = repeated[
        np.argsort(
            senders[first_indices[repeated]].astype(np.int64) << 32
            | merged["position"][repeated]
        )
    ]
    edges = merged.take(repeated)
    is_head = np.ones(len(edges), bool)
    is_head[1:] = (edges["after"][:-1] != edges["edge"][1:]) | (
        edges["before"][1:] != edges["edge"][:-1]
    )
    bounds = np.append(np.flatnonzero(is_head), len(edges))
    heads, tails = bounds[:-1], bounds[1:] - 1

    edge_to_segment = np.full(len(merged), -1)
    edge_to_segment[repeated[heads]] = np.arange(len(heads))
    head_rows = np.flatnonzero(edge_to_segment[codes] >= 0)
    seg_ids = edge_to_segment[codes[head_rows]]
    shard_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(seg_ids)),
        senders[head_rows[np.argsort(seg_ids)]],
    )
    return pa.table(
        {
            "before": edges["before"][heads],
            "first_edge": edges["edge"][heads],
            "last_edge": edges["edge"][tails],
            "after": edges["after"][tails],
            "source_id": edges["doc_id"][heads],
            "shard": senders[first_indices[repeated[heads]]],
            "position": edges["position"][heads].astype(np.int64),
            "n_edges": np.diff(bounds),
            "holders": shard_ids,
        }
    )


def _compute_digests(
    words: WordBatch, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    text_bytes = memoryview(words.spaced)
    bounds = zip(
        words.starts[positions].tolist(), words.starts[positions + lengths].tolist()
    )
    return pa.array(
        [hashlib.sha256(text_bytes[start:end]).digest()[:16] for start, end in bounds],
        pa.binary(),
    )


def _hash_paths(docs: pa.Table, paths: pa.Table) -> pa.Table:
    digests = _compute_digests(
        WordBatch(docs["text"]),
        paths["position"].to_numpy(),
        paths["n_words"].to_numpy(),
    )
    return paths.select(["first_edge", "source_id", "n_words"]).append_column(
        "digest", digests
    )


def _remove_passages(docs: pa.Table, paths: pa.Table, window: int) -> pa.Table:
    graph = _ShardGraph(docs, window)
    words, offsets = graph.words, graph.words.offsets
    path_indices = (
        pc.index_in(pa.array(graph.edges()), paths["first_edge"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    starts = np.flatnonzero(path_indices >= 0)
    rows = offsets_to_segment_ids(offsets)[starts]
    paths = paths.take(path_indices[starts])
    lengths = paths["n_words"].to_numpy()
    is_candidate = (doc_ids_nulls_last(docs)[rows] > paths["source_id"].to_numpy()) & (
        starts + lengths <= offsets[rows + 1]
    )
    starts = starts[is_candidate]
    lengths = lengths[is_candidate]
    verified = np.asarray(
        pc.equal(
            _compute_digests(words, starts, lengths),
            paths["digest"].filter(is_candidate),
        ),
        bool,
    )
    removed = range_coverage_mask(
        starts[verified], (starts + lengths)[verified], offsets[-1]
    )

    sizes = np.diff(words.starts)
    deduped = binary_array(
        words.spaced[np.repeat(~removed, sizes)],
        lengths_to_offsets(segment_sum(sizes * ~removed, offsets)),
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": segment_sum(removed, offsets),
            "removed": removed_spans(removed, offsets),
            "text": pc.ascii_rtrim(deduped.cast(pa.binary()).view(pa.string()), " "),
        }
    )
