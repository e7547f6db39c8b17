"""Find candidate duplicate windows in a corpus without shuffling every window.

A window's anchor is its minimizer: the minimum hash of the shorter n-grams it contains. Identical windows
have the same anchor and adjacent windows usually share one, so there are few anchors, and a window whose
anchor occurs once in the corpus cannot be a duplicate. Hash collisions only add false-positive candidates.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.arguments import require_integer
from footfall.llm.shards import ShardedCorpus
from footfall.llm.texts import (
    factorize,
    run_start_mask,
    mix64,
    expand_ranges,
    window_hashes,
)

UNIQUE, REPEATED, HOT = range(3)
# Anchors that occur more often than this are hot keys; their windows are spread over all buckets to avoid skew.
HOT_ANCHOR_THRESHOLD = 4096
# Positions hashed per chunk, sized so that temporary arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# The bucket accounts for an anchor's high bits, so only the low bits are shuffled.
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("count", "u1")])


class Runs(NamedTuple):
    """Runs of consecutive windows within a document that share an anchor, ordered by position."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def candidates(self, anchor_classes: np.ndarray) -> tuple["Runs", np.ndarray]:
        """Return the candidate duplicate runs according to :func:`classify_anchors`, and a mask of the hot ones."""
        order = np.argsort(self.anchors)
        run_classes = np.empty(len(order), np.uint8)
        run_classes[order] = anchor_classes[
            np.cumsum(run_start_mask(self.anchors[order])) - 1
        ]
        is_candidate = run_classes != UNIQUE
        return (
            Runs(*(field[is_candidate] for field in self)),
            run_classes[is_candidate] == HOT,
        )


def max_run_length(window: int) -> int:
    """Return the maximum windows per run. Each n-gram covers over half the window, so chance matches are rare."""
    return min(max(window // 2, 1), 32)


def compute_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, span: int = 1
) -> Runs:
    """Group the windows of a document batch into runs. Each element of ``symbols`` covers ``span`` positions."""
    n_grams = max_run_length(window)
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start in range(0, len(symbols) - (window - span), _CHUNK_SIZE):
        chunk = symbols[start : start + _CHUNK_SIZE + window - span].astype(np.uint64)
        minimizers = _sliding_minimum(
            mix64(window_hashes(chunk, window - n_grams + 1, span)), n_grams
        )
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        change_positions.append(start + run_starts)
        anchors.append(minimizers[run_starts])
    change_positions = np.concatenate(change_positions)
    anchors = np.concatenate(anchors)
    run_starts = run_start_mask(anchors)
    change_positions = change_positions[run_starts]
    anchors = mix64(anchors[run_starts])

    has_full_window = np.diff(offsets) >= window
    doc_bounds = np.column_stack([offsets[:-1], offsets[1:] - window + 1])[
        has_full_window
    ].ravel()
    boundaries = np.sort(np.concatenate([change_positions, doc_bounds]))
    in_bounds = np.searchsorted(doc_bounds, boundaries[:-1], "right") % 2 == 1
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]

    # Periodic text repeats the same anchor, so split its run into segments of at most the maximum run length.
    n_segments = -((starts - stops) // n_grams)
    starts = (
        np.repeat(starts, n_segments)
        + expand_ranges(np.zeros_like(starts), n_segments) * n_grams
    )
    return Runs(
        starts,
        np.minimum(np.repeat(stops, n_segments) - starts, n_grams),
        np.repeat(anchors, n_segments),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def classify_anchors(
    corpus: ShardedCorpus, compute_runs: Callable[[pa.Table], Runs], hot_anchor: int
) -> DataFrame:
    """Classify each shard's anchors as ``UNIQUE``, ``REPEATED`` or ``HOT`` by their corpus-wide frequency."""
    require_integer("hot_anchor", hot_anchor, 1)

    def count_anchors(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors, counts = np.unique(compute_runs(docs).anchors, return_counts=True)
        records = np.empty(len(anchors), _ANCHOR_COUNT_DTYPE)
        records["anchor"], records["count"] = anchors.astype(np.uint32), np.minimum(
            counts, 255
        )
        return anchors, records

    def classify_by_frequency(records: np.ndarray) -> np.ndarray:
        codes, _ = factorize(records["anchor"])
        totals = np.bincount(codes, records["count"])
        return np.select([totals > hot_anchor, totals > 1], [HOT, REPEATED], UNIQUE)[
            codes
        ]

    return corpus.answer(
        corpus.send(count_anchors), _ANCHOR_COUNT_DTYPE, classify_by_frequency
    )
