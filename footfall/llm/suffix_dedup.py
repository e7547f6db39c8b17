"""Exact substring deduplication across documents using a distributed suffix array.

1. Suffixes are bucketed by the anchor of their first ``min_bytes`` bytes, which co-locates suffixes
   with a common prefix of that length. Suffixes with a unique anchor are not shuffled.
2. The rest are shuffled as fragments: runs of adjacent suffixes together with the bytes they cover.
3. Each bucket builds its part of the suffix array by deep-shallow sorting. In every range of entries
   with a common prefix of ``min_bytes``, the document with the smallest id keeps the string.
4. One duplicate flag per suffix is sent back to the shards, which remove the covered bytes.

Hashes are only used for partitioning. Every removal is based on an exact byte comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from footfall.arguments import require_integer
from footfall.llm.anchors import (
    HOT_ANCHOR_THRESHOLD,
    Runs,
    compute_anchor_runs,
    max_run_length,
    classify_anchors,
)
from footfall.llm.shards import SHARD_BYTES, ShardedCorpus, doc_ids_nulls_last
from footfall.llm.spans import SPANS_TYPE, removed_spans
from footfall.llm.suffix_sort import sort_suffixes
from footfall.llm.texts import (
    iter_batch_ranges,
    binary_array,
    byte_view,
    range_coverage_mask,
    sliding_int64_view,
    factorize,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    expand_ranges,
    segment_sum,
)

_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary"
# Target number of suffixes per sort batch. Suffixes with the same anchor are never split across batches.
_SORT_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed``
    byte spans and the ``kept`` bytes. ``kept`` is binary because a removal may split a multi-byte character.
    Matches are found in the original input, may overlap and never cross document boundaries.

    Null text is treated as empty, and texts are never split or truncated. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Null ids sort last. Other columns are
    ignored, and empty input produces an empty result.

    ``shard_bytes`` and ``hot_anchor`` only affect performance. A task needs up to about
    thirty times ``shard_bytes`` of memory, and larger shards make the shuffles cheaper.
    """
    require_integer("min_bytes", min_bytes, 1)
    shards = ShardedCorpus(docs, id_column, text_column, shard_bytes)
    anchor_classes = classify_anchors(
        shards,
        lambda shard: _byte_anchor_runs(*byte_view(shard["text"]), min_bytes),
        hot_anchor,
    )
    fragments = shards.send(
        lambda shard, verdicts: _ShardFragments(shard, verdicts, min_bytes).records(),
        anchor_classes,
    )
    duplicate_masks = shards.answer(
        fragments, _fragment_dtype(min_bytes), partial(_find_repeats, depth=min_bytes)
    )
    return shards.apply(
        partial(_remove_byte_spans, depth=min_bytes),
        _RESULT_SCHEMA,
        anchor_classes,
        duplicate_masks,
    )


def _byte_anchor_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> Runs:
    if depth - max_run_length(depth) < 7:
        return compute_anchor_runs(data, offsets, depth)
    return compute_anchor_runs(sliding_int64_view(data, "<u8"), offsets, depth, span=8)


def _fragment_dtype(depth: int) -> np.dtype:
    """Return the record dtype for a fragment.

    ``body`` holds the suffix count followed by the zero-padded bytes. ``group`` is the low 16 bits of the shuffle key.
    """
    return np.dtype(
        [
            ("doc_id", "<i8"),
            ("group", "<u2"),
            ("body", "u1", depth + max_run_length(depth)),
        ]
    )


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return factorize(
        binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


class _ShardFragments:
    """Builds a shard's fragment records and maps the buckets' results back to its documents.

    Identical fragments are sent once, with the id of their first document. A fragment with a hot anchor
    is split into individual suffixes, each partitioned by a hash of its own bytes.
    """

    def __init__(self, docs: pa.Table, verdicts: np.ndarray, depth: int):
        self.depth = depth
        self.ids = doc_ids_nulls_last(docs)
        self.data, self.offsets = byte_view(docs["text"])
        self.runs, is_hot = _byte_anchor_runs(
            self.data, self.offsets, depth
        ).candidates(verdicts)
        self.fragment_of_run, self.first_runs = _factorize_rows(
            self._bodies(self.runs.starts, self.runs.lengths)
        )
        starts, self.lengths, anchors = (field[self.first_runs] for field in self.runs)
        self.hot = is_hot[self.first_runs]

        self.loose = expand_ranges(starts[self.hot], self.lengths[self.hot])
        bodies = self._bodies(self.loose, np.ones_like(self.loose))
        self.single_of_loose, first_indices = _factorize_rows(bodies)
        self.singles = self.loose[first_indices]
        hashes = np.zeros(len(first_indices), np.uint64)
        for word in (
            np.pad(bodies[first_indices], [(0, 0), (0, -bodies.shape[1] % 8)])
            .view("<u8")
            .T
        ):
            hashes = mix64(hashes + word)

        self.keys = np.concatenate([anchors[~self.hot], hashes])
        self.asked_starts = np.concatenate([starts[~self.hot], self.singles])
        self.asked_lengths = np.concatenate(
            [self.lengths[~self.hot], np.ones_like(self.singles)]
        )
        self.by_key = np.argsort(self.keys, kind="stable")

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, positions, "right") - 1]

    def _bodies(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        max_length = max_run_length(self.depth)
        width = self.depth + max_length
        bodies = sliding_window_view(np.pad(self.data, (1, width)), width)[starts]
        bodies *= np.tri(max_length + 1, width, self.depth - 1, np.uint8)[lengths]
        bodies[:, 0] = lengths
        return bodies

    def records(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[self.by_key]
        records = np.empty(len(self.keys), _fragment_dtype(self.depth))
        records["doc_id"], records["group"] = self._doc_at(self.asked_starts)[
            self.by_key
        ], keys.astype(np.uint16)
        records["body"] = self._bodies(
            self.asked_starts[self.by_key], self.asked_lengths[self.by_key]
        )
        return keys, records

    def removed(self, answers: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes to remove, given each record's bitmask of duplicate suffixes."""
        record_masks = np.empty(len(answers), np.int64)
        n_unsplit = np.count_nonzero(~self.hot)
        record_masks[self.by_key] = answers
        masks = np.empty(len(self.hot), np.int64)
        masks[~self.hot] = record_masks[:n_unsplit]

        in_later_doc = (
            self._doc_at(self.loose) > self._doc_at(self.singles)[self.single_of_loose]
        )
        hot_lengths = self.lengths[self.hot]
        bits = (
            record_masks[n_unsplit:][self.single_of_loose] | in_later_doc
        ) << expand_ranges(np.zeros_like(hot_lengths), hot_lengths)
        masks[self.hot] = segment_sum(bits, lengths_to_offsets(hot_lengths))

        starts, lengths, _ = self.runs
        doc_ids = self._doc_at(starts)
        masks = masks[self.fragment_of_run]
        is_full_duplicate = (
            doc_ids > doc_ids[self.first_runs][self.fragment_of_run]
        ) | (masks == (1 << lengths) - 1)
        partial_runs = np.flatnonzero(~is_full_duplicate & (masks != 0))
        rows, bit_positions = np.nonzero(
            masks[partial_runs, None] >> np.arange(max_run_length(self.depth)) & 1
        )
        suffix_starts = starts[partial_runs[rows]] + bit_positions
        last_starts = np.concatenate(
            [starts[is_full_duplicate] + lengths[is_full_duplicate] - 1, suffix_starts]
        )
        return range_coverage_mask(
            np.concatenate([starts[is_full_duplicate], suffix_starts]),
            last_starts + self.depth,
            len(self.data),
        )


def _find_repeats(records: np.ndarray, depth: int) -> np.ndarray:
    """Return a bitmask per fragment of the suffixes whose first ``depth`` bytes occur in an earlier document."""
    order = np.argsort(records["group"], kind="stable")
    masks = np.empty(len(records), np.int64)
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(records["group"][order])), len(order)
    )
    for start, stop in iter_batch_ranges(
        lengths_to_offsets(records["body"][order, 0])[group_offsets], _SORT_BATCH_SIZE
    ):
        batch_indices = order[group_offsets[start] : group_offsets[stop]]
        masks[batch_indices] = _find_repeats_in_batch(
            records.take(batch_indices), depth
        )
    return masks


def _find_repeats_in_batch(records: np.ndarray, depth: int) -> np.ndarray:
    codes, first_indices = _factorize_rows(records["body"])
    bodies = records["body"][first_indices]
    min_doc_ids = records["doc_id"][first_indices]
    np.minimum.at(min_doc_ids, codes, records["doc_id"].copy())
    lengths = bodies[:, 0].astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(records["group"][first_indices])),
        len(first_indices),
    )
    starts = expand_ranges(np.arange(len(bodies)) * bodies.shape[1] + 1, lengths)
    suffix_array, ties = sort_suffixes(
        bodies.ravel(), starts, np.diff(offsets[group_offsets]), depth
    )

    suffix_min_ids = np.empty(len(starts), np.int64)
    range_min_ids = np.minimum.reduceat(
        np.repeat(min_doc_ids, lengths)[suffix_array], np.flatnonzero(~ties)
    )
    suffix_min_ids[suffix_array] = range_min_ids[np.cumsum(~ties) - 1]

    lengths = lengths[codes]
    is_duplicate = suffix_min_ids[expand_ranges(offsets[codes], lengths)] < np.repeat(
        records["doc_id"], lengths
    )
    return segment_sum(
        is_duplicate << expand_ranges(np.zeros_like(lengths), lengths),
        lengths_to_offsets(lengths),
    )


def _remove_byte_spans(
    docs: pa.Table, verdicts: np.ndarray, answers: np.ndarray, depth: int
) -> pa.Table:
    fragments = _ShardFragments(docs, verdicts, depth)
    removed_mask = fragments.removed(answers)
    offsets = fragments.offsets
    n_bytes = np.diff(offsets)
    n_removed = segment_sum(removed_mask, offsets)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": removed_spans(removed_mask, offsets),
            "kept": binary_array(
                fragments.data[~removed_mask], lengths_to_offsets(n_bytes - n_removed)
            ).cast(pa.binary()),
        }
    )
