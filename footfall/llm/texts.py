"""NumPy utilities for bounded text batches: byte views, word splitting and sliding-window hashes.

A batch is one flat array plus ``offsets``, where text ``i`` is the segment ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Temporary arrays use about fifty times the size of a slice.
SLICE_BYTES = 1 << 18
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def iter_batch_ranges(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive segments, each with a total length of at most ``batch_size`` plus one segment."""
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    return pairwise([*batch_starts.tolist(), len(offsets) - 1])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` bytes without splitting any text."""
    return (
        texts[start:stop]
        for start, stop in iter_batch_ranges(byte_view(texts)[1], SLICE_BYTES)
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``start:start + length``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of first appearance. Return the codes and each code's first index."""
    if isinstance(values, np.ndarray):
        values = pa.array(np.ascontiguousarray(values))
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for multiplier in _HASH_MULTIPLIERS:
        values ^= values >> np.uint64(30)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Combine hashes of sliding windows of length ``span`` into hashes of windows of length ``width``."""
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of length ``width`` that fits within a single segment."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 64-bit integer starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class WordBatch:
    """A batch of texts split into words, where a word is a maximal run of non-whitespace bytes.

    ``spaced`` holds all words, each followed by one space, and ``starts`` holds their byte offsets in it.
    ``offsets`` holds the text boundaries as word indices.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, offsets = byte_view(texts)
        data = np.insert(data, offsets[1:], 0x20)
        is_space = is_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        ends = np.flatnonzero(is_word_end)
        data[ends] = 0x20
        self.spaced = data[is_word_end | ~is_space]
        self.starts = np.concatenate([[0], np.flatnonzero(self.spaced == 0x20) + 1])
        self.offsets = np.searchsorted(ends, offsets + np.arange(len(offsets)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        words = binary_array(self.spaced, self.starts).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[words.indices.to_numpy()]
