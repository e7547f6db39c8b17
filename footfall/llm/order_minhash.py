"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) for a bounded batch of texts.

Each text is represented as a sequence of word shingles. Each shingle is tagged with its occurrence
index so that repeats are distinct. A sketch selects the few tagged shingles with the smallest hashes
and hashes them in text order, so two texts share a sketch only if they contain those shingles in the
same order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.texts import (
    WordBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    mix64,
    expand_ranges,
    window_hashes,
    window_starts,
)


def shingle_sequences(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased word shingles and the per-text offsets into them.

    A text with fewer than ``width`` words, including an empty text, is padded to a single shingle.
    """
    words = WordBatch(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    word_hashes = np.ones(padded_offsets[-1], np.uint64)
    word_hashes[expand_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    return window_hashes(word_hashes, width)[
        window_starts(padded_offsets, width)
    ], lengths_to_offsets(np.diff(padded_offsets) - width + 1)


def hash_shingle_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index within its text."""
    keys = shingles + np.repeat(mix64(np.arange(1, len(offsets))), np.diff(offsets))
    sorted_keys = np.sort(keys)
    occurrence_indices = np.zeros(len(keys), np.uint64)
    duplicate_indices = np.flatnonzero(
        pc.is_in(pa.array(keys), pa.array(sorted_keys[~run_start_mask(sorted_keys)]))
    )
    duplicate_indices = duplicate_indices[
        np.argsort(keys[duplicate_indices], kind="stable")
    ]
    positions = np.arange(len(duplicate_indices))
    occurrence_indices[duplicate_indices] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[duplicate_indices])
    )
    return mix64(mix64(shingles) + occurrence_indices)


def order_minhash_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_sketches: int, picks: int
) -> np.ndarray:
    """Compute a row of ``n_sketches`` 64-bit sketches per text, each from ``picks`` shingles (or all, if fewer)."""
    occurrence_hashes = hash_shingle_occurrences(shingles, offsets)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # Pack each shingle's position in its text into the key's low 32 bits, so the min also gives the argmin.
    positions = (
        np.arange(len(shingles)) - starts[offsets_to_segment_ids(offsets)]
    ).astype(np.uint64)
    position_mask = np.uint64(0xFFFFFFFF)
    sketches = np.empty((len(starts), n_sketches), np.uint64)
    for index, multiplier in enumerate(
        mix64(np.arange(1, n_sketches + 1)) | np.uint64(1)
    ):
        keys = occurrence_hashes * multiplier
        selected = []
        keys &= ~position_mask
        keys |= positions
        for rank in range(picks):
            min_positions = (np.minimum.reduceat(keys, starts) & position_mask).astype(
                np.int64
            )
            selected.append(starts + np.where(rank < lengths, min_positions, 0))
            keys[selected[-1]] = ~np.uint64(0)
        sketch = np.full(len(starts), multiplier)
        for shingle_indices in np.sort(selected, axis=0):
            sketch = mix64(sketch + shingles[shingle_indices])
        sketches[:, index] = sketch
    return sketches.view(np.int64)
