"""Text statistics for quality filtering, computed over a bounded batch of complete texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.texts import (
    WordBatch,
    binary_array,
    byte_view,
    range_coverage_mask,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    segment_sum,
    window_hashes,
    window_starts,
)

REPEAT_WINDOW = 8
# Maps each character-class statistic to the bytes it counts.
CHAR_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_stops": b".?",
    "n_exclamations": b"!",
    "n_other_signs": b"\"'()+,-/:;=@[\\]^_`{}~",
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
# Words of at most this many bytes are a language-independent proxy for function words.
SHORT_WORD_LENGTH = 3


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text counts keyed by statistic name. The texts must be non-null."""
    words = WordBatch(texts)
    codes, first_indices = factorize(binary_array(words.spaced, words.starts))
    # Word ids include the text index, so words from different texts never match.
    word_ids = offsets_to_segment_ids(words.offsets) * len(first_indices) + codes
    counts = _count_char_classes(words) | _count_lines(texts)
    n_words = np.diff(words.offsets)
    return counts | {
        "n_words": n_words,
        "word_chars": np.diff(words.starts[words.offsets])
        - n_words
        - counts["n_continuation_bytes"],
        "n_short_words": segment_sum(
            np.diff(words.starts) <= SHORT_WORD_LENGTH + 1, words.offsets
        ),
        "n_distinct_words": np.diff(
            np.searchsorted(factorize(word_ids)[1], words.offsets)
        ),
        "n_repeat_words": _count_repeated_words(word_ids, words.offsets),
    }


def _count_char_classes(words: WordBatch) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(CHAR_CLASSES))
    for class_id, chars in enumerate(CHAR_CLASSES.values()):
        byte_to_class[list(chars)] = class_id
    data = words.spaced
    n_texts = len(words.offsets) - 1
    candidates = np.flatnonzero((data - np.uint8(ord("a")) >= 26) & (data != ord(" ")))
    rows = offsets_to_segment_ids(
        np.searchsorted(candidates, words.starts[words.offsets])
    )
    counts = np.bincount(
        byte_to_class[data[candidates]] * n_texts + rows,
        minlength=(len(CHAR_CLASSES) + 1) * n_texts,
    )
    return dict(zip(CHAR_CLASSES, counts.reshape(-1, n_texts)))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lines_by_text).to_numpy())
    has_word = np.diff(byte_view(pc.ascii_ltrim_whitespace(lines))[1]) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        factorize(offsets_to_segment_ids(offsets) * len(lines) + factorize(lines)[0])[1]
    ] = False
    return {
        "n_lines": segment_sum(has_word, offsets),
        "n_dup_lines": segment_sum(is_duplicate, offsets),
    }


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = window_starts(offsets, REPEAT_WINDOW)
    codes, _ = factorize(window_hashes(mix64(word_ids + 1), REPEAT_WINDOW)[starts])
    starts = starts[np.bincount(codes)[codes] > 1]
    return segment_sum(
        range_coverage_mask(starts, starts + REPEAT_WINDOW, len(word_ids)), offsets
    )
