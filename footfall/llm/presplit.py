"""Pre-tokenization for byte-level BPE: split a batch of texts into words that merges cannot cross.

A word is an English contraction suffix; a run of letters, numbers or other symbols with at most one
leading space; or a run of whitespace, excluding its last character if more text follows. Each rule
depends only on adjacent characters, so boundary detection is vectorized over the whole batch.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.texts import binary_array, byte_view

# Contraction suffixes that form one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


def split_words(
    texts: pa.Array, reserved: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts and return a flat array of words with the per-text offsets into it.

    Each occurrence of a ``reserved`` string becomes a single word, and the text on either side of it
    is split independently.
    """
    data, offsets = byte_view(texts)
    raw_bytes = data.tobytes()
    code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    reserved_spans = np.searchsorted(
        char_to_byte, _find_reserved_spans(raw_bytes, offsets, reserved)
    )
    is_hard_boundary = np.zeros(len(char_to_byte), bool)
    is_hard_boundary[np.searchsorted(char_to_byte, offsets)] = is_hard_boundary[
        reserved_spans
    ] = True

    is_boundary = _find_word_boundaries(code_points, is_hard_boundary)
    for start, end in reserved_spans.tolist():
        is_boundary[start + 1 : end] = False
    word_offsets = char_to_byte[np.flatnonzero(is_boundary)]
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_reserved_spans(
    raw_bytes: bytes, offsets: np.ndarray, reserved: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in reserved if token in raw_bytes), key=len, reverse=True
    )
    spans = []
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets[:-1], offsets[1:])
            for match in pattern.finditer(raw_bytes, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    lookup_table[:0x80] = lookup_table[code_points[code_points >= 0x80]] = 1
    unique_code_points = np.flatnonzero(lookup_table)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    # Arrow treats the four information separators (U+001C to U+001F) as whitespace, but Unicode does not.
    is_space = np.asarray(pc.utf8_is_space(characters)) & (
        (unique_code_points < 0x1C) | (unique_code_points > 0x1F)
    )
    conditions = [
        np.asarray(pc.utf8_is_alpha(characters)),
        np.asarray(pc.utf8_is_numeric(characters)),
        is_space,
    ]
    lookup_table[unique_code_points] = np.select(
        conditions, [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return lookup_table.take(code_points)


def _find_word_boundaries(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus the end position. Rules never look across a hard boundary."""
    char_classes = _classify_code_points(code_points)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_hard_boundary[1:-1]
    )
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
    return is_boundary
