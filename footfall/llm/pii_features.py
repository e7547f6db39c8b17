"""Candidate region detection, tokenization and span-level feature extraction for the PII model."""

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np

from footfall.llm.pii_rules import extract_digits, luhn_checksum
from footfall.llm.semi_crf import MAX_SEGMENT_LENGTH, N_FEATURES
from footfall.llm.texts import lengths_to_offsets, offsets_to_segment_ids, mix64

# Words that typically precede PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme mlle sr sra",
    "naming": "name named dear signed regards sincerely",
    "secret": "password passwd pwd secret token api_key apikey access_key bearer",
    "birth": "born dob birth birthday geboren",
    "call": "call phone tel mobile fax telefon",
    "identity": "ssn passport taxpayer",
}
# Words that appear within PII entities or indicate that a number is not PII.
ENTITY_PART_WORDS = {
    "street": "street st road rd avenue ave lane drive boulevard",
    "month": "january february march april may june july august september october november december",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
    "reference": "version order invoice isbn page section commit checksum build model ticket",
}
_WORD_TO_CLASS = {
    word: name
    for name, words in (CUE_WORDS | ENTITY_PART_WORDS).items()
    for word in words.split()
}
# Every entity contains or follows a match. The pattern is compatible with both Python's re and RE2.
TRIGGER_PATTERN = r"[0-9@]|[\[(]at[\])]|\b(?i:{})\b".format(
    "|".join(
        word
        for name in ("title", "naming", "secret")
        for word in CUE_WORDS[name].split()
    )
)
# Number of characters to search on each side of a trigger, extended to word boundaries.
CONTEXT_CHARS = 48
# A cue applies to entities that start within this many tokens after it.
_CUE_WINDOW = 4
_TRIGGER_WORD_RE = re.compile(rf"(?:{TRIGGER_PATTERN})\S*", re.ASCII)
_WORD_SUFFIX_RE = re.compile(r"\S*", re.ASCII)
_TOKEN_RE = re.compile(
    r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}\b|\([0-9]{2,4}\)|[\[(](?:at|dot)[\])]"
    r"|\+?\w++(?:[-.@/+%!#$]\w++)*+|\S"
)
_CHAR_SHAPES = {
    ord(char): "9" if char.isdigit() else "A" if char.isupper() else "a"
    for char in filter(str.isalnum, map(chr, range(0x250)))
}


def find_candidate_regions(text: str) -> list[tuple[int, int]]:
    """Return non-overlapping ``(start, end)`` context windows around the triggers in a text."""
    regions = []
    for trigger in _TRIGGER_WORD_RE.finditer(text):
        prev_end = regions[-1][1] if regions else 0
        context_start = max(trigger.start() - CONTEXT_CHARS, prev_end)
        start = max(
            prev_end,
            *(
                text.rfind(whitespace, prev_end, context_start) + 1
                for whitespace in " \n\t"
            ),
        )
        end = _WORD_SUFFIX_RE.match(
            text, min(max(trigger.end() + CONTEXT_CHARS, prev_end), len(text))
        ).end()
        regions.append(
            (regions.pop()[0] if regions and start == prev_end else start, end)
        )
    return regions


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return a token's word, exact shape, class and cue hashes, length, digit count and Luhn sums for both parities."""
    word = token.lower()
    shape = token.translate(_CHAR_SHAPES)
    digits = extract_digits(token)
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    if len(short_shape) > 4 and "9" in short_shape and short_shape.strip("9.-/:+"):
        short_shape = "mixed" + "".join(sorted(set(short_shape) & set("@:")))
    token_class = _WORD_TO_CLASS.get(word, short_shape)
    exact_shape = (
        shape if digits and not short_shape.startswith("mixed") else token_class
    )
    luhn_digits = digits if len(digits) < 20 else ""
    string_attrs = (
        shape if digits else word,
        exact_shape,
        token_class,
        token_class if token_class in CUE_WORDS else "",
    )
    hashes = (crc32(attr.encode()) for attr in string_attrs)
    return (
        *hashes,
        len(token),
        len(digits),
        luhn_checksum(luhn_digits),
        luhn_checksum(luhn_digits + "0"),
    )


class TokenizedRegions:
    """Tokens for a batch of ``(text, start, end)`` regions. Each region is a separate sequence."""

    def __init__(self, regions: Iterable[tuple[str, int, int]]):
        codes, bounds, counts, vocab = [], [], [], {}
        for text, start, end in regions:
            region_offset = len(codes)
            for match in _TOKEN_RE.finditer(text, start, end):
                codes.append(vocab.setdefault(match[0], len(vocab)))
                bounds += match.span()
            counts.append(len(codes) - region_offset)
        self.offsets = lengths_to_offsets(counts)
        self.starts, self.ends = np.array(bounds, np.int64).reshape(-1, 2).T
        # Append a padding entry for positions outside a region.
        self._codes, self._regions = np.array(
            [*codes, len(vocab)]
        ), offsets_to_segment_ids(self.offsets)
        self._table = np.array(
            [*map(_token_attributes, vocab), _token_attributes("")], np.uint64
        ).T

    def _attributes(
        self, token_indices: np.ndarray, region_ids: np.ndarray
    ) -> np.ndarray:
        in_region = (token_indices >= self.offsets[region_ids, None]) & (
            token_indices < self.offsets[region_ids + 1, None]
        )
        return self._table[:, self._codes[np.where(in_region, token_indices, -1)]]

    def features(self, last_indices: np.ndarray) -> np.ndarray:
        """Return feature ids for spans of every length ending at each token in ``last_indices``."""
        region_ids = self._regions[last_indices]
        # Column j is the token j positions before the last, so an n-token span is the first n columns.
        lookback_attrs = self._attributes(
            last_indices[:, None] - np.arange(MAX_SEGMENT_LENGTH + _CUE_WINDOW),
            region_ids,
        )
        words, exact_shapes, classes, cues, *numeric_attrs = lookback_attrs
        next_word, _, next_class, *_ = self._attributes(
            last_indices[:, None] + 1, region_ids
        )
        token_lengths, digit_counts, even_sums, odd_sums = (
            values[:, :MAX_SEGMENT_LENGTH] for values in numeric_attrs
        )

        def lag(values: np.ndarray, distance: int) -> np.ndarray:
            return values[:, distance : distance + MAX_SEGMENT_LENGTH]

        def hash_spans(values: np.ndarray) -> np.ndarray:
            return mix64(lag(values, 0) * 16 + length).cumsum(axis=1)

        length = np.arange(MAX_SEGMENT_LENGTH, dtype=np.uint64)
        first_class = lag(classes, 0)
        last_class = classes[:, :1]
        cue = np.zeros_like(first_class)
        for distance in range(_CUE_WINDOW, 0, -1):
            cue = np.where(lag(cues, distance), lag(cues, distance), cue)
        n_digits = digit_counts.cumsum(axis=1)
        size_bucket = np.minimum(token_lengths.cumsum(axis=1) // 4, 10)
        luhn_valid = (
            np.where((n_digits - digit_counts) % 2, odd_sums, even_sums).cumsum(axis=1)
            % 10
            == 0
        )
        luhn_valid &= (n_digits >= 15) & (n_digits <= 19)
        pattern = hash_spans(classes)
        prev_class = lag(classes, 1)
        templates = [
            (length,),
            (hash_spans(exact_shapes), luhn_valid),
            (pattern, luhn_valid),
            (pattern, size_bucket),
            (pattern, cue),
            (pattern, prev_class),
            (first_class, length),
            (first_class, cue),
            (first_class, prev_class, cue),
            (first_class, prev_class, lag(classes, 2)),
            (last_class, length),
            (last_class, next_class),
            (np.minimum(n_digits, 24), luhn_valid),
            (lag(words, 1), cue),
            (next_word, last_class),
        ]
        feature_ids = np.empty(
            (len(last_indices), MAX_SEGMENT_LENGTH, len(templates)), np.int64
        )
        for index, parts in enumerate(templates):
            key = np.full((1, 1), index + 1, np.uint64)
            for part in parts:
                key = key * np.uint64(0x9E3779B97F4A7C15) + part
            feature_ids[:, :, index] = mix64(key) % N_FEATURES
        return feature_ids
