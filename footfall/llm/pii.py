"""PII detection and redaction using fixed rules, plus a semi-Markov CRF for what the rules miss.

The model adds names, addresses, birth dates, identity and account numbers, secrets, and formats of the
four base kinds that the rules do not match. It only considers candidate segments in the context around
digits and cue words. Detection and redaction do not require a shuffle.
"""

import re
from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.columns import (
    column,
    columns_except,
    text_udf,
    text_or_empty,
    with_struct_fields,
)
from footfall.llm.pii_examples import (
    ENTITY_TEMPLATES,
    Sentence,
    generate_synthetic_sentences,
)
from footfall.llm.pii_features import (
    TRIGGER_PATTERN,
    TokenizedRegions,
    find_candidate_regions,
)
from footfall.llm.pii_rules import find_rule_spans
from footfall.llm.semi_crf import SemiCrf, fit_semi_crf
from footfall.plans.ranking import first_rows

PII_KINDS = tuple(ENTITY_TEMPLATES)
# Number of characters taken from each sampled document as background text for training sentences.
_EXCERPT_CHARS = 400
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)

Span = tuple[str, int, int, bool]


def fit_pii_model(
    docs: DataFrame,
    *,
    sample_docs: int = 200,
    n_sentences: int = 3000,
    text_column: str = "text",
) -> SemiCrf:
    """Fit the model on ``n_sentences`` sentences that embed synthetic PII in background text from the corpus.

    Background words come from short excerpts of at most ``sample_docs`` documents, sampled by text
    hash. If none are available, for example with empty input, randomly generated words are used.
    """
    require_integer("sample_docs", sample_docs, 1)
    require_integer("n_sentences", n_sentences, 1)
    excerpts = docs.select(
        F.substring(text_or_empty(text_column), 1, _EXCERPT_CHARS).alias("text")
    )
    sample = (
        first_rows(excerpts, [F.xxhash64("text")], sample_docs)
        .toArrow()["text"]
        .to_pylist()
    )
    background_words = [
        word
        for text in sample
        if not re.search(TRIGGER_PATTERN, text)
        for word in text.split()
    ]
    return fit_on_sentences(
        list(generate_synthetic_sentences(background_words, n_sentences))
    )


def fit_on_sentences(sentences: list[Sentence]) -> SemiCrf:
    """Fit the model on texts labeled with ``(kind, start, end)`` entities of at most eight tokens each."""
    tokens = TokenizedRegions((text, 0, len(text)) for text, _ in sentences)
    entities = []
    for (_, spans), token_start, token_stop in zip(
        sentences, tokens.offsets, tokens.offsets[1:]
    ):
        for kind, *bounds in spans:
            entities.append(
                (
                    *(
                        token_start
                        + np.searchsorted(tokens.starts[token_start:token_stop], bounds)
                    ),
                    PII_KINDS.index(kind) + 1,
                )
            )
    return fit_semi_crf(tokens.features, tokens.offsets, entities, len(PII_KINDS) + 1)


def find_pii(
    docs: DataFrame, model: SemiCrf, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, sorted by ``PII_KINDS`` order and then start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base`` flag
    that is true for rule matches and false for model predictions. Rule matches are always retained.

    Null text is treated as empty and has no spans. Rows are processed independently, so duplicate rows
    get identical spans and empty input produces an empty result. Other columns pass through unchanged,
    including nulls. An existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(detect_spans(texts, model), pa.list_(_SPAN_ARROW_TYPE))],
            ["spans"],
        )

    return with_struct_fields(
        docs,
        text_udf(partial(map, detect_batch), _SPANS_SCHEMA)(text_or_empty(text_column)),
    )


def redact_pii(
    docs: DataFrame, model: SemiCrf, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``redacted`` column in which each span from :func:`find_pii` is replaced by ``[KIND]``.

    Overlapping spans are merged into one placeholder, and null text stays null. Other behavior matches
    :func:`find_pii`.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), detect_spans(texts, model)),
            pa.string(),
        )

    redacted_text = F.when(
        column(text_column).isNotNull(),
        text_udf(partial(map, redact_batch), "string")(text_or_empty(text_column)),
    )
    return docs.select(
        *columns_except(docs, ["redacted"]), redacted_text.alias("redacted")
    )


def detect_spans(texts: pa.Array, model: SemiCrf) -> list[list[Span]]:
    """Return the PII spans for each text in a bounded batch."""
    candidate_texts = {
        row: texts[row].as_py()
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, TRIGGER_PATTERN)
        ).tolist()
    }
    spans = [[] for _ in range(len(texts))]
    for row, text in candidate_texts.items():
        spans[row] = [(*span, True) for span in find_rule_spans(text)]
    rule_spans = {row: _merge_overlapping_spans(spans[row]) for row in candidate_texts}

    regions = [
        (row, *region)
        for row, text in candidate_texts.items()
        for region in find_candidate_regions(text)
    ]
    tokens = TokenizedRegions(
        (candidate_texts[row], start, end) for row, start, end in regions
    )
    for token_start, token_stop, label in model.decode(tokens.features, tokens.offsets):
        row = regions[bisect_right(tokens.offsets, token_start) - 1][0]
        start, end = int(tokens.starts[token_start]), int(tokens.ends[token_stop - 1])
        n_preceding = bisect_right(rule_spans[row], start, key=lambda span: span[1])
        if not n_preceding or rule_spans[row][n_preceding - 1][2] < end:
            spans[row].append((PII_KINDS[label - 1], start, end, False))
    for row in candidate_texts:
        spans[row].sort(key=lambda span: (PII_KINDS.index(span[0]), span[1:]))
    return spans


def _merge_overlapping_spans(spans: list[Span]) -> list[list]:
    """Merge overlaps into sorted, disjoint ``[kind, start, end]`` spans, keeping the kind of the first span."""
    merged = []
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    return merged


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in _merge_overlapping_spans(spans):
        parts += text[position:start], f"[{kind.upper()}]"
        position = end
    return "".join([*parts, text[position:]])
