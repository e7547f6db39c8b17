"""Tests for PII detection and redaction. All names, numbers, addresses and credentials in this file are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.pii import find_pii, fit_pii_model, redact_pii, detect_spans
from footfall.llm.pii_examples import generate_synthetic_sentences
from footfall.llm.pii_rules import BASE_KINDS, find_rule_spans
from footfall.llm.semi_crf import MAX_SEGMENT_LENGTH, SemiCrf, expected_counts
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    sha256,
    read_texts,
    make_texts_df,
)


def apply_reference_regexes(text):
    """Return (kind, start, end) spans from a plain regex implementation of the PII rules."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        make_texts_df(
            spark,
            [(seed, generate_text(seed, 60)) for seed in range(30)]
            + make_edge_case_texts(),
        )
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..+-_ ()aé٣019",
                "a@b.c",
                "255",
                "256",
                "0007",
                ".1.2",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
@settings(max_examples=1500)
def test_rule_spans_match_reference_regexes(fragments):
    assert find_rule_spans("".join(fragments)) == apply_reference_regexes(
        "".join(fragments)
    )


def enumerate_labellings(start, stop, n_types):
    if start == stop:
        yield []
    for end in range(start + 1, min(stop, start + MAX_SEGMENT_LENGTH) + 1):
        for label in range(end - start > 1, n_types):
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_labellings(end, stop, n_types)
            )


@pytest.mark.parametrize("seed", range(4))
def test_decode_and_expected_counts_match_brute_force(seed):
    rng, n = np.random.default_rng(seed), 6
    feature_ids = np.arange(n * MAX_SEGMENT_LENGTH).reshape(n, MAX_SEGMENT_LENGTH, 1)
    crf = SemiCrf(
        rng.normal(size=(n * MAX_SEGMENT_LENGTH, 3)) * 2, rng.normal(size=(3, 3))
    )
    scores = crf.scores(feature_ids)
    paths = list(enumerate_labellings(0, n, 3))
    path_steps = [
        list(zip([0] + [label for *_, label in path], path)) for path in paths
    ]
    path_weights = np.exp(
        [
            sum(
                scores[b - 1, b - a - 1, y] + crf.transitions[x, y]
                for x, (a, b, y) in path
            )
            for path in path_steps
        ]
    )
    assert crf.decode(feature_ids.__getitem__, np.array([0, 0, n])) == [
        segment for segment in paths[path_weights.argmax()] if segment[2]
    ]

    segment_marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for path, probability in zip(path_steps, path_weights / path_weights.sum()):
        for prev_label, (start, stop, label) in path:
            segment_marginals[stop - 1, stop - start - 1, label] += probability
            transition_counts[prev_label, label] += probability
    actual = expected_counts(scores[:, None], crf.transitions, np.array([n]))
    assert np.allclose(actual[0][:, 0], segment_marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_precision_and_recall(model):
    texts, annotations = zip(
        *generate_synthetic_sentences(generate_text(99, 3000).split(), 1500, seed=1)
    )
    predicted = {
        (row, *span[:3])
        for row, spans in enumerate(detect_spans(pa.array(texts), model))
        for span in spans
    }
    expected = {(row, *span) for row, spans in enumerate(annotations) for span in spans}
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redaction(spark, model):
    cases = {
        "Ask Dr. Orla Venn about it": "Ask Dr. [NAME] about it",
        "we moved to 42 Larch Hill Road last year": "we moved to [ADDRESS] last year",
        "🙂 mail kim@example.org or call (212) 555-0147.": "🙂 mail [EMAIL] or call [PHONE].",
        "write to kim [at] example [dot] com soon": "write to [EMAIL] soon",
        "then password=9f8e7d6c5b4a3f2e1d works": "then password=[SECRET] works",
        "both +1 (269) 555-3296 4111111111111111 leaked": "both [PHONE] [CARD] leaked",
        "born on 1984-03-12, hired on 2011-04-18": "born on [BIRTH_DATE], hired on 2011-04-18",
        None: None,
    }
    non_pii_texts = (
        "",
        "See Version 2.0. It costs $12.50 for 3 items",
        "the name of the token is odd",
    )
    cases |= zip(non_pii_texts, non_pii_texts)
    redacted = redact_pii(make_texts_df(spark, [(None, text) for text in cases]), model)
    assert dict(redacted.select("text", "redacted").collect()) == cases


def test_handles_edge_case_rows(spark, model):
    long_rows = [
        (40, "9" * 200_000),
        (41, "a" * 200_000 + "@"),
        (42, "1." * 50_000),
        (43, generate_text(3, 30_000) + " 10.0.0.1"),
    ]
    rows = [row for row in make_edge_case_texts() if row[0] != 2**62] + long_rows
    result = (
        find_pii(make_texts_df(spark, rows), model).select("doc_id", "spans").collect()
    )
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert Counter(row.doc_id for row in result for span in row.spans if span.base) == {
        42: 12_500,
        43: 1,
    }
    assert {row.doc_id for row in result if row.spans} <= dict(long_rows).keys()
    assert (
        find_pii(
            make_texts_df(spark, []),
            fit_pii_model(make_texts_df(spark, []), n_sentences=50),
        ).collect()
        == []
    )


def test_personal_data_query_matches_reference(spark, corpus_folder):
    result = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_folder).collect()
    }
    for doc_id, text in read_texts(corpus_folder):
        base_spans = [
            ":".join(map(str, span)) for span in apply_reference_regexes(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert result[doc_id][1:6] == (*counts, sha256(",".join(base_spans)))
        assert set(base_spans) <= set(result[doc_id].spans.split(","))
        has_secret = bool(re.search("password=|token = |AKIA", text))
        assert base_spans or bool(result[doc_id].spans) == has_secret
