"""Test quality rule counts against a Python reference, and the boosted trees on held-out data."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.boosting import fit_forest
from footfall.llm.quality import BASE_COUNTS, assess_quality, fit_quality_model
from footfall.llm.tables import read_corpus_table
from footfall.plans.bounded import create_local_df
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    read_texts,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_edge_case_rows_fall_back_to_base_check_without_labels(spark):
    rows = make_edge_case_texts() + [
        (30, "a\n a\na\n\n\n \n \na\r\n<#>\n<#>"),
        (31, generate_text(1, 19)),
        (32, generate_text(1, 20)),
    ]
    docs = make_texts_df(spark, rows)
    model = fit_quality_model(
        docs, create_local_df(spark, [(None, 0), (5, None), (777, 0)], LABELS_SCHEMA)
    )
    assessed = assess_quality(docs, model)
    assert sorted_rows(
        assessed.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "shard")
    ) == sorted_rows(
        (
            doc_id,
            *compute_reference_counts(text),
            not compute_reference_counts(text)[-1],
            "extra",
        )
        for doc_id, text in rows
    )
    assert get_physical_plan(assessed.filter("kept")).count("ArrowEvalPython") == 1


def test_handles_duplicate_labels_and_empty_tables(spark):
    labels = with_conflicting_columns(
        create_local_df(spark, [(9, 1), (9, 1), (9, 0), (5, 1), (11, 0)], LABELS_SCHEMA)
    )
    model = fit_quality_model(make_texts_df(spark, make_edge_case_texts()), labels)
    assert assess_quality(make_texts_df(spark, []), model).collect() == []
    assert (
        fit_quality_model(make_texts_df(spark, []), labels).value.tolist() == [0] * 40
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    increasing, decreasing, unconstrained = features.T
    labels = (
        np.sin(9 * increasing)
        + 2 * increasing
        - np.cos(8 * decreasing)
        + np.sin(7 * unconstrained)
        > 1
    )
    forest = fit_forest(features, labels.astype(float), [1, -1, 0], depth=4)
    deltas = [
        forest.margins(features + 0.1 * np.eye(3)[axis]) - forest.margins(features)
        for axis in range(3)
    ]
    assert deltas[0].min() >= -1e-12 < deltas[0].max() and deltas[1].max() <= 1e-12
    assert deltas[2].min() < 0 < deltas[2].max()


def test_held_out_accuracy(spark, corpus_folder):
    docs, labels = (
        read_corpus_table(spark, corpus_folder, name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_labels=150)
    held_out = assess_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    recalls = (
        held_out.groupBy("quality")
        .agg(F.avg(F.expr("int(int(score >= 0.5) = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9


def test_document_quality_query_matches_reference(spark, corpus_folder):
    result = queries.document_quality(spark, corpus_folder).select(
        "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert sorted_rows(result) == sorted_rows(
        (doc_id, *compute_reference_counts(text))
        for doc_id, text in read_texts(corpus_folder)
    )
