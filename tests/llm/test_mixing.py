"""Test temperature mixing: source weights match their definition and sampled rows meet their token budgets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from footfall.plans.bounded import create_local_df
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.corpora import make_edge_case_texts, make_texts_df

TOKEN_COUNTS = np.array([900_000, 80_000, 15_000, 5_000])


def compute_weights_and_epochs(spark, mixture):
    sources = create_local_df(
        spark, enumerate(TOKEN_COUNTS.tolist()), "source int, tokens bigint"
    )
    rows = sorted(compute_source_weights(sources, mixture).collect())
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        TOKEN_COUNTS ** rows[0].exponent / (TOKEN_COUNTS ** rows[0].exponent).sum()
    )
    return weights, np.array([row.budget for row in rows]) / TOKEN_COUNTS


def test_exponent_reaches_target_entropy_or_epoch_limit(spark):
    weights, _ = compute_weights_and_epochs(spark, MixtureConfig(0.8, 100, 1))
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.8, abs=1e-5
    )
    _, epochs = compute_weights_and_epochs(spark, MixtureConfig(0.99, 3, 1))
    assert 2.999 < epochs.max() <= 3
    assert compute_weights_and_epochs(spark, MixtureConfig(0.1, 3, 0.5))[
        1
    ] == pytest.approx(0.5)
    with pytest.raises(ValueError):
        MixtureConfig(0.9, 2, 3)


def test_budgets_are_met_by_full_epochs_and_one_partial_epoch(spark, either_join):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
    )
    options = {
        "mixture": MixtureConfig(1, 2.5, 1),
        "tokens": F.expr("1 + doc_id % 7"),
        "block_tokens": 100,
    }
    mixed = mix_sources(docs, **options).collect()
    total_tokens = sum(1 + doc_id % 7 for doc_id in range(3000))
    for source, expected_counts in {"web": {1}, "books": {1, 2}, None: {2, 3}}.items():
        rows = [row for row in mixed if row.source == source]
        assert (
            abs(sum(row.n_tokens for row in rows) - rows[0].weight * total_tokens)
            <= 4.5
        )
        assert set(Counter(row.doc_id for row in rows).values()) == expected_counts
        assert (
            abs(
                sum(row.n_tokens for row in rows if row.position < 0.5)
                - rows[0].weight * total_tokens / 2
            )
            <= 170
        )
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    rows.sort(key=lambda row: (row.position, row.doc_id))
    ids_by_epoch = [
        [row.doc_id for row in rows if row.epoch == epoch] for epoch in (0, 1)
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )
    assert sorted_rows(mix_sources(docs.repartition(5), **options)) == sorted_rows(
        mixed
    )
    assert sorted_rows(mix_sources(docs, seed=1, **options)) != sorted_rows(mixed)


def test_handles_edge_case_rows(spark):
    docs = make_texts_df(spark, make_edge_case_texts()).withColumn(
        "source", F.expr("if(doc_id < 15, '', NULL)")
    )
    mixed = mix_sources(docs, MixtureConfig(0, 2, 2))
    assert set(docs.columns) - set(mixed.columns) == {"EPOCH"}
    assert sorted_rows(
        mixed.select("doc_id", "text", "n_tokens", "epoch", "draw")
    ) == sorted_rows(
        (doc_id, text, len((text or "").encode().split()) + 1, epoch, "extra")
        for doc_id, text in make_edge_case_texts()
        for epoch in (0, 1)
    )
    assert mix_sources(docs.limit(0)).collect() == []


def test_query_runs_without_python_workers(spark, corpus_folder):
    mixed = queries.source_mixture(spark, corpus_folder)
    assert not any(
        node in get_physical_plan(mixed)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert 700 < mixed.count() < 900
