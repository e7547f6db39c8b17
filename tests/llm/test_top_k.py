"""Test exact top-k search against brute-force pairwise scoring with Python integers."""

import math
import random

import pytest

from footfall.llm import queries, top_k
from footfall.llm.top_k import exact_top_k, quantize
from footfall.plans.bounded import create_local_df
from tests.helpers import assert_matches_sql, sorted_rows
from tests.llm.corpora import with_conflicting_columns


def run_exact_top_k(spark, rows, k):
    vectors = with_conflicting_columns(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<double>"
        ).repartition(5)
    )
    vectors = with_conflicting_columns(quantize(vectors, 1024))
    return sorted_rows(exact_top_k(vectors, vectors.filter("vec_id % 10 = 0"), k))


def brute_force_top_k(rows, k):
    def clamp_to_int64(value):
        return max(-(2**63), min(value, 2**63 - 1))

    valid_vectors = [
        (vec_id, [clamp_to_int64(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(sorted(valid_vectors, reverse=True)).items():
        scores = [
            (-clamp_to_int64(sum(x * y for x, y in zip(query, vector))), vec_id)
            for vec_id, vector in valid_vectors
        ]
        top_matches = sorted(
            entry for entry in scores if entry[1] != query_id and query_id % 10 == 0
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        )


@pytest.mark.parametrize("k", [1, 10, 500])
def test_breaks_ties_with_multiple_query_blocks(spark, monkeypatch, k):
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    rng = random.Random(k)
    shared_vector = [0.5, -0.25, 1.0]
    rows = [
        (
            vec_id,
            (
                [rng.randint(-3, 3) / 7 for _ in shared_vector]
                if vec_id % 3
                else shared_vector
            ),
        )
        for vec_id in range(-50, 250)
    ]
    assert run_exact_top_k(spark, rows, k) == sorted_rows(brute_force_top_k(rows, k))


def test_handles_edge_case_vectors(spark):
    vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [1.0, 2.0, 3.0, 4.0],
    ]
    vectors += [[1e7 + 0.001, -3e6], [1e300]]
    rows = [
        (10 * index + offset, vector)
        for index, vector in enumerate(vectors)
        for offset in (0, 1)
    ]
    rows += [
        (None, [9.0, 9.0]),
        (21, [1.0]),
        (20, [1.0]),
        (20, [-2.0, 0.1]),
        (3, [-1e300]),
    ]
    assert run_exact_top_k(spark, rows, 10) == sorted_rows(brute_force_top_k(rows, 10))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_exact_top_k(spark, rows, 10) == []


def test_nearest_embeddings_query_matches_sql(spark, corpus_folder):
    assert_matches_sql(
        queries.nearest_embeddings(spark, corpus_folder),
        corpus_folder,
        queries.NEAREST_EMBEDDINGS_SQL,
    )
