"""Test byte- and passage-level deduplication against a brute-force index of all sliding windows."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries, substring_dedup
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.llm.suffix_sort import sort_suffixes
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    sha256,
    read_texts,
    make_texts_df,
)

SHARDING_CONFIGS = [{}, {"shard_bytes": 20_000, "hot_anchor": 2}]


def brute_force_window_dedup(rows, tokenize, width):
    """Yield (doc_id, token count, removed count, removed spans, retained tokens) for each row."""
    docs = [
        (math.inf if doc_id is None else doc_id, tokenize((text or "").encode()))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, tokens in sorted(docs):
        for start in range(len(tokens) - width + 1):
            min_rank_by_window.setdefault(tokens[start : start + width], rank)
    for (doc_id, _), (rank, tokens) in zip(rows, docs):
        removed = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if min_rank_by_window[tokens[start : start + width]] < rank:
                removed[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], retained


def brute_force_byte_dedup(rows, width):
    return [
        (*fields, bytes(retained))
        for *fields, retained in brute_force_window_dedup(rows, bytes, width)
    ]


def brute_force_passage_dedup(rows, width):
    deduped = brute_force_window_dedup(rows, lambda text: tuple(text.split()), width)
    return [(*fields, b" ".join(retained).decode()) for *fields, retained in deduped]


def make_overlapping_texts():
    """Generate near-duplicates and texts with a two-word vocabulary to force heavily branching graphs and tries."""
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(60),
            apply_random_edits(generate_text(7, 150), rng.randrange(4), seed),
        )
        for seed in range(40)
    ]
    low_entropy_texts = (
        " ".join(rng.choices("ab", [12, 1], k=rng.randrange(150))) for _ in range(40)
    )
    return rows + [(rng.randrange(60), text) for text in low_entropy_texts]


@given(
    st.lists(st.sampled_from([0] * 7 + [1, 255]), min_size=60, max_size=300),
    st.integers(1, 60),
    st.data(),
)
@settings(deadline=None)
def test_deep_shallow_suffix_sort_matches_builtin_sort(values, depth, data):
    text, n = bytes(values), len(values) - depth + 1
    split = data.draw(st.integers(0, n))
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(n), np.array([split, n - split]), depth
    )
    keys = [(start >= split, text[start : start + depth]) for start in order]
    assert sorted(order) == list(range(n)) and keys == sorted(keys)
    assert ties.tolist() == [
        False,
        *(left == right for left, right in zip(keys, keys[1:])),
    ]


@pytest.mark.parametrize("layout", SHARDING_CONFIGS)
@pytest.mark.parametrize("width", [1, 9, 50, 131])
def test_byte_dedup_matches_brute_force(spark, width, layout):
    rows = make_edge_case_texts() + make_overlapping_texts()
    result = remove_repeated_bytes(make_texts_df(spark, rows), width, **layout)
    assert sorted_rows(result) == sorted_rows(brute_force_byte_dedup(rows, width))


@pytest.mark.parametrize("layout", SHARDING_CONFIGS)
@pytest.mark.parametrize("width", [1, 7, 50])
def test_passage_dedup_matches_brute_force(spark, width, layout):
    rows = make_edge_case_texts() + make_overlapping_texts()
    result = remove_repeated_passages(make_texts_df(spark, rows), width, **layout)
    assert sorted_rows(result) == sorted_rows(brute_force_passage_dedup(rows, width))


def test_duplicated_passage_compacts_into_one_path(spark, monkeypatch):
    original_glue, paths = substring_dedup._glue, []
    monkeypatch.setattr(
        substring_dedup,
        "_glue",
        lambda *args: paths.append(original_glue(*args)) or paths[0],
    )
    passage = generate_text(1, 3000)
    remove_repeated_passages(
        make_texts_df(
            spark, [(1, f"one {passage} two"), (2, f"three {passage}"), (3, passage)]
        )
    )
    assert sorted_rows(paths[0].select("source_id", "n_words")) == [(1, 3000)]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_tables_and_plans_a_single_file_scan(
    spark, small_folder, operator
):
    assert operator(make_texts_df(spark, [])).collect() == []
    result = operator(spark.read.parquet(f"{small_folder}/documents.parquet"))
    result.collect()
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1


def test_dedup_queries_match_brute_force(spark, corpus_folder):
    rows = read_texts(corpus_folder)
    expected = [
        (*fields, len(runs), sha256(retained))
        for *fields, runs, retained in brute_force_byte_dedup(rows, 50)
    ]
    assert sorted_rows(queries.repeated_bytes(spark, corpus_folder)) == sorted_rows(
        expected
    )
    expected = [
        (*fields, sha256(retained))
        for *fields, _, retained in brute_force_passage_dedup(rows, 50)
    ]
    assert sorted_rows(queries.repeated_passages(spark, corpus_folder)) == sorted_rows(
        expected
    )
