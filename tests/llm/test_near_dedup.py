"""Test near-duplicate detection against brute-force pairwise edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import near_dedup, queries
from footfall.llm.alignment import banded_edit_distance
from footfall.llm.components import ConnectedComponents
from footfall.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from footfall.llm.order_minhash import order_minhash_sketches, shingle_sequences
from footfall.plans.bounded import create_local_df
from tests.helpers import sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    read_texts,
    make_texts_df,
)


def edit_distance(left, right):
    row = offsets = np.arange(len(right) + 1)
    for symbol in left:
        row = np.concatenate(
            [
                row[:1] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (np.asarray(right) != symbol)),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def roots(nodes, edges):
    root_by_node = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(root_by_node[node] for node in edge)
        root_by_node = {
            node: low if root == high else root for node, root in root_by_node.items()
        }
    return root_by_node


def brute_force_near_dedup(rows):
    def hash_shingles(text):
        words = text.lower().split()
        return np.array(
            [
                hash(tuple(words[start : start + 5]))
                for start in range(max(len(words) - 4, 1))
            ]
        )

    def is_similar(left, right):
        max_len = max(len(left), len(right))
        return (
            5 * np.isin(left, right).sum() >= 4 * max_len
            and 5 * edit_distance(left, right) <= max_len
        )

    sequences = {doc_id: hash_shingles(text) for doc_id, text in rows}
    root_by_id = roots(
        sequences,
        (
            pair
            for pair in combinations(sequences, 2)
            if is_similar(*map(sequences.get, pair))
        ),
    )
    return [(doc_id, root, doc_id == root) for doc_id, root in root_by_id.items()]


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(0, 30),
)
def test_banded_edit_distance_is_exact_within_limit(left, right, limit):
    distance = edit_distance(left, right)
    assert banded_edit_distance(np.array(left), np.array(right), limit) == (
        distance if distance <= limit else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 100) for seed in range(8)]
    texts = [
        " ".join(parts),
        apply_random_edits(" ".join(parts), 3, 0),
        " ".join(parts[::-1]),
        " ".join(parts * 4),
    ]
    sketches = order_minhash_sketches(*shingle_sequences(pa.array(texts), 5), 400, 3)
    _, edited_similarity, reordered_similarity, repeated_similarity = (
        sketches == sketches[0]
    ).mean(axis=1)
    assert (
        edited_similarity > 0.8
        and reordered_similarity < 0.1
        and repeated_similarity < 0.1
    )


def test_connected_components_match_brute_force(spark, either_join):
    rng = random.Random(1)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(60), rng.randrange(60)) for _ in range(35)),
    ]
    components = ConnectedComponents()
    components.link(create_local_df(spark, edges, "one bigint, other bigint"))
    assert dict(
        components.with_root(spark.range(150), "id", "root").collect()
    ) == roots(range(150), edges)


def test_dense_clusters_edit_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 40_000)
    rng = random.Random(0)
    passage = generate_text(50, 100)
    texts = [
        apply_random_edits(generate_text(51, 200), rng.randrange(1, 12), seed)
        for seed in range(50)
    ] + [generate_text(52, 200)]
    for seed in range(30):
        texts.append(apply_random_edits(texts[-1], 5, 100 + seed))
    for seed in range(200, 250):
        texts.append(
            f"{generate_text(seed, rng.randrange(30))} {passage} {generate_text(2 * seed, rng.randrange(20))}"
        )
    rows = list(zip(rng.sample(range(1000), len(texts) + 20), texts + texts[:20]))
    assert sorted_rows(
        cluster_near_duplicates(make_texts_df(spark, rows))
    ) == sorted_rows(brute_force_near_dedup(rows))


def test_handles_edge_case_rows(spark):
    docs = make_texts_df(
        spark,
        make_edge_case_texts()
        + [(3, "Two words"), (3, "Two words"), (4, "two  WORDS")],
    )
    assignments = cluster_near_duplicates(docs).collect()
    assert len(assignments) == docs.count()
    assert Counter(
        (row.doc_id, row.class_id) for row in assignments if not row.kept
    ) == {
        (9, 5): 2,
        (None, 5): 1,
        (10, 9): 1,
        (12, 11): 1,
        (13, 11): 1,
        (2**62, 20): 1,
        (4, 3): 1,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for doc_id, in sorted_rows(deduplicated.select("doc_id"))] == [
        None,
        -3,
        3,
        5,
        9,
        11,
        *range(14, 22),
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_folder):
    assert sorted_rows(queries.near_duplicates(spark, small_folder)) == sorted_rows(
        brute_force_near_dedup(read_texts(small_folder))
    )
