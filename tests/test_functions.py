"""Tests for text parsers, distance expressions and their NumPy equivalents."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from footfall.functions import text, vectors
from footfall.functions.arrays import rebatch, squared_distances
from footfall.functions.searches import CenterIndex, farthest_first_block
from footfall.operators.guesses import half_min_pairwise_distance
from footfall.plans.bounded import create_local_df
from tests import brute_force
from tests.helpers import make_lattice_clusters, sorted_rows
from tests.made_tables import INF, NAN


def parse_texts(spark, parser, texts) -> dict:
    df = create_local_df(spark, [(value,) for value in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parse_integer(spark):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "+",
            "1.0",
            "1e3",
            "\t1",
            "1\u0085",
            "1 1",
            "١",
            "9223372036854775808",
        ]
    )
    assert parse_texts(spark, text.parse_integer, valid | invalid) == valid | invalid


def test_parse_vector(spark):
    valid = {
        "1": [1.0],
        " +1. ,-.5E+1": [1.0, -5.0],
        "1e-999,0.1": [0.0, 0.1],
        "2," * 20_000 + "2": [2.0] * 20_001,
    }
    invalid = dict.fromkeys(
        [
            "",
            "1,",
            ",1",
            "NaN",
            "inf",
            "1e999",
            "-" + "9" * 400,
            "1.5d",
            "1f",
            ".",
            "1;2",
            "1 2",
        ]
    )
    invalid |= dict.fromkeys([" ", "1e", "e1", "1..2", "--1", "- 1", "1e1.5", "1, ,2"])
    lines_df = create_local_df(
        spark, [(line,) for line in valid | invalid], "line string"
    )
    assert dict(text.parse_vector(lines_df, "line").collect()) == valid | invalid


def test_parse_timestamp(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01",
            "2024-01-01 00:00:60",
            "0000-01-01 00:00:00",
            "now",
        ]
    )
    assert parse_texts(spark, text.parse_timestamp, valid | invalid) == valid | invalid


def test_coordinate_error_reason_is_consistent_with_is_valid_point(spark):
    cases = [
        ([1.0, -0.0], None),
        (None, "null_coords"),
        ([], "wrong_dimension"),
        ([NAN, None], "null_value"),
        ([NAN, 1.0], "not_finite"),
        ([1.0, -INF], "not_finite"),
    ]
    df = create_local_df(spark, cases, "coords array<double>, expected string")
    assert all(
        a == b
        for a, b in df.select(
            "expected", vectors.coordinate_error_reason("coords", 2)
        ).collect()
    )
    assert sorted_rows(df.filter(vectors.is_valid_point("coords", 2))) == cases[:1]


def test_distance_expressions_match_numpy_exactly(spark):
    left, right = np.random.default_rng(0).normal(size=(2, 50, 64))
    rows = zip(range(50), left.tolist(), right.tolist())
    df = create_local_df(spark, rows, "id int, a array<double>, b array<double>")
    exprs = (
        vectors.squared_euclidean("a", "b"),
        vectors.squared_euclidean("a", "b", 64),
        vectors.euclidean("a", "b"),
    )
    expected = squared_distances(left, right).diagonal()
    assert sorted_rows(df.select("id", *exprs)) == list(
        zip(range(50), expected, expected, np.sqrt(expected))
    )


def test_euclidean_is_null_for_mismatched_dimensions(spark):
    df = create_local_df(
        spark,
        [([0.0, 0.0], [3.0, 4.0]), ([0.0], [3.0, 4.0])],
        "a array<double>, b array<double>",
    )
    assert sorted_rows(df.select(vectors.euclidean("a", "b"))) == [(None,), (5.0,)]


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 30), st.integers(1, 4)),
        elements=st.floats(-1e200, 1e200),
    )
)
def test_half_min_pairwise_distance_matches_brute_force(points):
    assert half_min_pairwise_distance(points) == brute_force.half_closest_pair(points)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 1000),
    st.integers(1, 5),
    st.sampled_from([1e-170, 1e-160, 0.1, 1, 1e148, 1e200]),
    st.floats(0, 1e15),
)
def test_farthest_first_block_matches_brute_force_at_any_scale(
    seed, dim, scale, outlier_offset
):
    points = make_lattice_clusters(seed, 120, dim, width=2) * scale
    points[seed % 2] += outlier_offset * scale
    center_indices, _, assignments, min_sq_distances = farthest_first_block(points, 25)
    assert center_indices == brute_force.farthest_first(points, 25)
    assert np.array_equal(
        (assignments, np.sqrt(min_sq_distances)),
        brute_force.nearest(points, points[center_indices]),
    )


@settings(deadline=None, database=None, max_examples=15)
@given(st.integers(0, 1000), st.integers(1, 8))
def test_pruned_search_matches_full_distance_matrix(seed, dim):
    points, centers = np.split(make_lattice_clusters(seed, 2500, dim), [2000])
    nearest_indices, nearest_sq, runner_up_sq = CenterIndex(centers).nearest(
        points, runner_up=True
    )
    sq_distances = brute_force.squared(points, centers)
    assert np.array_equal(nearest_indices, sq_distances.argmin(axis=1))
    assert np.array_equal(
        np.column_stack([nearest_sq, runner_up_sq]), np.sort(sq_distances)[:, :2]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 12)), st.integers(1, 9))
def test_rebatch_preserves_rows_and_order(input_sizes, batch_size):
    batches = [
        pa.record_batch({"n": chunk})
        for chunk in np.split(
            np.arange(sum(input_sizes)), np.cumsum(input_sizes, dtype=int)
        )
    ]
    rebatched = [batch["n"].to_pylist() for batch in rebatch(batches, batch_size)]
    assert sum(rebatched, []) == list(range(sum(input_sizes)))
    assert all(len(batch) == batch_size for batch in rebatched[:-1]) and all(rebatched)
