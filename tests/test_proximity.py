"""Tests for distance joins and nearest-center search across all execution strategies."""

import numpy as np
import pytest

from footfall.operators import assignment, neighbours, proximity, separation, weighing
from footfall.queries import proximity as queries, siting
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    make_lattice_clusters,
    make_points_df,
    sorted_rows,
)

EXTREME_COORDS = [
    [0, 0],
    [3, 4],
    [-0.0, 0],
    [1e-200, 0],
    [1e300, 1],
    [1e300, 5],
    [1.7e308, -1.7e308],
    [-1e19, 1e19],
]


@pytest.mark.parametrize("radius", [0.0, 5.0, 1e308])
def test_radius_joins_include_boundary_and_handle_extreme_coordinates(spark, radius):
    points_df = make_points_df(spark, EXTREME_COORDS)
    expected = np.argwhere(
        np.sqrt(brute_force.squared(np.array(EXTREME_COORDS), np.array(EXTREME_COORDS)))
        <= min(radius, 1e154)
    )
    pairs_df = proximity.join_within_radius(points_df, points_df, 2, radius)
    assert sorted_rows(pairs_df.select("probe_id", "point_id")) == sorted_rows(expected)
    probes_df = points_df.selectExpr(
        "point_id AS probe_id", "coords", f"double('{radius}') AS radius"
    )
    assert sorted_rows(
        proximity.radius_join(probes_df, points_df, 2).drop("distance")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("dim", [1, 5])
def test_ball_weights_match_brute_force_across_dimensions(spark, either_join, dim):
    coords = make_lattice_clusters(dim, 300, dim)
    weights = np.arange(1, 301)
    expected = (
        brute_force.ball_weights(coords, coords, point_weights, 3.0)
        for point_weights in (np.ones(300, int), weights)
    )
    result_df = proximity.ball_weights(make_points_df(spark, coords, weights), dim, 3.0)
    assert sorted_rows(result_df) == list(zip(range(300), *expected))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.pairwise_distances, queries.BATCH_DISTANCES_SQL),
        (queries.radius_join, queries.RADIUS_JOIN_SQL),
        (queries.sparse_pickups, queries.SPARSE_PICKUPS_SQL),
        (siting.center_catchments, siting.CATCHMENTS_SQL),
    ],
    ids=["pairwise", "radius", "sparse", "catchments"],
)
def test_shuffle_joins_match_sql(spark, odd_folder, nothing_fits, query, sql):
    assert_matches_sql(query(spark, odd_folder), odd_folder, sql)


@pytest.fixture(params=["expression", "tasks", "join"])
def any_assignment_plan(request, monkeypatch):
    if request.param != "expression":
        monkeypatch.setattr(assignment, "INLINED_COORDINATES", 0)
    if request.param == "join":
        monkeypatch.setattr(assignment, "SHIPPED_COORDINATES", 0)
        monkeypatch.setattr(neighbours, "FANOUT", 4)
        monkeypatch.setattr(neighbours, "LEAF_ROWS", 5)


def test_nearest_and_runner_up_with_ties_and_duplicate_centers(
    spark, any_assignment_plan
):
    coords = make_lattice_clusters(3, 400, 2)
    centers = coords[[*range(36), 0, 5]]
    assigned_df = assignment.assign_nearest(
        make_points_df(spark, coords),
        assignment.create_center_table(spark, centers),
        2,
        True,
    )
    sq_distances = brute_force.squared(coords, centers)
    expected = zip(
        range(400), sq_distances.argmin(axis=1), *np.sort(sq_distances)[:, :2].T
    )
    assert sorted_rows(assigned_df.drop("coords", "distance")) == list(expected)


def test_single_center_is_assigned_at_any_distance(spark, any_assignment_plan):
    points_df = make_points_df(spark, [[2e6], [1e300]])
    center_df = assignment.create_center_table(spark, [[0]])
    assigned_df = assignment.assign_nearest(points_df, center_df, 1, runner_up=True)
    result_df = assigned_df.select("center_rank", "distance", "runner_up_squared")
    assert sorted_rows(result_df) == [(0, 2e6, None), (0, np.inf, None)]


def test_empty_centers_leave_all_points_unassigned_and_uncovered(spark):
    points_df = make_points_df(spark, [[1], [2]])
    empty_centers_df = assignment.create_center_table(spark, [])
    assert assignment.assign_nearest(points_df, empty_centers_df, 1).count() == 0
    assert assignment.uncovered_points(points_df, empty_centers_df, 1, 9.0).count() == 2


def test_nearest_point_join_between_two_large_tables(
    spark, odd_folder, nothing_fits, monkeypatch
):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    monkeypatch.setattr(neighbours, "FANOUT", 8)
    assert_matches_sql(
        queries.nearest_point_join(spark, odd_folder),
        odd_folder,
        queries.NEAREST_POINTS_SQL,
    )


def test_nearest_center_join_skips_tree_traversal_for_most_probes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_descend = neighbours._BoundingBoxTree._descend

    def spy_descend(tree, probes_df):
        probe_counts.append(probes_df.count())
        return original_descend(tree, probes_df)

    monkeypatch.setattr(neighbours._BoundingBoxTree, "_descend", spy_descend)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 200)
    coords = rng.uniform(-50, 90, (1000, 2))
    centers = rng.uniform(-50, 90, (4000, 2))
    result_df = neighbours.nearest_center_join(
        make_points_df(spark, coords), assignment.create_center_table(spark, centers), 2
    )
    sq_distances = brute_force.squared(coords, centers)
    assert sorted_rows(result_df.drop("coords")) == list(
        zip(range(1000), sq_distances.min(axis=1), sq_distances.argmin(axis=1))
    )
    assert 0 < sum(probe_counts) < 200


@pytest.mark.parametrize(
    "at",
    [
        *(make_lattice_clusters(dim, 600, dim) for dim in (1, 3, 9)),
        np.array(EXTREME_COORDS * 2),
    ],
    ids=["line", "space", "projected", "extremes"],
)
def test_nearest_center_join_with_ties_across_ranges_and_duplicate_rows(
    spark, monkeypatch, at
):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 1 + len(at) // 50)
    points_df = make_points_df(spark, at)
    centers_df = assignment.create_center_table(spark, at[::3])
    result_df = neighbours.nearest_center_join(
        points_df.union(points_df),
        centers_df.union(centers_df.filter("center_rank = 1")),
        at.shape[1],
        runner_up=True,
    )
    sq_distances = brute_force.squared(at, np.vstack([at[::3], at[3]]))
    nearest_sq, runner_up_sq = np.sort(sq_distances)[:, :2].T
    assert sorted_rows(result_df.drop("coords")) == sorted_rows(
        2
        * list(
            zip(range(len(at)), nearest_sq, sq_distances.argmin(axis=1), runner_up_sq)
        )
    )


def test_runner_up_excludes_same_center_rank_in_another_leaf(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 2)
    centers_df = assignment.create_center_table(
        spark, [[10], [11], [12], [13]]
    ).replace(2, 1, "center_rank")
    result_df = neighbours.nearest_center_join(
        make_points_df(spark, [[11.25]]), centers_df, 1, runner_up=True
    )
    assert sorted_rows(result_df.drop("coords")) == [(0, 0.25**2, 1, 1.25**2)]


@pytest.mark.parametrize("empty", ["points", "centers"])
def test_nearest_center_join_returns_no_rows_when_either_side_is_empty(spark, empty):
    join_inputs = {
        "points": make_points_df(spark, [[1], [2]]),
        "centers": assignment.create_center_table(spark, [[0]]),
    }
    join_inputs[empty] = join_inputs[empty].limit(0)
    assert neighbours.nearest_center_join(**join_inputs, dim=1).collect() == []


def test_plans_too_large_to_broadcast_together_are_scored_sequentially(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(assignment, "SHIPPED_COORDINATES", 100)
    assert_matches_sql(
        siting.kcenter_objective(spark, odd_folder),
        odd_folder,
        siting.PLAN_OBJECTIVES_SQL,
    )


def test_approx_nearest_neighbours_accuracy_in_a_dense_cluster(spark):
    coords = np.random.default_rng(1).normal(size=(20_000, 7))
    approx_distances = np.array(
        [
            row[2]
            for row in sorted_rows(
                neighbours.approx_nearest_neighbours(make_points_df(spark, coords), 7)
            )
        ]
    )
    exact_distances = np.sqrt(
        np.partition(brute_force.squared(coords[:1000], coords), 1)[:, 1]
    )
    assert np.mean(approx_distances[:1000] <= 1.2 * exact_distances) >= 0.98


@pytest.mark.parametrize(
    ("shift", "n_families"), [(1e4, 2), (1e9, 2), (1e12, 2), (1e9, 100)]
)
def test_approx_nearest_neighbours_accuracy_is_independent_of_scale(
    spark, shift, n_families
):
    rng = np.random.default_rng(2)
    cluster_ids = rng.integers(n_families, size=50_000) * (
        rng.random(50_000) < n_families / 10
    )
    coords = rng.normal(0, 3, (50_000, 7)) + shift * cluster_ids[:, None]
    approx_distances = (
        neighbours.approx_nearest_neighbours(make_points_df(spark, coords), 7)
        .toArrow()
        .sort_by("point_id")["distance"]
        .to_numpy()
    )
    exact_distances = np.sqrt(
        np.partition(brute_force.squared(coords[:400], coords), 1)[:, 1]
    )
    assert np.mean(approx_distances[:400] <= 1.2 * exact_distances) >= 0.97


@pytest.mark.parametrize("radius", [0.0, 4.0, 30.0])
def test_weight_bounds_from_cell_totals_and_boundary_points_are_exact(
    spark, nothing_fits, radius
):
    coords = np.random.default_rng(0).integers(0, 50, (1500, 2)).astype(float)
    weights = np.arange(1, 1501)
    boxes_df = weighing.as_boxes(make_points_df(spark, coords, weights))
    expected = brute_force.ball_weights(coords, coords, weights, radius)
    result_df = weighing.compute_weight_bounds(
        boxes_df, 1500, boxes_df, 2, radius
    ).select("point_id", "least", "most")
    assert sorted_rows(result_df) == list(zip(range(1500), expected, expected))


@pytest.mark.parametrize(
    ("at", "expected"),
    [
        ([[1]], []),
        ([[1], [4]], [(0, 1, 3.0), (1, 0, 3.0)]),
        ([[1], [1]], [(0, 1, 0.0), (1, 0, 0.0)]),
    ],
)
def test_approx_nearest_neighbours_with_one_or_two_points(spark, at, expected):
    assert (
        sorted_rows(neighbours.approx_nearest_neighbours(make_points_df(spark, at), 1))
        == expected
    )


@pytest.mark.parametrize(("dim", "radius"), [(2, 1.0), (3, 2.5), (1, 0.0)])
def test_separated_centers_across_many_tiles(spark, monkeypatch, dim, radius):
    monkeypatch.setattr(separation, "TILE_ROWS", 150)
    coords = make_lattice_clusters(dim, 1200, dim)
    centers = coords[
        [
            row.point_id
            for row in separation.separated_centers(
                make_points_df(spark, coords), dim, radius
            ).collect()
        ]
    ]
    assert brute_force.objective(coords, centers, 0) <= radius
    assert 2 * brute_force.half_closest_pair(centers) > radius
