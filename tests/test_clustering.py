"""Tests for farthest-first traversal and k-center. Distributed results must exactly match single-machine results."""

from dataclasses import astuple

import numpy as np
import pytest

from footfall.operators import assignment, greedy, guesses, heaviest, kcenter, traversal
from footfall.operators.approximate import merge_summaries, kcenter_with_outlier_percent
from footfall.operators.coresets import build_coreset, coreset_kcenter
from footfall.operators.kcenter import KCenterProblem, solve, solve_per_group
from footfall.operators.means import kmeans, trimmed_kmeans
from footfall.operators.selection import choose_k_and_z
from footfall.plans import ranking
from footfall.plans.scratch import materialize
from tests import brute_force
from tests.helpers import count_jobs, make_lattice_clusters, make_points_df, sorted_rows


@pytest.fixture
def no_task_holds_it(monkeypatch):
    """Lower the size thresholds so a few hundred points trigger the pruned, distributed search."""
    monkeypatch.setattr(greedy, "MATRIX_ROWS", 25)
    monkeypatch.setattr(heaviest, "EXACT_CANDIDATES", 30)
    monkeypatch.setattr(heaviest, "EXACT_PAIRS", 0)
    monkeypatch.setattr(heaviest, "CELL_SPLIT", 3)
    monkeypatch.setattr(guesses, "PROOF_POINTS", 100)


@pytest.fixture
def shards_of(monkeypatch):
    """Return a function that sets the row count above which a group is sharded."""
    monkeypatch.setattr(traversal, "UNSPLIT_SHARDS", 1)
    monkeypatch.setattr(traversal, "LOOKAHEAD", 2)
    return lambda n_rows: monkeypatch.setattr(traversal, "SHARD_ROWS", n_rows)


def without_coords(solution) -> tuple:
    center_ids, _, *search_stats = astuple(solution)
    return list(center_ids), *search_stats


def make_planted_clusters(
    n_clusters: int, n_outliers: int, n: int = 3000
) -> np.ndarray:
    """Generate points within distance 3 of centers spaced 100 apart, followed by outliers thousands of units away."""
    rng = np.random.default_rng(n_clusters)
    centers = 100.0 * np.array([divmod(index, 3) for index in range(n_clusters)])
    outliers = rng.uniform(2000, 90_000, (n_outliers, 2))
    return np.vstack(
        [
            centers[rng.integers(n_clusters, size=n)] + rng.uniform(-2, 2, (n, 2)),
            outliers,
        ]
    )


def test_sharded_traversal_matches_brute_force_on_skewed_groups(
    spark, monkeypatch, shards_of
):
    shards_of(60)
    monkeypatch.setattr(traversal, "CHALLENGERS", 4)
    coords = make_lattice_clusters(1, 900, 2)
    weights = np.arange(1, 901)
    groups = np.random.default_rng(1).choice(4, 900, p=[0.7, 0.24, 0.05, 0.01])
    coords[groups == 1] = coords[groups == 1] // 100 * 100
    expected = []
    for group in range(4):
        members = np.flatnonzero(groups == group)
        center_indices, *cluster_stats = brute_force.shrink(
            coords[members], 20, weights[members]
        )
        cover_radii = [
            brute_force.objective(
                coords[members], coords[members[center_indices[: n + 1]]], 0
            )
            for n in range(len(center_indices))
        ]
        expected += [
            (group, rank, *row)
            for rank, row in enumerate(
                zip(members[center_indices], *cluster_stats, cover_radii)
            )
        ]
    result = traversal.farthest_first(
        make_points_df(spark, coords, weights, groups), 2, 20, by=["group_id"]
    )
    result = result.select(
        "group_id", "pick_rank", "point_id", "weight", "cluster_radius", "cover_radius"
    )
    assert sorted_rows(result) == expected


def test_sharded_traversal_respects_custom_order(spark, shards_of):
    shards_of(100)
    coords = make_lattice_clusters(2, 500, 3, width=2)
    groups = -(np.arange(500) % 7)
    order = np.argsort(groups, kind="stable")
    result = traversal.farthest_first(
        make_points_df(spark, coords, groups=groups),
        3,
        40,
        order=["group_id", "point_id"],
    )
    expected = order[brute_force.farthest_first(coords[order], 40)]
    assert sorted_rows(result.select("pick_rank", "point_id")) == list(
        enumerate(expected)
    )


def assert_valid_coreset(
    summary, coords: np.ndarray, max_size: int, worst_ratio: float
) -> None:
    ids, weights, radii = map(
        np.array,
        zip(*sorted_rows(summary.select("point_id", "weight", "cluster_radius"))),
    )
    within_radius = np.sqrt(brute_force.squared(coords, coords[ids])) <= radii * (
        1 + 1e-12
    )
    assert len(ids) <= max_size and weights.sum() == len(coords)
    assert within_radius.any(axis=1).all() and np.all(
        weights <= within_radius.sum(axis=0)
    )
    assert radii.max() <= worst_ratio * brute_force.traversal_radius(coords, max_size)


def test_summary_reports_valid_error_bounds(spark, shards_of):
    shards_of(200)
    coords = make_lattice_clusters(3, 2000, 2)
    assert_valid_coreset(
        traversal.summarize(make_points_df(spark, coords), 2, 12),
        coords,
        12,
        worst_ratio=4,
    )


def test_merging_summaries_of_drifting_stream_does_not_accumulate_error(spark):
    coords = np.arange(600.0)[:, None] ** 1.5
    points = make_points_df(spark, coords).selectExpr(
        "*", "1L AS weight", "0D AS cluster_radius"
    )
    summary = None
    for start in range(0, 600, 50):
        batch = points.filter(f"point_id BETWEEN {start} AND {start + 49}")
        summary = materialize(
            merge_summaries(summary.union(batch) if summary else batch, 1, capacity=10)
        )
    assert_valid_coreset(summary, coords, 10, worst_ratio=4)


@pytest.mark.parametrize(
    ("dim", "radius", "candidates", "listed"),
    [
        (2, 3.0, "uncovered", 1000),
        (2, 9.0, "all", 1000),
        (5, 12.0, "uncovered", 1000),
        (1, 0.0, "uncovered", 2),
    ],
)
def test_distributed_greedy_cover(
    spark, no_task_holds_it, monkeypatch, dim, radius, candidates, listed
):
    monkeypatch.setattr(heaviest, "LISTED_REGIONS", listed)
    coords = make_lattice_clusters(dim, 600, dim, width=14)
    weights = 1 + np.arange(600) % 3
    result = greedy.greedy_cover(
        make_points_df(spark, coords, weights), dim, 5, radius, candidates=candidates
    )
    expected = brute_force.greedy_cover(
        coords, weights, 5, radius, 3 * radius, candidates
    )
    assert sorted_rows(result.drop("coords")) == [
        (rank, *step) for rank, step in enumerate(expected)
    ]


def test_heaviest_ball_breaks_ties_on_uniform_grid(
    spark, no_task_holds_it, nothing_fits
):
    coords = (
        np.random.default_rng(0)
        .permutation([(x, y) for x in range(20) for y in range(20)])
        .astype(float)
    )
    sizes = brute_force.ball_weights(coords, coords, np.ones(400, int), 5)
    assert sorted_rows(
        greedy.heaviest_balls(make_points_df(spark, coords), 2, [5])
    ) == [(5.0, sizes.argmax(), 81, 81)]


def brute_force_heaviest_ball(
    coords: np.ndarray, weights: np.ndarray, radius: float
) -> tuple:
    totals, sizes = (
        brute_force.ball_weights(coords, coords, point_weights, radius)
        for point_weights in (weights, np.ones_like(weights))
    )
    return radius, totals.argmax(), totals.max(), sizes[totals.argmax()]


def test_heaviest_ball_search_prunes_sparse_regions(spark, monkeypatch):
    rng = np.random.default_rng(0)
    source_counts = []
    original_leading = heaviest.BallSearch.leading

    def spy_on_leading(search, candidates, sources, n):
        source_counts.append(sources.n_rows)
        return original_leading(search, candidates, sources, n)

    monkeypatch.setattr(heaviest.BallSearch, "leading", spy_on_leading)
    coords = np.vstack([rng.uniform(-500, 500, (2000, 3)), rng.normal(0, 1, (60, 3))])
    result = greedy.heaviest_balls(make_points_df(spark, coords), 3, [1, 3])
    assert sorted_rows(result) == [
        brute_force_heaviest_ball(coords, np.ones(len(coords), int), radius)
        for radius in (1, 3)
    ]
    assert len(source_counts) == 2 and max(source_counts) < 100


@pytest.mark.parametrize("dim", [1, 5])
def test_heaviest_ball_with_distant_ties_and_duplicate_rows(spark, either_join, dim):
    cluster = make_lattice_clusters(dim, 300, dim)
    coords = np.vstack([cluster + 1001, cluster])
    weights = np.tile(1 + np.arange(300) % 3, 2)
    points = make_points_df(spark, coords, weights)
    expected = [
        brute_force_heaviest_ball(
            np.vstack([coords, coords]), np.tile(weights, 2), radius
        )
        for radius in (0, 1.5, 900)
    ]
    assert (
        sorted_rows(
            greedy.heaviest_balls(points.union(points).coalesce(2), dim, [0, 1.5, 900])
        )
        == expected
    )


def test_ball_weights_are_summed_for_duplicate_id_at_two_locations(spark):
    points = make_points_df(spark, 100 * np.arange(50)[:, None], [3, 3, 5] + [1] * 47)
    result = greedy.heaviest_balls(points.replace(0, 1, "point_id"), 1, [1])
    assert sorted_rows(result) == [(1.0, 1, 6, 1)]


def test_heaviest_ball_at_extreme_coordinates(spark):
    coords = np.array(
        [
            [0, 0],
            [-0.0, 0],
            [1e-200, 0],
            [3, 4],
            [1e300, 1],
            [1e300, 6],
            [1.7e308, -1.7e308],
        ]
        * 10
    )
    weights = np.tile([1, 1, 2, 1, 3, 3, 3], 10)
    radii = (0, 5, 1e308)
    result = greedy.heaviest_balls(make_points_df(spark, coords, weights), 2, radii)
    assert sorted_rows(result) == [
        brute_force_heaviest_ball(coords, weights, radius) for radius in radii
    ]


@pytest.mark.parametrize("alpha", [0, 2])
def test_distributed_search_matches_brute_force_solution_and_guess_count(
    spark, no_task_holds_it, alpha
):
    coords = make_lattice_clusters(alpha, 500, 2)
    weights = 1 + np.arange(500) % 4
    coords[alpha] = coords[0]
    solution = solve(
        make_points_df(spark, coords, weights), 2, KCenterProblem(4, 12, alpha)
    )
    assert without_coords(solution) == brute_force.kcenter(
        coords, weights, 4, 12, alpha
    )


def test_oversized_groups_match_single_task_results(spark, monkeypatch):
    coords = make_lattice_clusters(5, 200, 3)
    groups = np.maximum(np.arange(200) % 8, 5)
    points = make_points_df(spark, coords, groups=groups)
    problems = [KCenterProblem(3, 3, candidates="all")]
    expected = sorted_rows(solve_per_group(points, 3, problems, ["group_id"]))
    monkeypatch.setattr(greedy, "MATRIX_ROWS", 30)
    assert sorted_rows(solve_per_group(points, 3, problems, ["group_id"])) == expected
    monkeypatch.setattr(kcenter, "GROUP_ROWS", 30)
    assert sorted_rows(solve_per_group(points, 3, problems, ["group_id"])) == expected


def test_job_count_does_not_grow_with_groups_over_matrix_limit(spark, monkeypatch):
    monkeypatch.setattr(greedy, "MATRIX_ROWS", 30)

    def count_solver_jobs(n_groups: int) -> int:
        points = make_points_df(
            spark, make_lattice_clusters(0, 600, 2), groups=np.arange(600) % n_groups
        )
        return count_jobs(
            spark,
            lambda: solve_per_group(
                points, 2, [KCenterProblem(3, 3)], ["group_id"]
            ).collect(),
        )

    assert count_solver_jobs(2) == count_solver_jobs(12)


def test_radius_lower_bound_matches_brute_force_on_large_prefix(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_TOP_ROWS", 10)
    coords = np.random.default_rng(0).normal(size=(3000, 3))
    assert guesses.compute_radius_lower_bound(
        make_points_df(spark, coords), 3, 2500
    ) == brute_force.half_closest_pair(coords[:2500])


@pytest.mark.parametrize("seed", range(3))
def test_guess_pruner_rules_out_small_radius_but_not_optimum(spark, monkeypatch, seed):
    monkeypatch.setattr(guesses, "PROOF_POINTS", 60)
    coords = make_lattice_clusters(seed, 300, 2, n_clusters=2)
    distances = np.sqrt(brute_force.squared(coords, coords))
    optimum = min(np.sort(np.minimum(distances, row))[:, -6].min() for row in distances)
    pruner = guesses.GuessPruner(make_points_df(spark, coords), 2, k=2, z=5)
    assert pruner.rules_out(optimum / 4) and not pruner.rules_out(optimum)


def test_initial_guess_of_zero_is_tried_once(spark):
    assert without_coords(
        solve(make_points_df(spark, [[0], [0], [10], [20]]), 1, KCenterProblem(1, 0))
    ) == ([2], 0, 10, 3, 0)


def test_search_terminates_when_distance_underflows_to_zero(spark):
    points = make_points_df(spark, [[0], [1e-200], [10], [20]])
    assert solve(points, 1, KCenterProblem(1, 0)).uncovered_weight == 0


def test_degenerate_inputs(spark):
    single_point = make_points_df(spark, [[5]], [9])
    solution = solve(single_point, 1, KCenterProblem(3, 1))
    assert without_coords(solution) == ([0], 0, 0, 1, 0)
    assert (
        solution.objective(single_point, 1, z=0),
        solution.objective(single_point, 1, z=1),
    ) == (0, None)
    assert solve(single_point.limit(0), 1, KCenterProblem(3, 1)).center_ids == ()


@pytest.mark.parametrize(
    "arguments", [(0, 0), (1, -1), (1.5, 0), (True, 0), (1, 0, -1), (1, 0, 0, "some")]
)
def test_invalid_problem_arguments_are_rejected(arguments):
    with pytest.raises(ValueError):
        KCenterProblem(*arguments)


def test_coresets_recover_planted_clusters_regardless_of_partitioning(
    spark, monkeypatch, shards_of
):
    points = make_points_df(spark, make_planted_clusters(9, 10))
    solution = coreset_kcenter(points, 2, k=9, z=10, n_buckets=4)
    assert solution.objective(points, 2, z=10) < 6
    shards_of(300)
    monkeypatch.setattr(greedy, "MATRIX_ROWS", 20)
    assert coreset_kcenter(points.repartition(3), 2, k=9, z=10, n_buckets=4) == solution


def test_handles_non_nullable_computed_coordinates(spark, shards_of):
    shards_of(20)
    points = spark.range(50).selectExpr("id AS point_id", "array(double(id)) AS coords")
    assert sorted_rows(traversal.farthest_first(points, 1, 3).select("point_id")) == [
        (0,),
        (24,),
        (49,),
    ]
    assert sorted_rows(greedy.greedy_cover(points, 1, 1, 10.0).select("point_id")) == [
        (10,)
    ]


def test_coresets_are_deterministic_per_seed(spark):
    points = make_points_df(spark, make_planted_clusters(3, 2, n=300))
    baseline, same_seed, other_seed = (
        sorted_rows(build_coreset(points, 2, 6, 3, seed).rows) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert sum(row[-1] for row in other_seed) == 302


def test_handles_outlier_count_exceeding_coreset_size(spark):
    coords = make_planted_clusters(5, 700, n=14_000)
    rows = kcenter_with_outlier_percent(
        make_points_df(spark, coords), 2, k=5, outlier_percent=5
    ).collect()
    assert len(rows) == 5 and rows[0].z == 735 and rows[0].objective < 6


def test_finds_small_cluster_when_outlier_budget_is_exhausted(spark):
    coords = np.vstack(
        [
            make_planted_clusters(2, 600, n=60_000),
            make_planted_clusters(1, 0, n=20) + [0, 200],
        ]
    )
    rows = kcenter_with_outlier_percent(
        make_points_df(spark, coords), 2, k=3, outlier_percent=1
    ).collect()
    assert rows[0].z == 606 and rows[0].objective < 6


def make_imbalanced_clusters(
    n: int, spacing: float, min_cluster_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return points forming two large clusters, seven small ones and a full 1% of outliers, plus one point per cluster."""
    rng = np.random.default_rng(n)
    n_outliers = n // 100
    cluster_ids = np.concatenate(
        [
            np.repeat(np.arange(9), min_cluster_size),
            rng.integers(2, size=n - n_outliers - 9 * min_cluster_size),
        ]
    )
    coords = rng.uniform(-1, 1, (len(cluster_ids), 7)) + np.outer(
        cluster_ids * spacing, np.eye(7)[0]
    )
    outliers = rng.uniform(20 * spacing, 900 * spacing, (n_outliers, 7))
    return (
        rng.permutation(np.vstack([coords, outliers])),
        coords[: 9 * min_cluster_size : min_cluster_size],
    )


def test_kcenter_finds_small_clusters_in_large_dataset(spark):
    coords, reference_centers = make_imbalanced_clusters(600_000, 100, 20)
    rows = kcenter_with_outlier_percent(
        materialize(make_points_df(spark, coords)), 7, k=9, outlier_percent=1
    ).collect()
    assert rows[0].objective <= 1.2 * brute_force.objective(
        coords, reference_centers, 6000
    )


def test_trimmed_kmeans_finds_small_clusters_in_large_dataset(spark):
    coords, reference_centers = make_imbalanced_clusters(200_000, 1000, 8)
    centroids = trimmed_kmeans(
        materialize(make_points_df(spark, coords)), 7, k=9, trimmed_percent=1
    ).collect()
    assert (
        sum(row.cost for row in centroids)
        <= (
            np.sort(brute_force.nearest(coords, reference_centers)[1])[:-2000] ** 2
        ).sum()
    )


def test_kmeans_with_too_many_centroids_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(assignment, "SHIPPED_COORDINATES", 0)
    centroids = kmeans(
        make_points_df(spark, [[0], [2], [10], [14]]),
        assignment.create_center_table(spark, [[99], [10], [0]]),
        1,
    )
    assert sorted_rows(centroids) == [
        (0, [1.0], 2, 2.0),
        (1, [12.0], 2, 8.0),
        (2, [99.0], 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("n_clusters", "n_strays"), [(1, 0), (4, 0), (7, 12), (20, 5), (45, 0)]
)
def test_recovers_planted_k_and_z(spark, n_clusters, n_strays):
    result = choose_k_and_z(
        make_points_df(spark, make_planted_clusters(n_clusters, n_strays)), 2
    ).first()
    assert (result.k, result.z) == (n_clusters, n_strays)
