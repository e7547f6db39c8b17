"""Check that queries without a unique correct result satisfy their guaranteed bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from footfall.queries import clustering, proximity, retail, siting, streams
from tests import brute_force
from tests.brute_force import read_points, read_purchases, read_weighted_points
from tests.helpers import sorted_rows


def compute_exact_popularity(folder: str) -> dict[str, int]:
    customers_by_product = defaultdict(set)
    for row in read_purchases(folder):
        customers_by_product[row["product_id"]].add(row["customer_id"])
    return {
        product: len(customers) for product, customers in customers_by_product.items()
    }


def read_plan(folder: str, name: str) -> np.ndarray:
    return read_points(
        folder, "center_plans", 2, keep=lambda row: row["plan_name"] == name
    ).at


def validate_ranked_centers(
    points: brute_force.Points, rows: list[tuple], max_centers: int
) -> np.ndarray:
    """Assert that (center_rank, point_id, ...) rows are distinct centers ranked by id and return their coordinates."""
    ranks = [row[0] for row in rows]
    ids = [row[1] for row in rows]
    assert ranks == list(range(len(rows))) and ids == sorted(ids)
    assert 1 <= len(set(map(tuple, points.of(ids)))) == len(rows) <= max_centers
    return points.of(ids)


def test_approx_product_popularity(spark, folder):
    exact = compute_exact_popularity(folder)
    estimates = dict(sorted_rows(retail.approx_product_popularity(spark, folder)))
    assert estimates == {
        product: pytest.approx(count, rel=0.05, abs=2)
        for product, count in exact.items()
    }
    assert min(estimates.values()) >= 1


def test_approx_top_products(spark, folder):
    exact = compute_exact_popularity(folder)
    rows = sorted_rows(retail.approx_top_products(spark, folder))
    cutoff = sorted(exact.values(), reverse=True)[:100][-1]
    assert [rank for rank, _, _ in rows] == list(range(1, min(100, len(exact)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    assert all(
        estimate == pytest.approx(exact[product], rel=0.1, abs=2)
        for _, product, estimate in rows
    )
    assert all(exact[product] >= 0.9 * cutoff - 2 for _, product, _ in rows)
    assert {
        product for product, count in exact.items() if count > 1.1 * cutoff + 2
    } <= {row[1] for row in rows}


def test_approx_pair_rollup(spark, folder):
    pairs_by_group = defaultdict(set)
    for row in read_purchases(folder):
        country = row["country"]
        month = f"{row['loaded_at']:%Y-%m}"
        groups = [
            ("country_month", country, month),
            ("country", country, "*"),
            ("month", "*", month),
            ("total", "*", "*"),
        ]
        for group in groups if country is not None else []:
            pairs_by_group[group].add((row["product_id"], row["customer_id"]))
    estimates = {
        row[:3]: row[3] for row in sorted_rows(retail.approx_pair_rollup(spark, folder))
    }
    assert estimates == {
        group: pytest.approx(len(pairs), rel=0.05, abs=3)
        for group, pairs in pairs_by_group.items()
    }


def test_approx_objective(spark, folder):
    pickups = read_points(folder, "pickups", 2).at
    distances = np.sort(brute_force.nearest(pickups, read_plan(folder, "proposed"))[1])[
        ::-1
    ]
    n = len(distances)
    rows = sorted_rows(siting.approx_objective(spark, folder))
    rank_tolerance = math.ceil(1 + n / 5000)
    assert [row[:3] for row in rows] == [
        (per_mille, n, n * per_mille // 1000) for per_mille in (1, 10, 50, 100)
    ]
    for _, _, z, estimate in rows:
        assert (
            distances[min(z + rank_tolerance, n - 1)]
            <= estimate
            <= distances[max(z - rank_tolerance, 0)]
        )


def test_approx_ball_weights(spark, folder):
    points = read_weighted_points(folder)
    ids, estimates = zip(*sorted_rows(proximity.approx_ball_weights(spark, folder)))
    lower, upper = (
        brute_force.ball_weights(points.at, points.at, points.column("weight"), r)
        for r in (225, 275)
    )
    assert list(ids) == points.ids
    assert np.all(lower <= estimates) and np.all(estimates <= upper)


def test_approx_nearest_neighbour(spark, folder):
    points = read_points(folder, "feature_points", 7)
    rows = sorted_rows(proximity.approx_nearest_neighbour(spark, folder))
    assert [row[0] for row in rows] == points.ids
    n_within_tolerance = 0
    for index, (point_id, neighbour_id, distance) in enumerate(rows):
        query_point = points.at[[index]]
        exact_distance = math.sqrt(
            np.partition(brute_force.squared(query_point, points.at)[0], 1)[1]
        )
        assert neighbour_id != point_id
        assert (
            distance
            == brute_force.nearest(query_point, points.of([neighbour_id]))[1][0]
        )
        assert exact_distance > 0 or distance == 0
        n_within_tolerance += distance <= 1.2 * exact_distance
    assert n_within_tolerance >= 0.97 * len(rows)


def test_cover_at_radius(spark, folder):
    points = read_points(folder, "pickups", 2)
    rows = sorted_rows(clustering.cover_at_radius(spark, folder))
    center_ids = sorted({center for _, center, _ in rows})
    centers = points.of(center_ids)
    labels, distances = brute_force.nearest(points.at, centers)
    assert rows == list(zip(points.ids, np.array(center_ids)[labels], distances))
    assert distances.max() <= 0.01025
    assert (
        brute_force.ball_weights(
            centers, centers, np.ones(len(centers), int), 0.01025
        ).max()
        == 1
    )


def test_approx_kcenter(spark, folder):
    points = read_points(folder, "pickups", 2)
    rows = sorted_rows(clustering.approx_kcenter(spark, folder))
    labels, distances = brute_force.nearest(
        points.at, validate_ranked_centers(points, rows, 500)
    )
    assert len(rows) == min(500, len(set(map(tuple, points.at))))
    assert [row[2:] for row in rows] == [
        ((labels == rank).sum(), distances[labels == rank].max()) for rank, *_ in rows
    ]
    assert distances.max() <= 4 * brute_force.traversal_radius(points.at, 500)


def test_approx_kcenter_outliers(spark, folder):
    points = read_points(folder, "feature_points", 7)
    rows = sorted_rows(clustering.approx_kcenter_outliers(spark, folder))
    z = len(points.ids) // 100
    objective = brute_force.objective(
        points.at, validate_ranked_centers(points, rows, 9), z
    )
    assert {row[2:] for row in rows} == {(len(points.ids), z, objective)}
    assert brute_force.optimum_is_at_least(points.at, 9, z, objective / 4)


def test_outlier_model_scoring(spark, folder):
    training = read_points(folder, "feature_points", 7)
    rows = sorted_rows(clustering.outlier_model_scoring(spark, folder))
    centers = validate_ranked_centers(training, rows, 9)
    threshold = brute_force.objective(training.at, centers, 200)
    labels, distances = brute_force.nearest(
        read_points(folder, "vector_text", 7).at, centers
    )
    expected = [
        (
            threshold,
            (labels == rank).sum(),
            (distances[labels == rank] > threshold).sum(),
        )
        for rank, *_ in rows
    ]
    assert [row[2:] for row in rows] == expected
    assert brute_force.optimum_is_at_least(training.at, 9, 200, threshold / 4)


def test_stream_kcenter_outliers(spark, folder):
    points = read_points(folder, "feature_points", 7)
    rows = sorted_rows(streams.stream_kcenter_outliers(spark, folder))
    objective = brute_force.objective(
        points.at, validate_ranked_centers(points, rows, 9), 200
    )
    assert brute_force.optimum_is_at_least(points.at, 9, 200, objective / 5)


def test_stream_coreset(spark, folder):
    points = read_points(folder, "feature_points", 7)
    ids, weights = zip(*sorted_rows(streams.stream_coreset(spark, folder)))
    coreset = points.of(ids)
    bound = 4 * brute_force.traversal_radius(points.at, 210)
    assert len(set(map(tuple, coreset))) == len(ids) <= 210
    assert min(weights) >= 1 and sum(weights) == len(points.ids)
    assert brute_force.objective(points.at, coreset, 0) <= bound
    assert np.all(
        weights
        <= brute_force.ball_weights(
            coreset, points.at, np.ones(len(points.ids), int), bound
        )
    )


def test_stream_window_kcenter_outliers(spark, folder):
    dated_points = read_points(folder, "pickups", 2, keep=lambda row: row["picked_at"])
    days = np.array([row["picked_at"].toordinal() for row in dated_points.rows])
    in_window = days > days.max() - 7
    rows = streams.stream_window_kcenter_outliers(spark, folder).collect()
    center_ids = [row.point_id for row in rows if row.role == "center"]
    assert 1 <= len(center_ids) <= 10
    assert {row.point_id for row in rows} <= set(np.array(dated_points.ids)[in_window])
    assert {row.last_day.toordinal() for row in rows} == {days.max()}
    assert sum(row.weight for row in rows if row.role == "outlier") <= 20
    objective = (
        brute_force.objective(
            dated_points.at[in_window], dated_points.of(center_ids), 20
        )
        or 0.0
    )
    assert objective <= rows[0].objective_bound * (1 + 1e-12)
    assert brute_force.optimum_is_at_least(
        dated_points.at[in_window], 10, 20, objective / 5
    )


def assert_kmeans_converged(
    points: np.ndarray, centroids: np.ndarray, sizes, costs
) -> None:
    """Assert that sizes and costs match the centroids and another Lloyd iteration would lower cost by at most 1%."""
    assert centroids.tolist() == sorted(centroids.tolist())
    labels, distances = brute_force.nearest(points, centroids)
    cluster_masks = [labels == rank for rank in range(len(centroids))]
    assert list(sizes) == [mask.sum() for mask in cluster_masks]
    assert list(costs) == pytest.approx(
        [(distances[mask] ** 2).sum() for mask in cluster_masks], rel=1e-9
    )
    next_cost = sum(
        ((points[mask] - points[mask].mean(axis=0)) ** 2).sum()
        for mask in cluster_masks
        if mask.any()
    )
    assert next_cost >= 0.99 * sum(costs)


def test_kmeans_baseline(spark, folder):
    points = read_points(folder, "pickups", 2).at
    plan = read_plan(folder, "current")
    _, latitudes, longitudes, sizes, costs, objectives = zip(
        *sorted_rows(clustering.kmeans_baseline(spark, folder))
    )
    centroids = np.column_stack([latitudes, longitudes])
    assert len(centroids) == len(set(map(tuple, plan)))
    assert_kmeans_converged(points, centroids, sizes, costs)
    assert sum(costs) <= (brute_force.nearest(points, plan)[1] ** 2).sum()
    assert set(objectives) == {brute_force.objective(points, centroids, 100)}


def test_trimmed_kmeans(spark, folder):
    points = read_points(folder, "feature_points", 7).at
    z = len(points) // 100
    _, centroids, sizes, costs = zip(
        *sorted_rows(clustering.trimmed_kmeans(spark, folder))
    )
    inlier_indices = np.argsort(
        -brute_force.nearest(points, np.array(centroids))[1], kind="stable"
    )[z:]
    assert len(centroids) == 9
    assert_kmeans_converged(points[inlier_indices], np.array(centroids), sizes, costs)
    assert sum(costs) <= 1.5 * brute_force.local_search_trimmed_cost(points, 9, z)


def test_choose_k_and_z(spark, folder):
    points = read_points(folder, "feature_points", 7)
    rows = sorted_rows(clustering.choose_k_and_z(spark, folder))
    ((k, z, n_points, objective),) = {row[:4] for row in rows}
    centers = validate_ranked_centers(
        points, [row[4:] for row in rows], math.isqrt(n_points)
    )
    assert (k, n_points) == (len(centers), len(points.ids)) and z <= n_points // 100
    assert objective == brute_force.objective(points.at, centers, z)


def test_recenter_plan(spark, folder):
    points = read_points(folder, "pickups", 2).at
    plan = read_plan(folder, "current")
    rows = sorted_rows(siting.recenter_plan(spark, folder))
    centers = np.array([row[1:3] for row in rows])
    before, after = (
        brute_force.objective(points, center_coords, 100)
        for center_coords in (plan, centers)
    )
    assert (
        len(rows) == len(plan)
        and {row[5:] for row in rows} == {(before, after)}
        and after <= before
    )
    labels, distances = brute_force.nearest(points, centers)
    labels[np.argsort(-distances, kind="stable")[:100]] = -1
    for index, (*_, n_inliers, radius, _, _) in enumerate(rows):
        assert (n_inliers, radius) == (
            (labels == index).sum(),
            max(distances[labels == index], default=None),
        )
        assert not radius or radius <= 1.01 * brute_force.enclosing_radius_lower_bound(
            points[labels == index]
        )
