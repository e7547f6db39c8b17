"""Test deterministic queries that have no SQL equivalent against brute-force Python implementations."""

import math
from collections import defaultdict

import numpy as np

from footfall.queries import clustering, ingest, retail
from tests import brute_force
from tests.brute_force import read_points, read_purchases, read_weighted_points
from tests.helpers import sorted_rows


def assign_to_farthest_first_centers(
    ids: list[int], coords: np.ndarray, k: int
) -> list[tuple]:
    center_indices = brute_force.farthest_first(coords, k)
    assignments, distances = brute_force.nearest(coords, coords[center_indices])
    return [
        (point_id, rank, ids[center_indices[rank]], distance)
        for point_id, rank, distance in zip(ids, assignments, distances)
    ]


def test_widest_reach_products(spark, folder):
    customers_by_product = defaultdict(set)
    for row in read_purchases(folder):
        customers_by_product[row["product_id"]].add(row["customer_id"])
    uncovered, expected = set().union(*customers_by_product.values()), []
    while uncovered and len(expected) < 10:
        best_product = min(
            customers_by_product,
            key=lambda product: (
                -len(customers_by_product[product] & uncovered),
                product,
            ),
        )
        newly_covered = customers_by_product[best_product] & uncovered
        uncovered -= newly_covered
        expected.append(
            (len(expected), best_product, len(newly_covered), len(uncovered))
        )
    assert sorted_rows(retail.widest_reach_products(spark, folder)) == expected


def test_customer_archetypes(spark, folder):
    products = defaultdict(set)
    invoices = defaultdict(set)
    for row in read_purchases(folder):
        products[row["customer_id"]].add(row["product_id"])
        invoices[row["customer_id"]].add(row["transaction_id"])
    customer_ids = sorted(products)
    features = np.array(
        [
            [math.sqrt(len(products[key])), math.sqrt(len(invoices[key] - {None}))]
            for key in customer_ids
        ]
    )
    assert sorted_rows(
        retail.customer_archetypes(spark, folder)
    ) == assign_to_farthest_first_centers(customer_ids, features, 10)


def test_embedding_kcenter(spark, folder):
    points = read_points(folder, "embeddings", 64)
    assert sorted_rows(
        clustering.embedding_kcenter(spark, folder)
    ) == assign_to_farthest_first_centers(points.ids, points.at, 10)


def test_farthest_first(spark, folder):
    points = read_points(folder, "feature_points", 7)
    center_indices = brute_force.farthest_first(points.at, 30)
    expected = [
        (
            rank,
            points.ids[idx],
            brute_force.objective(points.at, points.at[center_indices[: rank + 1]], 0),
        )
        for rank, idx in enumerate(center_indices)
    ]
    assert sorted_rows(clustering.farthest_first(spark, folder)) == expected


def build_coreset_per_group(
    points: brute_force.Points, key_func, coreset_size: int
) -> list[tuple]:
    return [
        (group_key, rank, points.ids[group_indices[idx]], weight, radius)
        for group_key, group_indices in points.groups(key_func).items()
        for rank, (idx, weight, radius) in enumerate(
            zip(*brute_force.shrink(points.at[group_indices], coreset_size))
        )
    ]


def test_farthest_first_per_fleet(spark, folder):
    expected = build_coreset_per_group(
        read_points(folder, "pickups", 2), lambda row: row["fleet"], 10
    )
    assert sorted_rows(clustering.farthest_first_per_fleet(spark, folder)) == expected


def test_update_coreset_store(spark, folder):
    coreset_rows = build_coreset_per_group(
        read_points(folder, "vector_text", 7), lambda row: row["file_name"], 210
    )
    assert sorted_rows(ingest.update_coreset_store(spark, folder)) == [
        coreset_row[:4] for coreset_row in coreset_rows
    ]


def test_weighted_coreset(spark, folder):
    coreset_rows = build_coreset_per_group(
        read_points(folder, "feature_points", 7), lambda row: row["id"] % 16, 210
    )
    expected = [(*coreset_row[:4], idx) for idx, coreset_row in enumerate(coreset_rows)]
    assert sorted_rows(clustering.weighted_coreset(spark, folder)) == expected


def test_merge_coresets(spark, folder):
    points = read_weighted_points(folder)
    weights, union_indices, union_weights = points.column("weight"), [], []
    for batch_indices in points.groups(lambda row: row["batch_id"]).values():
        coreset_indices, coreset_weights, _ = brute_force.shrink(
            points.at[batch_indices], 7, weights[batch_indices]
        )
        union_indices += list(batch_indices[coreset_indices])
        union_weights += coreset_weights
    coreset_indices, coreset_weights, _ = brute_force.shrink(
        points.at[union_indices], 111, union_weights
    )
    expected = [
        (
            rank,
            points.ids[union_indices[idx]],
            coreset_weights[rank],
            len(union_indices),
        )
        for rank, idx in enumerate(coreset_indices)
    ]
    assert sorted_rows(clustering.merge_coresets(spark, folder)) == expected
    assert sum(coreset_weights) == weights.sum()


def test_greedy_cover(spark, folder):
    points = read_weighted_points(folder)
    steps = brute_force.greedy_cover(points.at, points.column("weight"), 10, 250, 750)
    expected = [
        (rank, points.ids[idx], *weights) for rank, (idx, *weights) in enumerate(steps)
    ]
    assert sorted_rows(clustering.greedy_cover(spark, folder)) == expected


def test_weighted_kcenter_outliers(spark, folder):
    points = read_weighted_points(folder)
    center_indices, *search_stats = brute_force.kcenter(
        points.at, points.column("weight"), 9, 200, alpha=2
    )
    expected = [
        (rank, points.ids[idx], *search_stats)
        for rank, idx in enumerate(center_indices)
    ]
    assert sorted_rows(clustering.weighted_kcenter_outliers(spark, folder)) == expected


def test_kcenter_per_batch(spark, folder):
    points = read_weighted_points(folder)
    weights, expected = points.column("weight"), []
    for batch_id, batch_indices in points.groups(lambda row: row["batch_id"]).items():
        for candidate_rule in ("all", "uncovered"):
            solution = brute_force.kcenter(
                points.at[batch_indices],
                weights[batch_indices],
                3,
                3,
                candidates=candidate_rule,
            )
            center_indices = batch_indices[solution.picks]
            center_ids = ",".join(str(points.ids[idx]) for idx in center_indices)
            objective = brute_force.objective(
                points.at[batch_indices], points.at[center_indices], 3
            )
            expected.append(
                (
                    batch_id,
                    candidate_rule,
                    center_ids,
                    solution.final_guess,
                    solution.n_guesses,
                    objective,
                )
            )
    assert sorted_rows(clustering.kcenter_per_batch(spark, folder)) == expected


def test_kcenter_outliers_job(spark, folder):
    points = read_points(folder, "pickup_text", 2)
    center_indices, *search_stats, _ = brute_force.kcenter(points.at, None, 10, 100)
    metrics = (
        len(points.ids),
        *search_stats,
        brute_force.objective(points.at, points.at[center_indices], 100),
    )
    expected = [
        (rank, points.ids[idx], *metrics) for rank, idx in enumerate(center_indices)
    ]
    assert sorted_rows(clustering.kcenter_outliers_job(spark, folder)) == expected


def test_coreset_kcenter_job(spark, folder):
    points = read_points(folder, "vector_text", 7)
    (center_indices, *search_stats, _), coreset_size = brute_force.coreset_kcenter(
        points, 9, 200, 16
    )
    metrics = (
        len(points.ids),
        coreset_size,
        *search_stats,
        brute_force.objective(points.at, points.at[center_indices], 200),
    )
    expected = [
        (rank, points.ids[idx], *metrics) for rank, idx in enumerate(center_indices)
    ]
    assert sorted_rows(clustering.coreset_kcenter_job(spark, folder)) == expected


def test_coreset_best_of_seeds_job(spark, folder):
    points = read_points(folder, "vector_text", 7)
    runs = sorted_rows(clustering.coreset_best_of_seeds_job(spark, folder))
    for _, start_ids, center_ids, objective, _ in runs:
        union_indices, union_weights = [], []
        for bucket, start_idx in enumerate(map(points.ids.index, start_ids)):
            bucket_indices = np.array(
                sorted(
                    range(bucket, len(points.ids), 16), key=lambda idx: idx != start_idx
                )
            )
            coreset_indices, coreset_weights, _ = brute_force.shrink(
                points.at[bucket_indices], 210
            )
            union_indices = [*union_indices, *bucket_indices[coreset_indices]]
            union_weights = union_weights + coreset_weights
            assert bucket_indices[0] == start_idx
        center_indices = np.array(union_indices)[
            brute_force.kcenter(
                points.at[union_indices], union_weights, 9, 200, alpha=2
            ).picks
        ]
        assert len(start_ids) == 16 and center_ids == [
            points.ids[center_idx] for center_idx in center_indices
        ]
        assert objective == brute_force.objective(
            points.at, points.at[center_indices], 200
        )
    assert [run[0] for run in runs] == [1, 2, 3, 4, 5] and len(
        {tuple(run[1]) for run in runs}
    ) == 5
    assert [run for run in runs if run[-1]] == [min(runs, key=lambda run: run[3])]


def test_coreset_kcenter_outliers(spark, folder):
    points = read_points(folder, "feature_points", 7)
    (center_indices, *search_stats), _ = brute_force.coreset_kcenter(points, 9, 200, 16)
    expected = [
        (rank, points.ids[idx], list(points.at[idx]), *search_stats)
        for rank, idx in enumerate(center_indices)
    ]
    assert sorted_rows(clustering.coreset_kcenter_outliers(spark, folder)) == expected


def compute_expected_run_metrics(
    points: brute_force.Points, k: int, z: int, n_buckets: int
) -> tuple:
    (center_indices, *search_stats, _), coreset_size = brute_force.coreset_kcenter(
        points, k, z, n_buckets
    )
    return (
        z,
        n_buckets,
        coreset_size,
        *search_stats,
        len(center_indices),
        brute_force.objective(points.at, points.at[center_indices], z),
    )


def test_kcenter_summary(spark, folder):
    points = read_points(folder, "feature_points", 7)
    assert sorted_rows(clustering.kcenter_summary(spark, folder)) == [
        (len(points.ids), 9, *compute_expected_run_metrics(points, 9, 300, 8))
    ]


def test_coreset_parameter_sweep(spark, folder):
    points = read_points(folder, "feature_points", 7)
    expected = [
        compute_expected_run_metrics(points, 9, z, n_buckets)
        for z in (0, 200, 300)
        for n_buckets in (2, 16)
    ]
    assert sorted_rows(clustering.coreset_parameter_sweep(spark, folder)) == expected


def test_coreset_kcenter_labels(spark, folder):
    points = read_points(folder, "pickups", 2)
    solution, _ = brute_force.coreset_kcenter(points, 10, 100, 16)
    assignments, distances = brute_force.nearest(points.at, points.at[solution.picks])
    is_outlier = np.isin(
        np.arange(len(assignments)), np.argsort(-distances, kind="stable")[:100]
    )
    expected = list(zip(points.ids, assignments, distances, is_outlier))
    assert sorted_rows(clustering.coreset_kcenter_labels(spark, folder)) == expected


def test_coreset_versus_direct(spark, folder):
    points = read_points(folder, "weighted_points", 3)
    solutions_by_method = {
        "coreset": brute_force.coreset_kcenter(points, 10, 100, 16)[0],
        "direct": brute_force.kcenter(points.at, None, 10, 100),
    }
    expected = [
        (
            method,
            len(solution.picks),
            solution.final_guess,
            brute_force.objective(points.at, points.at[solution.picks], 100),
        )
        for method, solution in solutions_by_method.items()
    ]
    assert sorted_rows(clustering.coreset_versus_direct(spark, folder)) == expected
