"""k-means as a baseline for k-center, and trimmed k-means as an outlier-tolerant alternative."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer, require_percent
from footfall.functions.vectors import (
    coordinate_exprs,
    map_coordinates,
    squared_distance_sql,
)
from footfall.operators.approximate import SummaryBlock, search_centers, weighted_cutoff
from footfall.operators.assignment import assign_nearest
from footfall.operators.scoring import flag_outliers
from footfall.plans.ranking import top_rows
from footfall.plans.scratch import materialize_with_count, materialize_with_metrics

# Number of local search passes in trimmed k-means initialization; each tries to swap every seed once.
_SEED_SWAP_PASSES = 3


def kmeans(
    points: DataFrame,
    initial_centers: DataFrame,
    dim: int,
    n_trimmed: int = 0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Run Lloyd's algorithm from any number of ``initial_centers``, ignoring the ``n_trimmed`` farthest points.

    Stops when moving every centroid to the mean of its points would reduce the cost by at most a
    fraction ``tolerance``. Returns the centroids, ranked by their coordinates, each with its
    ``n_points`` and their summed squared distance as ``cost``. An iteration shuffles only partial sums.
    """
    unweighted_points = points.select("point_id", "coords")
    previous_cost = np.inf
    clusters, k = materialize_with_count(
        initial_centers.selectExpr("center_rank", "coords AS mean")
    )
    while True:
        updated_centers = clusters.selectExpr(
            "center_rank AS old_rank", "mean AS coords"
        )
        centroids = top_rows(
            updated_centers, ["coords", "old_rank"], k, "center_rank"
        ).drop("old_rank")
        assigned = assign_nearest(unweighted_points, centroids, dim)
        inliers = (
            flag_outliers(assigned, n_trimmed).filter("NOT is_outlier")
            if n_trimmed
            else assigned
        )
        # Clamping makes the mean of equal values exactly that value.
        mean = map_coordinates(
            "least(greatest(avg({0}), min({0})), max({0}))", "coords", dim
        ).alias("mean")
        totals = F.expr("count(*) AS n_points"), F.expr("sum(squared_distance) AS cost")
        cluster_stats = centroids.join(
            inliers.groupBy("center_rank").agg(mean, *totals), "center_rank", "left"
        )
        clusters, (cost, cost_reduction) = materialize_with_metrics(
            cluster_stats.withColumn("mean", F.coalesce("mean", "coords")).fillna(
                0, ["n_points", "cost"]
            ),
            "sum(cost)",
            f"sum(n_points * {squared_distance_sql(coordinate_exprs('mean', dim), coordinate_exprs('coords', dim))})",
        )
        if not k or cost_reduction <= tolerance * cost or cost >= previous_cost:
            return clusters.select("center_rank", "coords", "n_points", "cost")
        previous_cost = cost


def trimmed_kmeans(
    points: DataFrame, dim: int, k: int, trimmed_percent: int
) -> DataFrame:
    """Run :func:`kmeans` with ``k`` centroids, ignoring the farthest ``trimmed_percent`` percent of the points.

    Standard seeding is sensitive to outliers, so seeds come from k-center with outliers on a summary
    and are then swapped for other summary points when that lowers the trimmed cost. The summary is
    refined at the distance of the highest-cost inliers, so any dense group among them is a candidate.
    """
    require_integer("k", k, 1)
    require_percent("trimmed_percent", trimmed_percent)
    unweighted_points = points.select("point_id", "coords")
    z = unweighted_points.count() * trimmed_percent // 100
    best_clustering = min(
        search_centers(unweighted_points, dim, k, z, _refine_seeds_by_swapping),
        key=lambda clustering: clustering.cost,
    )
    return kmeans(unweighted_points, best_clustering.centers, dim, n_trimmed=z)


def _refine_seeds_by_swapping(block: SummaryBlock, k: int, z: int) -> np.ndarray:
    # Include each summary row's radius in the cost, or scattered outliers would look like a tight cluster.
    squared_dists = (
        np.minimum(np.hypot(block.distance[:, block.point_of_row], block.radii), 1e140)
        ** 2
    )

    def compute_trimmed_cost(seeds: np.ndarray) -> tuple[float, float]:
        row_costs = squared_dists[seeds].min(axis=0)
        cutoff = weighted_cutoff(row_costs, block.weights, z)
        below_cutoff = row_costs < cutoff
        return (
            row_costs[below_cutoff] @ block.weights[below_cutoff]
            + (block.weights[~below_cutoff].sum() - z) * cutoff,
            cutoff,
        )

    seeds = np.resize(block.choose_centers(k, z), k)
    for seed_index in list(range(k))[::-1] * _SEED_SWAP_PASSES:
        cost, cutoff = compute_trimmed_cost(seeds)
        costs_without_seed = squared_dists[np.delete(seeds, seed_index)].min(
            axis=0, initial=cutoff
        )
        candidate_seeds = seeds.copy()
        candidate_seeds[seed_index] = np.einsum(
            "ij,j->i", np.minimum(squared_dists, costs_without_seed), block.weights
        ).argmin()
        if compute_trimmed_cost(candidate_seeds)[0] < cost:
            seeds = candidate_seeds
    return seeds
