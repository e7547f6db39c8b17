"""Clustering queries: farthest-first traversal, coresets, k-center with outliers and k-means baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.kcenter import (
    Run,
    run_best_of_seeds_job,
    run_coreset_job,
    run_kcenter_job,
    sweep_coreset_parameters,
)
from footfall.jobs.outliers import score_point_files, train_outlier_model
from footfall.operators import (
    approximate,
    coresets,
    greedy,
    means,
    scoring,
    selection,
    traversal,
)
from footfall.operators.assignment import assign_nearest, center_weights
from footfall.operators.guesses import initial_radii
from footfall.operators.kcenter import KCenterProblem, solve, solve_per_group
from footfall.operators.points import filter_valid_points
from footfall.operators.separation import separated_centers
from footfall.plans.scratch import new_scratch_path
from footfall.queries import inputs
from footfall.queries.inputs import (
    EMBEDDING_DIM,
    FEATURE_DIM,
    LINE_TABLE_OPTIONS,
    PICKUP_DIM,
    PICKUPS_SQL,
    WEIGHTED_DIM,
    squared_distance_sql,
)
from footfall.sources.tables import read_table, table_path, write_table

_SEARCH_COLUMNS = ("initial_guess", "final_guess", "n_guesses")


def kcenter_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-center directly on all points in the raw pickup files, with up to 10 centers and 100 outliers."""
    path = table_path(folder, "pickup_text")
    centers = run_kcenter_job(
        spark, path, k=10, z=100, options=LINE_TABLE_OPTIONS, dim=PICKUP_DIM
    )
    return centers.select(
        "center_rank", "line_id", "n_points", *_SEARCH_COLUMNS, "objective"
    )


def coreset_kcenter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run coreset k-center on the raw vector files, with up to 9 centers, 200 outliers and 16 buckets."""
    path = table_path(folder, "vector_text")
    centers = run_coreset_job(
        spark,
        path,
        k=9,
        z=200,
        n_buckets=16,
        options=LINE_TABLE_OPTIONS,
        dim=FEATURE_DIM,
    )
    return centers.select(
        "center_rank",
        "line_id",
        "n_points",
        "coreset_size",
        *_SEARCH_COLUMNS,
        "objective",
    )


def coreset_best_of_seeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run coreset k-center on the raw vector files with five random seeds and identify the best run."""
    path = table_path(folder, "vector_text")
    return run_best_of_seeds_job(
        spark,
        path,
        9,
        200,
        16,
        range(1, 6),
        options=LINE_TABLE_OPTIONS,
        dim=FEATURE_DIM,
    )


_HALF_MIN_DISTANCE_SQL = f"""
    SELECT fleet, sqrt(min({squared_distance_sql("a", "b", PICKUP_DIM)})) / 2 AS guess
    FROM earliest a JOIN earliest b USING (fleet, merged) WHERE a.point_id < b.point_id"""
INITIAL_RADII_SQL = f"""
    WITH earliest AS (
        SELECT * FROM (SELECT fleet, point_id, coords, false AS merged FROM {PICKUPS_SQL}
                       UNION ALL SELECT fleet, min(point_id), coords, true FROM {PICKUPS_SQL} GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY fleet, merged ORDER BY point_id) <= 111)
    SELECT fleet, n_points, coalesce(plain.guess, 0) AS initial_guess, merged.guess AS fallback_guess
    FROM (SELECT fleet, count(*) AS n_points FROM {PICKUPS_SQL} WHERE fleet IS NOT NULL GROUP BY 1)
    LEFT JOIN ({_HALF_MIN_DISTANCE_SQL} AND NOT merged GROUP BY 1) plain USING (fleet)
    LEFT JOIN ({_HALF_MIN_DISTANCE_SQL} AND merged GROUP BY 1) merged USING (fleet)"""


def initial_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fleet's initial radius for 10 centers and 100 outliers, with a fallback in case it is 0."""
    return initial_radii(
        inputs.read_pickups(spark, folder), PICKUP_DIM, k=10, z=100, by=["fleet"]
    )


def farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Select 30 farthest-first centers from the feature vectors, with the covering radius after each step."""
    centers = traversal.farthest_first(
        inputs.features(spark, folder), FEATURE_DIM, n_picks=30
    )
    return centers.selectExpr("pick_rank AS center_rank", "point_id", "cover_radius")


def embedding_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to the nearest of 10 farthest-first centers."""
    embeddings = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id AS point_id", "CAST(embedding AS ARRAY<DOUBLE>) AS coords"
    )
    assignments = traversal.cluster_around_picks(
        filter_valid_points(embeddings, EMBEDDING_DIM), EMBEDDING_DIM, k=10
    )
    return assignments.withColumnRenamed("point_id", "vec_id")


def farthest_first_per_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 farthest-first centers per fleet, with the size and radius of each cluster."""
    centers = traversal.farthest_first(
        inputs.read_pickups(spark, folder), PICKUP_DIM, n_picks=10, by=["fleet"]
    )
    return centers.selectExpr(
        "fleet", "pick_rank AS center_rank", "point_id", "weight", "cluster_radius"
    )


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Write a feature vector coreset for 9 centers and 200 outliers, using 210 points from each of 16 buckets."""
    coreset = coresets.build_coreset(
        inputs.features(spark, folder), FEATURE_DIM, 210, n_buckets=16
    )
    return write_table(
        coresets.with_coreset_index(coreset.rows), new_scratch_path(spark, "coreset")
    ).drop("coords")


def merge_coresets(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 7-point coreset per weighted batch and merge them into one 111-point coreset."""
    batches = traversal.farthest_first(
        inputs.weighted_points(spark, folder), WEIGHTED_DIM, 7, by=["batch_id"]
    )
    return coresets.merge_coresets(
        batches, WEIGHTED_DIM, size=111, by=["batch_id"]
    ).drop("coords")


def cover_at_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to its nearest center; centers cover all pickups within 0.01025 and are over 0.01025 apart."""
    pickups = inputs.read_pickups(spark, folder)
    centers = separated_centers(pickups, PICKUP_DIM, radius=0.01025).toDF(
        "center_rank", "coords"
    )
    return assign_nearest(pickups, centers, PICKUP_DIM).selectExpr(
        "point_id", "center_rank AS center_id", "distance"
    )


def greedy_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select up to 10 centers by uncovered ball weight at radius 250 and report the remaining weight."""
    return greedy.greedy_cover(
        inputs.weighted_points(spark, folder), WEIGHTED_DIM, k=10, radius=250
    ).drop("coords")


def weighted_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Solve k-center on all weighted points, with up to 9 centers and an uncovered weight of at most 200."""
    solution = solve(
        inputs.weighted_points(spark, folder),
        WEIGHTED_DIM,
        KCenterProblem(k=9, z=200, alpha=2),
    )
    return solution.table(spark).drop("coords")


def kcenter_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Solve k-center per batch with 3 centers and 3 outliers, under both candidate selection rules."""
    problems = [
        KCenterProblem(k=3, z=3, candidates=rule) for rule in greedy.CANDIDATE_RULES
    ]
    solutions = solve_per_group(
        inputs.weighted_points(spark, folder), WEIGHTED_DIM, problems, by=["batch_id"]
    )
    center_ids_expr = "array_join(CAST(center_ids AS ARRAY<STRING>), ',') AS center_ids"
    return solutions.selectExpr(
        "batch_id",
        "candidates",
        center_ids_expr,
        "final_guess",
        "n_guesses",
        "objective",
    )


def coreset_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Run coreset k-center on the feature vectors, with up to 9 centers, 200 outliers and 16 buckets."""
    solution = coresets.coreset_kcenter(
        inputs.features(spark, folder), FEATURE_DIM, k=9, z=200, n_buckets=16
    )
    return solution.table(spark)


def kcenter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of a coreset run on the feature vectors with 9 centers and 300 outliers."""
    run = Run(k=9, z=300, n_buckets=8).cluster(
        inputs.features(spark, folder), FEATURE_DIM
    )
    return run.summary(spark).drop("seconds")


def coreset_kcenter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each pickup to the nearest of 10 coreset-based centers and flag the 100 outliers."""
    pickups = inputs.read_pickups(spark, folder)
    solution = coresets.coreset_kcenter(pickups, PICKUP_DIM, k=10, z=100, n_buckets=16)
    assignments = scoring.flag_outliers(
        assign_nearest(pickups, solution.centers(spark), PICKUP_DIM), z=100
    )
    return assignments.select("point_id", "center_rank", "distance", "is_outlier")


def coreset_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run coreset k-center with 9 centers over a grid of outlier budgets and bucket counts."""
    features = inputs.features(spark, folder)
    output_dir = new_scratch_path(spark, "sweep")
    runs = sweep_coreset_parameters(
        features, FEATURE_DIM, 9, (0, 200, 300), (2, 16), output_dir
    )
    return runs.select(
        "z", "n_buckets", "coreset_size", *_SEARCH_COLUMNS, "n_centers", "objective"
    )


def coreset_versus_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the objectives of direct and coreset k-center, both with 10 centers and 100 outliers."""
    points = inputs.read_batch_points(spark, folder)
    direct, coreset = (
        Run(10, 100, n_buckets).cluster(points, WEIGHTED_DIM).summary(spark)
        for n_buckets in (None, 16)
    )
    method_expr = "if(n_buckets IS NULL, 'direct', 'coreset') AS method"
    return direct.union(coreset).selectExpr(
        method_expr, "n_centers", "final_guess", "objective"
    )


def approx_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Select 500 centers covering all pickups in a single scan, then compute their exact weights and radii."""
    pickups = inputs.read_pickups(spark, folder)
    centers = approximate.select_covering_centers(pickups, PICKUP_DIM, k=500)
    return center_weights(pickups, centers, PICKUP_DIM).drop("coords")


def approx_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 9 centers from the feature vectors, allowing 1% outliers, and compute the exact objective."""
    features = inputs.features(spark, folder)
    return approximate.kcenter_with_outlier_percent(
        features, FEATURE_DIM, k=9, outlier_percent=1
    ).drop("coords")


def outlier_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save an outlier model on the feature vectors, then score the raw vector files with it."""
    model_path = new_scratch_path(spark, "outlier-model")
    train_outlier_model(
        inputs.features(spark, folder), FEATURE_DIM, k=9, z=200, path=model_path
    )
    return score_point_files(
        spark, model_path, table_path(folder, "vector_text"), LINE_TABLE_OPTIONS
    )


def kmeans_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-means centroids initialized from the current plan, with their k-center objective for 100 outliers."""
    pickups = inputs.read_pickups(spark, folder)
    seeds = (
        inputs.read_plan(spark, folder, "current")
        .groupBy("coords")
        .agg(F.expr("min(center_rank) AS center_rank"))
    )
    centroids = means.kmeans(pickups, seeds, PICKUP_DIM)
    objective = scoring.objective(assign_nearest(pickups, centroids, PICKUP_DIM), z=100)
    summary = centroids.selectExpr(
        "center_rank",
        "coords[0] AS latitude",
        "coords[1] AS longitude",
        "n_points",
        "cost",
    )
    return summary.withColumn("objective", F.lit(objective).cast("double"))


def trimmed_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Run trimmed k-means on the feature vectors with 9 centroids, excluding the farthest 1% of points."""
    centroids = means.trimmed_kmeans(
        inputs.features(spark, folder), FEATURE_DIM, k=9, trimmed_percent=1
    )
    return centroids.toDF("center_rank", "centroid", "n_kept", "cost")


def choose_k_and_z(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the center and outlier counts for the feature vectors and return them with the selected centers."""
    return selection.choose_k_and_z(inputs.features(spark, folder), FEATURE_DIM)
