"""Jobs that use centers to write cluster assignments, remove outliers, and train and apply an outlier model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.loading import ingest_points
from footfall.jobs.options import JobOptions
from footfall.operators.approximate import select_robust_centers
from footfall.operators.assignment import assign_nearest
from footfall.operators.scoring import flag_outliers, objective
from footfall.sources.tables import write_table

_MODEL_SCHEMA = (
    "center_rank bigint, point_id bigint, coords array<double>, threshold double"
)


def write_clusters(
    points_df: DataFrame, centers_df: DataFrame, dim: int, path: str
) -> DataFrame:
    """Write the points partitioned by nearest center, and return the written table.

    Each task writes its own files in each partition, so a large cluster needs no shuffle.
    """
    assigned_df = assign_nearest(points_df, centers_df, dim).drop("squared_distance")
    return write_table(assigned_df, path, partition_by=["center_rank"])


def write_trimmed(
    points_df: DataFrame, centers_df: DataFrame, dim: int, z: int, path: str
) -> DataFrame:
    """Write the ``z`` farthest points to the ``status=outlier`` partition and the rest to ``status=kept``.

    Returns the inliers from the written table.
    """
    flagged_df = flag_outliers(assign_nearest(points_df, centers_df, dim), z)
    labelled_df = flagged_df.withColumn(
        "status", F.expr("if(is_outlier, 'outlier', 'kept')")
    )
    written_df = write_table(
        labelled_df.drop("squared_distance", "is_outlier"),
        path,
        partition_by=["status"],
    )
    return written_df.filter("status = 'kept'").drop("status")


def train_outlier_model(
    points_df: DataFrame, dim: int, k: int, z: int, path: str
) -> None:
    """Fit and save up to ``k`` centers and a distance threshold that at most ``z`` training points exceed."""
    centers_df = select_robust_centers(
        points_df.select("point_id", "coords"), dim, k, z
    ).drop("objective_bound")
    threshold = objective(assign_nearest(points_df, centers_df, dim), z) or 0.0
    centers_df.withColumn("threshold", F.lit(threshold)).coalesce(1).write.parquet(path)


def read_outlier_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved outlier model, with one row per center."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def score_point_files(
    spark: SparkSession, model_path: str, path: str, options: JobOptions = JobOptions()
) -> DataFrame:
    """Score new point files with a saved model, and write ``scores`` and ``quarantine``.

    Returns the model's centers with the number of scored and flagged points for each.
    """
    output_dir = options.folder(spark, "scores")
    model_df = read_outlier_model(spark, model_path)
    dim, threshold = model_df.select(F.size("coords"), "threshold").first() or (
        None,
        0.0,
    )
    points_df, dim, _ = ingest_points(spark, path, dim, output_dir, options)
    flagged_df = assign_nearest(points_df, model_df, dim).withColumn(
        "is_flagged", F.col("distance") > threshold
    )
    scores_df = flagged_df.selectExpr(
        "point_id AS line_id", "center_rank", "distance", "is_flagged"
    )
    counts_df = (
        write_table(scores_df, f"{output_dir}/scores")
        .groupBy("center_rank")
        .agg(
            F.expr("count(*) AS n_scored"), F.expr("count_if(is_flagged) AS n_flagged")
        )
    )
    return (
        model_df.drop("coords")
        .join(counts_df, "center_rank", "left")
        .fillna(0, ["n_scored", "n_flagged"])
    )
