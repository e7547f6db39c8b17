"""Monitor a point stream against a fixed set of centers, without reprocessing earlier input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.arguments import require_integer, require_non_negative
from footfall.operators.assignment import assign_nearest
from footfall.operators.scoring import outlier_sort_order
from footfall.plans.ranking import top_rows
from footfall.sources.points import parse_points
from footfall.sources.quarantine import select_valid_rows, select_rejected_lines
from footfall.sources.store import Commit
from footfall.streaming.runner import start_commit_stream, union_with_stored


def emit_outlier_alerts(
    lines: DataFrame,
    centers: DataFrame,
    dim: int,
    radius: float,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row to the ``alerts`` table for each point farther than ``radius`` from every center."""
    require_non_negative("radius", radius)

    def append_alerts(batch: DataFrame, commit: Commit) -> None:
        commit.append("quarantine", select_rejected_lines(batch))
        outliers = assign_nearest(select_valid_rows(batch), centers, dim).filter(
            F.col("distance") > radius
        )
        commit.append("alerts", outliers.drop("squared_distance"))

    return start_commit_stream(parse_points(lines, dim), root, append_alerts, every)


def track_center_load(
    points: DataFrame,
    centers: DataFrame,
    dim: int,
    time_column: str,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each center's ``weight`` and ``cluster_radius`` per ``day`` in the ``load`` table.

    Counts are merged by sum and radii by max, so a point updates its day no matter how late it arrives.
    """
    key_columns = ["day", "center_rank"]

    def upsert_daily_load(batch: DataFrame, commit: Commit) -> None:
        daily_load = (
            assign_nearest(batch, centers, dim)
            .groupBy(*key_columns)
            .agg(
                F.expr("count(*) AS weight"), F.expr("max(distance) AS cluster_radius")
            )
        )
        if "load" in commit.store:
            previous_load = commit.store.read("load").toDF(
                *key_columns, "weight_before", "radius_before"
            )
            daily_load = daily_load.join(previous_load, key_columns, "left").selectExpr(
                *key_columns,
                "weight + coalesce(weight_before, 0) AS weight",
                "greatest(cluster_radius, radius_before) AS cluster_radius",
            )
        commit.upsert("load", daily_load, key_columns)

    return start_commit_stream(
        with_day_column(points, time_column), root, upsert_daily_load, every
    )


def track_farthest_points(
    points: DataFrame,
    centers: DataFrame,
    dim: int,
    z: int,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``farthest`` table: the ``z`` outliers, followed by the point that determines the objective."""
    require_integer("z", z, 0)

    def update_farthest_points(batch: DataFrame, commit: Commit) -> None:
        batch_distances = assign_nearest(batch, centers, dim).select(
            "point_id", "distance"
        )
        ranked = top_rows(
            union_with_stored(batch_distances, commit, "farthest"),
            outlier_sort_order(),
            z + 1,
            "distance_rank",
        )
        commit.replace(
            "farthest", ranked.select("distance_rank", "point_id", "distance")
        )

    return start_commit_stream(
        points.select("point_id", "coords"), root, update_farthest_points, every
    )


def with_day_column(points: DataFrame, time_column: str) -> DataFrame:
    """Return ``(point_id, coords, day)`` for points with a non-null timestamp."""
    return points.select(
        "point_id", "coords", F.to_date(time_column).alias("day")
    ).filter("day IS NOT NULL")
