"""Cluster an unbounded stream of points using a stored, fixed-size summary.

Each micro-batch is summarized in parallel across executors, then merged into the stored summary.
A row's ``cluster_radius`` remains a valid upper bound on its distance to every point it represents.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.arguments import require_integer
from footfall.operators.approximate import select_centers_from_summary, merge_summaries
from footfall.operators.assignment import assign_nearest
from footfall.operators.kcenter import KCenterProblem
from footfall.operators.traversal import farthest_first, summarize
from footfall.sources.store import Commit
from footfall.streaming.monitoring import with_day_column
from footfall.streaming.runner import start_commit_stream, union_with_stored

# The stored summary is this many times larger than the set selected from it, to limit approximation error.
SUMMARY_CAPACITY_FACTOR = 4


def _merge_batch_into_summary(
    batch_df: DataFrame, commit: Commit, dim: int, capacity: int
) -> DataFrame:
    batch_summary = summarize(batch_df, dim, capacity).drop("pick_rank")
    return commit.replace(
        "summary",
        merge_summaries(
            union_with_stored(batch_summary, commit, "summary"), dim, capacity
        ),
    )


def track_coreset(
    points: DataFrame, dim: int, size: int, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ``coreset`` table of at most ``size`` weighted input points that represent the stream."""
    require_integer("size", size, 1)
    capacity = SUMMARY_CAPACITY_FACTOR * size

    def update_coreset(batch_df: DataFrame, commit: Commit) -> None:
        coreset = farthest_first(
            _merge_batch_into_summary(batch_df, commit, dim, capacity),
            dim,
            size,
            n_rows=capacity,
        )
        commit.replace(
            "coreset", coreset.select("point_id", "coords", "weight", "cluster_radius")
        )

    return start_commit_stream(points, root, update_coreset, interval)


def track_centers(
    points: DataFrame, dim: int, k: int, z: int, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ``centers`` table of up to ``k`` centers for the whole stream, allowing ``z`` outliers."""
    capacity = SUMMARY_CAPACITY_FACTOR * KCenterProblem(k, z).n_witnesses

    def update_centers(batch_df: DataFrame, commit: Commit) -> None:
        summary = _merge_batch_into_summary(batch_df, commit, dim, capacity)
        commit.replace(
            "centers", select_centers_from_summary(summary, capacity, dim, k, z)
        )

    return start_commit_stream(points, root, update_centers, interval)


def track_window_centers(
    points: DataFrame,
    dim: int,
    k: int,
    z: int,
    time_column: str,
    days: int,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain centers and outliers over a sliding window of ``days`` calendar days.

    The window ends on the latest plausible day. Each day has its own summary, which accepts
    late-arriving points and is evicted when that day leaves the window. The ``window`` table has one
    row per center and per outlier in the summary, distinguished by ``role``. The total outlier weight
    is at most ``z``, and all other points in the window are within ``objective_bound`` of a center.

    To stop a bad date from emptying the window, points that follow a gap of ``days - 1`` or more
    empty days are buffered in the ``ahead`` table until the stream catches up or they outnumber
    the points before the gap. Points dated after tomorrow are always buffered.
    """
    require_integer("days", days, 1)
    capacity = SUMMARY_CAPACITY_FACTOR * KCenterProblem(k, z).n_witnesses

    def update_window(batch_df: DataFrame, commit: Commit) -> None:
        pending = union_with_stored(batch_df, commit, "ahead")
        day_weights = union_with_stored(
            pending.selectExpr("day", "1L AS weight"), commit, "summary"
        )
        last_day = F.lit(
            _find_latest_plausible_day(day_weights, max(days - 1, 1))
        ).cast("date")
        commit.replace(
            "ahead", pending.filter(last_day.isNull() | (F.col("day") > last_day))
        )
        in_window = F.col("day").between(F.date_sub(last_day, days - 1), last_day)
        batch_summary = farthest_first(
            pending.filter(in_window), dim, capacity, by=["day"]
        ).drop("pick_rank", "cover_radius")
        combined = union_with_stored(batch_summary, commit, "summary").filter(in_window)
        summary = commit.replace(
            "summary", merge_summaries(combined, dim, capacity, by=["day"])
        )
        centers = select_centers_from_summary(summary, days * capacity, dim, k, z)
        commit.replace(
            "window",
            _label_centers_and_outliers(summary, centers, dim).withColumn(
                "last_day", last_day
            ),
        )

    return start_commit_stream(
        with_day_column(points, time_column), root, update_window, interval
    )


def _find_latest_plausible_day(
    day_weights: DataFrame, max_step_days: int
) -> date | None:
    """Return the latest day reachable from the weighted median day in steps of at most ``max_step_days``.

    Only one row per day is collected, so the valid date range bounds the data sent to the driver.
    """
    totals = sorted(
        day_weights.filter("day BETWEEN DATE '0001-01-01' AND current_date() + 1")
        .groupBy("day")
        .sum()
        .collect()
    )
    last_day = None
    weight_to_median = sum(weight for _, weight in totals) / 2
    for day, weight in totals:
        if weight_to_median <= 0 and (day - last_day).days > max_step_days:
            break
        last_day = day
        weight_to_median = weight_to_median - weight
    return last_day


def _label_centers_and_outliers(
    summary: DataFrame, centers: DataFrame, dim: int
) -> DataFrame:
    bounds = centers.select("center_rank", "objective_bound")
    assigned = assign_nearest(summary, centers, dim).join(bounds, "center_rank")
    is_outlier = F.expr("distance + cluster_radius > objective_bound")
    inlier_weights = (
        assigned.filter(~is_outlier)
        .groupBy("center_rank")
        .agg(F.expr("sum(weight) AS weight"))
    )
    weighted_centers = centers.join(inlier_weights, "center_rank", "left").fillna(
        {"weight": 0}
    )
    return weighted_centers.selectExpr("'center' AS role", "*", "0D AS distance").union(
        assigned.filter(is_outlier).selectExpr(
            "'outlier' AS role", *weighted_centers.columns, "distance"
        )
    )
