"""Weighted coresets (Ceccarello, Pietracaprina and Pucci, 2019).

Each bucket is reduced to the first points of a farthest-first traversal, weighted by the points nearest
to them. k-center is then solved on their union, whose size is independent of the input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.kcenter import KCenterProblem, KCenterSolution, solve
from footfall.operators.points import Sites, with_bucket
from footfall.operators.traversal import farthest_first, reduce_summary
from footfall.plans.bounded import lookup_join
from footfall.plans.ranking import with_row_number
from footfall.plans.scratch import materialize_with_count

# Tolerance for coreset error. It makes the ball and cover radii 5 and 11 times the radius guess.
CORESET_ALPHA = 2


def build_coreset(
    points: DataFrame,
    dim: int,
    points_per_bucket: int,
    n_buckets: int,
    seed: int | None = None,
    n_rows: int | None = None,
) -> Sites:
    """Select weighted representatives from each bucket, with their ``bucket`` and ``pick_rank``.

    ``n_buckets`` affects only the result: a bucket that is too large for one task is sharded. With
    a ``seed``, buckets and their starting points are chosen by hash instead of by id. An existing
    ``bucket`` column is preserved. Passing an upper bound as ``n_rows`` can avoid a count.
    """
    bucketed = (
        points if "bucket" in points.columns else with_bucket(points, n_buckets, seed)
    )
    order = ["point_id"]
    if seed is not None:
        start_ids = bucketed.groupBy("bucket").agg(
            F.expr(f"min_by(point_id, xxhash64({seed}L, point_id)) AS start")
        )
        bucketed = lookup_join(bucketed, *materialize_with_count(start_ids), ["bucket"])
        bucketed = bucketed.withColumn("follows", F.expr("int(point_id != start)"))
        order = ["follows", *order]
    representatives = farthest_first(
        bucketed, dim, points_per_bucket, ["bucket"], order, n_rows
    )
    return Sites.stored(
        representatives.select("bucket", "pick_rank", "point_id", "coords", "weight")
    )


def with_coreset_index(coreset: DataFrame) -> DataFrame:
    """Add a zero-based ``coreset_index``, ordered by ``bucket`` and then ``pick_rank``."""
    return with_row_number(coreset, ["bucket", "pick_rank"], "coreset_index")


def solve_coreset(
    coreset: Sites, dim: int, k: int, z: int, candidates: str = "uncovered"
) -> KCenterSolution:
    """Solve k-center with outliers on the result of :func:`build_coreset`."""
    ordered = coreset.rows.withColumn(
        "turn", F.expr(f"bucket * {coreset.n_rows} + pick_rank")
    )
    return solve(
        ordered,
        dim,
        KCenterProblem(k, z, CORESET_ALPHA, candidates),
        order="turn",
        n_rows=coreset.n_rows,
    )


def coreset_kcenter(
    points: DataFrame, dim: int, k: int, z: int, n_buckets: int, seed: int | None = None
) -> KCenterSolution:
    """Build a coreset of ``k + z + 1`` points per bucket and solve k-center on it."""
    return solve_coreset(
        build_coreset(points, dim, KCenterProblem(k, z).n_witnesses, n_buckets, seed),
        dim,
        k,
        z,
    )


def merge_coresets(
    coresets: DataFrame, dim: int, size: int, by: Sequence[str]
) -> DataFrame:
    """Reduce the union of per-group coresets to ``size`` rows, preserving the total weight.

    Input rows are ordered by group and then ``pick_rank``. ``union_size`` is the input row count.
    """
    union, union_size = materialize_with_count(
        coresets.selectExpr(*by, "pick_rank AS turn", "point_id", "coords", "weight")
    )
    merged = reduce_summary(union, union_size, dim, size, order=[*by, "turn"])
    return merged.selectExpr(
        "pick_rank", "point_id", "coords", "weight", f"{union_size}L AS union_size"
    )
