"""Assign points to their nearest center, breaking ties by the lowest ``center_rank``.

The query plan depends on the number of centers. Small sets are inlined in a generated expression,
and larger sets up to a size limit are searched in an Arrow UDF; neither shuffles the points. Above
that limit, the two tables are joined.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.arguments import require_non_negative
from footfall.functions.arrays import to_matrix
from footfall.functions.reuse import pushdown_barrier
from footfall.functions.searches import CenterIndex
from footfall.functions.vectors import (
    coordinate_column_names,
    coordinate_literals,
    flatten_coordinates,
    squared_distance_sql,
)
from footfall.operators.neighbours import nearest_center_join
from footfall.operators.points import with_default_weights
from footfall.plans.bounded import collect_if_small, create_local_df

# Up to this many coordinates, the generated method stays small enough for the JIT compiler.
INLINED_COORDINATES = 80
# Up to this many coordinates, centers are sent to every task.
SHIPPED_COORDINATES = 1_000_000


def create_center_table(spark: SparkSession, locations) -> DataFrame:
    """Create a center table from ``locations``, ranked in input order."""
    rows = [
        (rank, [float(value) for value in location])
        for rank, location in enumerate(locations)
    ]
    return create_local_df(spark, rows, "center_rank bigint, coords array<double>")


def collect_centers(centers: DataFrame, dim: int) -> pa.Table | None:
    """Collect the centers in rank order, or return ``None`` if there are too many to send to every task."""
    center_table = collect_if_small(centers, SHIPPED_COORDINATES // dim)
    return None if center_table is None else center_table.sort_by("center_rank")


def assign_nearest(
    points: DataFrame,
    centers: DataFrame,
    dim: int,
    runner_up: bool = False,
    keep_unassigned: bool = False,
) -> DataFrame:
    """Add each point's nearest ``center_rank``, and the ``squared_distance`` and ``distance`` to it.

    ``runner_up`` adds ``runner_up_squared`` for the second-nearest center, or null if there is none. If
    ``centers`` is empty, so is the result, unless ``keep_unassigned`` retains the points with nulls.
    """
    center_table = collect_centers(centers.select("center_rank", "coords"), dim)
    if center_table is None:
        assigned = nearest_center_join(points, centers, dim, runner_up)
    elif not center_table.num_rows:
        assigned = points.filter(F.lit(keep_unassigned)).selectExpr(
            "*",
            "bigint(NULL) AS center_rank",
            "double(NULL) AS squared_distance",
            "double(NULL) AS runner_up_squared",
        )
    else:
        ranks = center_table["center_rank"].to_numpy()
        locations = to_matrix(center_table["coords"], dim)
        if locations.size <= INLINED_COORDINATES:
            assigned = _assign_with_sql(points, ranks, locations)
        else:
            assigned = _assign_with_udf(points, ranks, locations, runner_up)
    return assigned.selectExpr(
        *(f"`{name}`" for name in points.columns),
        "center_rank",
        "squared_distance",
        "sqrt(squared_distance) AS distance",
        *(["runner_up_squared"] if runner_up else []),
    )


def _assign_with_sql(
    points: DataFrame, ranks: np.ndarray, locations: np.ndarray
) -> DataFrame:
    dim = locations.shape[1]
    coord_cols = coordinate_column_names("coords", dim)
    sq_distance_cols = [f"_square{index}" for index in range(len(ranks))]
    sq_distance_exprs = [
        f"{squared_distance_sql(coord_cols, coordinate_literals(location))} AS {column}"
        for location, column in zip(locations, sq_distance_cols)
    ]
    when_clauses = " ".join(
        f"WHEN {column} THEN {rank}L" for column, rank in zip(sq_distance_cols, ranks)
    )
    runner_up_args = ", ".join(
        f"if(center_rank = {rank}L, NULL, {column})"
        for column, rank in zip(sq_distance_cols, ranks)
    )
    return (
        points.selectExpr("*", *flatten_coordinates("coords", dim))
        .selectExpr("*", *sq_distance_exprs)
        .withColumn(
            "squared_distance",
            pushdown_barrier(
                F.expr(f"least({', '.join(sq_distance_cols)}, double('inf'))")
            ),
        )
        .selectExpr(
            "*",
            f"CASE squared_distance {when_clauses} ELSE {ranks[0]}L END AS center_rank",
        )
        .selectExpr("*", f"least({runner_up_args}, NULL) AS runner_up_squared")
    )


def _assign_with_udf(
    points: DataFrame, ranks: np.ndarray, locations: np.ndarray, runner_up: bool
) -> DataFrame:
    dim = locations.shape[1]
    center_index = CenterIndex(locations)

    @F.arrow_udf(
        "center_rank bigint, squared_distance double, runner_up_squared double"
    )
    def find_nearest(coords: pa.Array) -> pa.Array:
        indices, nearest_squared, runner_up_squared = center_index.nearest(
            to_matrix(coords, dim), runner_up
        )
        fields = [
            pa.array(ranks[indices], pa.int64()),
            nearest_squared,
            pa.array(runner_up_squared, mask=np.full(len(indices), len(ranks) == 1)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["center_rank", "squared_distance", "runner_up_squared"]
        )

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for a downstream filter.
    return points.withColumn(
        "_nearest", find_nearest.asNondeterministic()("coords")
    ).select("*", "_nearest.*")


def uncovered_points(
    points: DataFrame, centers: DataFrame, dim: int, radius: float
) -> DataFrame:
    """Return the points that are more than ``radius`` from every center."""
    require_non_negative("radius", radius)
    assigned = assign_nearest(points, centers, dim, keep_unassigned=True)
    return assigned.filter(F.coalesce(F.col("distance") > radius, F.lit(True))).select(
        *points.columns
    )


def center_weights(points: DataFrame, centers: DataFrame, dim: int) -> DataFrame:
    """Add each center's total assigned ``weight`` (0 for an empty cluster) and its ``cluster_radius``."""
    cluster_stats = (
        assign_nearest(with_default_weights(points), centers, dim)
        .groupBy("center_rank")
        .agg(F.expr("sum(weight) AS weight"), F.expr("max(distance) AS cluster_radius"))
    )
    return centers.join(cluster_stats, "center_rank", "left").fillna({"weight": 0})
