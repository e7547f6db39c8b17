"""Helpers for preparing point tables.

A point table has a unique ``point_id``, whose order breaks all ties, and ``coords`` of ``dim``
finite doubles. A weighted point table adds a positive integer ``weight``. A center table has a
unique ``center_rank`` in place of the id.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.functions.vectors import (
    coordinate_column_names,
    flatten_coordinates,
    is_valid_point,
    map_coordinates,
)
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import materialize_with_metrics

_COUNT_AND_WEIGHT_AGGS = ("count(*)", "coalesce(sum(weight), 0)")


def filter_valid_points(points: DataFrame, dim: int) -> DataFrame:
    """Keep the rows whose ``coords`` are exactly ``dim`` finite numbers."""
    return points.filter(is_valid_point("coords", dim))


def with_unit_weights(points: DataFrame) -> DataFrame:
    """Set every point's weight to 1, overwriting any existing weight."""
    return points.withColumn("weight", F.expr("1L"))


def with_default_weights(points: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 if the column is missing."""
    return points if "weight" in points.columns else with_unit_weights(points)


def merge_locations(points: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points by location, returning the lowest ``point_id``, total ``weight`` and ``n_points``.

    Duplicates are aggregated before the shuffle, so a heavily skewed location costs one row per task.
    """
    coord_columns = coordinate_column_names("coords", dim)
    return (
        with_default_weights(points)
        .selectExpr(*by, "point_id", "weight", *flatten_coordinates("coords", dim))
        .groupBy(*by, *coord_columns)
        .agg(
            F.expr("min(point_id) AS point_id"),
            F.expr("sum(weight) AS weight"),
            F.expr("count(*) AS n_points"),
        )
        .selectExpr(
            *by,
            "point_id",
            f"array({', '.join(coord_columns)}) AS coords",
            "weight",
            "n_points",
        )
    )


def earliest_point_aggs(dim: int) -> list[Column]:
    """Return aggregates for the ``point_id`` and ``coords`` of each group's lowest-id point."""
    return [
        F.expr("min(point_id) AS point_id"),
        map_coordinates("min_by({}, point_id)", "coords", dim).alias("coords"),
    ]


def with_bucket(
    points: DataFrame, n_buckets: int, seed: int | None = None
) -> DataFrame:
    """Add a zero-based ``bucket``: the id, or its hash if ``seed`` is given, modulo ``n_buckets``."""
    require_integer("n_buckets", n_buckets, 1)
    bucket_key = "bigint(point_id)" if seed is None else f"xxhash64(point_id, {seed})"
    return points.withColumn("bucket", F.expr(f"pmod({bucket_key}, {n_buckets})"))


class Sites(NamedTuple):
    """A checkpointed table of weighted points, with its row count and total weight."""

    rows: DataFrame
    n_rows: int
    weight: int

    @classmethod
    def stored(cls, points: DataFrame) -> "Sites":
        """Checkpoint weighted points without deduplicating them."""
        checkpointed, metrics = materialize_with_metrics(
            points, *_COUNT_AND_WEIGHT_AGGS
        )
        return cls(checkpointed, *metrics)

    @classmethod
    def counted(cls, points: DataFrame) -> "Sites":
        """Compute the row count and total weight for a subset of already checkpointed sites."""
        return cls(points, *points.selectExpr(*_COUNT_AND_WEIGHT_AGGS).first())

    @classmethod
    def merged(cls, points: DataFrame, dim: int, by: Sequence[str] = ()) -> "Sites":
        """Deduplicate by location and checkpoint. Keeps the lowest id, which would win every tie anyway."""
        deduplicated = merge_locations(points, dim, by).drop("n_points")
        return cls.stored(
            deduplicated.repartition(parallelism(deduplicated), "point_id")
        )
