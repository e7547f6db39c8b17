"""Weighted radius queries for neighborhoods too large to enumerate pairwise.

Probes and weighted targets are bounding boxes from ``low`` to ``high``; a point is a zero-width box.
A target entirely inside or outside the search radius of many probes is resolved for all of them at
once, so the cost scales with the boundary of each neighborhood rather than with its volume.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import rebatch, to_matrix, with_columns
from footfall.functions.curves import curve_sort_key
from footfall.functions.grid import join_key_names, explode_neighbor_keys, with_cell_key
from footfall.functions.searches import Boxes, sum_weights_within_radius
from footfall.functions.vectors import (
    coordinate_exprs,
    bounding_box,
    min_squared_box_distance_sql,
    double_literal,
    map_coordinates,
)
from footfall.plans.bounded import fits_broadcast, lookup_join
from footfall.plans.parallel import apply_in_arrow
from footfall.plans.ranking import with_row_number
from footfall.plans.scratch import materialize, materialize_with_count
from footfall.plans.skew import tiled_cogroup, tiled_join

# Number of probes, and of targets, that a task compares at a time.
BLOCK_ROWS = 50_000
# Cells per block of targets. When both sides are shuffled, targets are aggregated or replicated by cell.
_CELLS_PER_BLOCK = 100
# Width, in radii, of the grid tiles used as join keys between blocks and cells.
_RADII_PER_TILE = 16

_PROBE_COLUMNS = ["point_id", "coords", "low", "high"]
_WEIGHT_BOUNDS_SCHEMA = "point_id bigint, coords array<double>, low array<double>, high array<double>, least bigint, most bigint"


def as_boxes(points: DataFrame) -> DataFrame:
    """Convert points to zero-width bounding boxes."""
    return points.selectExpr("*", "coords AS low", "coords AS high")


def compute_weight_bounds(
    probes: DataFrame,
    n_probes: int,
    targets: DataFrame,
    dim: int,
    radius: float,
    width: float = 0.0,
) -> DataFrame:
    """Bound the total target ``weight`` within ``radius`` of each probe, omitting probes with none.

    ``least`` sums the targets entirely within the radius of the probe's ``coords``, and ``most`` those
    that come within the radius of any point in its box. ``width`` is the maximum side length of any box;
    at 0 the bounds are equal. Small probe sets are broadcast; otherwise both sides are spatially partitioned.
    """
    probes = probes.select(*_PROBE_COLUMNS)
    targets = targets.select("low", "high", "weight")

    def to_boxes(block: pa.Table) -> Boxes:
        return Boxes(to_matrix(block["low"], dim), to_matrix(block["high"], dim))

    def compute_block_bounds(probe_block: pa.Table, target_block: pa.Table) -> pa.Table:
        probe_coords = to_matrix(probe_block["coords"], dim) if width else None
        lower, upper = sum_weights_within_radius(
            probe_coords,
            to_boxes(probe_block),
            to_boxes(target_block),
            target_block["weight"].to_numpy(),
            radius,
        )
        return with_columns(
            probe_block.select(_PROBE_COLUMNS), least=lower, most=upper
        ).filter(upper > 0)

    if n_probes <= BLOCK_ROWS and fits_broadcast(n_probes, 1 + 3 * dim):
        probe_table = probes.toArrow()

        def compute_partition_bounds(batches):
            for block in rebatch(batches, BLOCK_ROWS):
                yield from compute_block_bounds(probe_table, block).to_batches()

        partial_sums = targets.mapInArrow(
            compute_partition_bounds, _WEIGHT_BOUNDS_SCHEMA
        )
    else:
        probe_blocks, boundary_targets, interior_sums = _partition_by_bounding_box(
            probes, targets, dim, radius, width
        )
        boundary_sums = apply_in_arrow(
            tiled_cogroup(probe_blocks, boundary_targets, ["block"], 4 * BLOCK_ROWS),
            compute_block_bounds,
            _WEIGHT_BOUNDS_SCHEMA,
        )
        partial_sums = boundary_sums.unionByName(interior_sums)
    return partial_sums.groupBy("point_id").agg(
        *(
            map_coordinates("first({})", name, dim).alias(name)
            for name in ("coords", "low", "high")
        ),
        F.expr("sum(least) AS least"),
        F.expr("sum(most) AS most"),
    )


def _partition_by_bounding_box(
    probes: DataFrame, targets: DataFrame, dim: int, radius: float, width: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Spatially partition probes into blocks and targets into cells, comparing only their bounding boxes.

    Returns the probes with their ``block``, the targets in cells on each block's search boundary, and
    each probe's total weight from cells entirely within the radius, whose rows need no replication.
    """
    tile_size = double_literal(_RADII_PER_TILE * radius)
    tile_keys = join_key_names(dim)

    def assign_spatial_buckets(df: DataFrame, bucket_size: int, name: str) -> DataFrame:
        keyed = materialize(df.withColumn("key", curve_sort_key("low", dim)))
        indexed = with_cell_key(
            with_row_number(keyed, ["key"], "place"), "low", dim, tile_size
        )
        return indexed.selectExpr(
            *df.columns,
            f"struct(place div {bucket_size} AS run, {', '.join(tile_keys)}) AS {name}",
        )

    probes = assign_spatial_buckets(probes, BLOCK_ROWS, "part")
    targets = assign_spatial_buckets(
        targets, -(-BLOCK_ROWS // _CELLS_PER_BLOCK), "cell"
    )
    probe_buckets = probes.groupBy("part").agg(*bounding_box("low", "high", dim))
    probe_buckets = materialize(
        probe_buckets.selectExpr(
            "part", "part.*", "low AS part_low", "high AS part_high"
        )
    )
    cells = materialize(
        targets.groupBy("cell").agg(
            *bounding_box("low", "high", dim), F.expr("sum(weight) AS total")
        )
    )
    extent = f"least(array_max(zip_with(high, low, (a, b) -> a - b)), {tile_size})"
    exploded_cells = explode_neighbor_keys(
        cells,
        "low",
        dim,
        tile_size,
        f"({extent} + {double_literal(radius + 2.5 * width)})",
    )

    probe_box = (coordinate_exprs("part_low", dim), coordinate_exprs("part_high", dim))
    cell_box = (coordinate_exprs("low", dim), coordinate_exprs("high", dim))
    on_boundary = f"sqrt({min_squared_box_distance_sql(probe_box[::-1], cell_box[::-1])}) > {double_literal(radius)}"
    matches, n_matches = materialize_with_count(
        tiled_join(probe_buckets, exploded_cells, tile_keys)
        .filter(
            f"sqrt({min_squared_box_distance_sql(probe_box, cell_box)}) <= {double_literal(radius)}"
        )
        .selectExpr(
            "part",
            "cell",
            "total",
            f"any({on_boundary}) OVER (PARTITION BY run, cell) AS is_sent",
        )
    )
    boundary_cells = (
        matches.filter("is_sent").selectExpr("cell", "part.run AS block").distinct()
    )
    interior_weights = (
        matches.filter("NOT is_sent").groupBy("part").agg(F.expr("sum(total) AS least"))
    )
    boundary_targets = lookup_join(
        targets, boundary_cells, n_matches, ["cell"], dim=len(tile_keys) + 2
    ).drop("cell")
    interior_sums = lookup_join(
        probes, interior_weights, n_matches, ["part"], dim=len(tile_keys) + 2
    )
    return (
        probes.selectExpr("part.run AS block", *_PROBE_COLUMNS),
        boundary_targets,
        interior_sums.selectExpr(*_PROBE_COLUMNS, "least", "least AS most"),
    )
