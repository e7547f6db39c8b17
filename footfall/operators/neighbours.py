"""Nearest neighbour search between tables that are both too large to broadcast."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import (
    rebatch,
    row_slices,
    squared_distances,
    squared_norms,
    to_matrix,
)
from footfall.functions.curves import curve_sort_key, is_within_curve_range
from footfall.functions.searches import CenterIndex
from footfall.functions.vectors import (
    coordinate_column_names,
    bounding_box,
    min_squared_box_distance_sql,
    flatten_coordinates,
    map_coordinates,
    squared_distance_sql,
)
from footfall.operators.points import merge_locations
from footfall.plans.bounded import arrow_schema, lookup_join, union_all
from footfall.plans.parallel import apply_in_arrow, parallelism
from footfall.plans.ranking import first_rows, checkpoint_with_row_id, with_row_number
from footfall.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from footfall.plans.skew import tiled_cogroup

# Locations per leaf and children per node in the bounding box tree. A billion locations need four levels.
LEAF_ROWS = 4096
FANOUT = 32
# Number of probes (query points) that one task matches against a leaf.
_PROBES_PER_TASK = 50_000
# Size of a curve segment, in leaves. Probes and sites within a segment are compared without a shuffle.
_LEAVES_PER_SEGMENT = 4
_MATCH_SCHEMA = (
    "probe bigint, squared_distance double, center_rank bigint, is_shared boolean"
)
_SEGMENT_MATCH_SCHEMA = f"{_MATCH_SCHEMA}, coords array<double>, is_settled boolean"


class _BoundingBoxTree:
    """A balanced tree of bounding boxes over the center locations.

    A node covers a contiguous range of locations along a space-filling curve. It stores their
    bounding box and a representative ``site`` from the middle of the range. Splitting by row
    position keeps the fanout constant regardless of the data distribution.
    """

    def __init__(self, sorted_sites: DataFrame, dim: int):
        sites = with_row_number(sorted_sites, [], "node")
        self.dim, self.levels = dim, []
        self.sites = sites.selectExpr(
            f"node div {LEAF_ROWS} AS opened", "point_id", "coords", "n_points"
        )
        nodes = sites.selectExpr(
            "node",
            "point_id AS site_id",
            "coords AS site",
            "coords AS low",
            "coords AS high",
        )
        while not self.levels or self.levels[0][1] > FANOUT:
            node_capacity = FANOUT if self.levels else LEAF_ROWS
            midpoint_offset_sql = (
                f"abs(node % {node_capacity} - {node_capacity // 2} + 0.25D)"
            )
            nodes, n_nodes = materialize_with_count(
                nodes.groupBy(F.expr(f"node div {node_capacity} AS node")).agg(
                    F.expr(f"min_by(site_id, {midpoint_offset_sql}) AS site_id"),
                    map_coordinates(
                        f"min_by({{}}, {midpoint_offset_sql})", "site", dim
                    ).alias("site"),
                    *bounding_box("low", "high", dim),
                )
            )
            self.levels.insert(0, (nodes, n_nodes))

    def nearest(self, probes: DataFrame, max_single_pass_pairs: int) -> DataFrame:
        """Find the nearest site for each ``(probe, coords, skipped, bound)``, excluding site ``skipped``.

        ``bound`` is an upper bound on the squared distance to the nearest site. Up to
        ``max_single_pass_pairs`` probe-leaf pairs are searched in one pass, which shuffles the sites once.
        Above that, the closest leaf is searched first, then only leaves that could improve on its match.
        """
        leaf_rank = F.expr(
            "row_number() OVER (PARTITION BY probe ORDER BY gap, to_site NULLS LAST, opened)"
        )
        candidate_leaves, n_pairs = materialize_with_count(
            self._descend(probes).withColumn("turn", leaf_rank)
        )
        if n_pairs <= max_single_pass_pairs:
            matches = self._search_leaves(candidate_leaves)
        else:
            initial_matches = materialize(
                self._search_leaves(candidate_leaves.filter("turn = 1"))
            )
            remaining_leaves = candidate_leaves.filter("turn > 1").join(
                initial_matches, "probe", "left"
            )
            matches = initial_matches.union(
                self._search_leaves(
                    remaining_leaves.filter("coalesce(gap <= squared_distance, true)")
                )
            )
        best_match = F.expr(
            "min(struct(squared_distance, center_rank, is_shared)) AS best"
        )
        return matches.groupBy("probe").agg(best_match).select("probe", "best.*")

    def _descend(self, probes: DataFrame) -> DataFrame:
        """For each probe, return the leaves whose boxes are no farther than the nearest site seen during traversal."""
        dim = self.dim
        # Scalar columns are several times cheaper than arrays to read once per joined row.
        probe_columns, site_columns, low_columns, high_columns = (
            coordinate_column_names(name, dim)
            for name in ("coords", "site", "low", "high")
        )
        node_coord_exprs = [
            column
            for name in ("site", "low", "high")
            for column in flatten_coordinates(name, dim)
        ]
        box_distance_sql = f"{min_squared_box_distance_sql((probe_columns, probe_columns), (low_columns, high_columns))} AS gap"
        site_distance_sql = f"if(site_id <=> skipped, NULL, {squared_distance_sql(probe_columns, site_columns)}) AS to_site"
        passthrough_columns = ["probe", "skipped", *probe_columns, "bound"]
        # Generate the root key instead of using a constant so that the first join stays an equi-join.
        root_sql = "explode(array(0L)) AS opened"
        frontier = probes.selectExpr("*", *flatten_coordinates("coords", dim), root_sql)
        for depth, (nodes, n_nodes) in enumerate(self.levels):
            children = nodes.selectExpr(
                f"node div {FANOUT} AS opened", "node", "site_id", *node_coord_exprs
            )
            frontier = frontier.select(*passthrough_columns, "opened")
            frontier = (
                lookup_join(
                    materialize(frontier) if depth else frontier,
                    children,
                    n_nodes,
                    ["opened"],
                )
                .selectExpr(
                    *passthrough_columns,
                    "node AS opened",
                    box_distance_sql,
                    site_distance_sql,
                )
                .filter("gap <= bound")
                .withColumn(
                    "bound",
                    F.expr("least(bound, min(to_site) OVER (PARTITION BY probe))"),
                )
                .filter("gap <= bound")
            )
        return frontier.select(
            "probe",
            "skipped",
            F.array(*probe_columns).alias("coords"),
            "opened",
            "gap",
            "to_site",
        )

    def _search_leaves(self, candidate_leaves: DataFrame) -> DataFrame:
        dim = self.dim
        schema = arrow_schema(_MATCH_SCHEMA)

        def search_leaf(probes: pa.Table, sites: pa.Table) -> pa.Table:
            if not probes.num_rows or not sites.num_rows:
                return schema.empty_table()
            sites = sites.sort_by("point_id")
            skip_mask = probes["skipped"].is_valid().to_numpy()
            center_index = CenterIndex(to_matrix(sites["coords"], dim))
            nearest_indices, nearest_squared, runner_up_squared = center_index.nearest(
                to_matrix(probes["coords"], dim), skip_mask.any()
            )
            ranks = sites["point_id"].to_numpy()[nearest_indices]
            is_shared = sites["n_points"].to_numpy()[nearest_indices] > 1
            skip_mask = skip_mask & (ranks == probes["skipped"].fill_null(0).to_numpy())
            matches = pa.table(
                [
                    probes["probe"],
                    np.where(skip_mask, runner_up_squared, nearest_squared),
                    ranks,
                    is_shared,
                ],
                schema=schema,
            )
            return matches.filter(~skip_mask | (sites.num_rows > 1))

        probes = candidate_leaves.select("opened", "probe", "skipped", "coords")
        sites = self.sites.toDF(*self.sites.columns)
        return apply_in_arrow(
            tiled_cogroup(probes, sites, ["opened"], _PROBES_PER_TASK),
            search_leaf,
            _MATCH_SCHEMA,
        )


def nearest_center_join(
    points: DataFrame, centers: DataFrame, dim: int, runner_up: bool = False
) -> DataFrame:
    """Add the exact nearest ``center_rank`` and ``squared_distance``. Scales to billions of centers.

    The locations of both tables are sorted along one space-filling curve, and most points are matched
    within their own segment. The rest traverse a bounding box tree, one equi-join per level, and are
    compared with the centers in the few leaves they reach. Neither table passes through a single process.
    """
    sites = merge_locations(
        centers.selectExpr("center_rank AS point_id", "coords"), dim
    ).drop("weight")
    keyed_locations = union_all([sites, points.select("coords").distinct()]).withColumn(
        "key", curve_sort_key("coords", dim)
    )
    # Materialize first: a sort reads its input twice, the first time to choose the range boundaries.
    sorted_locations = checkpoint_with_row_id(
        materialize(keyed_locations).orderBy("key", "coords").drop("key")
    )
    tree = _BoundingBoxTree(
        sorted_locations.filter("n_points IS NOT NULL").drop("_row"), dim
    )
    probes, n_probes = materialize_with_count(
        _search_local_segments(sorted_locations, dim)
    )
    unresolved = probes.filter("NOT is_settled")
    tree_probes = unresolved.selectExpr(
        "probe", "coords", "bigint(NULL) AS skipped", "squared_distance AS bound"
    )
    tree_matches = materialize(
        unresolved.select("probe", "coords").join(
            tree.nearest(tree_probes, n_probes), "probe"
        )
    )
    matches = tree_matches.unionByName(probes.filter("is_settled").drop("is_settled"))
    if runner_up:
        skipped_sql = "if(is_shared, NULL, center_rank) AS skipped"
        runner_up_matches = tree.nearest(
            matches.selectExpr(
                "probe", "coords", skipped_sql, "double('inf') AS bound"
            ),
            n_probes,
        )
        matches = matches.join(
            runner_up_matches.selectExpr(
                "probe", "squared_distance AS runner_up_squared"
            ),
            "probe",
            "left",
        )
    return lookup_join(
        points, matches.drop("probe", "is_shared"), n_probes, ["coords"], dim=dim
    )


def _search_local_segments(sorted_locations: DataFrame, dim: int) -> DataFrame:
    """Find each probe's nearest site within its own segment of the sorted rows, without a shuffle.

    ``is_settled`` is true if no site outside the segment can be as near. Otherwise the distance is an upper bound.
    """
    schema = arrow_schema(_SEGMENT_MATCH_SCHEMA)
    rows_per_segment = _LEAVES_PER_SEGMENT * LEAF_ROWS

    def search_segment(segment: pa.Table) -> pa.Table:
        probes = segment.filter(segment["n_points"].is_null())
        sites = segment.filter(segment["n_points"].is_valid()).sort_by("point_id")
        nearest_squared = np.full(probes.num_rows, np.inf)
        ranks = pa.nulls(probes.num_rows, pa.int64())
        is_shared, is_settled = np.zeros((2, probes.num_rows), bool)
        if probes.num_rows and sites.num_rows:
            probe_coords = to_matrix(probes["coords"], dim)
            endpoints = to_matrix(segment["coords"], dim)[[0, -1]]
            nearest_indices, nearest_squared, _ = CenterIndex(
                to_matrix(sites["coords"], dim)
            ).nearest(probe_coords)
            ranks = sites["point_id"].to_numpy()[nearest_indices]
            is_shared = sites["n_points"].to_numpy()[nearest_indices] > 1
            # The margin allows for rounding error, and for offsets that underflow when squared.
            is_settled = is_within_curve_range(
                probe_coords, np.sqrt(nearest_squared) * (1 + 1e-9) + 1e-150, endpoints
            )
        return pa.table(
            [
                probes["_row"],
                nearest_squared,
                ranks,
                is_shared,
                probes["coords"],
                is_settled,
            ],
            schema=schema,
        )

    def search_partition(batches):
        for segment in rebatch(batches, rows_per_segment):
            yield from search_segment(segment).to_batches()

    return sorted_locations.mapInArrow(search_partition, _SEGMENT_MATCH_SCHEMA)


def approx_nearest_neighbours(
    points: DataFrame, dim: int, n_curves: int = 5, window: int = 1024
) -> DataFrame:
    """Return an approximate nearest neighbour for every point as ``(point_id, neighbour_id, distance)``.

    Points with duplicate coordinates are matched to each other. Every other location is matched to
    the closest one in its ``window`` of rows along any of several differently rotated space-filling
    curves. The distance is always exact for the returned pair. More curves or wider windows improve recall.
    """
    unweighted_points = points.select("point_id", "coords")
    sites, (n_sites, n_shared) = materialize_with_metrics(
        merge_locations(unweighted_points, dim), "count(*)", "count_if(n_points > 1)"
    )
    shared_locations = sites.filter("n_points > 1").selectExpr(
        "coords", "point_id AS first_id"
    )
    # Pair each duplicate with the lowest-id point at its location, in both directions.
    matches = (
        lookup_join(unweighted_points, shared_locations, n_shared, ["coords"])
        .filter("point_id != first_id")
        .selectExpr(
            "stack(2, point_id, first_id, first_id, point_id) AS (point_id, neighbour_id)",
            "0D AS d",
        )
    )
    if n_sites > 1:
        # Add two fixed locations to every window so that a single-row window still finds a neighbour.
        fallback_sites = first_rows(sites, ["point_id"], 2).toArrow().to_pydict()

        def search_windows(batches):
            for window_points in rebatch(batches, window):
                yield _closest_in_window(window_points, fallback_sites, dim)

        sort_columns = ["curve", "curve_key", "point_id"]
        curve_keys = F.array(
            *(curve_sort_key("coords", dim, curve) for curve in range(n_curves))
        )
        matches = matches.union(
            sites.select(
                "point_id",
                "coords",
                F.posexplode(curve_keys).alias("curve", "curve_key"),
            )
            .repartitionByRange(parallelism(sites), *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .select("point_id", "coords")
            .mapInArrow(
                search_windows, "point_id bigint, neighbour_id bigint, d double"
            )
        )
    return matches.groupBy("point_id").agg(
        F.expr("min(struct(d, neighbour_id)).neighbour_id AS neighbour_id"),
        F.expr("sqrt(min(d)) AS distance"),
    )


def _closest_in_window(
    window_points: pa.Table, fallback_sites: dict, dim: int
) -> pa.RecordBatch:
    n_probes = window_points.num_rows
    ids = np.append(window_points["point_id"].to_numpy(), fallback_sites["point_id"])
    locations = np.vstack(
        [to_matrix(window_points["coords"], dim), fallback_sites["coords"]]
    )
    # Deduplicate candidates: a window that spans two curves can contain the same point twice.
    candidate_ids, candidate_rows, self_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    # Centring keeps the matrix product accurate. It is only used for ranking; the distance is recomputed.
    centred = np.clip(
        locations - np.quantile(locations, 0.5, axis=0, method="lower"), -1e150, 1e150
    )
    probe_terms = np.column_stack([-2 * centred[:n_probes], np.ones(n_probes)])
    candidate_terms = np.vstack(
        [centred[candidate_rows].T, squared_norms(centred[candidate_rows])]
    )
    nearest_indices = np.empty(n_probes, np.int64)
    for rows in row_slices(n_probes, len(candidate_rows)):
        scores = probe_terms[rows] @ candidate_terms
        scores[np.arange(len(scores)), self_indices[:n_probes][rows]] = np.inf
        nearest_indices[rows] = scores.argmin(axis=1)
    nearest_squared = squared_norms(
        locations[:n_probes] - locations[candidate_rows[nearest_indices]]
    )
    # Far from the window's median, rounding error in the product can hide a closer neighbour.
    recheck_rows = np.flatnonzero(
        ~(nearest_squared > 1e-12 * squared_norms(centred[:n_probes]))
    )
    exact_squared = np.minimum(
        squared_distances(locations[recheck_rows], locations[candidate_rows]), 1e308
    )
    exact_squared[np.arange(len(recheck_rows)), self_indices[recheck_rows]] = np.inf
    nearest_indices[recheck_rows] = exact_squared.argmin(axis=1)
    nearest_squared[recheck_rows] = squared_norms(
        locations[recheck_rows]
        - locations[candidate_rows[nearest_indices[recheck_rows]]]
    )
    return pa.record_batch(
        {
            "point_id": ids[:n_probes],
            "neighbour_id": candidate_ids[nearest_indices],
            "d": nearest_squared,
        }
    )
