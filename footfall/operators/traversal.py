"""Exact farthest-first traversal (Gonzalez, 1985) for any number of groups of any size.

A traversal starts from the first point in sort order and repeatedly selects the point farthest from
its nearest selected center. The centers cover the points within twice the optimal radius.

Small groups are processed in a single task. Larger groups are sharded and solved iteratively: each
shard traverses its own points together with the current candidate centers. If every shard reproduces
the candidates, no point can improve on them, so they are the exact traversal. Otherwise, the top
proposals are added to a bounded pool, from which the next candidates are selected. Each iteration
fixes at least the first incorrect center, and hundreds usually converge within a few iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.functions.arrays import rebatch, to_matrix, with_columns
from footfall.functions.keys import keys_not_null
from footfall.functions.searches import farthest_first_block
from footfall.functions.vectors import map_coordinates
from footfall.operators.assignment import assign_nearest
from footfall.plans.bounded import lookup_join, split_by_group_size, union_all
from footfall.plans.parallel import (
    apply_in_arrow,
    apply_per_group,
    repartition_by_group,
    parallelism,
)
from footfall.plans.ranking import top_per_group
from footfall.plans.scratch import materialize_with_count, materialize_with_metrics

# Target rows per shard, reduced if the shard would exceed the coordinate limit.
SHARD_ROWS = 100_000
SHARD_COORDINATES = 1_000_000
# Sharding takes several passes, so groups up to this multiple of the shard size are not split.
UNSPLIT_SHARDS = 4
# Ungrouped input has no parallelism across groups, so it is sharded above this row count.
MAX_UNSHARDED_ROWS = 10_000
# Extra centers selected in the first iteration to improve the initial candidates.
LOOKAHEAD = 128
# Maximum proposals per rank added to the candidate pool in one iteration.
CHALLENGERS = 64

_PICK_FIELDS = "pick_rank bigint, cover_radius double, _gap double"


@dataclass(frozen=True)
class _TraversalConfig:
    """Traversal parameters passed to each task."""

    dim: int
    n_picks: int
    order: tuple[str, ...]

    @property
    def shard_rows(self) -> int:
        return max(1, min(SHARD_ROWS, SHARD_COORDINATES // self.dim))

    @property
    def task_rows(self) -> int:
        return UNSPLIT_SHARDS * self.shard_rows

    def of_block(self, block: pa.Table) -> pa.Table:
        """Select centers from a bounded block. ``_gap`` is the squared distance to the nearest earlier center."""
        block = block.sort_by([(name, "ascending") for name in self.order])
        center_indices, sq_gaps, assignments, sq_distances = farthest_first_block(
            to_matrix(block["coords"], self.dim), self.n_picks
        )
        weight = np.zeros(len(center_indices), np.int64)
        radius = np.zeros(len(center_indices))
        np.add.at(weight, assignments, block["weight"].to_numpy())
        np.maximum.at(
            radius,
            assignments,
            np.sqrt(sq_distances) + block["cluster_radius"].to_numpy(),
        )
        return with_columns(
            block.take(center_indices),
            weight=weight,
            cluster_radius=radius,
            pick_rank=np.arange(len(center_indices)),
            cover_radius=np.sqrt(sq_gaps),
            _gap=[np.inf, *sq_gaps[:-1]],
        )


def as_summary(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys and the four summary columns, defaulting to weight 1 and radius 0."""
    defaults = {"weight": "1L", "cluster_radius": "0D"}
    columns = points.columns
    return points.selectExpr(
        *dict.fromkeys([*keys, "point_id", "coords"]),
        *(
            name if name in columns else f"{value} AS {name}"
            for name, value in defaults.items()
        ),
    )


def _extend_schema(df: DataFrame, *extra_fields: str) -> str:
    return ", ".join(
        [*(f"{name} {data_type}" for name, data_type in df.dtypes), *extra_fields]
    )


def farthest_first(
    points: DataFrame,
    dim: int,
    n_picks: int,
    by: Sequence[str] = (),
    order: Sequence[str] = ("point_id",),
    n_rows: int | None = None,
) -> DataFrame:
    """Select up to ``n_picks`` centers per group, at distinct locations. ``order`` breaks all ties.

    Each center keeps its keys, ``point_id`` and ``coords``, and has:

    - ``pick_rank``: its zero-based selection order;
    - ``weight``: the total weight of the points nearest to it, with unweighted points counting as 1;
    - ``cluster_radius``: the maximum distance to one of those points, plus that point's own
      ``cluster_radius`` if the input is itself a summary;
    - ``cover_radius``: the maximum distance from a point in the group to its nearest center so far.

    Rows with a null group key are dropped. An upper bound ``n_rows`` can avoid a counting pass.
    """
    require_integer("n_picks", n_picks, 1)
    config = _TraversalConfig(dim, n_picks, tuple(order))
    max_rows = config.task_rows if by else min(config.task_rows, MAX_UNSHARDED_ROWS)
    return _traverse(points, list(by), config, max_rows, n_rows)


def reduce_summary(
    summary: DataFrame,
    n_rows: int,
    dim: int,
    size: int,
    order: Sequence[str] = ("point_id",),
) -> DataFrame:
    """Run :func:`farthest_first` on at most ``n_rows`` existing centers or samples, sharding only if needed."""
    require_integer("size", size, 1)
    config = _TraversalConfig(dim, size, tuple(order))
    return _traverse(summary, [], config, config.task_rows, n_rows)


def _traverse(
    points: DataFrame,
    by: list[str],
    config: _TraversalConfig,
    max_rows: int,
    n_rows: int | None,
) -> DataFrame:
    summary = as_summary(points.filter(keys_not_null(by)), [*by, *config.order])
    small_groups, large_groups = split_by_group_size(summary, by, max_rows, n_rows)
    results = [] if large_groups is None else _traverse_shards(large_groups, by, config)
    if small_groups is not None:
        results.append(
            apply_per_group(
                small_groups,
                by,
                config.of_block,
                _extend_schema(small_groups, _PICK_FIELDS),
            )
        )
    return union_all(
        df.select(*summary.columns, "pick_rank", "cover_radius") for df in results
    )


def _traverse_shards(
    large_groups: DataFrame, by: list[str], config: _TraversalConfig
) -> list[DataFrame]:
    """Return centers for groups too large for one task, one DataFrame per iteration in which any converged."""
    shard_keys = ["_task", *by, "shard"]
    # Use at least two shards, or the first iteration's longer traversal would count as converged.
    min_shards = max(2, min(parallelism(large_groups), CHALLENGERS))
    sharded_points = (
        large_groups.withColumn(
            "n_shards",
            F.expr(f"greatest(ceil(group_size / {config.shard_rows}), {min_shards})"),
        )
        .withColumn("shard", F.expr("pmod(xxhash64(point_id, 'shard'), n_shards)"))
        .drop("group_size")
    )
    # Shuffle and sort once, then persist so that every iteration reuses the partitioning.
    shards = (
        repartition_by_group(sharded_points, [*by, "shard"])
        .sortWithinPartitions(*shard_keys)
        .persist()
    )
    schema = _extend_schema(shards, _PICK_FIELDS)

    def traverse_with_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        return config.of_block(
            pa.concat_tables([shard, candidates], promote_options="default")
        )

    try:
        converged, pool, active_shards = [], None, shards
        initial_config = replace(config, n_picks=config.n_picks + LOOKAHEAD)
        proposals = apply_in_arrow(
            shards.groupBy(*shard_keys), initial_config.of_block, schema
        )
        while True:
            state, (n_active, n_converged) = materialize_with_metrics(
                _resolve_proposals(proposals, pool, by, config),
                "count_if(votes = 0 AND pick_rank = 0)",
                "count_if(votes > 0 AND pick_rank = 0)",
            )
            if n_converged:
                converged.append(state.filter("votes > 0"))
            if not n_active:
                return converged
            pool = state.filter("votes = 0")
            if n_converged:
                active_groups = pool.filter("pick_rank = 0").select(*by)
                active_shards = lookup_join(
                    shards, active_groups, n_active, by, "semi"
                ).select(*shards.columns)
            # Give the replicated candidates zero weight so that each point is counted exactly once.
            candidates = (
                pool.filter("pick_rank >= 0")
                .withColumns({"weight": F.expr("0L"), "cluster_radius": F.expr("0D")})
                .withColumn("shard", F.expr("explode(sequence(0, n_shards - 1))"))
                .select(*sharded_points.columns)
            )
            grouped_candidates = repartition_by_group(
                candidates, [*by, "shard"]
            ).groupBy(*shard_keys)
            proposals = apply_in_arrow(
                active_shards.groupBy(*shard_keys).cogroup(grouped_candidates),
                traverse_with_candidates,
                schema,
            )
    finally:
        shards.unpersist()


def _resolve_proposals(
    proposals: DataFrame,
    pool: DataFrame | None,
    by: list[str],
    config: _TraversalConfig,
) -> DataFrame:
    """Return each group's centers and ``votes`` if all shards agree, else new candidates and a pool with 0 votes.

    Pool rows that are not part of the candidate traversal have ``pick_rank`` -1.
    """
    vote_counts = proposals.groupBy(
        *dict.fromkeys([*by, "n_shards", "pick_rank", *config.order, "point_id"])
    ).agg(
        map_coordinates("first({})", "coords", config.dim).alias("coords"),
        F.expr("sum(weight) AS weight"),
        *(
            F.expr(f"max({name}) AS {name}")
            for name in ("cluster_radius", "cover_radius", "_gap")
        ),
        F.expr("count(*) AS votes"),
    )
    proposal_order = [F.desc("_gap"), *config.order]
    top_proposals = top_per_group(
        vote_counts, [*by, "pick_rank"], proposal_order, CHALLENGERS, "_place"
    ).drop("_place")
    max_pool_rows = max(config.shard_rows, CHALLENGERS * (config.n_picks + LOOKAHEAD))

    def resolve_group(group: pa.Table) -> pa.Table:
        votes = group["votes"].to_numpy()
        if np.all(votes[votes > 0] == group["n_shards"][0].as_py()):
            return group.filter(votes > 0)
        # Sort current proposals first so that a full pool evicts only older ones, which are just hints.
        group = group.sort_by([("votes", "descending")])
        unique_indices = np.unique(group["point_id"].to_numpy(), return_index=True)[1]
        next_pool = with_columns(
            group.take(np.sort(unique_indices)[:max_pool_rows]), votes=0, pick_rank=-1
        )
        return pa.concat_tables([config.of_block(next_pool), next_pool])

    pooled = top_proposals if pool is None else top_proposals.unionByName(pool)
    return apply_in_arrow(
        pooled.groupBy(*by, "n_shards"), resolve_group, _extend_schema(top_proposals)
    )


def summarize(points: DataFrame, dim: int, size: int) -> DataFrame:
    """Summarize the input as at most ``size`` weighted points, scanning it once without a shuffle.

    Each input block is traversed, followed by the union of their centers. Each point lies within the
    ``cluster_radius`` of the center that represents it, at most four times the optimal radius for
    ``size`` centers. Unlike :func:`farthest_first`, the result depends on the input partitioning.
    """
    require_integer("size", size, 1)
    config = _TraversalConfig(dim, size, ("point_id",))
    summary = as_summary(points)
    block_rows = max(config.shard_rows, 4 * size)

    def traverse_blocks(batches):
        for block in rebatch(batches, block_rows):
            yield from config.of_block(block).to_batches()

    block_centers, n_rows = materialize_with_count(
        summary.mapInArrow(traverse_blocks, _extend_schema(summary, _PICK_FIELDS))
    )
    return reduce_summary(block_centers, n_rows, dim, size).drop("cover_radius")


def cluster_around_picks(
    points: DataFrame, dim: int, k: int, n_rows: int | None = None
) -> DataFrame:
    """Label every point with the nearest of ``k`` farthest-first centers and that center's id."""
    unweighted_points = points.select("point_id", "coords")
    selected_points = farthest_first(unweighted_points, dim, k, n_rows=n_rows)
    centers, n_centers = materialize_with_count(
        selected_points.selectExpr(
            "pick_rank AS center_rank", "point_id AS center_id", "coords"
        )
    )
    labelled = lookup_join(
        assign_nearest(unweighted_points, centers, dim),
        centers.drop("coords"),
        n_centers,
        ["center_rank"],
    )
    return labelled.select("point_id", "center_rank", "center_id", "distance")
