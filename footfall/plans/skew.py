"""Skew-aware equi-joins and cogroups that split hot keys across tasks.

Hot keys are detected by sampling. The sample affects only the partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from footfall.plans.parallel import parallelism
from footfall.plans.scratch import materialize

# Target rows per key and salt when each row has about one match.
ROWS_PER_SALT = 250_000
# Target rows per key and salt for many-to-many joins, where the cost is the product of both sides.
ROWS_PER_TILE = 2_000
# Maximum number of hot keys to broadcast. A longer list is itself looked up with a salted join.
BROADCAST_HOT_KEYS = 100_000
# Key frequencies are estimated from about this many sampled rows per salt.
SAMPLES_PER_SALT = 20


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys of ``left`` and replicating the matching ``right`` rows for each salt.

    Suitable for inner, left, semi and anti joins in which ``right`` has few rows per key.
    """
    left, right, salt_cols = _salt(left, right, keys, ["left"], ROWS_PER_SALT)
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, splitting keys that are hot on either side into tiles of bounded size."""
    left, right, salt_cols = _salt(left, right, keys, ["left", "right"], ROWS_PER_TILE)
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def unordered_pairs(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Self-join on ``keys``, returning the keys and each unordered row pair once as ``one`` and ``other``.

    Hot keys are split into tiles, and only those on or above the diagonal are joined.
    """
    with_salt_counts = _salt_counts({"own": df}, keys, ROWS_PER_TILE)
    packed = df.select(*keys, F.struct("*").alias("row"))
    packed = (
        with_salt_counts(packed)
        if with_salt_counts
        else packed.withColumn("_own_salts", F.lit(1))
    )
    packed = packed.withColumn(
        "_salt", F.expr(f"pmod(xxhash64(row.{id_col}), _own_salts)")
    )
    left = packed.selectExpr(
        *keys,
        "row AS one",
        "_salt AS _low",
        "explode(sequence(_salt, _own_salts - 1)) AS _high",
    )
    right = packed.selectExpr(
        *keys, "row AS other", "explode(sequence(0, _salt)) AS _low", "_salt AS _high"
    )
    tile_keys = [*keys, "_low", "_high"]
    left, right = (
        side.repartition(parallelism(df), *tile_keys) for side in (left, right)
    )
    return (
        left.join(right, tile_keys)
        .where(f"_low < _high OR one.{id_col} < other.{id_col}")
        .drop("_low", "_high")
    )


def tiled_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_side: int
) -> PandasCogroupedOps:
    """Cogroup in tiles of bounded size. Each left-right pair with the same key appears in exactly one tile."""
    left, right, salt_cols = _salt(left, right, keys, ["left", "right"], rows_per_side)
    left, right = (
        df.repartition(parallelism(df), *keys, *salt_cols).groupBy(*keys, *salt_cols)
        for df in (left, right)
    )
    return left.cogroup(right)


def _salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salted_sides: list[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a salt column to both DataFrames for each side in ``salted_sides``, unless there are no hot keys.

    Each row gets one salt value for its own side and is replicated for every salt value of the other.
    """
    sides = {"left": left, "right": right}
    with_salt_counts = _salt_counts(
        {side: sides[side] for side in salted_sides}, keys, rows_per_salt
    )
    if with_salt_counts is None:
        return left, right, []
    salt_cols = [f"_{side}_salt" for side in salted_sides]

    def add_salts(current_side: str) -> DataFrame:
        df = with_salt_counts(sides[current_side])
        row_hash = F.xxhash64(*sides[current_side].columns)
        for side, name in zip(salted_sides, salt_cols):
            n_salts = F.col(f"{name}s")
            exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            df = df.withColumn(
                name,
                F.pmod(row_hash, n_salts) if side == current_side else exploded_salts,
            ).drop(n_salts)
        return df.repartition(parallelism(df), *keys, *salt_cols)

    return add_salts("left"), add_salts("right"), salt_cols


def _salt_counts(
    sides: dict[str, DataFrame], keys: Sequence[str], rows_per_salt: int
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds each key's salt count for each side, or ``None`` if there are no hot keys."""
    samples_per_salt = min(rows_per_salt, SAMPLES_PER_SALT)
    samples = (
        df.select(F.xxhash64(*keys).alias("_key"), F.lit(side).alias("side")).sample(
            samples_per_salt / rows_per_salt, seed=0
        )
        for side, df in sides.items()
    )
    sample = reduce(lambda acc, df: acc.union(df), samples)
    count_exprs = {
        f"_{side}_salts": f"greatest(ceil(count_if(side = '{side}') / {samples_per_salt}), 1)"
        for side in sides
    }
    counts = sample.groupBy("_key").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items())
    )
    hot_keys = counts.where(f"{' * '.join(count_exprs)} > 1").select(
        F.col("_key").alias("key"), F.struct(*count_exprs).alias("salts")
    )
    collected_keys = hot_keys.limit(BROADCAST_HOT_KEYS + 1).toArrow()
    if not collected_keys.num_rows:
        return None
    can_broadcast = collected_keys.num_rows <= BROADCAST_HOT_KEYS
    hot_keys = (
        F.broadcast(sample.sparkSession.createDataFrame(collected_keys))
        if can_broadcast
        else materialize(hot_keys)
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        packed = df.select(F.xxhash64(*keys).alias("key"), F.struct("*").alias("row"))
        lookup = hot_keys
        salt_cols = []
        if not can_broadcast:
            packed, lookup, salt_cols = _salt(
                packed, hot_keys, ["key"], ["left"], 16 * rows_per_salt
            )
        joined = packed.join(lookup, ["key", *salt_cols], "left")
        return joined.selectExpr(
            "row.*", *(f"coalesce(salts.{name}, 1) AS {name}" for name in count_exprs)
        )

    return with_salt_counts
