"""Temperature mixing of sources, in DataFrame functions only.

A source with a share ``p`` of the tokens gets a weight proportional to ``p ** exponent``: its natural
share at 1 and an equal one at 0. The weights become token budgets. Each source's documents are hashed
into blocks, every pass over a source visits its blocks in a new seeded order, and the source stops
when its budget is spent. No step sorts or groups the documents of a whole source in one task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.llm.columns import column, columns_except
from footfall.plans.bounded import lookup_join
from footfall.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# One job evaluates the midpoints of this many bisection steps.
_SEARCH_STEPS_PER_JOB = 7
_N_SEARCH_JOBS = 3
# A pass is summed up in 2 ** _STRIPE_BITS stripes of its blocks, side by side.
_STRIPE_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """The aims of a mixture.

    The exponent falls from 1 until the entropy of the weights is ``target_entropy`` times that of equal
    weights, but no further than keeps every source within ``max_epochs`` passes. The mixture holds
    ``budget_share`` times the tokens of the corpus.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 0.8

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError(
                f"target_entropy must be from 0 to 1, not {self.target_entropy!r}"
            )
        if not 0 < self.budget_share <= self.max_epochs < math.inf:
            raise ValueError(
                "budget_share must be above 0 and at most max_epochs, which must be finite"
            )


def compute_source_weights(
    sources: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``budget`` to one row per source with positive ``tokens``."""
    sources, (n_sources, total, least) = materialize_with_metrics(
        sources, "count(*)", "sum(tokens)", "min(tokens)"
    )
    share = F.col("tokens") / (total or 1)
    low, exponent, norm = 0.0, 1.0, 1.0
    for _ in range(_N_SEARCH_JOBS if n_sources > 1 else 0):
        steps = 1 << _SEARCH_STEPS_PER_JOB
        trials = sources.select(
            share.alias("share"),
            F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step"),
        )
        trials = trials.withColumn(
            "exponent", low + (exponent - low) * F.col("step") / steps
        )
        sums = trials.groupBy("step", "exponent").agg(
            F.expr("sum(pow(share, exponent)) AS norm"),
            F.expr("sum(pow(share, exponent) * ln(share)) AS moment"),
        )
        grid = sorted(sums.collect())
        below = 0
        above = steps
        while above - below > 1:
            trial = grid[middle := (below + above) // 2]
            entropy = math.log(trial.norm) - trial.exponent * trial.moment / trial.norm
            epochs = (
                mixture.budget_share
                * (least / total) ** (trial.exponent - 1)
                / trial.norm
            )
            too_flat = (
                entropy > mixture.target_entropy * math.log(n_sources)
                or epochs > mixture.max_epochs
            )
            below, above = (middle, above) if too_flat else (below, middle)
        low = grid[below].exponent
        exponent = grid[above].exponent
        norm = grid[above].norm
    weight = F.pow(share, exponent) / norm
    budget = F.least(
        F.round(weight * (mixture.budget_share * (total or 0))),
        F.col("tokens") * mixture.max_epochs,
    )
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": F.floor(budget)}
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The rows of the mixture: each document once for every pass that takes it.

    Appends ``n_tokens``, the source's ``weight``, the ``epoch`` from 0, and a ``position`` from 0 to 1,
    sorting by which interleaves the blocks of all sources at their weights. A document is taken while
    at least half of it fits, so a source ends within half a document of its budget. ``tokens`` is a
    document's size; by default its words and one end marker.

    A null source is a source like any other. A null or empty text, and a null or non-positive size,
    count as one token. Rows equal in id and text, null ids included, are taken or left together. An
    empty table gives an empty result. Other columns pass through, except that the new columns replace
    those of the same name. The result depends on ``seed`` but not on the partitioning.
    """
    require_integer("block_tokens", block_tokens, 1)
    if tokens is None:
        tokens = F.regexp_count(column(text_column), F.lit(r"\S+")) + 1
    source = column(source_column)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(source.isNull(), source).alias("source"),
        F.xxhash64(F.lit(seed), column(id_column), column(text_column)).alias("draw"),
        F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    sizes = materialize(rows.drop("row"))
    sources = compute_source_weights(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    sources, n_sources = materialize_with_count(sources.drop("exponent"))

    def in_blocks(table: DataFrame) -> DataFrame:
        block = F.pmod("draw", F.ceil(F.col("tokens") / block_tokens))
        return lookup_join(table, sources, n_sources, ["source"]).withColumn(
            "block", block
        )

    visits, n_visits = materialize_with_count(
        _plan_block_sampling(in_blocks(sizes), seed)
    )
    taken = lookup_join(in_blocks(rows), visits, n_visits, ["source", "block"]).filter(
        "draw <= last_draw"
    )
    added = ["n_tokens", "weight", "epoch", "position"]
    kept = docs.select(*columns_except(docs, added)).columns
    return taken.select(
        *(F.col("row").getField(name).alias(name) for name in kept), *added
    )


def _plan_block_sampling(sizes: DataFrame, seed: int) -> DataFrame:
    """Each visit of a block within its source's budget, and the last draw that the visit takes."""
    blocks = sizes.groupBy("source", "tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    visits = materialize(
        blocks.withColumn(
            "epoch", F.explode(F.expr("sequence(0, int(budget div tokens))"))
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("stripe", F.shiftright("turn", 64 - _STRIPE_BITS))
    )

    def earlier(by: list[str], *order: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*by).orderBy(*order)) - F.col(
            "size"
        )

    stripe = ["source", "epoch", "stripe"]
    stripes = visits.groupBy(*stripe).agg(F.sum("size").alias("size"))
    stripes = stripes.select(
        *stripe, earlier(["source", "epoch"], "stripe").alias("before")
    )
    spent = F.expr("epoch * tokens + before") + earlier(stripe, "turn", "block")
    visits = (
        visits.join(stripes, stripe).withColumn("spent", spent).filter("spent < budget")
    )
    visits, (n_partial,) = materialize_with_metrics(
        visits.selectExpr(
            "source",
            "block",
            "epoch",
            "size",
            "spent / budget AS position",
            "budget - spent AS room",
        ),
        "count_if(room < size)",
    )

    visit = ["source", "block", "epoch", "position"]
    last_block = lookup_join(
        sizes, visits.filter("room < size"), n_partial, ["source", "block"]
    )
    draws = last_block.groupBy(*visit, "room", "draw").agg(
        F.sum("n_tokens").alias("size")
    )
    fitting = draws.withColumn("spent", earlier(visit, "draw")).filter(
        "spent + size / 2 <= room"
    )
    whole = visits.filter("room >= size").select(
        *visit, F.lit(2**63 - 1).alias("last_draw")
    )
    return whole.union(fitting.groupBy(*visit).agg(F.max("draw")))
