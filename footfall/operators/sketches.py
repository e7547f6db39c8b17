"""Estimate popularity with HyperLogLog sketches, which are shuffled instead of the raw product-customer pairs.

A sketch is nearly exact at low cardinality and never exceeds a few kilobytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.popularity import (
    popularity_sort_order,
    product_customers,
    filter_purchases,
)
from footfall.plans.ranking import top_rows

# A sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def estimated_popularity(transactions: DataFrame) -> DataFrame:
    """Return ``(product_id, estimated_popularity)`` for every purchased product."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS))
    return (
        product_customers(transactions)
        .groupBy("product_id")
        .agg(estimate.alias("estimated_popularity"))
    )


def estimated_top_products(transactions: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by estimated popularity, with ``pop_rank`` starting at 1."""
    sort_order = popularity_sort_order("estimated_popularity")
    ranked = top_rows(
        estimated_popularity(transactions), sort_order, n, "pop_rank", start=1
    )
    return ranked.select("pop_rank", "product_id", "estimated_popularity")


def pair_sketches(transactions: DataFrame) -> DataFrame:
    """Build a mergeable sketch of the product-customer pairs for each country and load month."""
    return (
        filter_purchases(transactions)
        .filter("country IS NOT NULL")
        .groupBy("country", F.expr("trunc(date(loaded_at), 'month') AS month"))
        .agg(
            F.hll_sketch_agg(
                F.xxhash64("product_id", "customer_id"), SKETCH_BITS
            ).alias("sketch")
        )
        .selectExpr("country", "substring(string(month), 1, 7) AS load_month", "sketch")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct pairs per country and month, per country, per month and overall."""
    return (
        sketches.cube("country", "load_month")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'country_month', 'country', 'month', 'total') AS grain"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimated_pairs"),
        )
        .select("grain", "country", "load_month", "estimated_pairs")
        .fillna("*")
    )
