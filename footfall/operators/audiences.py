"""Customer overlap between products, and per-customer purchase profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.operators.popularity import (
    count_customers,
    distinct_pairs,
    most_popular,
    popularity_sort_order,
    filter_purchases,
)
from footfall.plans.bounded import (
    fits_broadcast,
    lookup_join,
    create_local_df,
    union_all,
)
from footfall.plans.ranking import top_per_group
from footfall.plans.scratch import materialize, materialize_with_metrics


def top_copurchased_products(
    transactions: DataFrame, n_leaders: int, n_others: int
) -> DataFrame:
    """For each of the most popular products, return the other products with the most shared customers.

    A purchase is joined only to the top products its customer bought, so even a wholesaler adds at
    most ``n_leaders`` rows per product. ``overlap_share`` is the Jaccard similarity of the two
    products' customer sets.
    """
    require_integer("n_others", n_others, 1)
    pairs = materialize(distinct_pairs(transactions))
    popularity = materialize(count_customers(pairs))
    top_products, (n_buyer_rows,) = materialize_with_metrics(
        most_popular(popularity, n_leaders), "coalesce(sum(popularity), 0)"
    )
    top_product_buyers = lookup_join(
        pairs, top_products, n_leaders, ["product_id"]
    ).select("customer_id", "pop_rank")
    other_purchases = pairs.withColumnRenamed("product_id", "other_product_id")
    overlap_counts = (
        lookup_join(other_purchases, top_product_buyers, n_buyer_rows, ["customer_id"])
        .groupBy("pop_rank", "other_product_id")
        .agg(F.expr("count(*) AS n_shared"))
    )
    copurchases = lookup_join(
        overlap_counts, top_products, n_leaders, ["pop_rank"]
    ).filter("product_id != other_product_id")
    order = [F.desc("n_shared"), "other_product_id"]
    top_copurchases = top_per_group(
        copurchases, ["product_id"], order, n_others, "other_rank", start=1
    )
    other_popularity = popularity.toDF("other_product_id", "other_popularity")
    return lookup_join(
        other_popularity, top_copurchases, n_leaders * n_others, ["other_product_id"]
    ).selectExpr(
        "product_id",
        "other_rank",
        "other_product_id",
        "n_shared",
        "n_shared / (popularity + other_popularity - n_shared) AS overlap_share",
    )


def select_max_coverage_products(transactions: DataFrame, n: int) -> DataFrame:
    """Greedily select up to ``n`` products, each bought by the most customers not yet covered.

    Covered customers are removed from the materialized pairs with an anti join. The pairs are
    rematerialized only once half of their customers are covered, or the covered set is too large to broadcast.
    """
    require_integer("n", n, 1)
    pairs = materialized_pairs = materialize(distinct_pairs(transactions))
    n_uncovered = n_materialized_customers = (
        pairs.select("customer_id").distinct().count()
    )
    selected, exclusion_dfs = [], []
    while n_uncovered and len(selected) < n:
        product_id, n_new_customers = (
            count_customers(pairs).orderBy(*popularity_sort_order()).first()
        )
        n_uncovered -= n_new_customers
        selected.append((len(selected), product_id, n_new_customers, n_uncovered))
        if n_uncovered and len(selected) < n:
            covered_customers = union_all(
                [
                    *exclusion_dfs,
                    pairs.filter(F.col("product_id") == product_id).select(
                        "customer_id"
                    ),
                ]
            )
            n_covered = n_materialized_customers - n_uncovered
            if n_covered < n_uncovered and fits_broadcast(n_covered, 1):
                exclusion_dfs = [materialize(covered_customers)]
                pairs = lookup_join(
                    materialized_pairs,
                    exclusion_dfs[0],
                    n_covered,
                    ["customer_id"],
                    "left_anti",
                )
            else:
                exclusion_dfs = []
                n_materialized_customers = n_uncovered
                pairs = materialized_pairs = materialize(
                    lookup_join(
                        materialized_pairs,
                        covered_customers,
                        n_covered,
                        ["customer_id"],
                        "left_anti",
                    )
                )
    product_type = pairs.schema["product_id"].dataType.simpleString()
    schema = f"pick_rank bigint, product_id {product_type}, new_customers bigint, customers_left bigint"
    return create_local_df(transactions.sparkSession, selected, schema)


def customer_profiles(transactions: DataFrame) -> DataFrame:
    """Map each customer to a 2D point: the square roots of their distinct product and invoice counts."""
    return (
        filter_purchases(transactions)
        .groupBy(F.expr("customer_id AS point_id"))
        .agg(
            F.expr(
                "array(sqrt(count(DISTINCT product_id)), sqrt(count(DISTINCT transaction_id))) AS coords"
            )
        )
    )
