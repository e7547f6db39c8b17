"""Product popularity: the number of distinct customers who bought a product.

Counting takes two aggregations. The first shuffles on product and customer together, which avoids
skew from best sellers and wholesalers. The second receives at most one partial count per product
and task. Both aggregate map-side, so duplicate rows add no shuffle cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.functions.keys import keys_not_null
from footfall.plans.bounded import lookup_join, create_local_df
from footfall.plans.ranking import (
    top_per_group,
    top_rows,
    with_group_row_number,
    with_row_number,
)
from footfall.plans.scratch import materialize_with_count, materialize_with_metrics
from footfall.sources.transactions import FIELDS

# The country argument that turns the country filter off.
ALL_COUNTRIES = "all"
PAIR_COLUMNS = ("product_id", "customer_id")
IS_PURCHASE = "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"


def popularity_sort_order(measure: str = "popularity") -> list[Column | str]:
    """Return the sort order for all product rankings: ``measure`` descending, then product id."""
    return [F.desc(measure), "product_id"]


def positive_quantity(transactions: DataFrame) -> DataFrame:
    """Keep the rows with a positive quantity. A return does not cancel an earlier purchase."""
    return transactions.filter("quantity > 0")


def is_country(country: str) -> Column:
    """Build a predicate that matches ``country`` exactly, or every row for ``"all"``."""
    return F.lit(True) if country == ALL_COUNTRIES else F.col("country") == country


def in_country(transactions: DataFrame, country: str) -> DataFrame:
    """Keep the rows that match :func:`is_country`."""
    return transactions.filter(is_country(country))


def filter_purchases(
    transactions: DataFrame, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Keep the rows in ``country`` with a positive quantity and non-null product and customer ids."""
    return in_country(transactions, country).filter(IS_PURCHASE)


def product_customers(
    transactions: DataFrame, country: str = ALL_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one product-customer pair per purchase, dropping rows with a null group key."""
    return (
        filter_purchases(transactions, country)
        .select(*by, *PAIR_COLUMNS)
        .filter(keys_not_null(by))
    )


def distinct_pairs(
    transactions: DataFrame, country: str = ALL_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct product-customer pairs in each group."""
    return product_customers(transactions, country, by).distinct()


def count_customers(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute popularity from distinct pairs by summing per-partition partial counts."""
    return pairs.groupBy(*by, "product_id").agg(F.expr("count(*) AS popularity"))


def product_popularity(
    transactions: DataFrame, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Return ``(product_id, popularity)`` for every purchased product."""
    purchases = product_customers(transactions, country)
    return purchases.groupBy("product_id").agg(
        F.expr("count(DISTINCT customer_id) AS popularity")
    )


def popularity_per_group(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute popularity within each country, month or other group."""
    return count_customers(distinct_pairs(transactions, by=by), by)


def most_popular(popularity: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products of a popularity table, with a one-based ``pop_rank``."""
    require_integer("n", n, 1)
    return top_rows(popularity, popularity_sort_order(), n, "pop_rank", start=1)


def most_popular_per_group(
    popularity: DataFrame, by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` products in each group, with a one-based ``pop_rank``."""
    require_integer("n", n, 1)
    top_products = top_per_group(
        popularity, by, popularity_sort_order(), n, "pop_rank", start=1
    )
    return top_products.select(*by, "pop_rank", "product_id", "popularity")


def with_list_position(popularity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a one-based ``list_position`` in lexicographic product id order, where "10" precedes "9"."""
    if by:
        return with_group_row_number(
            popularity, by, ["product_id"], "list_position", start=1
        )
    return with_row_number(popularity, ["product_id"], "list_position", start=1)


def rank_products(popularity: DataFrame) -> DataFrame:
    """Rank every product and add its cumulative share of all product-customer pairs."""
    checkpointed, (n_pairs,) = materialize_with_metrics(popularity, "sum(popularity)")
    ranked = with_row_number(
        checkpointed, popularity_sort_order(), "pop_rank", 1, running_total="popularity"
    )
    cumulative_share = F.col("running_total") / F.lit(n_pairs)
    return ranked.select(
        "product_id",
        "popularity",
        "pop_rank",
        cumulative_share.alias("cumulative_share"),
    )


def describe_top_products(transactions: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products with their share of all customers and most frequent description."""
    purchases = filter_purchases(transactions)
    top_products, n_top_products = materialize_with_count(
        most_popular(product_popularity(transactions), n)
    )
    descriptions = (
        lookup_join(
            purchases.select("product_id", "description"),
            top_products,
            n_top_products,
            ["product_id"],
            "semi",
        )
        .dropna()
        .groupBy("product_id", "description")
        .count()
        .groupBy("product_id")
        .agg(F.expr("min(struct(-count, description)).description AS description"))
    )
    n_customers = purchases.agg(F.count_distinct("customer_id")).scalar()
    customer_share = (F.col("popularity") / n_customers).alias("customer_share")
    with_descriptions = top_products.join(descriptions, "product_id", "left")
    return with_descriptions.select(
        "pop_rank", "product_id", "popularity", customer_share, "description"
    )


def top_products_per_country(transactions: DataFrame, n: int) -> DataFrame:
    """Return each country's top ``n`` products, with their popularity across all countries."""
    country_popularity = popularity_per_group(transactions, ["country"])
    top_products, n_top_products = materialize_with_count(
        most_popular_per_group(country_popularity, ["country"], n)
    )
    # The second scan keeps only the top products, so it shuffles a fraction of the pairs.
    purchases = filter_purchases(transactions).select(*PAIR_COLUMNS, "quantity")
    top_product_purchases = lookup_join(
        purchases,
        top_products.select("product_id"),
        n_top_products,
        ["product_id"],
        "semi",
    )
    overall_popularity = product_popularity(top_product_purchases).withColumnRenamed(
        "popularity", "overall_popularity"
    )
    return top_products.join(overall_popularity, "product_id").select(
        *top_products.columns, "overall_popularity"
    )


def summary_counts(transactions: DataFrame) -> DataFrame:
    """Count rows, purchases, pairs, products and customers per country and in total.

    ``is_total`` distinguishes the total row from a country whose value is literally "all".
    """
    rollup_rows = transactions.selectExpr(
        f"stack(2, false, country, true, '{ALL_COUNTRIES}') AS (is_total, country)",
        *(
            f"CASE WHEN {IS_PURCHASE} THEN {name} END AS {name}"
            for name in PAIR_COLUMNS
        ),
        "1L AS n",
    ).filter("country IS NOT NULL")
    empty_total = create_local_df(
        transactions.sparkSession,
        [(True, ALL_COUNTRIES, 0)],
        "is_total boolean, country string, n bigint",
    )
    return (
        rollup_rows.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", "country", *PAIR_COLUMNS)
        .agg(F.expr("sum(n) AS n"))
        .groupBy("is_total", "country")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(product_id IS NULL, 0, n)) AS n_purchases"),
            F.expr("count(product_id) AS n_pairs"),
            F.expr("count(DISTINCT product_id) AS n_products"),
            F.expr("count(DISTINCT customer_id) AS n_customers"),
        )
    )


def popularity_net_of_returns(transactions: DataFrame) -> DataFrame:
    """Compute popularity and the number of customers with a positive net quantity after returns.

    Rows are deduplicated first, because a row that was loaded twice would distort the sums.
    """
    return (
        transactions.filter(keys_not_null(PAIR_COLUMNS))
        .filter("quantity != 0")
        .select(*FIELDS)
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr("max(quantity) > 0 AS bought"),
            F.expr("sum(CAST(quantity AS DECIMAL(20, 0))) > 0 AS kept"),
        )
        .filter("bought")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS popularity"), F.expr("count_if(kept) AS net_popularity")
        )
    )
