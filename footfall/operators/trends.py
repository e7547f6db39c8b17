"""Product popularity over time. Purchases without a valid sale timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.functions.reuse import pushdown_barrier
from footfall.functions.text import parse_timestamp
from footfall.operators.popularity import (
    PAIR_COLUMNS,
    count_customers,
    most_popular_per_group,
    filter_purchases,
)
from footfall.plans.bounded import lookup_join
from footfall.plans.parallel import parallelism
from footfall.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A product is a hot key if its rows exceed this fraction of an average task's input.
BUSY_TASK_SHARE = 0.25

_SALE_MONTH = "substring(string(month), 1, 7) AS sale_month"


def with_sale_time(transactions: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` into ``sold_at``, which is null for invalid timestamps."""
    return transactions.withColumn(
        "sold_at", pushdown_barrier(parse_timestamp("transaction_date"))
    )


def _dated_pairs(transactions: DataFrame) -> DataFrame:
    purchases = with_sale_time(filter_purchases(transactions)).filter(
        "sold_at IS NOT NULL"
    )
    return purchases.selectExpr(*PAIR_COLUMNS, "date(sold_at) AS sale_day")


def monthly_top_products(transactions: DataFrame, n: int) -> DataFrame:
    """Return each month's ``n`` most popular products and their rank in the previous month.

    The previous rank is computed by counting the products ranked at or above each one, which avoids
    sorting all of a month's products.
    """
    pairs = _dated_pairs(transactions).selectExpr(
        "trunc(sale_day, 'month') AS month", *PAIR_COLUMNS
    )
    monthly_counts = materialize(count_customers(pairs.distinct(), ["month"]))
    top_products, n_top_products = materialize_with_count(
        most_popular_per_group(monthly_counts, ["month"], n)
    )
    previous_month = monthly_counts.selectExpr(
        "add_months(month, 1) AS month",
        "product_id AS rival_id",
        "popularity AS rival_popularity",
    )
    join_keys = ["month", "product_id"]
    previous_counts = previous_month.toDF(*join_keys, "own_popularity")
    top_previous_counts = lookup_join(
        previous_counts,
        top_products.select(*join_keys),
        n_top_products,
        join_keys,
        "semi",
    )
    previous_ranks = (
        lookup_join(previous_month, top_previous_counts, n_top_products, ["month"])
        .filter(
            "rival_popularity > own_popularity"
            " OR (rival_popularity = own_popularity AND rival_id <= product_id)"
        )
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS previous_rank"))
    )
    return top_products.join(previous_ranks, join_keys, "left").selectExpr(
        _SALE_MONTH, "pop_rank", "product_id", "popularity", "previous_rank"
    )


def popularity_growth(transactions: DataFrame) -> DataFrame:
    """Return the monthly and cumulative counts of first-time customers for each product."""
    return (
        _dated_pairs(transactions)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("trunc(min(sale_day), 'month') AS month"))
        .groupBy("product_id", "month")
        .agg(F.expr("count(*) AS new_customers"))
        .selectExpr(
            "product_id",
            _SALE_MONTH,
            "new_customers",
            "sum(new_customers) OVER (PARTITION BY product_id ORDER BY month) AS popularity_to_date",
        )
    )


def rolling_popularity(transactions: DataFrame, days: int) -> DataFrame:
    """Count distinct customers per product and sale day, and over a trailing window of ``days`` days.

    All steps reuse a single shuffle by product. Hot products would skew that shuffle, so they are
    also partitioned by customer, and only their daily totals are shuffled by product.
    """
    require_integer("days", days, 1)
    # Running every step in one task uses more memory per row, so double the partition count.
    purchases = _dated_pairs(transactions)
    n_partitions = 2 * parallelism(transactions)
    hot_products, n_hot = _find_hot_products(
        transactions, BUSY_TASK_SHARE / n_partitions
    )
    if not n_hot:
        return _count_rolling_customers(
            purchases.repartition(n_partitions, "product_id"), days
        )
    regular_purchases, hot_purchases = (
        lookup_join(purchases, hot_products, n_hot, ["product_id"], how)
        for how in ("anti", "semi")
    )
    by_product = regular_purchases.repartition(n_partitions, "product_id")
    # Unlike ``distinct``, this deduplicates with the same shuffle that the product-customer window needs.
    by_customer = hot_purchases.groupBy(*PAIR_COLUMNS).agg(
        F.expr("explode(collect_set(sale_day)) AS sale_day")
    )
    return _count_rolling_customers(by_product, days).union(
        _count_rolling_customers(by_customer, days)
    )


def _find_hot_products(
    transactions: DataFrame, fraction: float
) -> tuple[DataFrame, int]:
    """Return the products with more than ``fraction`` of the rows, and their count (below ``1 / fraction``)."""
    product_counts, (n_rows,) = materialize_with_metrics(
        transactions.groupBy("product_id").count(), "coalesce(sum(count), 0)"
    )
    return materialize_with_count(
        product_counts.filter(F.col("count") > fraction * n_rows).select("product_id")
    )


def _count_rolling_customers(purchases: DataFrame, days: int) -> DataFrame:
    """Count daily and rolling customers from ``(product_id, customer_id, sale_day)`` rows, ignoring duplicates.

    A customer enters a product's window on a purchase and exits ``days`` days after their latest
    one. A running sum of those entries and exits gives the exact count without replicating each
    purchase into every window.
    """
    over_clause = "OVER (PARTITION BY product_id, customer_id ORDER BY sale_day)"
    deltas = purchases.selectExpr(
        "product_id",
        "sale_day",
        f"if(sale_day = lag(sale_day) {over_clause}, 0, 1) AS buys",
        f"if(datediff(sale_day, lag(sale_day) {over_clause}) <= {days}, 0, 1) AS enters",
        f"if(datediff(lead(sale_day) {over_clause}, sale_day) <= {days}, 0, 1) AS leaves",
    ).selectExpr(
        "product_id",
        f"""stack(2, sale_day, buys, enters, date_add(sale_day, {days}), 0, -leaves)
            AS (sale_day, buyers, change)""",
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("sale_day")
    return (
        deltas.groupBy("product_id", "sale_day")
        .agg(F.expr("sum(buyers) AS day_popularity"), F.expr("sum(change) AS change"))
        .withColumn("rolling_popularity", F.sum("change").over(cumulative_window))
        .filter("day_popularity > 0")
        .drop("change")
    )
