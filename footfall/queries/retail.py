"""Popularity queries over the loaded transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.popularity import publish_country_listings, read_country_listings
from footfall.operators import audiences, popularity, sketches, trends
from footfall.operators.traversal import cluster_around_picks
from footfall.plans.scratch import materialize_with_count, new_scratch_path
from footfall.queries.inputs import (
    DATED_PURCHASES_SQL,
    HOME_COUNTRY,
    PURCHASES_SQL,
    read_transactions,
)
from footfall.sources.reports import format_report_entry, write_report
from footfall.sources.tables import read_table, write_table

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM retail_rows"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all transaction rows before filtering."""
    return read_transactions(spark, folder).agg(F.expr("count(*) AS n_rows"))


POSITIVE_QUANTITY_SQL = """
    SELECT transaction_id, product_id, quantity, customer_id FROM retail_rows WHERE quantity > 0"""


def filter_positive_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice lines with a positive quantity, excluding returns and zero-quantity lines."""
    sales = popularity.positive_quantity(read_transactions(spark, folder))
    return sales.select("transaction_id", "product_id", "quantity", "customer_id")


COUNTRY_ROWS_SQL = f"""
    SELECT transaction_id, product_id, quantity, customer_id, country
    FROM retail_rows WHERE country = '{HOME_COUNTRY}'"""


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoice lines whose country exactly matches the home country."""
    country_transactions = popularity.in_country(
        read_transactions(spark, folder), HOME_COUNTRY
    )
    return country_transactions.select(
        "transaction_id", "product_id", "quantity", "customer_id", "country"
    )


PRODUCT_CUSTOMERS_SQL = f"SELECT product_id, customer_id FROM {PURCHASES_SQL}"


def project_product_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one product-customer pair per purchase across all countries."""
    return popularity.product_customers(read_transactions(spark, folder))


COUNTRY_PURCHASES_SQL = f"{PRODUCT_CUSTOMERS_SQL} WHERE country = '{HOME_COUNTRY}'"


def country_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return one product-customer pair per purchase in the home country."""
    return popularity.product_customers(read_transactions(spark, folder), HOME_COUNTRY)


DISTINCT_PAIRS_SQL = f"SELECT DISTINCT product_id, customer_id FROM {PURCHASES_SQL}"


def distinct_product_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated product-customer pairs from all purchases."""
    return popularity.distinct_pairs(read_transactions(spark, folder))


PAIR_COUNT_SQL = f"SELECT count(*) AS n_pairs FROM ({DISTINCT_PAIRS_SQL})"


def product_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct product-customer pairs."""
    return distinct_product_customer(spark, folder).agg(F.expr("count(*) AS n_pairs"))


POPULARITY_SQL = f"SELECT product_id, count(DISTINCT customer_id) AS popularity FROM {PURCHASES_SQL} GROUP BY 1"


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's popularity as its distinct customer count."""
    return popularity.product_popularity(read_transactions(spark, folder))


def popularity_partial_final(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product popularity by summing per-partition counts of the deduplicated pairs."""
    return popularity.count_customers(distinct_product_customer(spark, folder))


def popularity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return product popularity sorted lexicographically by product ID."""
    return product_popularity(spark, folder).orderBy("product_id")


REPORT_ENTRIES_SQL = f"""
    SELECT 'Product: ' || product_id || ' Popularity: ' || popularity || ';' AS report_entry
    FROM ({POPULARITY_SQL})"""


def popularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the popularity of every product as a text report, and return the entries as written."""
    listing = popularity.with_list_position(product_popularity(spark, folder))
    entries = listing.select(
        "list_position", format_report_entry().alias("report_entry")
    )
    path = new_scratch_path(spark, "report")
    write_report(spark, path, [], entries)
    return spark.read.text(path).toDF("report_entry")


_SUMMARY_AGGS_SQL = """
    count(*) AS n_rows, count(*) FILTER (bought) AS n_purchases,
    count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_pairs,
    count(DISTINCT product_id) FILTER (bought) AS n_products,
    count(DISTINCT customer_id) FILTER (bought) AS n_customers
    FROM (SELECT *, quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AS bought FROM retail_rows)"""
SUMMARY_COUNTS_SQL = f"""
    SELECT false AS is_total, country, {_SUMMARY_AGGS_SQL} WHERE country IS NOT NULL GROUP BY country
    UNION ALL SELECT true, 'all', {_SUMMARY_AGGS_SQL}"""


def row_and_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, purchases and distinct pairs, products and customers, per country and overall."""
    return popularity.summary_counts(read_transactions(spark, folder))


COUNTRY_LISTINGS_SQL = f"""
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity,
           row_number() OVER (PARTITION BY country ORDER BY product_id) AS list_position
    FROM {PURCHASES_SQL} WHERE country IS NOT NULL GROUP BY 1, 2"""


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full popularity listings, partitioned by country, and read them back."""
    output_dir = new_scratch_path(spark, "listings")
    publish_country_listings(read_transactions(spark, folder), output_dir)
    return read_country_listings(spark, output_dir)


RANKING_SQL = f"""
    SELECT *, row_number() OVER best_first AS pop_rank,
           sum(popularity) OVER best_first / sum(popularity) OVER () AS cumulative_share
    FROM ({POPULARITY_SQL}) WINDOW best_first AS (ORDER BY popularity DESC, product_id)"""


def popularity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by popularity, with the cumulative share of product-customer pairs."""
    return popularity.rank_products(product_popularity(spark, folder))


TOP_PRODUCTS_SQL = f"""
    SELECT pop_rank, product_id, popularity,
           popularity / (SELECT count(DISTINCT customer_id) FROM {PURCHASES_SQL}) AS customer_share,
           (SELECT description FROM {PURCHASES_SQL} p WHERE p.product_id = r.product_id AND description IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS description
    FROM ({RANKING_SQL}) r WHERE pop_rank <= 5"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 products by popularity, with their customer share and most frequent description."""
    return popularity.describe_top_products(read_transactions(spark, folder), n=5)


COUNTRY_TOP_PRODUCTS_SQL = f"""
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS pop_rank,
           product_id, popularity
    FROM ({COUNTRY_LISTINGS_SQL}) QUALIFY pop_rank <= 5"""
COUNTRY_TOP_PRODUCTS_OVERALL_SQL = f"""
    SELECT l.*, o.popularity AS overall_popularity
    FROM ({COUNTRY_TOP_PRODUCTS_SQL}) l JOIN ({POPULARITY_SQL}) o USING (product_id)"""


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 products per country, with their overall popularity."""
    return popularity.top_products_per_country(read_transactions(spark, folder), n=5)


NET_POPULARITY_SQL = """
    SELECT product_id, count(*) AS popularity, count(*) FILTER (net > 0) AS net_popularity
    FROM (SELECT product_id, sum(quantity) AS net FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM retail_rows)
          WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
          GROUP BY product_id, customer_id HAVING max(quantity) > 0)
    GROUP BY 1"""


def popularity_net_of_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's popularity and its count of customers with a positive net quantity after returns."""
    return popularity.popularity_net_of_returns(read_transactions(spark, folder))


ORDER_POPULARITY_SQL = """
    SELECT l_partkey AS product_id, count(DISTINCT o_custkey) AS popularity
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE n_name = 'NATION_7' AND l_partkey IS NOT NULL AND l_quantity > 0 AND NOT isnan(l_quantity)
          AND l_returnflag IS DISTINCT FROM 'R'
    GROUP BY 1"""


def order_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product popularity for one nation from the lineitem, orders, customer and nation tables.

    Semi joins filter customers and then orders by nation before the join to line items. Each join key
    is unique on one side, so adaptive query execution can split skewed partitions on the other.
    """
    lineitem, orders, customer, nation = (
        read_table(spark, folder, name)
        for name in ("lineitem", "orders", "customer", "nation")
    )
    nation_customers = customer.join(
        nation.filter("n_name = 'NATION_7'"),
        F.expr("c_nationkey = n_nationkey"),
        "semi",
    )
    nation_orders = orders.join(
        nation_customers, F.expr("o_custkey = c_custkey"), "semi"
    )
    transactions = (
        lineitem.filter("NOT isnan(l_quantity) AND NOT l_returnflag <=> 'R'")
        .join(nation_orders, F.expr("l_orderkey = o_orderkey"))
        .selectExpr(
            "l_partkey AS product_id",
            "o_custkey AS customer_id",
            "l_quantity AS quantity",
        )
    )
    return popularity.product_popularity(transactions)


MONTHLY_TOP_PRODUCTS_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month ORDER BY popularity DESC, product_id) AS pop_rank
        FROM (SELECT date_trunc('month', sold_at) AS month, product_id, count(DISTINCT customer_id) AS popularity
              FROM {DATED_PURCHASES_SQL} GROUP BY 1, 2))
    SELECT strftime(r.month, '%Y-%m') AS sale_month, r.pop_rank, r.product_id, r.popularity,
           earlier.pop_rank AS previous_rank
    FROM ranked r LEFT JOIN ranked earlier
         ON earlier.product_id = r.product_id AND earlier.month + INTERVAL 1 MONTH = r.month
    WHERE r.pop_rank <= 5"""


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 products per month by popularity, with their rank in the previous month."""
    return trends.monthly_top_products(read_transactions(spark, folder), n=5)


POPULARITY_GROWTH_SQL = f"""
    SELECT product_id, sale_month, count(*) AS new_customers,
           (sum(count(*)) OVER (PARTITION BY product_id ORDER BY sale_month))::BIGINT AS popularity_to_date
    FROM (SELECT product_id, strftime(min(sold_at), '%Y-%m') AS sale_month
          FROM {DATED_PURCHASES_SQL} GROUP BY product_id, customer_id)
    GROUP BY 1, 2"""


def popularity_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-time customers per product and month, with a running total giving popularity to date."""
    return trends.popularity_growth(read_transactions(spark, folder))


ROLLING_POPULARITY_SQL = f"""
    WITH visits AS (SELECT DISTINCT product_id, customer_id, sold_at::DATE AS sale_day FROM {DATED_PURCHASES_SQL})
    SELECT d.product_id, d.sale_day, count(*) FILTER (v.sale_day = d.sale_day) AS day_popularity,
           count(DISTINCT customer_id) AS rolling_popularity
    FROM (SELECT DISTINCT product_id, sale_day FROM visits) d
    JOIN visits v ON v.product_id = d.product_id AND v.sale_day BETWEEN d.sale_day - 27 AND d.sale_day
    GROUP BY 1, 2"""


def rolling_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's distinct customers per sale date and over a trailing 28-day window."""
    return trends.rolling_popularity(read_transactions(spark, folder), days=28)


SHARED_CUSTOMERS_SQL = f"""
    WITH pairs AS ({DISTINCT_PAIRS_SQL}), ranked AS ({RANKING_SQL})
    SELECT l.product_id,
           row_number() OVER (PARTITION BY l.product_id ORDER BY count(*) DESC, o.product_id) AS other_rank,
           o.product_id AS other_product_id, count(*) AS n_shared,
           count(*) / (l.popularity + o.popularity - count(*)) AS overlap_share
    FROM ranked l JOIN pairs a USING (product_id) JOIN pairs b USING (customer_id)
    JOIN ranked o ON o.product_id = b.product_id
    WHERE l.pop_rank <= 20 AND l.product_id != o.product_id
    GROUP BY l.product_id, l.popularity, o.product_id, o.popularity QUALIFY other_rank <= 5"""


def shared_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 co-purchased products, by shared customers, for each of the 20 most popular products."""
    return audiences.top_copurchased_products(
        read_transactions(spark, folder), n_leaders=20, n_others=5
    )


def widest_reach_products(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 products by greedy maximum coverage of customers."""
    return audiences.select_max_coverage_products(
        read_transactions(spark, folder), n=10
    )


def customer_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to the nearest of 10 farthest-first archetypes by purchase breadth and frequency."""
    profiles, n_customers = materialize_with_count(
        audiences.customer_profiles(read_transactions(spark, folder))
    )
    assignments = cluster_around_picks(profiles, dim=2, k=10, n_rows=n_customers)
    return assignments.toDF("customer_id", "archetype_rank", "archetype_id", "distance")


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's popularity without shuffling the product-customer pairs."""
    return sketches.estimated_popularity(read_transactions(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 products by estimated popularity."""
    return sketches.estimated_top_products(read_transactions(spark, folder), n=100)


def approx_pair_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per country and load month, then roll up the sketches to estimate pair counts at every grain."""
    stored = write_table(
        sketches.pair_sketches(read_transactions(spark, folder)),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.roll_up_sketches(stored)
