"""Tests for the product popularity rules, using manually verified cases."""

from datetime import date

import pytest

from footfall.operators import audiences, popularity, trends
from footfall.plans.bounded import create_local_df
from footfall.queries import retail
from tests.helpers import assert_matches_sql, get_physical_plan, sorted_rows


def make_transactions_df(spark, *rows):
    """Build a DataFrame from (product, customer) tuples, with optional quantity, country and transaction date."""
    defaults = (None, None, 1, "Talvia", "2024-01-01 00:00:00")
    schema = "product_id string, customer_id bigint, quantity bigint, country string, transaction_date string"
    return create_local_df(
        spark, [(*row, *defaults[len(row) :]) for row in rows], schema
    )


def test_only_positive_quantities_count_and_returns_do_not_cancel_purchases(spark):
    df = make_transactions_df(
        spark, ("a", 1, -1), ("a", 2, 0), ("a", 3, 1), ("a", 3, -1)
    )
    assert sorted_rows(popularity.product_customers(df)) == [("a", 3)]


def test_country_filter_matches_exactly_unless_set_to_all(spark):
    df = make_transactions_df(
        spark, ("a", 1, 1, "Talvia"), ("a", 2, 1, "talvia"), ("a", 3, 1, None)
    )
    assert sorted_rows(popularity.product_popularity(df, "Talvia")) == [("a", 1)]
    assert sorted_rows(popularity.product_popularity(df, "all")) == [("a", 3)]


def test_distinct_pairs_avoids_concatenated_key_collisions(spark):
    assert (
        popularity.distinct_pairs(
            make_transactions_df(spark, ("12", 345), ("123", 45), ("12", 345))
        ).count()
        == 2
    )


def test_ties_and_listings_use_lexicographic_order(spark):
    popularity_df = popularity.product_popularity(
        make_transactions_df(spark, ("POST", 1), ("9", 1), ("10", 1))
    )
    expected = [("10", 1, 1), ("9", 1, 2), ("POST", 1, 3)]
    assert popularity.most_popular(popularity_df, 5).collect() == expected
    assert popularity.with_list_position(popularity_df).collect() == expected


def test_popularity_by_product_is_sorted_by_product_id(spark, small_folder):
    product_ids = [
        row.product_id
        for row in retail.popularity_by_product(spark, small_folder).collect()
    ]
    assert product_ids == sorted(product_ids)


def test_rolling_popularity_expires_customers_at_window_boundary(spark):
    sales = [(1, 1), (2, 3), (3, 4), (2, 6), (3, 8)]
    df = make_transactions_df(
        spark,
        *(
            ("a", customer, 1, "", f"2024-01-0{day} 12:00:00")
            for customer, day in sales
        ),
    )
    expected = [
        ("a", date(2024, 1, day), 1, rolling_count)
        for day, rolling_count in [(1, 1), (3, 2), (4, 2), (6, 2), (8, 2)]
    ]
    assert sorted_rows(trends.rolling_popularity(df, days=3)) == expected


def test_rolling_popularity_shuffles_purchases_once_and_partitions_hot_products_by_customer(
    spark,
):
    def get_customer_shuffle_flags(rows) -> list[bool]:
        plan = get_physical_plan(
            trends.rolling_popularity(make_transactions_df(spark, *rows), days=3)
        )
        return sorted(
            "customer_id" in line
            for line in plan.splitlines()
            if "Exchange hashpartitioning" in line
        )

    uniform_rows = [(str(i), i) for i in range(200)]
    assert get_customer_shuffle_flags(uniform_rows) == [False]
    assert get_customer_shuffle_flags(uniform_rows + [("a", i) for i in range(50)]) == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "busy_share", [0, 8, 100], ids=["all busy", "one busy", "none busy"]
)
def test_rolling_popularity_ignores_duplicates_nulls_and_invalid_timestamps(
    spark, either_join, monkeypatch, busy_share
):
    monkeypatch.setattr(trends, "BUSY_TASK_SHARE", busy_share)
    sales = [
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 2, 2),
        ("a", 2, 5),
        ("a", 1, 9),
        ("a", None, 3),
        ("", 1, 1),
        (None, 1, 1),
    ]
    rows = [
        (*pair, 1, "", f"2024-01-0{day} {hour}:00:00")
        for *pair, day in sales
        for hour in (10, 10, 15)
    ]
    # Add synthetic rows with missing or invalid timestamps.
    rows += [
        ("a", 3, 1, "", timestamp) for timestamp in (None, "", "2024-02-30 12:00:00")
    ]
    expected = [
        ("", 1, 1, 1),
        ("a", 1, 1, 1),
        ("a", 2, 2, 2),
        ("a", 5, 1, 1),
        ("a", 9, 1, 1),
    ]
    result_df = trends.rolling_popularity(make_transactions_df(spark, *rows), days=3)
    assert sorted_rows(result_df) == [
        (product, date(2024, 1, day), *counts) for product, day, *counts in expected
    ]


def test_rolling_popularity_returns_no_rows_for_empty_input(spark):
    assert (
        trends.rolling_popularity(make_transactions_df(spark), days=3).collect() == []
    )


def test_max_coverage_prefers_uncovered_customers_and_stops_at_full_coverage(spark):
    df = make_transactions_df(
        spark, ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 4)
    )
    assert sorted_rows(audiences.select_max_coverage_products(df, 10)) == [
        (0, "a", 3, 1),
        (1, "c", 1, 0),
    ]


def test_max_coverage_excludes_covered_customers_whether_filtered_or_materialized(
    spark, either_join
):
    customers_by_product = {
        "a": range(4),
        "b": range(3, 7),
        "c": range(6, 10),
        "d": [0, 5, 10, 11],
        "e": [1, 8, 12],
        "f": [13, 14],
    }
    df = make_transactions_df(
        spark,
        *(
            (product, customer + 1)
            for product, customers in customers_by_product.items()
            for customer in customers
        ),
    )
    expected = [
        (0, "a", 4, 11),
        (1, "c", 4, 7),
        (2, "d", 3, 4),
        (3, "f", 2, 2),
        (4, "b", 1, 1),
    ]
    assert sorted_rows(audiences.select_max_coverage_products(df, 5)) == expected


def test_shared_customers_matches_sql_without_broadcast(
    spark, odd_folder, nothing_fits
):
    assert_matches_sql(
        retail.shared_customers(spark, odd_folder),
        odd_folder,
        retail.SHARED_CUSTOMERS_SQL,
    )
