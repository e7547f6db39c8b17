"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from footfall.queries import clustering, ingest, proximity, retail, siting, streams
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    retail.row_count: retail.ROW_COUNT_SQL,
    retail.filter_positive_quantity: retail.POSITIVE_QUANTITY_SQL,
    retail.filter_country: retail.COUNTRY_ROWS_SQL,
    retail.project_product_customer: retail.PRODUCT_CUSTOMERS_SQL,
    retail.country_purchases: retail.COUNTRY_PURCHASES_SQL,
    retail.distinct_product_customer: retail.DISTINCT_PAIRS_SQL,
    retail.product_customer_count: retail.PAIR_COUNT_SQL,
    retail.product_popularity: retail.POPULARITY_SQL,
    retail.popularity_partial_final: retail.POPULARITY_SQL,
    retail.popularity_by_product: retail.POPULARITY_SQL,
    retail.popularity_report: retail.REPORT_ENTRIES_SQL,
    retail.row_and_pair_counts: retail.SUMMARY_COUNTS_SQL,
    retail.popularity_by_country: retail.COUNTRY_LISTINGS_SQL,
    retail.popularity_ranking: retail.RANKING_SQL,
    retail.top_products: retail.TOP_PRODUCTS_SQL,
    retail.top_products_per_country: retail.COUNTRY_TOP_PRODUCTS_OVERALL_SQL,
    retail.popularity_net_of_returns: retail.NET_POPULARITY_SQL,
    retail.order_popularity: retail.ORDER_POPULARITY_SQL,
    retail.monthly_top_products: retail.MONTHLY_TOP_PRODUCTS_SQL,
    retail.popularity_growth: retail.POPULARITY_GROWTH_SQL,
    retail.rolling_popularity: retail.ROLLING_POPULARITY_SQL,
    retail.shared_customers: retail.SHARED_CUSTOMERS_SQL,
    ingest.popularity_top_job: ingest.TOP_REPORT_SQL,
    ingest.popularity_listing_job: ingest.LISTING_REPORT_SQL,
    ingest.load_transactions: ingest.LOADED_TRANSACTIONS_SQL,
    ingest.parse_vector: ingest.PARSED_VECTORS_SQL,
    ingest.load_points: ingest.LOADED_POINTS_SQL,
    ingest.audit_transaction_files: ingest.FILE_AUDIT_SQL,
    ingest.validate_points: ingest.POINT_VALIDATION_SQL,
    ingest.merge_popularity_update: ingest.MERGED_POPULARITY_SQL,
    ingest.withdraw_transaction_files: ingest.POPULARITY_WITHOUT_NOVEMBER_SQL,
    proximity.unit_weights: proximity.UNIT_WEIGHTS_SQL,
    proximity.weigh_locations: proximity.LOCATION_WEIGHTS_SQL,
    proximity.bucket_points: proximity.BUCKETS_SQL,
    proximity.squared_euclidean: proximity.SQUARED_FROM_FIRST_SQL,
    proximity.euclidean: proximity.DISTANCE_FROM_FIRST_SQL,
    proximity.pairwise_distances: proximity.BATCH_DISTANCES_SQL,
    proximity.radius_join: proximity.RADIUS_JOIN_SQL,
    proximity.nearest_point_join: proximity.NEAREST_POINTS_SQL,
    proximity.ball_weights: proximity.BALL_WEIGHTS_SQL,
    proximity.heaviest_ball: proximity.HEAVIEST_BALLS_SQL,
    proximity.uncovered_weight: proximity.UNCOVERED_WEIGHT_SQL,
    proximity.sparse_pickups: proximity.SPARSE_PICKUPS_SQL,
    siting.center_catchments: siting.CATCHMENTS_SQL,
    siting.assign_nearest_center: siting.NEAREST_CENTERS_SQL,
    siting.distance_to_centers: siting.CENTER_DISTANCES_SQL,
    siting.center_weights: siting.CENTER_WEIGHTS_SQL,
    siting.uncovered_points: siting.UNCOVERED_POINTS_SQL,
    siting.farthest_point: siting.FARTHEST_POINTS_SQL,
    siting.rank_by_distance: siting.DISTANCE_RANKS_SQL,
    siting.trim_outliers: siting.TRIMMED_POINTS_SQL,
    siting.kcenter_objective: siting.PLAN_OBJECTIVES_SQL,
    siting.objective_per_fleet: siting.FLEET_OBJECTIVES_SQL,
    siting.cluster_profile: siting.CLUSTER_PROFILE_SQL,
    siting.plan_reassignment: siting.REASSIGNMENT_SQL,
    siting.center_removal_impact: siting.REMOVAL_IMPACT_SQL,
    clustering.initial_radius: clustering.INITIAL_RADII_SQL,
    streams.stream_product_popularity: streams.LINE_POPULARITY_SQL,
    streams.stream_distinct_pairs: streams.COUNTRY_PAIRS_SQL,
    streams.stream_daily_popularity: streams.ON_TIME_DAILY_POPULARITY_SQL,
    streams.stream_top_products: retail.COUNTRY_TOP_PRODUCTS_SQL,
    streams.stream_outlier_alerts: streams.OUTLIER_ALERTS_SQL,
    streams.stream_center_load: streams.CENTER_LOAD_SQL,
    streams.stream_farthest_outliers: streams.FARTHEST_PICKUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])
