"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from footfall.plans import ranking
from footfall.queries import clustering, proximity, retail, siting, streams
from tests.helpers import assert_matches_sql, get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(retail.country_purchases(spark, small_folder))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(country,Talvia)" in plan and "GreaterThan(quantity,0)" in plan
    assert "description" not in plan and "Exchange" not in plan


def test_popularity_shuffles_by_pair_then_by_product(spark, small_folder):
    plan = get_physical_plan(retail.product_popularity(spark, small_folder))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert ["customer_id" in line for line in exchanges] == [False, True]


@pytest.mark.parametrize(
    "query",
    [siting.distance_to_centers, siting.uncovered_points, proximity.bucket_points],
)
def test_point_labelling_avoids_shuffles_joins_and_python_udfs(
    spark, small_folder, query
):
    plan = get_physical_plan(query(spark, small_folder))
    assert not any(token in plan for token in ("Exchange", "Join", "Python", "fleet"))


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, small_folder):
    assert "row_number(), 111, Partial" in get_physical_plan(
        clustering.initial_radius(spark, small_folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        proximity.radius_join,
        proximity.ball_weights,
        proximity.euclidean,
        siting.center_removal_impact,
        retail.top_products,
    ],
)
def test_joins_are_equi_joins(spark, small_folder, query):
    plan = get_physical_plan(query(spark, small_folder))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_two_stage_top_k_applies_partial_limit_before_each_shuffle(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(ranking, "MERGED_ROWS", 0)
    two_stage_df = siting.kcenter_objective(spark, odd_folder)
    assert get_physical_plan(two_stage_df).count("row_number(), 301, Partial") == 2
    assert_matches_sql(two_stage_df, odd_folder, siting.PLAN_OBJECTIVES_SQL)
    assert_matches_sql(
        siting.center_removal_impact(spark, odd_folder),
        odd_folder,
        siting.REMOVAL_IMPACT_SQL,
    )
    assert_matches_sql(
        streams.stream_top_products(spark, odd_folder),
        odd_folder,
        retail.COUNTRY_TOP_PRODUCTS_SQL,
    )
