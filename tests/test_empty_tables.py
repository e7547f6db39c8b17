"""Test that queries which iterate, collect results or observe metrics terminate cleanly on empty input."""

import pytest

from footfall.queries import clustering, ingest, proximity, retail, siting, streams


@pytest.mark.parametrize(
    "query",
    [
        retail.popularity_ranking,
        retail.widest_reach_products,
        retail.customer_archetypes,
        retail.approx_pair_rollup,
        ingest.popularity_listing_job,
        ingest.update_coreset_store,
        proximity.heaviest_ball,
        proximity.approx_ball_weights,
        proximity.approx_nearest_neighbour,
        siting.approx_objective,
        clustering.kcenter_outliers_job,
        clustering.coreset_kcenter_job,
        clustering.coreset_kcenter_labels,
        clustering.weighted_coreset,
        clustering.merge_coresets,
        clustering.cover_at_radius,
        clustering.greedy_cover,
        clustering.kcenter_per_batch,
        clustering.approx_kcenter,
        clustering.approx_kcenter_outliers,
        clustering.outlier_model_scoring,
        clustering.kmeans_baseline,
        clustering.trimmed_kmeans,
        clustering.choose_k_and_z,
        streams.stream_coreset,
        streams.stream_kcenter_outliers,
        streams.stream_window_kcenter_outliers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
