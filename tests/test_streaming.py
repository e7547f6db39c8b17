"""Tests for streaming queries across micro-batches, including recovery from mid-batch failures."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.points import filter_valid_points
from footfall.queries import retail, streams
from footfall.queries.inputs import VALIDATED_LINES_SQL, read_plan
from footfall.sources.lines import stream_lines
from footfall.sources.store import Store
from footfall.sources.tables import stream_table
from footfall.streaming import monitoring, popularity, summaries
from footfall.streaming.runner import await_all
from tests import brute_force
from tests.helpers import assert_matches_sql, sorted_rows, interrupt_at_commit
from tests.made_tables import write_table


@pytest.fixture
def run_in_pieces(spark, odd_folder, tmp_path):
    """Stream a table in three micro-batches, injecting one failure before a commit and one just after it."""

    def run(table: str, start_stream) -> Store:
        rows = pq.read_table(f"{odd_folder}/{table}.parquet")
        root = str(tmp_path / "root")
        landing_dir = tmp_path / f"{table}.parquet"
        landing_dir.mkdir()
        for batch_id, row_indices in enumerate(
            np.array_split(np.arange(rows.num_rows), 3)
        ):
            pq.write_table(rows.take(row_indices), landing_dir / f"{batch_id}.parquet")

        def run_to_completion():
            queries = start_stream(
                stream_table(spark, str(tmp_path), table, files_per_batch=1), root
            )
            await_all(*queries if isinstance(queries, list) else [queries])

        for after_publishing in (False, True):
            with pytest.raises(StreamingQueryException), interrupt_at_commit(
                1, after_publishing
            ):
                run_to_completion()
        run_to_completion()
        assert Store(spark, root).n_commits == 3
        return Store(spark, root)

    return run


def test_popularity(spark, odd_folder, run_in_pieces):
    store = run_in_pieces("retail_text", popularity.track_popularity)
    assert_matches_sql(
        store.read("popularity"), odd_folder, streams.LINE_POPULARITY_SQL
    )
    quarantined_df = spark.read.parquet(f"{store.root}/quarantine").select(
        "line_id", "reason"
    )
    malformed_sql = (
        f"SELECT line_id, reason FROM {VALIDATED_LINES_SQL} WHERE reason NOT NULL"
    )
    assert_matches_sql(quarantined_df, odd_folder, malformed_sql)


def test_top_products(odd_folder, run_in_pieces):
    store = run_in_pieces(
        "retail_rows", lambda df, root: popularity.track_top_products(df, 5, root)
    )
    assert_matches_sql(
        store.read("top_products"), odd_folder, retail.COUNTRY_TOP_PRODUCTS_SQL
    )


def test_daily_popularity(odd_folder, run_in_pieces):
    store = run_in_pieces(
        "retail_rows", lambda df, root: popularity.track_daily_popularity(df, 48, root)
    )
    assert_matches_sql(
        store.read("popularity"), odd_folder, streams.ON_TIME_DAILY_POPULARITY_SQL
    )
    assert sorted_rows(store.read("set_aside").select("reason").distinct()) == [
        ("late",),
        ("undated",),
    ]


def test_outlier_alerts(spark, odd_folder, run_in_pieces):
    centers = read_plan(spark, odd_folder, "current")
    store = run_in_pieces(
        "pickup_text",
        lambda df, root: monitoring.emit_outlier_alerts(df, centers, 2, 0.25, root),
    )
    alerts_df = store.read("alerts").select("line_id", "center_rank", "distance")
    assert_matches_sql(alerts_df, odd_folder, streams.OUTLIER_ALERTS_SQL)


def test_center_load(spark, odd_folder, run_in_pieces):
    centers = read_plan(spark, odd_folder, "current")
    store = run_in_pieces(
        "pickups",
        lambda df, root: monitoring.track_center_load(
            filter_valid_points(df, 2), centers, 2, "picked_at", root
        ),
    )
    assert_matches_sql(
        store.read("load").withColumnRenamed("day", "pickup_day"),
        odd_folder,
        streams.CENTER_LOAD_SQL,
    )


def test_farthest_points(spark, odd_folder, run_in_pieces):
    centers = read_plan(spark, odd_folder, "proposed")
    store = run_in_pieces(
        "pickups",
        lambda df, root: monitoring.track_farthest_points(
            filter_valid_points(df, 2), centers, 2, 100, root
        ),
    )
    assert_matches_sql(store.read("farthest"), odd_folder, streams.FARTHEST_PICKUPS_SQL)


def test_coreset(odd_folder, run_in_pieces):
    store = run_in_pieces(
        "feature_points",
        lambda df, root: summaries.track_coreset(
            filter_valid_points(df, 7), 7, 30, root
        ),
    )
    points = brute_force.read_points(odd_folder, "feature_points", 7)
    coreset = store.read("coreset").collect()
    radius = max(row.cluster_radius for row in coreset)
    assert (
        len(coreset) <= 30
        and store.read("summary").count() <= 30 * summaries.SUMMARY_CAPACITY_FACTOR
    )
    assert sum(row.weight for row in coreset) == len(points.ids)
    assert (
        brute_force.objective(
            points.at, points.of([row.point_id for row in coreset]), 0
        )
        <= radius
    )
    assert radius <= 4 * brute_force.traversal_radius(points.at, 30)


def test_centers(odd_folder, run_in_pieces):
    store = run_in_pieces(
        "feature_points",
        lambda df, root: summaries.track_centers(
            filter_valid_points(df, 7), 7, 12, 11, root
        ),
    )
    points = brute_force.read_points(odd_folder, "feature_points", 7)
    centers = points.of([row.point_id for row in store.read("centers").collect()])
    assert brute_force.optimum_is_at_least(
        points.at, 12, 11, brute_force.objective(points.at, centers, 11) / 5
    )


def write_stream_file(
    folder: Path, table: str, file_name: str, rows: list[tuple]
) -> None:
    (folder / f"{table}.parquet").mkdir(exist_ok=True)
    write_table(folder / f"{table}.parquet" / file_name, table, rows)


def test_pairs_are_deduplicated_regardless_of_time_gap(spark, tmp_path):
    for year, customers in [(2020, [1, 1, 2]), (2024, [2, 3])]:
        rows = [
            (None, "a", None, 1, None, None, customer, "Talvia", datetime(year, 1, 1))
            for customer in customers
        ]
        write_stream_file(tmp_path, "retail_rows", str(year), rows)
        stream = stream_table(spark, str(tmp_path), "retail_rows")
        await_all(popularity.track_distinct_pairs(stream, f"{tmp_path}/root"))
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/root/pairs")) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
    ]


def test_window_evicts_expired_days_and_accepts_late_points(spark, tmp_path):
    def ingest_and_read_window(file_name: str, *pickups: tuple) -> list[tuple]:
        write_stream_file(
            tmp_path,
            "pickups",
            file_name,
            [(key, [x, 0.0], None, datetime(2024, 1, day)) for key, x, day in pickups],
        )
        stream = stream_table(spark, str(tmp_path), "pickups")
        root = f"{tmp_path}/root"
        await_all(summaries.track_window_centers(stream, 2, 1, 1, "picked_at", 7, root))
        return sorted_rows(
            Store(spark, root).read("window").selectExpr("role", "coords[0]")
        )

    assert ingest_and_read_window(
        "a", *((key, 0.0, 1) for key in range(9)), (9, 70.0, 2)
    ) == [("center", 0), ("outlier", 70)]
    assert ingest_and_read_window("b", (10, 5.0, 8), (11, 5.0, 3), (12, 99.0, 1)) == [
        ("center", 5),
        ("outlier", 70),
    ]


def test_window_buffers_spurious_future_dates_but_advances_after_real_gap(
    spark, tmp_path
):
    def ingest_and_read_years(file_name: str, *years: int) -> list:
        keys = range(10 * ord(file_name), 10 * ord(file_name) + len(years))
        write_stream_file(
            tmp_path,
            "pickups",
            file_name,
            [
                (key, [key, 0], None, datetime(year, 1, 1))
                for key, year in zip(keys, years)
            ],
        )
        stream = stream_table(spark, str(tmp_path), "pickups")
        root = f"{tmp_path}/root"
        await_all(summaries.track_window_centers(stream, 2, 1, 1, "picked_at", 7, root))
        tables = map(Store(spark, root).read, ["summary", "ahead"])
        return [sorted(row.day.year for row in table.collect()) for table in tables]

    assert ingest_and_read_years("a", 2020, 2020, 2022, *[2999] * 4) == [
        [2020] * 2,
        [2022, *[2999] * 4],
    ]
    assert ingest_and_read_years("b", 2022, 2022) == [[2022] * 3, [2999] * 4]


def test_window_summary_has_capacity_for_large_outlier_budget(spark, tmp_path):
    rng = np.random.default_rng(0)
    two_clusters = rng.uniform(0, 1, (5000, 2)) + 50 * rng.integers(2, size=(5000, 1))
    coords = np.vstack([two_clusters, rng.uniform(1e3, 1e5, (800, 2))]).tolist()
    days = [datetime(2024, 1, 1 + (key % 9 == 0)) for key in range(len(coords))]
    write_stream_file(
        tmp_path,
        "pickups",
        "a",
        [(key, coords[key], None, day) for key, day in enumerate(days)],
    )
    stream = stream_table(spark, str(tmp_path), "pickups")
    root = f"{tmp_path}/root"
    await_all(summaries.track_window_centers(stream, 2, 2, 800, "picked_at", 7, root))
    window = Store(spark, root).read("window").collect()
    assert (
        sum(row.weight for row in window if row.role == "outlier") == 800
        and window[0].objective_bound < 1.5
    )


def test_line_streams_accept_text_file_source(spark, odd_folder, tmp_path):
    # Synthetic input: one purchase and one point far from every center.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mixed.csv").write_text("1,9,mug,2,d,p,7,Talvia\n50,50\n")
    lines_df = stream_lines(spark, f"{tmp_path}/in")
    centers = read_plan(spark, odd_folder, "current")
    await_all(
        *popularity.track_popularity(lines_df, f"{tmp_path}/sales"),
        monitoring.emit_outlier_alerts(lines_df, centers, 2, 1.0, f"{tmp_path}/alerts"),
    )
    assert sorted_rows(Store(spark, f"{tmp_path}/sales").read("popularity")) == [
        ("9", 1)
    ]
    assert sorted_rows(
        Store(spark, f"{tmp_path}/alerts").read("alerts").select("coords")
    ) == [([50.0, 50.0],)]
