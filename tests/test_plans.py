"""Tests for checkpoints, salted joins and distributed ranking."""

import random
from collections import Counter
from itertools import accumulate, combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.plans import ranking, skew
from footfall.plans.bounded import (
    collect_if_small,
    create_local_df,
    split_by_group_size,
)
from footfall.plans.scratch import get_checkpoint_dir
from footfall.plans.skew import salted_join, tiled_join, unordered_pairs
from tests.helpers import sorted_rows


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate (id, key, value) rows where one key and one value each appear in about half of the rows."""
    rng = random.Random(n_rows)
    values = [0.0, 1e-300, 1.0001, 1.0002, 7.5, float("inf")]
    return [
        (
            row_id,
            rng.choice([0, rng.randrange(12)]),
            rng.choice([1.0, rng.choice(values)]),
        )
        for row_id in range(n_rows)
    ]


@pytest.fixture
def skewed(spark):
    return create_local_df(
        spark, make_skewed_rows(400), "id bigint, key bigint, value double"
    )


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def mock_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    assert (
        get_checkpoint_dir(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_collect_if_small_returns_none_above_row_limit(skewed):
    assert collect_if_small(skewed, 400).num_rows == 400
    assert collect_if_small(skewed, 399) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, nothing_fits, how):
    lookup_df = create_local_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (99, "d")], "key bigint, label string"
    )
    assert sorted_rows(salted_join(skewed, lookup_df, ["key"], how)) == sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_unordered_pairs_returns_each_pair_once(skewed, either_join):
    pairs = (
        unordered_pairs(skewed, ["key"], "id").select("one.id", "other.id").collect()
    )
    expected = [
        (left[0], right[0])
        for left, right in combinations(make_skewed_rows(400), 2)
        if left[1] == right[1]
    ]
    assert sorted_rows(map(sorted, pairs)) == expected


@pytest.mark.parametrize("listed", [1000, 0])
def test_tiled_join_balances_partitions_when_both_sides_are_skewed(
    skewed, nothing_fits, monkeypatch, listed
):
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", listed)
    left_df = skewed.select("key", "id")
    right_df = skewed.selectExpr("key", "id AS other")
    joined_rows = (
        tiled_join(left_df, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted_rows(row[:3] for row in joined_rows) == sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 4


def test_split_by_group_size(skewed, either_join):
    small_groups_df, large_groups_df = split_by_group_size(skewed, ["key"], 100)
    hot_key_rows = [row for row in make_skewed_rows(400) if row[1] == 0]
    assert sorted_rows(large_groups_df.select(*skewed.columns, "group_size")) == [
        (*row, len(hot_key_rows)) for row in hot_key_rows
    ]
    assert small_groups_df.count() == 400 - len(hot_key_rows)


def test_row_numbers_and_running_totals_span_partitions(skewed, many_slices):
    ordered = sorted(make_skewed_rows(400), key=lambda row: (-row[2], row[0]))
    totals = accumulate(row[1] for row in ordered)
    numbered_df = ranking.with_row_number(
        skewed, [F.desc("value"), "id"], "place", 1, running_total="key"
    )
    assert sorted_rows(numbered_df) == sorted_rows(
        (*row, *rank_and_total)
        for row, *rank_and_total in zip(ordered, range(1, 401), totals)
    )


@pytest.mark.parametrize("lowered_limit", [None, "TASK_TOP_ROWS", "MERGED_ROWS"])
def test_top_rows_overall_and_per_group(
    skewed, many_slices, monkeypatch, lowered_limit
):
    if lowered_limit:
        monkeypatch.setattr(ranking, lowered_limit, 2)
    order_by = [F.desc("value"), "id"]
    ordered = sorted(make_skewed_rows(400), key=lambda row: (-row[2], row[0]))
    assert sorted_rows(ranking.top_rows(skewed, order_by, 150, "place")) == sorted_rows(
        (*row, rank) for rank, row in enumerate(ordered[:150])
    )
    assert sorted_rows(
        ranking.top_per_group(skewed, ["key"], order_by, 150, "place", 1)
    ) == sorted_rows(
        (*row, rank)
        for key in range(12)
        for rank, row in enumerate([r for r in ordered if r[1] == key][:150], 1)
    )


@pytest.mark.parametrize("place", [0, 5, 200, 399, 400])
def test_nth_largest(skewed, monkeypatch, place):
    monkeypatch.setattr(ranking, "TASK_TOP_ROWS", 3)
    ordered = [
        (row[2], row[0])
        for row in sorted(make_skewed_rows(400), key=lambda row: (-row[2], row[0]))
    ] + [None]
    assert ranking.nth_largest(skewed, "value", "id", place) == ordered[place]


def test_nth_largest_per_group(skewed, many_slices, either_join):
    groups = {
        key: sorted(
            (row[2] for row in make_skewed_rows(400) if row[1] == key), reverse=True
        )
        for key in range(12)
    }
    result_df = ranking.nth_largest_per_group(
        skewed, ["key"], "value", "id", F.expr("n_rows div 4")
    )
    assert sorted_rows(result_df) == [
        (key, len(values), len(values) // 4, values[len(values) // 4])
        for key, values in groups.items()
    ]
