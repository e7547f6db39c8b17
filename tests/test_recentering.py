"""Tests for recentering a plan whose initial centers are far from optimal."""

import numpy as np
import pytest

from footfall.operators import recentering
from footfall.operators.assignment import create_center_table
from footfall.plans.bounded import create_local_df
from tests import brute_force

STRIP_POINTS = np.random.default_rng(0).uniform([0, 0], [100, 4], (600, 2))


@pytest.fixture
def points(spark):
    return create_local_df(
        spark, enumerate(STRIP_POINTS.tolist()), "point_id bigint, coords array<double>"
    )


def test_poor_initial_centers_converge_in_few_full_passes(spark, points, monkeypatch):
    calls, original_round = [], recentering._round
    monkeypatch.setattr(
        recentering, "_round", lambda *args: calls.append(1) or original_round(*args)
    )
    rows = recentering.recenter(
        points, create_center_table(spark, [(0, 2), (2, 2), (4, 2), (6, 2)]), 3
    ).collect()
    assert len(calls) <= 3
    assert (
        rows[0].objective_after
        == brute_force.objective(
            STRIP_POINTS, np.array([row.coords for row in rows]), 3
        )
        < 15
    )


def test_warm_start_with_worse_objective_is_discarded(spark, points, monkeypatch):
    monkeypatch.setattr(
        recentering,
        "_rehearsed",
        lambda *_: create_center_table(spark, [(500, 0), (900, 0)]),
    )
    rows = recentering.recenter(
        points, create_center_table(spark, [(20, 2), (80, 2)]), 0
    ).collect()
    assert all(
        row.n_kept and row.objective_after < row.objective_before for row in rows
    )


def test_grid_coarsens_to_cell_limit_and_preserves_total_weight(points, monkeypatch):
    monkeypatch.setattr(recentering, "REHEARSAL_CELLS", 20)
    cells = recentering._aggregate_to_grid(points, 0.1).collect()
    assert len(cells) <= 20 and sum(cell.weight for cell in cells) == len(STRIP_POINTS)
