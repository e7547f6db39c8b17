"""Select the number of centers and outliers from the data."""

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.arguments import require_percent
from footfall.functions.arrays import with_columns
from footfall.operators.approximate import SummaryBlock, search_centers, weighted_cutoff
from footfall.operators.assignment import assign_nearest
from footfall.plans.bounded import create_local_df
from footfall.plans.parallel import apply_per_group
from footfall.plans.ranking import log_band
from footfall.plans.scratch import materialize_with_metrics

# Initial upper bound of the search range for k.
INITIAL_MAX_K = 32
# Values of z that score within this factor of the best are treated as ties, and the smallest is chosen.
_TOLERANCE_RATIO = 1.1
_CHOICE_SCHEMA = (
    "center_rank bigint, point_id bigint, coords array<double>, falls_further boolean"
)
_SCHEMA = (
    "k bigint, z bigint, n_points bigint, objective double, center_rank bigint, point_id bigint, "
    "max_k bigint, max_z bigint"
)


def choose_k_and_z(
    points: DataFrame, dim: int, max_outlier_percent: int = 1, min_gain: float = 1.5
) -> DataFrame:
    """Suggest ``k`` and ``z``, returning the corresponding centers and their exact objective, one row per center.

    ``k`` is the elbow: the largest relative drop in radius from ``k - 1``, with the maximum allowed
    number of outliers excluded. This is where the last natural cluster gets its own center. The search
    range doubles while a larger drop may lie beyond it, up to the square root of the number of points.
    ``z`` then trades off the radius against the number of outliers. Using the full outlier budget must
    shrink the radius by a factor of ``min_gain``, as must any ``k`` above 1. The ``max_k``
    and ``max_z`` columns report the bounds of the search.
    """
    require_percent("max_outlier_percent", max_outlier_percent)
    point_coords = points.select("point_id", "coords")
    if not (n_points := point_coords.count()):
        return create_local_df(points.sparkSession, [], _SCHEMA)
    max_z = n_points * max_outlier_percent // 100
    k_limit = math.isqrt(n_points)
    max_k = min(INITIAL_MAX_K, k_limit)
    while True:
        summary = search_centers(point_coords, dim, max_k, max_z)[-1].summary
        find_elbow = partial(
            _find_elbow_centers, dim=dim, max_k=max_k, z=max_z, min_gain=min_gain
        )
        centers, (should_expand,) = materialize_with_metrics(
            apply_per_group(summary, [], find_elbow, _CHOICE_SCHEMA),
            "any(falls_further)",
        )
        if not should_expand or max_k == k_limit:
            break
        max_k = min(2 * max_k, k_limit)

    histogram = (
        assign_nearest(point_coords, centers, dim)
        .groupBy(log_band("distance"))
        .agg(F.expr("max(distance) AS radius"), F.expr("count(*) AS n"))
        .toArrow()
        .sort_by([("radius", "descending")])
    )
    radii = histogram["radius"].to_numpy()
    counts = histogram["n"].to_numpy()
    n_outliers = np.cumsum(counts) - counts
    penalty = _clipped_log(radii) + np.log(min_gain) * n_outliers / max(max_z, 1)
    best_bin = np.argmax(
        penalty <= penalty[n_outliers <= max_z].min() + np.log(_TOLERANCE_RATIO)
    )
    center_rows = centers.select("center_rank", "point_id").collect()
    rows = [
        (
            len(center_rows),
            n_outliers[best_bin],
            n_points,
            radii[best_bin],
            *center,
            max_k,
            max_z,
        )
        for center in center_rows
    ]
    return create_local_df(points.sparkSession, rows, _SCHEMA)


def _find_elbow_centers(
    rows: pa.Table, dim: int, max_k: int, z: int, min_gain: float
) -> pa.Table:
    """Return the centers at the largest drop in log radius, bisecting only ranges of ``k`` that could contain it."""
    block = SummaryBlock(rows, dim)
    get_centers = cache(lambda k: sorted(block.choose_centers(k, z)))

    def get_log_radius(k: int) -> float:
        return _clipped_log(block.objective_bound(get_centers(k), z))

    k, max_drop, ranges = 1, np.log(min_gain), [(1, get_log_radius(1), max_k)]
    while ranges:
        low_k, start_log_radius, high_k = ranges.pop()
        if start_log_radius - get_log_radius(high_k) <= max_drop:
            continue
        if high_k == low_k + 1:
            k, max_drop = high_k, start_log_radius - get_log_radius(high_k)
        else:
            mid_k = (low_k + high_k) // 2
            ranges += [
                (low_k, start_log_radius, mid_k),
                (mid_k, min(start_log_radius, get_log_radius(mid_k)), high_k),
            ]

    # Without natural clusters, the radius shrinks at most in proportion to the number of centers.
    remaining_drop = get_log_radius(max_k) - _clipped_log(
        weighted_cutoff(block.radii, block.weights, z)
    )
    should_expand = remaining_drop > max(
        max_drop, np.log(block.points.num_rows / max_k)
    )
    return with_columns(
        block.points.take(get_centers(k)),
        center_rank=np.arange(len(get_centers(k))),
        falls_further=should_expand,
    )


def _clipped_log(radii: np.ndarray) -> np.ndarray:
    return np.log(np.clip(radii, 1e-300, 1e300))
