"""k-center clustering with ``z`` outliers, solved directly on a weighted point table.

The search runs the greedy cover at doubling radii, and stops at the first that leaves a weight of
at most ``z`` uncovered. A point set of bounded size is solved in a single task. A larger one is
solved by distributed Spark jobs that give the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.functions.arrays import distance_matrix, squared_norms, to_matrix
from footfall.functions.keys import keys_not_null, matches_group_key
from footfall.operators import greedy
from footfall.operators.assignment import assign_nearest
from footfall.operators.greedy import Cover
from footfall.operators.guesses import (
    GuessPruner,
    RadiusGuess,
    half_min_pairwise_distance,
    radius_guesses,
    compute_radius_lower_bound,
)
from footfall.operators.heaviest import Ball
from footfall.operators.points import Sites, with_default_weights
from footfall.operators.scoring import objective
from footfall.plans.bounded import arrow_schema, create_local_df, split_by_group_size
from footfall.plans.parallel import apply_per_group, map_concurrently
from footfall.plans.scratch import materialize

# Groups of up to this many points are solved in parallel, each in a single task.
GROUP_ROWS = 100_000

_PROBLEM_FIELDS = "k bigint, z bigint, alpha double, candidates string"
_SEARCH_FIELDS = "initial_guess double, final_guess double, n_guesses bigint, uncovered_weight bigint"
_SOLUTION_FIELDS = (
    f"center_ids array<bigint>, center_coords array<array<double>>, {_SEARCH_FIELDS}"
)


@dataclass(frozen=True)
class KCenterProblem:
    """Parameters for choosing at most ``k`` centers that leave at most ``z`` weight uncovered. See :class:`Cover`."""

    k: int
    z: int
    alpha: float = 0
    candidates: str = "uncovered"

    def __post_init__(self):
        require_integer("k", self.k, 1)
        require_integer("z", self.z, 0)
        Cover.for_guess(0.0, self.alpha, self.candidates)

    @property
    def n_witnesses(self) -> int:
        """The number of points needed to guarantee that two non-outliers share a center."""
        return self.k + self.z + 1

    def guesses(
        self, first: float, fallback: Callable[[], float | None]
    ) -> Iterator[RadiusGuess]:
        """Yield an infinite sequence of radius guesses in search order."""
        for number, radius in enumerate(radius_guesses(first, fallback), start=1):
            yield RadiusGuess(
                number, radius, Cover.for_guess(radius, self.alpha, self.candidates)
            )


@dataclass(frozen=True)
class KCenterSolution:
    """The centers in selection order, with statistics from the radius search."""

    center_ids: Sequence[int] = ()
    center_coords: Sequence[Sequence[float]] = ()
    initial_guess: float = 0.0
    final_guess: float = 0.0
    n_guesses: int = 1
    uncovered_weight: int = 0

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per center, each with the search statistics."""
        ids, coords, *search_stats = astuple(self)
        rows = [
            (rank, *center, *search_stats)
            for rank, center in enumerate(zip(ids, coords))
        ]
        return create_local_df(
            spark,
            rows,
            f"center_rank bigint, point_id bigint, coords array<double>, {_SEARCH_FIELDS}",
        )

    def centers(self, spark: SparkSession) -> DataFrame:
        """Return the centers as ``(center_rank, point_id, coords)``."""
        return self.table(spark).select("center_rank", "point_id", "coords")

    def objective(self, points: DataFrame, dim: int, z: int) -> float | None:
        """Compute the objective of these centers on ``points``, counting rows and ignoring weights."""
        unweighted_points = points.select("point_id", "coords")
        return objective(
            assign_nearest(unweighted_points, self.centers(points.sparkSession), dim), z
        )


def solve(
    points: DataFrame,
    dim: int,
    problem: KCenterProblem,
    order: str = "point_id",
    n_rows: int | None = None,
) -> KCenterSolution:
    """Solve ``problem`` on the whole table. ``order`` is the unique integer column that ranks its points.

    Passing an upper bound on the row count as ``n_rows`` can avoid a counting pass.
    """
    weighted_points = with_default_weights(points).selectExpr(
        "point_id", "coords", "weight", f"{order} AS position"
    )
    small_input, _ = split_by_group_size(
        weighted_points, [], greedy.MATRIX_ROWS, n_rows
    )
    if small_input is None:
        return _solve_distributed(weighted_points, dim, problem)
    solution_rows = (
        _solve_in_tasks(small_input, dim, [problem], [])
        .select(*asdict(KCenterSolution()))
        .collect()
    )
    return KCenterSolution(*solution_rows[0]) if solution_rows else KCenterSolution()


def solve_per_group(
    points: DataFrame, dim: int, problems: Sequence[KCenterProblem], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and problem: the group key, problem and solution fields, and ``objective``.

    All groups that fit in a task are solved in a single job, however many there are. Each larger
    group is distributed over many tasks, and a few such groups run concurrently.
    """
    weighted_points = with_default_weights(points).selectExpr(
        *by, "point_id", "coords", "weight", "point_id AS position"
    )
    small_groups, large_groups = split_by_group_size(
        weighted_points.filter(keys_not_null(by)), by, GROUP_ROWS
    )
    solutions = _solve_in_tasks(small_groups, dim, problems, by)
    if large_groups is None:
        return solutions
    spark, large_groups = points.sparkSession, materialize(large_groups)

    def solve_large_group(task: tuple[Row, KCenterProblem]) -> tuple:
        key, problem = task
        group = large_groups.filter(matches_group_key(key.asDict()))
        solution = _solve_distributed(group, dim, problem)
        return (
            *key,
            *astuple(problem),
            *astuple(solution),
            solution.objective(group, dim, problem.z),
        )

    tasks = product(large_groups.select(*by).distinct().toLocalIterator(), problems)
    return solutions.union(
        create_local_df(
            spark,
            map_concurrently(spark, solve_large_group, tasks),
            solutions.schema.simpleString(),
        )
    )


class _LocalPointSet:
    """An in-memory point set within one task, with a precomputed distance matrix if it is small enough."""

    def __init__(self, points: pa.Table, dim: int):
        points = points.sort_by("position")
        self.ids = points["point_id"].to_numpy()
        self.weights = points["weight"].to_numpy()
        self.locations = to_matrix(points["coords"], dim)
        self.distance = (
            distance_matrix(self.locations)
            if points.num_rows <= greedy.MATRIX_ROWS
            else None
        )

    def _pass(self, cover: Cover, k: int) -> tuple[list, list, int]:
        if self.distance is None:
            return cover.of_locations(self.locations, self.weights, k)
        return cover.of_matrix(self.distance, self.weights, k)

    def solve(self, problem: KCenterProblem) -> tuple[KCenterSolution, float | None]:
        """Return the solution to ``problem`` and its objective value."""

        def compute_fallback_radius() -> float | None:
            distinct_indices = np.sort(
                np.unique(self.locations, axis=0, return_index=True)[1]
            )
            return half_min_pairwise_distance(
                self.locations[distinct_indices[: problem.n_witnesses]]
            )

        initial_radius = (
            half_min_pairwise_distance(self.locations[: problem.n_witnesses]) or 0.0
        )
        for guess in problem.guesses(initial_radius, compute_fallback_radius):
            center_indices, _, uncovered_weight = self._pass(guess.cover, problem.k)
            if uncovered_weight <= problem.z:
                break
        centers = (
            self.ids[center_indices].tolist(),
            self.locations[center_indices].tolist(),
        )
        min_squared_dists = reduce(
            np.minimum,
            (
                squared_norms(self.locations - self.locations[index])
                for index in center_indices
            ),
        )
        inlier_distances = np.sort(np.sqrt(min_squared_dists))[::-1][problem.z :]
        return KCenterSolution(
            *centers, initial_radius, guess.radius, guess.number, uncovered_weight
        ), next(iter(inlier_distances), None)


def _solve_in_tasks(
    points: DataFrame, dim: int, problems: Sequence[KCenterProblem], by: Sequence[str]
) -> DataFrame:
    key_fields = [
        f"{name} {data_type}" for name, data_type in points.select(*by).dtypes
    ]
    schema_ddl = ", ".join(
        [*key_fields, _PROBLEM_FIELDS, _SOLUTION_FIELDS, "objective double"]
    )
    output_schema = arrow_schema(schema_ddl)

    def solve_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in by}
        point_set = _LocalPointSet(group, dim)
        rows = []
        for problem in problems:
            solution, objective_value = point_set.solve(problem)
            rows.append(
                {**key, **vars(problem), **vars(solution), "objective": objective_value}
            )
        return pa.Table.from_pylist(rows, output_schema)

    return apply_per_group(points, by, solve_group, schema_ddl)


def _solve_distributed(
    points: DataFrame, dim: int, problem: KCenterProblem
) -> KCenterSolution:
    points_by_position = points.selectExpr("position AS point_id", "coords", "weight")
    sites = Sites.merged(points_by_position, dim)
    if not sites.n_rows:
        return KCenterSolution()

    def evaluate_guess(guess: RadiusGuess) -> tuple[RadiusGuess, list[Ball], int]:
        balls = guess.cover.of_sites(sites, dim, problem.k)
        return (
            guess,
            balls,
            sites.weight - sum(guess.cover.covered_weights(sites, balls, dim)),
        )

    initial_radius = (
        compute_radius_lower_bound(points_by_position, dim, problem.n_witnesses) or 0.0
    )
    guesses = problem.guesses(
        initial_radius,
        lambda: compute_radius_lower_bound(sites.rows, dim, problem.n_witnesses),
    )
    pruner = GuessPruner(sites.rows, dim, problem.k, problem.z)
    while True:
        for guess, balls, uncovered_weight in map_concurrently(
            points.sparkSession, evaluate_guess, pruner.next_to_run(guesses)
        ):
            if uncovered_weight <= problem.z:
                center_ids = _get_ids_at_positions(
                    points, [ball.point_id for ball in balls]
                )
                return KCenterSolution(
                    center_ids,
                    [ball.coords for ball in balls],
                    initial_radius,
                    guess.radius,
                    guess.number,
                    uncovered_weight,
                )


def _get_ids_at_positions(points: DataFrame, positions: list[int]) -> list[int]:
    id_by_position = dict(
        points.filter(F.col("position").isin(positions))
        .select("position", "point_id")
        .collect()
    )
    return [id_by_position[position] for position in positions]
