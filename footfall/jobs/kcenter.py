"""End-to-end k-center jobs that read point files and write centers and a report, plus parameter sweeps."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.arguments import require_integer
from footfall.jobs.loading import ingest_points
from footfall.jobs.options import JobOptions
from footfall.operators.coresets import build_coreset, solve_coreset
from footfall.operators.kcenter import KCenterProblem, KCenterSolution, solve
from footfall.plans.bounded import create_local_df, union_all
from footfall.plans.parallel import map_concurrently
from footfall.plans.ranking import with_row_number
from footfall.sources.reports import write_report
from footfall.sources.store import Store
from footfall.sources.tables import write_table

# Maps each run metric to its Spark SQL type and its report label.
REPORT_METRICS = {
    "n_points": ("bigint", "Number of points n"),
    "k": ("bigint", "Number of centers k"),
    "z": ("bigint", "Number of outliers z"),
    "n_buckets": ("bigint", "Number of buckets L"),
    "coreset_size": ("bigint", "Coreset size"),
    "initial_guess": ("double", "Initial guess"),
    "final_guess": ("double", "Final guess"),
    "n_guesses": ("bigint", "Number of guesses"),
    "n_centers": ("bigint", "Centers chosen"),
    "objective": ("double", "Objective function"),
}


@dataclass
class Run:
    """The parameters, results and stage timings of one clustering run.

    If ``n_buckets`` is set, the run solves on a coreset; otherwise it solves on all points. Setting
    ``seed`` randomizes the bucket assignment and each bucket's initial center.
    """

    k: int
    z: int
    n_buckets: int | None = None
    candidates: str = "uncovered"
    seed: int | None = None
    n_points: int | None = None
    coreset: DataFrame | None = None
    coreset_size: int | None = None
    solution: KCenterSolution = KCenterSolution()
    objective: float | None = None
    seconds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.problem = KCenterProblem(self.k, self.z, candidates=self.candidates)
        if self.n_buckets is not None:
            require_integer("L (n_buckets)", self.n_buckets, 1)
        if self.seed is not None:
            require_integer("seed", self.seed, -(2**63))

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a block. It must end in a Spark action, or its lazy work is attributed to the next stage."""
        start = time.perf_counter()
        yield
        self.seconds[name] = time.perf_counter() - start

    def cluster(self, points_df: DataFrame, dim: int) -> "Run":
        """Select the centers and evaluate the objective on all of ``points_df``."""
        if self.n_buckets is None:
            with self.stage("solve"):
                self.solution = solve(
                    points_df, dim, self.problem, n_rows=self.n_points
                )
        else:
            with self.stage("build the coreset"):
                coreset = build_coreset(
                    points_df,
                    dim,
                    self.problem.n_witnesses,
                    self.n_buckets,
                    self.seed,
                    self.n_points,
                )
                self.coreset, self.coreset_size, self.n_points = coreset
            with self.stage("solve"):
                self.solution = solve_coreset(
                    coreset, dim, self.k, self.z, self.candidates
                )
        with self.stage("score"):
            self.objective = self.solution.objective(points_df, dim, self.z)
        return self

    def figures(self) -> dict[str, float | None]:
        """Return this run's value for each metric in :data:`REPORT_METRICS`."""
        values = {
            **vars(self),
            **vars(self.solution),
            "n_centers": len(self.solution.center_ids),
        }
        return {name: values[name] for name in REPORT_METRICS}

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the metrics and stage timings (``seconds``) as a single-row DataFrame."""
        schema = ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in REPORT_METRICS.items()
        )
        row = (*self.figures().values(), list(self.seconds.items()))
        return create_local_df(spark, [row], f"{schema}, seconds map<string, double>")

    def report(self) -> list[str]:
        """Format the non-null metrics and the stage timings as report lines."""
        lines = [
            f"{REPORT_METRICS[name][1]} = {value}"
            for name, value in self.figures().items()
            if value is not None
        ]
        return lines + [
            f"Time to {name} = {1000 * seconds:.0f} ms"
            for name, seconds in self.seconds.items()
        ]


def run_kcenter_job(
    spark: SparkSession,
    path: str,
    k: int,
    z: int,
    *,
    options: JobOptions = JobOptions(),
    dim: int | None = None,
    candidates: str = "uncovered",
) -> DataFrame:
    """Select up to ``k`` centers with ``z`` outliers, solving directly on all points in the files at ``path``.

    Writes ``centers``, ``report`` and ``quarantine`` to the output directory, and returns the
    centers with the run metrics as extra columns. ``dim`` defaults to the most common dimension.
    ``candidates="all"`` also lets points that are already covered become centers.
    """
    return _run_on_files(spark, Run(k, z, candidates=candidates), path, options, dim)


def run_coreset_job(
    spark: SparkSession,
    path: str,
    k: int,
    z: int,
    n_buckets: int,
    *,
    options: JobOptions = JobOptions(),
    dim: int | None = None,
    candidates: str = "uncovered",
    seed: int | None = None,
) -> DataFrame:
    """Like :func:`run_kcenter_job`, but solve on the coresets of ``n_buckets`` (L) buckets.

    If ``seed`` is set, bucket assignment and initial centers are random instead of based on input order.
    """
    require_integer("L (n_buckets)", n_buckets, 1)
    return _run_on_files(
        spark, Run(k, z, n_buckets, candidates, seed), path, options, dim
    )


def run_best_of_seeds_job(
    spark: SparkSession,
    path: str,
    k: int,
    z: int,
    n_buckets: int,
    seeds: Sequence[int],
    *,
    options: JobOptions = JobOptions(),
    dim: int | None = None,
) -> DataFrame:
    """Run the coreset method with one random initialization per seed, and keep the best centers.

    Points are assigned to ``n_buckets`` (L) buckets round-robin, which avoids skew regardless of their ids.
    Writes the best run's ``centers``, a ``report`` of all runs and ``quarantine`` to the output directory.
    Returns one row per seed. The best run has the lowest objective, with ties broken by the lowest seed.
    """
    require_integer("L (n_buckets)", n_buckets, 1)
    if not seeds or None in seeds:
        raise ValueError(f"seeds must list at least one integer, not {seeds!r}")
    runs = [Run(k, z, n_buckets, seed=seed) for seed in dict.fromkeys(seeds)]
    output_dir = options.folder(spark, "kcenter")
    points_df, dim, _ = ingest_points(spark, path, dim, output_dir, options)
    bucketed_df = with_row_number(points_df, ["point_id"], "bucket").withColumn(
        "bucket", F.col("bucket") % n_buckets
    )
    runs = list(
        map_concurrently(spark, lambda run: run.cluster(bucketed_df, dim), runs)
    )
    best_run = min(runs, key=lambda run: (run.objective or 0.0, run.seed))

    _write_centers(spark, best_run, output_dir)
    report_lines = [
        line for run in runs for line in (f"Seed = {run.seed}", *run.report())
    ]
    write_report(
        spark,
        f"{output_dir}/report",
        [f"Input path = {path}", f"Best seed = {best_run.seed}", *report_lines],
    )
    initial_centers_df = union_all(
        run.coreset.filter("pick_rank = 0").withColumn("seed", F.lit(run.seed))
        for run in runs
    )
    starts_df = initial_centers_df.groupBy("seed").agg(
        F.expr("sort_array(collect_list(struct(bucket, point_id))) AS starts")
    )
    rows = [
        (run.seed, list(run.solution.center_ids), run.objective, run is best_run)
        for run in runs
    ]
    results_df = create_local_df(
        spark,
        rows,
        "seed bigint, center_ids array<bigint>, objective double, is_best boolean",
    )
    start_ids_expr = "coalesce(starts.point_id, array()) AS start_ids"
    return results_df.join(starts_df, "seed", "left").selectExpr(
        "seed", start_ids_expr, "center_ids", "objective", "is_best"
    )


def _run_on_files(
    spark: SparkSession, run: Run, path: str, options: JobOptions, dim: int | None
) -> DataFrame:
    output_dir = options.folder(spark, "kcenter")
    with run.stage("read"):
        points_df, dim, run.n_points = ingest_points(
            spark, path, dim, output_dir, options
        )
    centers_df = _write_centers(spark, run.cluster(points_df, dim), output_dir)
    write_report(spark, f"{output_dir}/report", [f"Input path = {path}", *run.report()])
    return centers_df


def _write_centers(spark: SparkSession, run: Run, output_dir: str) -> DataFrame:
    metric_cols = {
        name: F.lit(value).cast(REPORT_METRICS[name][0])
        for name, value in run.figures().items()
    }
    centers_df = (
        run.solution.centers(spark)
        .withColumnRenamed("point_id", "line_id")
        .withColumns(metric_cols)
    )
    return write_table(centers_df.coalesce(1), f"{output_dir}/centers")


def sweep_coreset_parameters(
    points_df: DataFrame,
    dim: int,
    k: int,
    outlier_counts: Sequence[int],
    bucket_counts: Sequence[int],
    store_path: str,
) -> DataFrame:
    """Run the coreset method for every combination of outlier and bucket count, and return the runs table.

    Each run is committed separately to the store at ``store_path``, so an interrupted or extended
    sweep executes only the missing runs. Use a separate store for each point set. Several runs
    execute concurrently on the cluster, which affects their stage timings.
    """
    spark = points_df.sparkSession
    key_cols = ["k", "z", "n_buckets"]
    store = Store(spark, store_path)
    completed_params = (
        {tuple(row) for row in store.read("runs").select(*key_cols).collect()}
        if "runs" in store
        else set()
    )
    pending_runs = [
        Run(*params)
        for params in product([k], outlier_counts, bucket_counts)
        if params not in completed_params
    ]
    for run in map_concurrently(
        spark, lambda run: run.cluster(points_df, dim), pending_runs
    ):
        with store.commit() as commit:
            commit.upsert("runs", run.summary(spark), key_cols)
    return store.read("runs")
