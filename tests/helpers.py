"""Helpers for building small test inputs and comparing results."""

import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files, store


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` in DuckDB.

    Only means are compared with a tolerance, because floating-point sums depend on row order.
    """
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        relation = connection.sql(sql)
        columns = relation.columns
        expected = sorted_rows(relation.fetchall())
    assert result.columns == columns
    assert sorted_rows(result) == [
        tuple(map(_approx_if_mean, columns, row)) for row in expected
    ]


def _approx_if_mean(column: str, value):
    return (
        pytest.approx(value, rel=1e-11)
        if column.startswith("mean_") and value
        else value
    )


def make_points_df(spark: SparkSession, points, weights=None, groups=None) -> DataFrame:
    """Build a multi-partition DataFrame of points in reverse order, using each point's input index as its ID."""
    matrix = np.array(points, float)
    coords = pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
    columns = {
        "point_id": np.arange(len(matrix)),
        "coords": coords,
        "weight": weights,
        "group_id": groups,
    }
    table = pa.table(
        {name: values for name, values in columns.items() if values is not None}
    )
    return spark.createDataFrame(table[::-1])


def make_lattice_clusters(
    seed: int, n: int, dim: int, n_clusters: int = 6, width: int = 8
) -> np.ndarray:
    """Generate unevenly sized clusters on a coarse lattice, with many ties and duplicates and a few outliers."""
    rng = np.random.default_rng(seed)
    centers = rng.integers(-60, 60, (n_clusters, dim))
    points = centers[rng.choice(n_clusters, n, p=rng.dirichlet([2] * n_clusters))]
    points = points + rng.integers(-width, width + 1, (n, dim)) / 2
    is_outlier = rng.random(n) < 0.03
    points[is_outlier] = rng.integers(-150, 150, (is_outlier.sum(), dim))
    return points


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def interrupt_at_commit(number: int, after_publishing: bool = False):
    """Simulate a crash once a commit's tables are written, just before or after its manifest is published."""

    def fake_publish_text(spark, path, text):
        should_interrupt = int(Path(path).stem) == number
        if after_publishing or not should_interrupt:
            files.publish_text(spark, path, text)
        if should_interrupt:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "publish_text", fake_publish_text)
        yield
