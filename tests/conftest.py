"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from footfall.operators import weighing
from footfall.plans import bounded, skew
from footfall.session import build_session
from tests.made_tables import write_empty_tables, write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the query tests on this folder under TEST_DATA_DIR, or on made-odd or made-empty",
    )


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        optional_datasets = (
            ["odd"] if (Path(os.environ["TEST_DATA_DIR"]) / "odd").is_dir() else []
        )
        datasets = metafunc.config.getoption("--tables", None) or [
            "sf0.001",
            "made-odd",
            *optional_datasets,
        ]
        metafunc.parametrize("folder", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler and concurrent GC aren't worth their overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # The tests write thousands of tiny files, and checksum files would double that.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a time zone with daylight saving to expose queries that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("footfall tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def folder(request) -> str:
    """Return the folder of standard tables for each parametrized dataset."""
    if request.param.startswith("made-"):
        return request.getfixturevalue(f"{request.param.removeprefix('made-')}_folder")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    """Disable broadcasts and lower size thresholds to force shuffled, salted plans on small inputs."""
    monkeypatch.setattr(bounded, "BROADCAST_VALUES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 20)
    monkeypatch.setattr(weighing, "BLOCK_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with the default size thresholds and once with shuffle joins forced."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
