"""Tests for the text readers, reports and store. All file contents are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from footfall.plans.bounded import create_local_df
from footfall.sources import points as points_module
from footfall.sources import store as store_module
from footfall.sources.lines import read_lines, min_scan_partitions
from footfall.sources.points import read_points
from footfall.sources.reports import read_report_head, write_report
from footfall.sources.store import Store
from footfall.sources.transactions import read_transactions
from tests.helpers import sorted_rows


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_lines_preserves_order_across_files_and_splits(
    spark, tmp_path, tiny_splits
):
    files = {name: [f"{name} line {number}" for number in range(60)] for name in "cab"}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    global_df = read_lines(spark, str(tmp_path)).select("line_id", "raw_line")
    assert sorted_rows(global_df) == list(
        enumerate(files["a"] + files["b"] + files["c"])
    )
    per_file_df = read_lines(spark, str(tmp_path), numbering="per_file").select(
        "line_id", "raw_line"
    )
    assert sorted_rows(per_file_df) == sorted_rows(
        pair for lines in files.values() for pair in enumerate(lines)
    )


def test_transactions_are_read_without_quoting_or_trimming(spark, tmp_path):
    content = b'1,84029E,"OPEN QUOTE ,6,today,3.39, +017 ,Talvia\r\n2,,,-1,,,,\r\n3,9,a,b,1,d,p,7,Talvia\r\n'
    (tmp_path / "week.csv.gz").write_bytes(gzip.compress(content))
    assert sorted_rows(
        read_transactions(spark, f"{tmp_path}/*.gz", quarantine=f"{tmp_path}/bad")
    ) == [
        ("1", "84029E", '"OPEN QUOTE ', 6, "today", "3.39", 17, "Talvia"),
        ("2", None, None, -1, None, None, None, None),
    ]
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/bad").drop("file_name")) == [
        ("3,9,a,b,1,d,p,7,Talvia", "fields")
    ]


@pytest.mark.parametrize("guess_lines", [2, 1000])
def test_read_points_infers_most_common_dimension_preferring_smaller_on_tie(
    spark, tmp_path, monkeypatch, guess_lines
):
    monkeypatch.setattr(points_module, "_GUESS_LINES", guess_lines)
    (path := tmp_path / "the points 100%.csv").write_text(
        "x,y\n1,2,3\n1,2\n\n4,5,6\n3,4\n7\n"
    )
    assert sorted_rows(read_points(spark, str(path), quarantine=f"{tmp_path}/a")) == [
        (2, [1.0, 2.0]),
        (5, [3.0, 4.0]),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/a").select("line_id", "raw_line")
    assert sorted_rows(quarantined_df) == [
        (0, "x,y"),
        (1, "1,2,3"),
        (3, ""),
        (4, "4,5,6"),
        (6, "7"),
    ]
    assert sorted_rows(
        read_points(spark, str(path), dim=1, quarantine=f"{tmp_path}/b")
    ) == [(6, [7.0])]


def test_min_scan_partitions_splits_scan_without_shuffle(spark, tmp_path):
    (tmp_path / "lines").write_text("a line\n" * 1000)
    with min_scan_partitions(spark, 40):
        assert (
            read_lines(spark, str(tmp_path), numbering=None).rdd.getNumPartitions()
            >= 40
        )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [(read_transactions, "1,9,mug,2,d,p,7,Talvia", "1,9"), (read_points, "1,2", "x,y")],
)
def test_scan_fails_on_malformed_line_even_when_all_columns_are_pruned(
    spark, tmp_path, read, good, bad
):
    (tmp_path / "good.csv").write_text(good)
    assert read(spark, str(tmp_path)).count() == 1
    (tmp_path / "bad.csv").write_text(bad)
    with pytest.raises(PySparkException, match=f"Malformed input .*{bad}"):
        read(spark, str(tmp_path)).count()


def test_report_reads_in_order(spark, tmp_path):
    entries_df = spark.range(30).selectExpr("29 - id", "string(29 - id)")
    write_report(spark, f"{tmp_path}/report", ["first", "second"], entries_df)
    assert read_report_head(spark, f"{tmp_path}/report", 20) == [
        "first",
        "second",
        *map(str, range(18)),
    ]


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key bigint, value bigint")


def test_store_appends_upserts_and_replaces_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    for step in range(5):
        store = Store(spark, str(tmp_path))
        assert store.n_commits == step
        with store.commit() as commit:
            commit.append("log", make_key_value_df(spark, (0, step)))
            commit.upsert(
                "latest",
                make_key_value_df(spark, (step % 3, step), (step % 3, -step)),
                ["key"],
            )
            commit.replace("last", make_key_value_df(spark, (0, step)))
    assert sorted_rows(store.read("log")) == [(0, step) for step in range(5)]
    assert sorted_rows(store.read("latest")) == [
        (0, -3),
        (0, 3),
        (1, -4),
        (1, 4),
        (2, -2),
        (2, 2),
    ]
    assert sorted_rows(store.read("last")) == [(0, 4)]
    assert sorted_rows(store.read("last", commit=1)) == [(0, 1)]


def test_aborted_commit_is_not_visible_to_readers(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit() as commit:
        commit.append("log", make_key_value_df(spark, (0, 0)))
    with pytest.raises(InterruptedError), Store(
        spark, str(tmp_path)
    ).commit() as commit:
        commit.append("log", make_key_value_df(spark, (0, 1)))
        raise InterruptedError
    assert sorted_rows(Store(spark, str(tmp_path)).read("log")) == [(0, 0)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit():
        pass
    with pytest.raises(FileExistsError), second_writer.commit():
        pass
