"""End-to-end job tests on synthetic text files, including reruns and recovery from interruptions."""

from itertools import permutations
from pathlib import Path

import pytest

from footfall import cli
from footfall.jobs import incremental, kcenter, loading, outliers, withdrawals
from footfall.jobs.options import JobOptions
from footfall.jobs.popularity import (
    publish_country_listings,
    read_country_listings,
    run_popularity_job,
)
from footfall.operators.assignment import create_center_table
from footfall.plans.bounded import create_local_df
from footfall.sources.lines import read_lines
from footfall.sources.quarantine import MalformedInputError
from footfall.sources.store import Store
from tests.helpers import (
    make_lattice_clusters,
    make_points_df,
    sorted_rows,
    interrupt_at_commit,
)

SALES_CSV = """\
1,9,mug,2,d,p,7,Talvia
1,10,jug,1,d,p,7,Talvia
2,9,mug,1,d,p,+08,Talvia
2,9,mug,1,d,p,8,Talvia
3,9,mug,-1,d,p,9,Talvia
4,10,jug,1,d,p,,Talvia
5,POST,,1,d,p,7,Kestland
cut off,9
"""
POINTS_CSV = "0,0\n0,1\n1,0\nx,y\n100,0\n100,1\n101,0\n5000,5000\n"


def write_input_files(path: Path, **files: str) -> str:
    path.mkdir(exist_ok=True)
    for name, content in files.items():
        (path / name).write_text(content)
    return str(path)


def read_report_lines(output: Path) -> list[str]:
    return [
        line
        for part in sorted(output.glob("report/part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("partitions", [0, 5])
def test_popularity_job_writes_report_and_quarantines_malformed_lines(
    spark, tmp_path, partitions
):
    path = write_input_files(tmp_path / "in", week=SALES_CSV)
    output = tmp_path / "out"
    run_popularity_job(spark, partitions, 0, "Talvia", path, JobOptions(str(output)))
    assert read_report_lines(output) == [
        "Number of rows = 8",
        "Product-Customer Pairs = 3",
        "Popularity of every product",
        "Product: 10 Popularity: 1;",
        "Product: 9 Popularity: 2;",
    ]
    ((file_name, raw_line, reason),) = sorted_rows(
        spark.read.parquet(f"{output}/quarantine")
    )
    assert (Path(file_name).name, raw_line, reason) == ("week", "cut off,9", "fields")


def test_cli_prints_top_products(spark, tmp_path, capsys):
    cli.main(
        [
            "popularity",
            "2",
            "1",
            "all",
            write_input_files(tmp_path / "in", week=SALES_CSV),
        ]
    )
    assert capsys.readouterr().out.splitlines()[1:4] == [
        "Product-Customer Pairs = 4",
        "Top 1 Products and their Popularities",
        "Product: 9 Popularity: 2;",
    ]


@pytest.mark.parametrize(
    ("command", "second_center"),
    [
        (["kcenter", "2", "1"], (4, [100.0, 0.0])),
        (["coreset", "2", "1", "2"], (6, [101.0, 0.0])),
    ],
)
def test_cli_clusters_points(spark, tmp_path, command, second_center):
    """Ties in the distant cluster are broken by line order for kcenter and by selection order for coreset."""
    output = tmp_path / "out"
    cli.main(
        [
            command[0],
            write_input_files(tmp_path / "in", points=POINTS_CSV),
            *command[1:],
            "--output",
            str(output),
        ]
    )
    report = dict(line.split(" = ") for line in read_report_lines(output))
    assert (report["Number of points n"], report["Centers chosen"]) == ("7", "2")
    assert float(report["Objective function"]) < 2
    assert {"Time to read", "Time to solve", "Time to score"} <= set(report)
    assert ("Time to build the coreset" in report) == (command[0] == "coreset")
    centers_df = spark.read.parquet(f"{output}/centers").select("line_id", "coords")
    assert sorted_rows(centers_df) == [(0, [0.0, 0.0]), second_center]
    assert sorted_rows(
        spark.read.parquet(f"{output}/quarantine").drop("file_name")
    ) == [(3, "x,y", "not_numeric")]


def test_cli_trains_outlier_model_and_scores_new_points(spark, tmp_path):
    cli.main(
        [
            "train-outliers",
            write_input_files(tmp_path / "old", points=POINTS_CSV),
            "2",
            "1",
            "--output",
            f"{tmp_path}/a",
        ]
    )
    new_points_path = write_input_files(
        tmp_path / "new", points="0.5,0.5\n50,0\n1,2,3\n"
    )
    cli.main(
        [
            "score-outliers",
            f"{tmp_path}/a/model",
            new_points_path,
            "--output",
            f"{tmp_path}/b",
        ]
    )
    scores_df = spark.read.parquet(f"{tmp_path}/b/scores")
    assert sorted_rows(scores_df.select("line_id", "is_flagged")) == [
        (0, False),
        (1, True),
    ]
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/b/quarantine").select("reason")
    ) == [("wrong_dimension",)]


@pytest.mark.parametrize("command", ["merge-popularity", "stream-popularity"])
def test_cli_writes_popularity_to_store(spark, tmp_path, command):
    cli.main(
        [
            command,
            write_input_files(tmp_path / "in", week=SALES_CSV),
            f"{tmp_path}/store",
        ]
    )
    assert sorted_rows(Store(spark, f"{tmp_path}/store").read("popularity")) == [
        ("10", 1),
        ("9", 2),
        ("POST", 1),
    ]


@pytest.mark.parametrize(
    "commands", list(permutations(["merge-popularity", "stream-popularity"]))
)
def test_streaming_and_batch_jobs_cannot_share_a_store(spark, tmp_path, commands):
    cli.main(
        [
            commands[0],
            write_input_files(tmp_path / "in", week=SALES_CSV),
            f"{tmp_path}/store",
        ]
    )
    with pytest.raises(SystemExit, match="is written by"):
        cli.main(
            [
                commands[1],
                write_input_files(tmp_path / "in", later=SALES_CSV),
                f"{tmp_path}/store",
            ]
        )
    assert Store(spark, f"{tmp_path}/store").n_commits == 1


def test_best_of_seeds_job_is_reproducible_and_writes_best_run(spark, tmp_path):
    content = "".join(
        f"{x},{y}\nno point\n" for x, y in make_lattice_clusters(0, 200, 2)
    )
    path = write_input_files(tmp_path / "in", points=content)
    output = tmp_path / "out"
    runs = sorted_rows(
        kcenter.run_best_of_seeds_job(
            spark, path, 3, 4, 2, [7, 8], options=JobOptions(str(output))
        )
    )
    assert runs[0][1] != runs[1][1] and [start_id % 4 for start_id in runs[0][1]] == [
        0,
        2,
    ]
    assert (
        sorted_rows(kcenter.run_best_of_seeds_job(spark, path, 3, 4, 2, [8]))[0][:4]
        == runs[1][:4]
    )
    (best_run,) = (run for run in runs if run[-1])
    assert sorted_rows(
        spark.read.parquet(f"{output}/centers").select("center_rank", "line_id")
    ) == list(enumerate(best_run[2]))
    assert read_report_lines(output)[:3] == [
        f"Input path = {path}",
        f"Best seed = {best_run[0]}",
        "Seed = 7",
    ]


def test_retract_files_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    path = write_input_files(
        tmp_path / "in", wrong=SALES_CSV, right="1,9,mug,2,d,p,7,Talvia\n"
    )
    cli.main(["take-in", path, store_path])
    file_names_df = (
        Store(spark, store_path)
        .read("file_states")
        .filter("file_name LIKE '%wrong'")
        .select("file_name")
    )
    with pytest.raises(InterruptedError), interrupt_at_commit(1):
        cli.main(["withdraw", store_path, file_names_df.first().file_name])
    assert [
        withdrawals.retract_files(Store(spark, store_path), file_names_df)
        for _ in range(2)
    ] == [1, 0]
    assert sorted_rows(withdrawals.reconcile_popularity(Store(spark, store_path))) == [
        ("9", 1, 1)
    ]
    cli.main(
        [
            "take-in",
            write_input_files(tmp_path / "in", late="1,10,jug,1,d,p,7,Talvia\n"),
            store_path,
        ]
    )
    cli.main(["cross-check", store_path, "--output", f"{tmp_path}/check"])
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/check")) == [
        ("10", 1, 1),
        ("9", 1, 1),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "popularity -1 5 all p",
        "popularity 1 2.5 all p",
        "kcenter p 0 1",
        "coreset p 1 1 0",
        "coreset p 1 1",
    ],
)
def test_cli_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())


def test_jobs_validate_arguments_before_running():
    for job, args in [
        (run_popularity_job, (-1, 5, "all", "path")),
        (run_popularity_job, (1, "5", "all", "path")),
        (kcenter.run_kcenter_job, ("path", 1, -1)),
        (kcenter.run_coreset_job, ("path", 1, 0, None)),
        (kcenter.run_best_of_seeds_job, ("path", 1, 0, 1, [])),
        (kcenter.run_best_of_seeds_job, ("path", 1, 0, 1, [1.5])),
    ]:
        with pytest.raises(ValueError):
            job(None, *args)


@pytest.mark.parametrize(
    ("load", "content"),
    [(loading.load_transactions, SALES_CSV), (loading.load_points, POINTS_CSV)],
)
def test_strict_mode_fails_only_on_malformed_input(spark, tmp_path, load, content):
    options = JobOptions(str(tmp_path / "out"), strict=True)
    with pytest.raises(MalformedInputError):
        load(spark, write_input_files(tmp_path / "dirty", lines=content), options)
    assert not (tmp_path / "out").exists()
    assert (
        load(
            spark,
            write_input_files(tmp_path / "clean", lines=content.splitlines()[0]),
            options,
        ).count()
        == 1
    )


def test_validate_points_quarantines_invalid_rows_or_raises_in_strict_mode(
    spark, tmp_path
):
    tables = {"weighted": (make_points_df(spark, [[1], [2]], [1, 0]), 1)}
    loading.validate_points(tables, str(tmp_path))
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("point_id", "verdict")
    ) == [(1, "bad_weight")]
    with pytest.raises(MalformedInputError):
        loading.validate_points(tables, str(tmp_path), strict=True)


def test_republishing_a_country_overwrites_only_its_partition(spark, tmp_path):
    def make_sales_df(*rows):
        return create_local_df(
            spark,
            rows,
            "country string, product_id string, customer_id bigint, quantity bigint",
        )

    publish_country_listings(
        make_sales_df(("Talvia", "a", 1, 1), ("talvia", "a", 1, 1)), str(tmp_path)
    )
    original_files = set(tmp_path.glob("country_folder=*/*.parquet"))
    publish_country_listings(
        make_sales_df(("Talvia", "b", 1, 1), ("talvia", "c", 1, 1)),
        str(tmp_path),
        "Talvia",
    )
    changed_files = original_files ^ set(tmp_path.glob("country_folder=*/*.parquet"))
    assert {path.parts[-2].split("-")[0] for path in changed_files} == {
        "country_folder=Talvia"
    }
    parquet_df = spark.read.parquet(str(tmp_path)).drop("country_folder")
    assert sorted_rows(parquet_df) == [("Talvia", "b", 1, 1), ("talvia", "a", 1, 1)]
    assert {path.name for path in original_files} <= {
        path.name for path in tmp_path.rglob("*.parquet")
    }
    publish_country_listings(make_sales_df(), str(tmp_path), "Talvia")
    assert sorted_rows(read_country_listings(spark, str(tmp_path))) == [
        ("talvia", "a", 1, 1)
    ]


def test_write_trimmed_breaks_ties_by_id_and_partitions_outliers_separately(
    spark, tmp_path
):
    points_df = make_points_df(spark, [[1], [5], [-5], [5]])
    inliers_df = outliers.write_trimmed(
        points_df, create_center_table(spark, [[0]]), 1, 2, f"{tmp_path}/out"
    )
    assert sorted_rows(inliers_df.select("point_id", "coords")) == [
        (0, [1.0]),
        (3, [5.0]),
    ]
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/status=outlier").select("point_id")
    ) == [(1,), (2,)]


def test_merge_transaction_files_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path
):
    store_path = str(tmp_path / "store")
    history_df = create_local_df(
        spark,
        [("9", 7, 1), ("POST", 7, 1)],
        "product_id string, customer_id bigint, quantity bigint",
    )

    def run_merge(**files: str) -> int:
        store = Store(spark, store_path)
        incremental.seed_popularity_store(store, history_df)
        lines_df = read_lines(
            spark, write_input_files(tmp_path / "in", **files), numbering="per_file"
        )
        return incremental.merge_transaction_files(store, lines_df)

    with pytest.raises(InterruptedError), interrupt_at_commit(1):
        run_merge(second=SALES_CSV)
    assert [
        run_merge(),
        run_merge(first=SALES_CSV + "6,10,jug,1,d,p,99,Talvia\n"),
        run_merge(),
    ] == [1, 1, 0]
    assert sorted_rows(
        incremental.get_popularity_changes(Store(spark, store_path))
    ) == [
        ("10", 0, 2, "inserted"),
        ("9", 1, 2, "updated"),
        ("POST", 1, 1, "unchanged"),
    ]
    assert Store(spark, store_path).read("pairs").count() == 5


def test_update_coreset_store_resumes_and_replaces_modified_files(spark, tmp_path):
    store_path = str(tmp_path / "store")

    def run_update(**files: str) -> int:
        lines_df = read_lines(
            spark, write_input_files(tmp_path / "in", **files), numbering="per_file"
        )
        return incremental.update_coreset_store(
            Store(spark, store_path), lines_df, 1, picks_per_file=2, files_per_commit=2
        )

    with pytest.raises(InterruptedError), interrupt_at_commit(1):
        run_update(a="0\n1\n9\n", b="5\n6\n", c="7\n")
    assert [run_update(), run_update(b="4\n4\n", c="no point\n"), run_update()] == [
        1,
        2,
        0,
    ]
    stored_df = incremental.read_coreset_store(Store(spark, store_path)).selectExpr(
        "right(file_name, 1)", "coords", "weight"
    )
    assert sorted_rows(stored_df) == [("a", [0.0], 2), ("a", [9.0], 1), ("b", [4.0], 2)]


def test_resumed_parameter_sweep_skips_completed_runs(spark, tmp_path):
    points_df = make_points_df(spark, make_lattice_clusters(0, 100, 2))
    with pytest.raises(InterruptedError), interrupt_at_commit(1):
        kcenter.sweep_coreset_parameters(points_df, 2, 3, [0, 5], [2], str(tmp_path))
    (completed_run,) = Store(spark, str(tmp_path)).read("runs").collect()
    runs = (
        kcenter.sweep_coreset_parameters(points_df, 2, 3, [0, 5], [2], str(tmp_path))
        .orderBy("z")
        .collect()
    )
    assert [run.z for run in runs] == [0, 5] and runs[0] == completed_run
    assert set(completed_run.seconds) == {"build the coreset", "solve", "score"}
