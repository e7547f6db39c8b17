"""Command-line interface: ``python -m footfall COMMAND ...``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import incremental, kcenter, loading, outliers, withdrawals
from footfall.jobs.options import JobOptions
from footfall.jobs.popularity import run_popularity_job
from footfall.operators.greedy import CANDIDATE_RULES
from footfall.plans.bounded import create_local_df
from footfall.plans.scratch import new_scratch_path
from footfall.session import build_session
from footfall.sources.lines import INPUT_FORMATS, read_lines, stream_lines
from footfall.sources.quarantine import MalformedInputError
from footfall.sources.reports import read_report_head
from footfall.sources.store import StoreOwnershipError, Store
from footfall.sources.tables import write_table
from footfall.streaming.popularity import track_popularity
from footfall.streaming.runner import await_all

# Maximum number of report lines to print; the full report is in the output directory.
MAX_PRINTED_LINES = 50


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def _build_job_options(args: Namespace) -> JobOptions:
    return JobOptions(args.output, args.format, args.strict)


def _read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_lines(spark, args.path, args.format, numbering="per_file")


def _print_report(spark: SparkSession, args: Namespace) -> None:
    print(
        "\n".join(read_report_head(spark, f"{args.output}/report", MAX_PRINTED_LINES))
    )


def _run_popularity(spark: SparkSession, args: Namespace) -> None:
    """Report the distinct customers of each product."""
    run_popularity_job(
        spark, args.K, args.H, args.country, args.path, _build_job_options(args)
    )
    _print_report(spark, args)


def _run_kcenter(spark: SparkSession, args: Namespace) -> None:
    """Solve k-center with outliers on all points."""
    kcenter.run_kcenter_job(
        spark,
        args.path,
        args.k,
        args.z,
        options=_build_job_options(args),
        candidates=args.candidates,
    )
    _print_report(spark, args)


def _run_coreset(spark: SparkSession, args: Namespace) -> None:
    """Solve k-center with outliers on the coresets of L buckets."""
    job_kwargs = {
        "options": _build_job_options(args),
        "candidates": args.candidates,
        "seed": args.seed,
    }
    kcenter.run_coreset_job(spark, args.path, args.k, args.z, args.L, **job_kwargs)
    _print_report(spark, args)


def _run_best_of_seeds(spark: SparkSession, args: Namespace) -> None:
    """Run the coreset method from several random starts and keep the best centers."""
    kcenter.run_best_of_seeds_job(
        spark,
        args.path,
        args.k,
        args.z,
        args.L,
        args.seeds,
        options=_build_job_options(args),
    )
    _print_report(spark, args)


def _load_transactions(spark: SparkSession, args: Namespace) -> None:
    """Turn transaction files into a typed table."""
    loading.load_transactions(spark, args.path, _build_job_options(args))


def _load_points(spark: SparkSession, args: Namespace) -> None:
    """Turn point files into a typed table."""
    loading.load_points(spark, args.path, _build_job_options(args))


def _train_outliers(spark: SparkSession, args: Namespace) -> None:
    """Learn centers and an outlier threshold, and save them as "model" in the output folder."""
    points_df, dim, _ = loading.ingest_points(
        spark, args.path, None, args.output, _build_job_options(args)
    )
    outliers.train_outlier_model(points_df, dim, args.k, args.z, f"{args.output}/model")


def _score_outliers(spark: SparkSession, args: Namespace) -> None:
    """Score point files with a saved model."""
    outliers.score_point_files(
        spark, args.model, args.path, _build_job_options(args)
    ).orderBy("center_rank").show(MAX_PRINTED_LINES)


def _merge_popularity(spark: SparkSession, args: Namespace) -> None:
    """Merge new transaction files into stored popularity."""
    n_files = incremental.merge_transaction_files(
        Store(spark, args.store), _read_input_lines(spark, args)
    )
    print(f"Files taken in = {n_files}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Add new transaction files to stored popularity from which they can be withdrawn."""
    print(
        f"Files taken in = {withdrawals.ingest_files(Store(spark, args.store), _read_input_lines(spark, args))}"
    )


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Take files back out of popularity that take-in has stored."""
    file_names_df = create_local_df(spark, zip(args.files), "file_name string")
    print(
        f"Files withdrawn = {withdrawals.retract_files(Store(spark, args.store), file_names_df)}"
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """List stored popularity beside a recount of the stored pairs."""
    reconciliation_df = write_table(
        withdrawals.reconcile_popularity(Store(spark, args.store)), args.output
    )
    reconciliation_df.show(MAX_PRINTED_LINES)
    print(
        f"Products that differ = {reconciliation_df.filter('popularity != recount').count()}"
    )


def _update_coresets(spark: SparkSession, args: Namespace) -> None:
    """Store a coreset for each new point file."""
    lines_df = _read_input_lines(spark, args)
    n_files = incremental.update_coreset_store(
        Store(spark, args.store), lines_df, args.dim, args.picks
    )
    print(f"Files taken in = {n_files}")


def _stream_popularity(spark: SparkSession, args: Namespace) -> None:
    """Keep stored popularity current while transaction files land in a folder."""
    await_all(*track_popularity(stream_lines(spark, args.path), args.store, args.every))


_ARGUMENTS = {
    "K": {
        "type": _int_at_least(0),
        "help": "least number of input partitions; never changes the result",
    },
    "H": {"type": _int_at_least(0), "help": "number of top products, or 0 to list all"},
    "country": {"help": 'a country as written in the files, or "all"'},
    "path": {"help": "input file, folder or glob"},
    "k": {"type": _int_at_least(1), "help": "most centers"},
    "z": {"type": _int_at_least(0), "help": "most outliers"},
    "L": {"type": _int_at_least(1), "help": "number of buckets"},
    "seeds": {"type": int, "nargs": "+", "help": "one run for each of these"},
    "files": {"nargs": "+", "help": "file names as the store records them"},
    "model": {"help": "folder of a saved model"},
    "store": {"help": "folder of the stored tables"},
    "dim": {"type": _int_at_least(1), "help": "numbers per point"},
    "picks": {"type": _int_at_least(1), "help": "coreset points per file"},
    "--format": {
        "choices": INPUT_FORMATS,
        "default": "text",
        "help": "text files, or a table of lines",
    },
    "--output": {"help": "a new folder for the results"},
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--candidates": {
        "choices": CANDIDATE_RULES,
        "default": "uncovered",
        "help": "points that may become centers",
    },
    "--seed": {"type": int, "help": "draw the buckets and their first picks at random"},
    "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
}
_FILE_JOB_FLAGS = "--format --output --strict"
_COMMANDS = {
    "popularity": (_run_popularity, f"K H country path {_FILE_JOB_FLAGS}"),
    "kcenter": (_run_kcenter, f"path k z --candidates {_FILE_JOB_FLAGS}"),
    "coreset": (_run_coreset, f"path k z L --candidates --seed {_FILE_JOB_FLAGS}"),
    "best-of-seeds": (_run_best_of_seeds, f"path k z L seeds {_FILE_JOB_FLAGS}"),
    "load-transactions": (_load_transactions, f"path {_FILE_JOB_FLAGS}"),
    "load-points": (_load_points, f"path {_FILE_JOB_FLAGS}"),
    "train-outliers": (_train_outliers, f"path k z {_FILE_JOB_FLAGS}"),
    "score-outliers": (_score_outliers, f"model path {_FILE_JOB_FLAGS}"),
    "merge-popularity": (_merge_popularity, "path store --format"),
    "take-in": (_ingest, "path store --format"),
    "withdraw": (_retract, "store files"),
    "cross-check": (_reconcile, "store --output"),
    "update-coresets": (_update_coresets, "path store dim picks --format"),
    "stream-popularity": (_stream_popularity, "path store --every"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="footfall")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"footfall {args.command}")
    if "output" in args:
        args.output = args.output or new_scratch_path(spark, args.command)
    try:
        args.run(spark, args)
    except (MalformedInputError, StoreOwnershipError) as error:
        raise SystemExit(str(error)) from error
    if "output" in args:
        print(f"Results are in {args.output}")
