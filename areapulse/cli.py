"""Command-line interface for listing jobs and running one with given input and output directories."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import areapulse
from areapulse.run import Run
from areapulse.session import build_session, tune_shuffle_partitions
from areapulse.sources.tables import largest_table_bytes

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analysis",
    "jobs",
    "models",
    "plans",
    "recipes",
    "sources",
    "streaming",
)


def _bands(text: str) -> dict[int, float]:
    return {
        int(start): float(value)
        for start, value in (band.split("=") for band in text.split(","))
    }


_JOB_OPTIONS = {
    "run_id": (
        str,
        "dashboard and refresh jobs: repeat an id to do only what that run left undone",
    ),
    "year": (int, "daily, overlay and patronage jobs: the year to publish"),
    "since": (
        date.fromisoformat,
        "jobs for one quarterly, trade or mobility table: the day that it starts from",
    ),
    "shares": (
        _bands,
        "benefit_recipients: relief shares by their first week, such as 0=0.395,9=0.43",
    ),
    "csv_path": (str, "mobility_file_job: the CSV file, or a folder of them"),
    "source_dir": (
        str,
        "stream jobs: a folder of Parquet files to follow instead of the source table",
    ),
}


def find_jobs() -> dict[str, Job]:
    """Discover all indicator jobs and return them keyed by name."""
    packages = (importlib.import_module(f"areapulse.{name}") for name in JOB_PACKAGES)
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def run_job(
    job: Job, spark: SparkSession, input_dir: str, output_dir: str, **options: object
) -> DataFrame:
    """Run a job. If it is a read-only query with no ``output_dir``, write its result to ``tables/<name>``."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    return (
        Run(spark, input_dir, output_dir)
        .table(job.__name__)
        .replace(job(spark, input_dir, **options))
        .read()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if the job failed."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    job = jobs[args.job]
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(areapulse.__name__).setLevel(logging.INFO)
    try:
        spark = build_session(args.master)
        tune_shuffle_partitions(spark, largest_table_bytes(spark, args.input))
        result = run_job(job, spark, args.input, args.output, **options)
        if args.show:
            result.show(args.show)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0


def _is_job(function: Callable) -> bool:
    """Check for a public, non-reader function that requires exactly ``(spark, input_dir)`` and returns a DataFrame."""
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_public = not function.__name__.startswith(("_", "read_"))
    return (
        is_public
        and required_params == ["spark", "input_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="areapulse", description=areapulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what each does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name shown by the list command"
    )
    run_parser.add_argument(
        "--input", required=True, help="folder that holds the source tables"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="folder to publish into; reuse it from run to run",
    )
    for name, (arg_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    return parser
