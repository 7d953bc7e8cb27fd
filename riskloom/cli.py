"""Command-line interface: ``python -m riskloom <job> <data_dir> [options]``. Job parameters become CLI options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import build_session

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        is_job = has_job_params and signature.return_annotation is DataFrame
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> Jobs:
    """Return all jobs defined in :mod:`riskloom.plans`."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for info in modules
        for name, job in discover_module_jobs(
            importlib.import_module(info.name)
        ).items()
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Non-string options are parsed as JSON."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Run one job and show the start of its result."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or find_jobs()).items():
        help_text = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            is_string = param.annotation in (str, str | None)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if is_string else json.loads,
                default=argparse.SUPPRESS,
                metavar="TEXT" if is_string else "JSON",
                help=f"default: {json.dumps(param.default)}",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(truncate=40)
