"""Command-line interface. Each job function in `plans` becomes a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from platewise.plans import (
    collecting,
    commands,
    exports,
    items,
    pages,
    ratings,
    recrawls,
    runs,
    service,
    stores,
    streams,
    usage,
)
from platewise.session import get_session

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    collecting,
    pages,
    items,
    runs,
    exports,
    recrawls,
    ratings,
    service,
    stores,
    commands,
    usage,
    streams,
)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="save the result as a new Parquet table instead of showing its start",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    result = job(get_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is inspect.Parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
