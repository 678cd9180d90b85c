"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.analytics import jobs as analytics
from tallyhouse.console import jobs as console
from tallyhouse.console.queries import QueryRefused
from tallyhouse.console.requests import RequestsFailed
from tallyhouse.explore import feed, lines, totals
from tallyhouse.learning import jobs as learning
from tallyhouse.operators.joins import UnresolvedKeyError
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.quality.constraints import ConstraintError
from tallyhouse.reports import jobs as reports
from tallyhouse.reports.runner import ReportsFailed
from tallyhouse.session import build_session
from tallyhouse.sources import jobs as sources
from tallyhouse.sources.jdbc import Database
from tallyhouse.streaming import jobs as streaming
from tallyhouse.workspace import temporary_scratch

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    plans, reports, console, sources, quality, analytics, learning, streaming
)
JOBS |= discover_jobs(feed, lines, totals)

# Errors that jobs raise for invalid arguments or data. The CLI exits on these without a traceback.
_EXPECTED_ERRORS = (
    KeyError,
    ConstraintError,
    QueryRefused,
    ReportsFailed,
    RequestsFailed,
    UnresolvedKeyError,
)


def _database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


# argparse settings that cannot be inferred from a parameter's type and default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"required": True, "help": "the folder to write to"},
    "keys": {"nargs": "+"},
    "parameters": {"type": json.loads, "help": "a JSON object"},
    "database": {
        "type": _database,
        "help": "a JSON file with url, properties and connections",
    },
    "model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that answers a prompt",
    },
}


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("folder", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for all rows"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job selected on the command line and print or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        try:
            result_df = job(spark, options.pop("folder"), **options)
        except _EXPECTED_ERRORS as error:
            raise SystemExit(f"tallyhouse: {error.args[0]}") from error
        if save_path:
            result_df.write.parquet(save_path)
        elif num_rows:
            result_df.show(num_rows, truncate=80)


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    kwargs: dict[str, Any] = {"type": int if parameter.annotation is int else str}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    return kwargs | _OPTIONS.get(parameter.name, {})
