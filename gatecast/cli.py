"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gatecast.flights import TASKS
from gatecast.operators.learners import LEARNERS
from gatecast.plans import (
    delays,
    deliveries,
    evaluation,
    features,
    ingestion,
    live,
    scoring,
    selection,
    training,
    upkeep,
)
from gatecast.session import build_session

_JOB_MODULES = (
    deliveries,
    ingestion,
    features,
    training,
    delays,
    selection,
    scoring,
    evaluation,
    upkeep,
    live,
)
_CHOICES = {"task": list(TASKS), "learner": list(LEARNERS)}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gatecast", description="Flight disruption models on Apache Spark."
    )
    add_job_subcommands(parser, discover_jobs())
    return parser


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Add a subcommand to ``parser`` for each job. Jobs must take the SparkSession as their first argument."""
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if dataclasses.is_dataclass(parameter.default):
                for field, default in vars(parameter.default).items():
                    if not isinstance(default, Mapping):
                        _add_option(subparser, f"{parameter.name}.{field}", default)
            elif parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print these rows",
        )


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser().parse_args(argv))


def run_job(args: argparse.Namespace) -> None:
    """Run the selected job, and save or print its result."""
    options = dict(vars(args))
    job = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatecast").setLevel(logging.INFO)
    result = job(build_session(), **_build_job_arguments(job, options))
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    required = default is inspect.Parameter.empty
    default = None if required else default
    parser.add_argument(
        "--" + name.replace("_", "-").replace(".", "-"),
        dest=name,
        required=required,
        default=default,
        type=str if default is None else type(default),
        choices=_CHOICES.get(name),
        help=None if default is None else "default: %(default)s",
    )


def _build_job_arguments(
    job: Callable[..., DataFrame], options: Mapping[str, object]
) -> dict[str, object]:
    """Build the job's keyword arguments. A dotted option such as ``forest.trees`` sets one field of ``forest``."""
    kwargs = {}
    for option, value in options.items():
        name, _, field = option.partition(".")
        current_value = kwargs.get(
            name, inspect.signature(job).parameters[name].default
        )
        kwargs[name] = (
            dataclasses.replace(current_value, **{field: value}) if field else value
        )
    return kwargs
