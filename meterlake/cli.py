"""Command-line interface with one subcommand per job and options generated from its keyword-only parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from meterlake.plans import (
    batch_scoring,
    csv_feed,
    daily_scoring,
    evaluation,
    experiments,
    exploration,
    feature_table,
    housekeeping,
    landings,
    layouts,
    monitoring,
    raw_folders,
    serving,
    streams,
    training,
)
from meterlake.session import create_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    exploration,
    csv_feed,
    landings,
    raw_folders,
    layouts,
    feature_table,
    training,
    evaluation,
    batch_scoring,
    daily_scoring,
    serving,
    experiments,
    monitoring,
    housekeeping,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return the public ``meterlake.plans`` functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    """Add ``--name``, or one ``--name.field`` for each field of a dataclass."""
    flag = f"--{name.replace('_', '-')}"
    kwargs = {"dest": name, "default": default, "help": "default: %(default)s"}
    if dataclasses.is_dataclass(kind):
        for field in dataclasses.fields(kind):
            _add_flag(
                parser, f"{name}.{field.name}", field.type, getattr(default, field.name)
            )
    elif kind is bool:
        parser.add_argument(flag, action="store_true", **kwargs)
    else:
        item_type = (typing.get_args(kind) or [kind])[0]
        nargs = "+" if typing.get_origin(kind) is tuple else None
        converter = datetime.fromisoformat if item_type is datetime else item_type
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            metavar=item_type.__name__.upper(),
            **kwargs,
        )


def _get_option_value(option: inspect.Parameter, args: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(option.annotation):
        fields = dataclasses.fields(option.annotation)
        return option.annotation(
            **{field.name: args[f"{option.name}.{field.name}"] for field in fields}
        )
    value = args[option.name]
    return tuple(value) if isinstance(value, list) else value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Run a trip analytics job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to show, default: %(default)s"
        )
        for option in _get_job_options(job):
            _add_flag(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    options = {
        option.name: _get_option_value(option, vars(args))
        for option in _get_job_options(args.job)
    }
    result = args.job(
        create_session(f"meterlake {args.job.__name__}"), args.data_dir, **options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
