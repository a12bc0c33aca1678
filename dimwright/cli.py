"""Run a ready-made job over a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from dimwright.session import build_session
from dimwright.sources.journal import utc_now

_PACKAGES = (
    "plans",
    "operators",
    "quality",
    "profiling",
    "monitoring",
    "documents",
    "lineage",
    "learning",
    "streaming",
)


def jobs(packages: Sequence[str] = _PACKAGES) -> dict[str, Callable[..., DataFrame]]:
    """Discover public DataFrame-returning functions in the ``queries`` modules, keyed by name."""
    modules = (import_module(f"dimwright.{package}.queries") for package in packages)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and job.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, datetime):
        parser.add_argument(
            flag,
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now, in UTC",
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def build_parser(packages: Sequence[str] = _PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="dimwright", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs(packages).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dimwright").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
