"""Command-line interface for running a job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from learntrail.operators.holdout import SplitSettings
from learntrail.plans import (
    content,
    evaluation,
    features,
    ingestion,
    learners,
    preparation,
    profiling,
    scoring,
    sequences,
    splitting,
    streams,
    training,
)
from learntrail.session import build_session
from learntrail.sources.store import publish

JOB_MODULES = (
    ingestion,
    preparation,
    profiling,
    splitting,
    sequences,
    features,
    training,
    scoring,
    evaluation,
    content,
    learners,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = _build_parser(modules)
    args = parser.parse_args(argv)
    job = discover_jobs(modules)[args.job]
    options = dict(args.set)
    signature = inspect.signature(job)
    if args.settings:
        options["settings"] = tomllib.loads(args.settings.read_text())
    if "output_dir" in signature.parameters:
        options["output_dir"] = args.output
    try:
        if isinstance(options.get("split"), dict):
            options["split"] = SplitSettings(**options["split"])
        signature.bind(None, args.data, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("learntrail").setLevel(logging.INFO)
    result = job(build_session(), args.data, **options)
    if args.result:
        result = publish(result, args.result)
    result.show(args.show, truncate=40)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="learntrail", description="Spark jobs for learner interaction logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        parameters = inspect.signature(job).parameters
        option_names = ", ".join(
            key
            for key, parameter in parameters.items()
            if parameter.kind is parameter.KEYWORD_ONLY
        )
        command.set_defaults(settings=None)
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        if "output_dir" in parameters:
            command.add_argument(
                "--output",
                required=True,
                help="folder for the tables and reports that the job keeps",
            )
        if "settings" in parameters:
            command.add_argument(
                "--settings", type=Path, help="TOML file with the run's settings"
            )
        command.add_argument(
            "--set",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"options: {option_names or 'none'}",
        )
        command.add_argument("--result", help="folder to publish the returned table to")
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` option. The value uses TOML syntax, except that strings may be unquoted."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value
