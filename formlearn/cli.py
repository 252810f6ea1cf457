"""The command line: every job is a command, and its parameters are the command's options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from formlearn.plans import (
    baseline,
    blending,
    deliveries,
    dense,
    experiments,
    files,
    networks,
    preparation,
    scoring,
    text,
    training,
    tuning,
)
from formlearn.session import get_session
from formlearn.streaming import features, grading, learning, predicting

_BATCH_MODULES = (
    deliveries,
    files,
    preparation,
    baseline,
    experiments,
    scoring,
    dense,
    networks,
    training,
    tuning,
    text,
    blending,
)
_STREAM_MODULES = (features, predicting, grading, learning)


def discover_commands() -> dict[str, Callable]:
    """Map command names to the public job functions that take a session and CLI arguments."""
    return {
        name.replace("_", "-"): function
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or write its result."""
    options = vars(_build_parser().parse_args(argv))
    job, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("formlearn").setLevel(logging.INFO)

    result = job(get_session(master), **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formlearn", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_commands().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in filter(
            _value_type, inspect.signature(job).parameters.values()
        ):
            show_default = isinstance(parameter.default, (int, float, str, tuple))
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_value_type(parameter),
                nargs="+" if _is_sequence_parameter(parameter) else None,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if show_default else None,
            )
        command.add_argument(
            "--result", help="write the returned table here instead of showing it"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    first, *rest = signature.parameters.values()
    required = (p for p in rest if p.default is p.empty and p.kind is not p.VAR_KEYWORD)
    returns_result = signature.return_annotation in (DataFrame, str)
    return first.name == "spark" and returns_result and all(map(_value_type, required))


def _is_sequence_parameter(parameter: inspect.Parameter) -> bool:
    return Sequence in map(
        get_origin, [parameter.annotation, *get_args(parameter.annotation)]
    )


def _value_type(parameter: inspect.Parameter) -> type | None:
    """Return the argparse type for a parameter, or None if it cannot be parsed from a string."""
    accepted_types = get_args(parameter.annotation) or (parameter.annotation,)
    return next(
        (arg_type for arg_type in (int, float, str) if arg_type in accepted_types), None
    )
