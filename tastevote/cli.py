"""Run any job from the command line: `python -m tastevote <job> ...`.

A job's required parameters are positional, and the others are options. Settings objects are written as
`field=value,field=value`.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tastevote.plans.catalog import jobs
from tastevote.reporting import log
from tastevote.session import create_session
from tastevote.sources.models import ModelError


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run a job from `offered` (default: the recommender jobs), print or save its result, and return the exit code."""
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, conf, n_rows, result_dir = (
        options.pop(key) for key in ("job", "conf", "show", "save_result")
    )
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(f"tastevote {job_name}", dict(conf))
    try:
        result = offered[job_name](spark, **options)
    except (ModelError, AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=120)
    return 0


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="tastevote", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="Spark setting, key=value",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if typing.get_origin(type_hints[name]) is Sequence:
            arg_options = {
                "type": _get_type_parser(typing.get_args(type_hints[name])[0]),
                "nargs": "+",
            }
        else:
            arg_options = {"type": _get_type_parser(type_hints[name])}
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **arg_options)
        else:
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )


def _get_type_parser(type_hint: type) -> Callable[[str], object]:
    if isinstance(type_hint, types.UnionType):
        return _get_type_parser(typing.get_args(type_hint)[0])
    if not dataclasses.is_dataclass(type_hint):
        return type_hint
    field_types = typing.get_type_hints(type_hint)

    def parse_settings(text: str) -> object:
        values = dict(map(_parse_key_value, text.split(",")))
        if unknown_keys := sorted(values.keys() - field_types.keys()):
            raise argparse.ArgumentTypeError(
                f"unknown {', '.join(unknown_keys)}; choose from {', '.join(field_types)}"
            )
        try:
            return type_hint(
                **{
                    name: _get_type_parser(field_types[name])(value)
                    for name, value in values.items()
                }
            )
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_settings


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, got {text!r}")
    return key, value
