"""Command-line interface: ``python -m shelfmatch JOB ...``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from shelfmatch.operators.staging import scratch_space
from shelfmatch.plans import (
    catalog,
    chains,
    evaluation,
    learning,
    ratings,
    recommendations,
    refresh,
    similarity,
    vectors,
)
from shelfmatch.session import build_session
from shelfmatch.streaming import ratings as rating_streams
from shelfmatch.streaming import vectors as vector_streams
from shelfmatch.streaming.runner import Feed

_BATCH_MODULES = (
    catalog,
    vectors,
    ratings,
    similarity,
    recommendations,
    refresh,
    chains,
    evaluation,
    learning,
)
MODULES = (*_BATCH_MODULES, rating_streams, vector_streams)


def discover_jobs(modules: Sequence[types.ModuleType] = MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    modules: Sequence[types.ModuleType] = MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmatch", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            for option in (
                inspect.signature(Feed).parameters.values()
                if parameter.annotation is Feed
                else [parameter]
            ):
                _add_option(subparser, option)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    if "feed" in inspect.signature(job).parameters:
        options["feed"] = Feed(
            **{
                field.name: options.pop(field.name)
                for field in dataclasses.fields(Feed)
            }
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfmatch").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if typing.get_origin(arg_type) in (types.UnionType, typing.Union):
        arg_type = typing.get_args(arg_type)[0]
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
        return
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        Sequence: {"nargs": "*"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    kwargs = kwargs_by_type.get(
        typing.get_origin(arg_type) or arg_type, {"type": arg_type}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
