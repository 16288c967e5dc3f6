"""CLI that exposes each job in :mod:`airshed.commands` and each named query as a subcommand.

Options are generated from function signatures. A returned DataFrame is printed or saved as Parquet.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.commands import COMMANDS
from airshed.functions.geo import Grid, Point
from airshed.plans.catalog import get_named_queries
from airshed.session import build_session
from airshed.sources.files import Folder
from airshed.sources.topic import Offsets, StartingOffsets


def _parse_floats(text: str) -> list[float]:
    return [float(part) for part in text.split(",")]


def _offsets(text: str) -> Offsets:
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _start(text: str) -> StartingOffsets:
    return text if text in ("earliest", "latest") else _offsets(text)


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES: dict[Any, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    Folder: (str, "PATH"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Point: (lambda text: Point(*_parse_floats(text)), "LAT,LON"),
    Grid: (lambda text: Grid(*_parse_floats(text)), "SOUTH,WEST,NORTH,EAST[,STEP]"),
    Offsets: (_offsets, '{"PARTITION":OFFSET}'),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_subcommand(subparsers, command.__name__.replace("_", "-"), command)
    query_help = "Run a named query over a folder of landed tables."
    query_subparsers = subparsers.add_parser("query", help=query_help).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in sorted(get_named_queries().items()):
        _add_subcommand(query_subparsers, name, query)
    return parser


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_subcommand(subparsers: Any, name: str, function: Callable) -> None:
    doc = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
    parser.set_defaults(function=function)
    for parameter in _get_command_parameters(function):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--output", metavar="PATH", help="store the result as Parquet"
        )
        parser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type = parameter.annotation
    kwargs = {
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
    }
    if param_type in (StartingOffsets, StartingOffsets | None):
        return kwargs | {
            "type": _start,
            "metavar": 'earliest|latest|{"PARTITION":OFFSET}',
        }
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is list:
        param_type, kwargs["nargs"] = get_args(param_type)[0], "+"
    if get_origin(param_type) is Literal:
        return kwargs | {"choices": get_args(param_type)}
    if param_type is bool:
        return {"action": "store_true"}
    converter, metavar = _OPTION_TYPES[param_type]
    return kwargs | {"type": converter, "metavar": metavar}


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others."""
    try:
        while active_queries := [
            query for query in queries if not query.awaitTermination(1)
        ]:
            queries = active_queries
    finally:
        for query in queries:
            query.stop()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand to completion."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    spark = spark or build_session()

    kwargs = {}
    for parameter in _get_command_parameters(args.function):
        value = getattr(args, parameter.name)
        param_type = parameter.annotation
        is_folder = value is not None and Folder in (param_type, *get_args(param_type))
        kwargs[parameter.name] = Folder(spark, value) if is_folder else value
    result = args.function(spark, **kwargs)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, list):
        _await_all(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
