"""Command-line interface, generated from each command's signature and docstring."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.commands import COMMANDS
from changewake.plans.catalog import QUERIES
from changewake.session import build_session

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run a command, then await its streaming query or write or preview its DataFrame."""
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changewake").setLevel(logging.INFO)
    result = command(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        try:
            result.awaitTermination()
        finally:
            result.stop()
    elif output:
        result.write.parquet(output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a ``query`` subcommand per named query."""
    parser = argparse.ArgumentParser(
        prog="changewake",
        epilog="Streaming commands drain their input and stop, unless --every gives an interval.",
    )
    subparsers = add_commands(parser, COMMANDS)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset folder."
    )
    add_commands(query_parser, QUERIES, "NAME")
    return parser


def add_commands(
    parser: argparse.ArgumentParser,
    commands: Mapping[str, Callable],
    metavar: str = "COMMAND",
):
    """Register functions as subcommands and return the subparsers so that more can be added.

    Each function must take a SparkSession as its first parameter.
    """
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for name, command in commands.items():
        _add_command(subparsers, name, command)
    return subparsers


def _add_command(subparsers, name: str, command: Callable) -> None:
    description = inspect.getdoc(command).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **options
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )


def _get_argument_options(annotation) -> dict:
    """Return the ``add_argument`` options for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Collection:
        return _get_argument_options(type_args[0]) | {"nargs": "+"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }
