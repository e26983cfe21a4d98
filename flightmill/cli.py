"""Command-line interface. Subcommands and options are generated from :mod:`flightmill.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from flightmill.commands import lookups, models, streams, upkeep
from flightmill.functions.json_text import json_text
from flightmill.plans.named import get_public_functions
from flightmill.session import build_session

COMMANDS = get_public_functions(upkeep, models, streams, lookups)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        "flightmill", description="Flight on-time analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    **_get_option_kwargs(parameter),
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "*", "default": default}
    return {"type": type(default), "default": default, "help": "default: %(default)r"}


def _print_rows(df: DataFrame, limit: int) -> None:
    for (line,) in df.limit(limit).select(json_text(struct("*"))).collect():
        print(line)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print its first rows as JSON lines or write all rows to Parquet."""
    options = vars(build_parser().parse_args(argv))
    command, limit, output = (
        options.pop(name) for name in ("command", "rows", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flightmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"flightmill {command.__name__}"
    )
    result = command(spark, **options)
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        _print_rows(result, limit)
