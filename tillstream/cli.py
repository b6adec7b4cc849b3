"""Event analytics for a web shop: ingest broker records, maintain tables, and run reports."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillstream import commands
from tillstream.functions.times import DAY, HOUR, MINUTE, SECOND, as_utc
from tillstream.plans.catalog import all_plans, public_functions
from tillstream.session import build_session

MAX_DISPLAY_ROWS = 50

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result, if any."""
    options = vars(build_parser().parse_args(argv))
    function, output_path, num_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = function(build_session(f"tillstream {function.__name__}"), **options)
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in `commands` and one per plan under `run`."""
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in public_functions(commands).items():
        _add_subcommand(subcommands.add_parser, name.replace("_", "-"), function)
    run_parser = subcommands.add_parser(
        "run", help="Run a report, audit, model or rehearsal by name."
    )
    plan_parsers = run_parser.add_subparsers(metavar="PLAN", required=True)
    for name, function in all_plans().items():
        _add_subcommand(plan_parsers.add_parser, name, function)
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def span(text: str) -> timedelta:
    """Parse a duration such as 10s, 2m, 1h or 30d."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is no span such as 10s, 2m, 1h or 30d"
        )
    return int(text[:-1]) * _DURATION_UNITS[text[-1]]


def names(text: str) -> list[str]:
    """Parse a comma-separated list of names."""
    return text.split(",")


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    datetime: moment,
    timedelta: span,
    Sequence[str]: names,
}


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    function: Callable[[SparkSession], DataFrame | None],
) -> None:
    """Add a subcommand based on a function's signature.

    Required parameters become positional arguments and the rest become options. Values are parsed
    according to their type annotations.
    """
    description = inspect.getdoc(function).replace("%", "%%")
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    parser.set_defaults(function=function, save=None, show=MAX_DISPLAY_ROWS)
    signature = inspect.signature(function)
    for parameter in list(signature.parameters.values())[1:]:
        _add_parameter(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        parser.add_argument(
            "--show", metavar="ROWS", type=int, help="default: %(default)s"
        )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=_ARGUMENT_PARSERS[param_type])
    elif parameter.default is None:
        parser.add_argument(flag, type=_ARGUMENT_PARSERS[get_args(param_type)[0]])
    else:
        default = parameter.default
        default_text = (
            (",".join(default) or "none") if isinstance(default, tuple) else default
        )
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[param_type],
            default=default,
            help=f"default: {default_text}",
        )
