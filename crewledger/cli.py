"""CLI that exposes each report, job and stream as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from crewledger import jobs, plans, streaming
from crewledger.jobs.deliveries import (
    CsvDelivery,
    Delivery,
    FieldDelivery,
    FieldMode,
    XmlDelivery,
)
from crewledger.jobs.loads import with_loaded_results
from crewledger.session import build_session
from crewledger.settings import RETENTION_CUT_OFF, resolve_calendar_defaults
from crewledger.sites import Site
from crewledger.sources.tables import Source, Tables
from crewledger.storage.paths import StoragePath
from crewledger.storage.versioned import SnapshotTable

_DELIVERY_OPTIONS = {
    CsvDelivery(): "csv",
    XmlDelivery(): "xml",
    **{FieldDelivery(mode): mode.value for mode in FieldMode},
}


def delivery(option: str) -> Delivery:
    """Parse an option value (``csv``, ``xml`` or a field mode) into a ``Delivery``."""
    for candidate, name in _DELIVERY_OPTIONS.items():
        if name == option:
            return candidate
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(_DELIVERY_OPTIONS.values())}"
    )


_TEXT_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    FieldMode: FieldMode,
    Delivery: delivery,
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``(spark, source, ...)``, keyed by hyphenated name."""
    modules = [
        import_module(module_info.name)
        for package in (jobs, streaming, plans)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(today: date | None = None) -> argparse.ArgumentParser:
    """Build a parser for all discovered commands, with default dates relative to ``today``."""
    date_defaults = resolve_calendar_defaults(today or date.today())
    parser = argparse.ArgumentParser(
        "crewledger", description="Workforce and payroll reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(function=function)
        parameters = inspect.signature(function).parameters
        command.add_argument("--source", required=True, help="the folder to read")
        command.add_argument(
            "--output", required="output" in parameters, help="where to write"
        )
        if "output" in parameters:
            command.add_argument(
                "--show", action="store_true", help="also print the first rows"
            )
        if parameters["source"].annotation == Source:
            command.add_argument(
                "--site", type=Site.from_file, default=Site(), help="a TOML file"
            )
            command.add_argument(
                "--loaded-results", help="the output of load-pay-results"
            )
        for parameter in parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(
                    command,
                    parameter,
                    date_defaults.get(parameter.default, parameter.default),
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Reports are written as Parquet, or previewed if no output is given."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    show = options.pop("show", False)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    spark = spark or build_session(f"crewledger {function.__name__}")
    if "site" in options:
        tables = Tables.from_folder(spark, options["source"]).for_site(
            options.pop("site")
        )
        results_path = options.pop("loaded_results")
        options["source"] = (
            with_loaded_results(tables, results_path) if results_path else tables
        )
    if "output" in inspect.signature(function).parameters:
        result_df = function(spark, output=output, **options)
        if show:
            result_df.show()
    elif output is None:
        function(spark, **options).show()
    else:
        SnapshotTable(StoragePath(spark, output)).replace(function(spark, **options))


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    flag, param_type = "--" + parameter.name.replace("_", "-"), parameter.annotation
    if default == RETENTION_CUT_OFF:
        # The retention period for personal data is a legal decision, so there is no safe default.
        command.add_argument(flag, type=date.fromisoformat, required=True)
        return
    if param_type is bool:
        command.add_argument(flag, action="store_true")
        return
    if get_origin(param_type) is UnionType:
        param_type = next(arg for arg in get_args(param_type) if arg is not NoneType)
    is_sequence = get_origin(param_type) is Sequence
    item_type = get_args(param_type)[0] if is_sequence else param_type
    if item_type in _TEXT_PARSERS:
        defaults = [] if default is None else default if is_sequence else [default]
        default_text = ", ".join(
            _DELIVERY_OPTIONS.get(value, str(value)) for value in defaults
        )
        command.add_argument(
            flag,
            type=_TEXT_PARSERS[item_type],
            nargs="+" if is_sequence else None,
            default=default,
            help=f"default: {default_text or 'none'}",
        )
