"""Command-line interface: ``python -m railtide <job> <tables> [--output FOLDER] [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from railtide.catalog import all_jobs
from railtide.session import build_session
from railtide.sources.database import append_to_database
from railtide.sources.store import Store
from railtide.sources.tables import resolve_table_locations

_PARSERS = {str: str, str | None: str, int: int, int | None: int, float: float}
_INGEST_JOBS = ("departure_ingest", "append_delays", "stream_departure_ingest")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name, tables, table_overrides, jdbc_target, show_rows = map(
        options.pop, ("job", "tables", "table", "append_to", "show")
    )
    job = all_jobs()[name]
    if jdbc_target and name in _INGEST_JOBS:
        parser.error(
            "the result holds earlier runs' rows; to keep a database current, use append_delays --target"
        )
    if table_overrides:
        tables = resolve_table_locations(tables, **dict(table_overrides))
    output_dir = (
        None if "output" in inspect.signature(job).parameters else options.pop("output")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railtide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"railtide {name}")
    result = job(spark, tables, **options)
    if output_dir:
        result = Store(spark, output_dir).publish(name, result)
    if jdbc_target:
        append_to_database(result, *jdbc_target)
    if show_rows:
        result.show(show_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railtide", description="Train-delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common arguments and one option per job-specific parameter. Lists and mappings are parsed as JSON."""
    subparser.add_argument(
        "tables",
        help="where the input is: usually a folder with one <name>.parquet per table",
    )
    subparser.add_argument(
        "--table",
        action="append",
        nargs=2,
        metavar=("NAME", "LOCATION"),
        help="take one table from elsewhere",
    )
    subparser.add_argument("--output", help="folder in which the outputs are kept")
    subparser.add_argument(
        "--append-to",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="insert the result there",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.name != "output":
            is_required = parameter.default is parameter.empty
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = {"required": True} if is_required else optional_kwargs
            subparser.add_argument(
                flag, type=_PARSERS.get(parameter.annotation, json.loads), **kwargs
            )
