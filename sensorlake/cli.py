"""Command-line interface: ``python -m sensorlake COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from sensorlake import catalogue
from sensorlake.commands import COMMANDS, CommandError
from sensorlake.plans.bronze.event_table import DeliveryError
from sensorlake.plans.bronze.landing import MissingEntityError
from sensorlake.plans.maintenance.schema_repair import RepairError
from sensorlake.session import build_session
from sensorlake.sources.csv_records import OpenQuoteError
from sensorlake.sources.tables import SchemaMismatchError

_USER_FACING_ERRORS = (
    CommandError,
    DeliveryError,
    MissingEntityError,
    OpenQuoteError,
    RepairError,
    SchemaMismatchError,
)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sensorlake", description="A lakehouse for sensor telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries and streams.").set_defaults(
        job=None
    )
    for job in COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(f"--{parameter.name}", default=parameter.default)
            else:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
    return parser


def _list_queries() -> None:
    for category in catalogue.QUERY_CATEGORIES:
        print(category)
        for name, query in catalogue.queries(category).items():
            print(f"  {name:<28} {_get_docstring_summary(query)}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    if job is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"sensorlake {job.__name__}"), **options)
    except _USER_FACING_ERRORS as error:
        raise SystemExit(str(error)) from error
    if result_df is not None:
        result_df.show(truncate=60)
