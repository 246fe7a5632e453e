"""Command-line interface: each job is a subcommand, and its parameters are the subcommand's options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType

from quayside.jobs import discover_jobs
from quayside.plans.landing import LandingError
from quayside.quality.suites import GateClosedError
from quayside.session import build_session
from quayside.sources.database import Database
from quayside.storage.increments import MissingTableError
from quayside.streaming.topics import FolderTopic, KafkaTopic, Topic

HELP = {
    "source_dir": "folder of the source tables",
    "target_dir": "root of the lake; where optional, it defaults to a scratch folder that ends with the run",
    "run_at": "time of the run, as ISO text in UTC",
    "runs": "times of successive runs",
    "strict": "end with an error if a source or a validation suite fails",
    "resume": "skip the stages that an earlier attempt at this run finished",
    "stop_after": "the last step before the stop, as stage/step",
    "topic": "kafka://host:port/topic, or a folder that holds a log",
    "dead_letter_topic": "the topic for records that could not be published",
    "encoding": "character set of the order files",
    "every": "interval between deliveries",
    "database": "JDBC URL",
    "order_files": "CSV files to take the orders from, by default in Latin-1",
    "store_sheet": "CSV export to take the stores from",
    "rate_answers": "JSON files to take the day's rates from",
    "catalog_database": "catalog database for the raw tables and marts; by default named after the lake",
    "target_file_bytes": "wanted size of a compacted file",
    "cutoff": "learn from the orders before this day",
    "sql": "the query",
    "start": "first day to forecast",
    "level_weeks": "number of recent weeks whose median is the usual week",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive UTC datetime."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def topic_address(text: str) -> Topic:
    """Parse a ``kafka://`` URL or a directory path into a topic."""
    if not text.startswith("kafka://"):
        return FolderTopic(text)
    servers, name = text.removeprefix("kafka://").split("/")
    return KafkaTopic(servers, name)


_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: utc_time,
    Database: Database,
    Topic: topic_address,
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in typing.get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(param_type) is Sequence:
        kwargs = {
            "nargs": "+",
            "type": _ARGUMENT_PARSERS[typing.get_args(param_type)[0]],
        }
    else:
        kwargs = {"type": _ARGUMENT_PARSERS[param_type]}
    required = parameter.default is parameter.empty
    help_suffix = (
        ""
        if required or parameter.default is None or "nargs" in kwargs
        else f" (default: {parameter.default})"
    )
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=HELP[parameter.name] + help_suffix,
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="new folder to save the result in as Parquet, instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job selected on the command line and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"quayside {job.__name__}"), **options)
    except (GateClosedError, LandingError, MissingTableError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
    return 0
