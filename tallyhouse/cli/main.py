"""CLI entry point. Each command's options are derived from its function signature."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.cli import analyses, commands
from tallyhouse.incremental.maintainers import MAINTAINERS
from tallyhouse.quality.checks import DataQualityError
from tallyhouse.quality.rules import CHECKS
from tallyhouse.session import session_builder
from tallyhouse.sources.scratch import release_checkpoints
from tallyhouse.sources.warehouse import NotBuiltError

COMMANDS = (
    commands.build,
    commands.resume,
    commands.check,
    commands.dashboard,
    commands.report,
    commands.query,
    commands.register,
    commands.audit_drop,
    commands.ingest,
    commands.export,
    commands.inject_faults,
    commands.quarantine,
    commands.reconcile,
    commands.merge,
    commands.compact,
    commands.erase_dormant,
    commands.changes,
    commands.backfill,
    commands.snapshot,
    commands.stream,
    commands.analyze,
    commands.describe,
    commands.unused_folders,
)

_OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse": {"metavar": "FOLDER", "help": "the warehouse's folder"},
    "web": {"nargs": "+", "metavar": "PATH", "help": "files or folders of web orders"},
    "pos": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "files or folders of till receipts",
    },
    "feed_format": {"choices": ("csv", "parquet"), "help": "how the feeds are stored"},
    "drop": {
        "metavar": "FOLDER",
        "help": "the folder that holds the web/ and pos/ CSV files",
    },
    "out": {"metavar": "FOLDER", "help": "where to write the result"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the job's clock in UTC; now by default",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the load time of rows that have none",
    },
    "first": {"type": date.fromisoformat, "help": "the first day to restate"},
    "last": {"type": date.fromisoformat, "help": "the last day to restate"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "a sale on or after this day keeps its shopper",
    },
    "links": {
        "metavar": "PATH",
        "help": "the Parquet table of ids that belong together",
    },
    "channel": {"help": "WEB, POS or All"},
    "country": {"help": "a country code, or All"},
    "tables": {
        "nargs": "+",
        "choices": tuple(MAINTAINERS),
        "help": "the tables to keep current",
    },
    "history": {
        "action": "store_true",
        "help": "the feeds hold everything received so far",
    },
    "only": {"nargs": "+", "choices": tuple(CHECKS), "help": "the tables to check"},
    "since": {
        "type": int,
        "metavar": "VERSION",
        "help": "as printed by describe or the last run",
    },
    "database": {"help": "a database of Spark's catalog, which is created if need be"},
    "sql": {"help": "a SELECT statement"},
    "web_rate": {"type": float, "help": "the share of web orders to spoil"},
    "pos_rate": {"type": float, "help": "the share of till receipts to spoil"},
    "dimension": {
        "choices": tuple(commands.DIMENSION_KEYS),
        "help": "the table to keep dated",
    },
    "job": {"choices": commands.STREAM_JOBS, "help": "what to keep current"},
    "every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; else catch up and stop",
    },
    "name": {
        "choices": tuple(analyses.ANALYSES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "extract": {
        "metavar": "FOLDER",
        "help": "the Parquet feeds, catalogue, stores and links",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Retail sales warehouse jobs.",
        epilog="Where --web and --pos are optional, the ingested raw tables are read by default.",
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        _, *options = inspect.signature(command).parameters.values()
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=option.default is option.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[option.name],
            )
    return parser


def _format_error(error: Exception) -> str:
    """Return the first line of an error, followed by the first line of each JVM cause."""
    if not isinstance(error, Py4JJavaError):
        return str(error).partition("\n")[0]
    messages, cause = [], error.java_exception
    while cause is not None:
        messages.append(cause.toString().partition("\n")[0])
        cause = cause.getCause()
    return "\n  caused by ".join(messages)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the data is invalid or missing, or a job fails."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    builder = session_builder().config("spark.ui.enabled", options.pop("spark_ui"))
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        command(spark, **options)
    except (DataQualityError, NotBuiltError, PySparkException, Py4JJavaError) as error:
        print(f"tallyhouse: {_format_error(error)}", file=sys.stderr)
        return 1
    finally:
        release_checkpoints()
    return 0
