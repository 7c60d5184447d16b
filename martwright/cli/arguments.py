"""CLI argument definitions. Query options are derived from the query function's signature."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import NoneType
from typing import Any

from martwright.catalog import QUERIES, Query, get_query_defaults, get_query_summary
from martwright.cli import commands
from martwright.functions.times import Period


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def period(text: str) -> Period:
    start, end = map(date.fromisoformat, text.split(".."))
    return Period(start, end)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def integers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


OPTIONS = {
    "--deployment": {
        "type": Path,
        "required": True,
        "help": "JSON file with the dev and prod locations",
    },
    "--project-id": {
        "required": True,
        "help": "its fourth piece chooses the environment",
    },
    "--clock": {
        "type": utc_time,
        "help": "the time of the run, UTC unless stated (default: now)",
    },
    "--shape": {
        "choices": commands.REPORTS_BY_SHAPE,
        "default": "standard",
        "help": "the report's steps and mart",
    },
    "--report": {
        "help": "a report in report_specs (default: the daily KPI report with its built-in settings)"
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "where to start if the report has never run",
    },
    "--min-kept-share": {
        "type": float,
        "default": 0.0,
        "help": "fail if the window would shrink below this share",
    },
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the period's first day",
    },
    "--end": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day after the period",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to leave alone",
    },
    "--since": {
        "type": utc_time,
        "required": True,
        "help": "a time before the start of every running job and reader",
    },
    "--secret-file": {
        "type": Path,
        "required": True,
        "help": "a file with the secret that keys the pseudonyms",
    },
    "--every": {
        "help": "an interval such as '1 minute' (default: work off what has arrived and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet (default: print its first rows)"
    },
    "stream": {"choices": commands.STREAMS},
    "table": {"choices": commands.TABLES},
    "statement": {"help": "Spark SQL that names input tables and warehouse tables"},
}
COMMANDS = {
    commands.adopt: (),
    commands.publish: (),
    commands.run: ("--shape", "--report", "--clock", "--first-day", "--min-kept-share"),
    commands.run_all: ("--clock", "--min-kept-share"),
    commands.backfill: ("--shape", "--report", "--clock", "--start", "--end"),
    commands.upsert: ("--shape", "--report", "--clock", "--start", "--end"),
    commands.refresh_losses: ("--report", "--clock", "--before"),
    commands.purge: ("--shape", "--report", "--clock", "--before"),
    commands.export: ("--report",),
    commands.load_messages: (),
    commands.deduplicate: (),
    commands.validate: (),
    commands.merge_profiles: ("--clock",),
    commands.erase: ("--clock",),
    commands.refresh_dev: ("--secret-file",),
    commands.stream: ("stream", "--every", "--files-per-batch"),
    commands.table: ("table", "--output"),
    commands.sql: ("statement", "--output"),
    commands.unreferenced: ("--since",),
}
# Argparse specs for query parameters, keyed by default value type. Dates are required because defaults would go stale.
ARGUMENT_SPECS_BY_TYPE = {
    date: {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "DAY",
        "help": "such as 2024-07-01",
    },
    datetime: {
        "type": utc_time,
        "required": True,
        "metavar": "TIME",
        "help": "UTC unless stated",
    },
    Period: {
        "type": period,
        "required": True,
        "metavar": "START..END",
        "help": "two days, the end excluded",
    },
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    tuple: {"type": integers, "metavar": "N,N,..."},
    NoneType: {"type": str},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martwright",
        description="Incremental KPI marts and fraud-screening reports.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
            options,
        )
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    query_parser = subparsers.add_parser("query", help=commands.query.__doc__)
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="query", metavar="query"
    )
    for name, query in QUERIES.items():
        _add_query_arguments(
            query_subparsers.add_parser(
                name, help=get_query_summary(query), description=query.__doc__
            ),
            query,
        )
    return parser


def _add_options(
    parser: ArgumentParser, command: Callable, options: Sequence[str]
) -> None:
    parser.set_defaults(command=command)
    for option in ("--deployment", "--project-id", *options):
        parser.add_argument(option, **OPTIONS[option])


def _add_query_arguments(parser: ArgumentParser, query: Query) -> None:
    _add_options(parser, commands.query, ("--output",))
    for name, default in get_query_defaults(query).items():
        if name != "project_id":
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_build_argument_spec(default)
            )


def _build_argument_spec(default: Any) -> dict[str, Any]:
    base_spec = {
        "type": type(default),
        "default": default,
        "help": "default: %(default)s",
    }
    return base_spec | ARGUMENT_SPECS_BY_TYPE.get(type(default), {})
