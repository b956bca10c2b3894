"""Command-line interface: ``python -m featureloom <command> [options]``. Results are printed as JSON Lines."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from featureloom import commands
from featureloom.queries.catalog import QUERIES, collect_public_functions
from featureloom.session import build_session, configure_session
from featureloom.settings import Settings
from featureloom.sources.exports import write_parquet
from featureloom.sources.files import Location
from featureloom.sources.stores import Stores
from featureloom.sources.topics import FileTopic, KafkaTopic, Topic

# argparse option definitions, keyed by command or query parameter name.
_CLI_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "stores": {"required": True, "help": "root folder of the stores"},
    "topic": {
        "required": True,
        "help": "folder of records, or kafka://<servers>/<name>",
    },
    "events": {"required": True, "help": "Parquet table of application events"},
    "requests": {"required": True, "help": "Parquet table of lookup requests"},
    "feed": {"required": True, "help": "folder in which Parquet files keep arriving"},
    "output": {"required": True, "help": "folder to write to"},
    "entity": {"required": True, "help": "the id of an entity"},
    "every": {
        "help": "keep running, with a micro-batch at this interval, such as '30 seconds'"
    },
    "limit": {
        "type": int,
        "help": "take exactly this many records, or all that remain, and stop",
    },
    "checkpoint": {
        "help": "folder that keeps the stream's position, if not beside its output"
    },
    "backfilled": {
        "action": "store_true",
        "help": "use the backfilled snapshots instead of those that were served",
    },
    "gate": {"action": "store_true", "help": "hold back unsupported schema versions"},
    "fail_on_halt": {
        "action": "store_true",
        "help": "fail if an invalid message halts a partition",
    },
    "offline_only": {
        "action": "store_true",
        "help": "do not publish to the online store",
    },
    "step_hours": {"type": float, "default": 24, "help": "hours between snapshots"},
    "active_only": {
        "action": "store_true",
        "help": "skip entities that were idle for 24 hours",
    },
    "window_hours": {"type": int, "nargs": "+", "help": "the lengths of the windows"},
    "shared_ids": {"nargs": "*", "help": "entity ids that many unrelated visitors use"},
    "entity_id": {"help": "the entity to fetch"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the time to compute features for, in UTC",
    },
    "stall_at": {
        "type": datetime.fromisoformat,
        "help": "the broker time from which the updater does nothing",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "the start of the range, included",
    },
    "end": {"type": datetime.fromisoformat, "help": "the end of the range, excluded"},
}


def _open_topic(spark: SparkSession, address: str) -> Topic:
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FileTopic(Location(spark, address))


_ARG_CONVERTERS = {
    "stores": lambda spark, path: Stores(Location(spark, path)),
    "topic": _open_topic,
    **dict.fromkeys(["data", "events", "requests", "feed", "output"], Location),
    "checkpoint": lambda spark, path: path and Location(spark, path),
}


def _add_subparser(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name == "settings":
            group = parser.add_argument_group("settings")
            for setting in fields(Settings):
                flag = "--" + setting.name.replace("_", "-")
                default = setting.default
                group.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
        elif parameter.name in _CLI_OPTIONS:
            default = (
                {}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_CLI_OPTIONS[parameter.name] | default,
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``query`` with one subcommand per named query."""
    parser = argparse.ArgumentParser(
        prog="featureloom", description="A feature store for clickstream events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in collect_public_functions(commands).items():
        _add_subparser(subparsers, name.replace("_", "-"), function)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="name"
    )
    for name, function in QUERIES.items():
        subparser = _add_subparser(query_subparsers, name, function)
        subparser.add_argument("--data", **_CLI_OPTIONS["data"])
        subparser.add_argument(
            "--output",
            help="folder for the result as Parquet; without it, show a few rows",
        )
    return parser


def _resolve_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    kwargs = {}
    for name in inspect.signature(args.function).parameters:
        if name == "settings":
            kwargs[name] = Settings(
                *(getattr(args, setting.name) for setting in fields(Settings))
            )
        elif name in _ARG_CONVERTERS:
            kwargs[name] = _ARG_CONVERTERS[name](spark, getattr(args, name))
        elif name in _CLI_OPTIONS:
            kwargs[name] = getattr(args, name)
    return kwargs


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        for row in result.collect():
            _print_result(row.asDict(recursive=True))
    elif result is not None:
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    spark = configure_session(SparkSession.getActiveSession() or build_session())
    if args.command != "query":
        _print_result(args.function(**_resolve_arguments(spark, args)))
        return
    result_df = args.function(spark, args.data, **_resolve_arguments(spark, args))
    if args.output:
        _print_result(
            {
                "path": args.output,
                "rows": write_parquet(result_df, Location(spark, args.output)).count(),
            }
        )
    else:
        result_df.show(truncate=40)
