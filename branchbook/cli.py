"""Command-line interface. Each command runs once and exits, so it can be launched by any scheduler."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from branchbook.plans.hourly import publish
from branchbook.plans.runner import validate_tasks, run_tasks
from branchbook.plans.tasks import Task
from branchbook.queries.catalogue import QUERIES
from branchbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("branchbook").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_command(options: argparse.Namespace) -> None:
    run_tasks(
        *_load_session_and_tasks(options.task_file), options.run_date, options.progress
    )


def _publish_command(options: argparse.Namespace) -> None:
    publish(*_load_session_and_tasks(options.task_file), options.run_time)


def _load_session_and_tasks(task_file: Path) -> tuple[SparkSession, list[Task]]:
    config = tomllib.loads(task_file.read_text(encoding="utf-8"))
    tasks = [Task.from_mapping(task) for task in config["tasks"]]
    validate_tasks(tasks)
    return build_session(config.get("spark")), tasks


def _query_command(options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](build_session(), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_command(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    parser = argparse.ArgumentParser(
        prog="branchbook", description="Validate, join and export facts."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the tasks of a task file in order"
    )
    run_parser.add_argument(
        "task_file",
        type=Path,
        help="TOML file with a list of tasks and optional Spark settings",
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=now.date(),
        help="events after the midnight that starts this day are held back (default: today, UTC)",
    )
    run_parser.add_argument(
        "--progress",
        help="this run's own folder; start again with the same one to resume",
    )
    run_parser.set_defaults(command=_run_command)

    publish_parser = subparsers.add_parser(
        "publish", help="bring the hourly tasks of a task file up to date"
    )
    publish_parser.add_argument(
        "task_file",
        type=Path,
        help="TOML file with a list of tasks and optional Spark settings",
    )
    publish_parser.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=now,
        help="events after the midnight before this time are held back (default: now, UTC)",
    )
    publish_parser.set_defaults(command=_publish_command)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of delivered tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    query_parser.add_argument(
        "folder", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )
    query_parser.set_defaults(command=_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser
