"""Command-line interface with one subcommand per production job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import HOUR_S
from trackside.jobs.backfill import backfill
from trackside.jobs.poller import poll_once, start_poller
from trackside.jobs.retention import expire_observations
from trackside.jobs.serving import CatalogTable, publish_table
from trackside.plans import catalog
from trackside.session import ROCKSDB_STATE, create_session, temporary_settings
from trackside.sources.api import HttpApi, attempt_log
from trackside.sources.station_lists import read_station_list
from trackside.sources.tables import KeyedTable, board_table, open_board_table
from trackside.sources.topics import open_topic
from trackside.streaming.board_job import start_board_job
from trackside.streaming.lateness import LateMessageSplitter
from trackside.streaming.monitors import MONITORS
from trackside.streaming.runtime import (
    PROCESSING_TIME_TRIGGER,
    LATENESS_S,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    running,
)
from trackside.streaming.topic_jobs import drop_future_boards

_SHARED_OPTIONS = {
    "--topic": "kafka://<servers>/<topic>, or a message folder",
    "--table": "cassandra://<keyspace>/<table>, or a Parquet folder",
    "--stations": "a .json array of ids, or .csv or Parquet of station_id, poller_id, description",
    "--work-dir": "a shared folder for checkpoints, logs, rejects and the monitors' results",
    "--output": "a new folder for the result; otherwise it is shown",
}

Command = Callable[[SparkSession, Namespace], None]
StreamingJob = Callable[[Trigger], StreamingQuery]


def _run_streaming_jobs(
    spark: SparkSession, jobs: Sequence[StreamingJob], once: bool
) -> None:
    """Run jobs, upstream first, until one fails or, with ``once``, until each has caught up."""
    queries: list[StreamingQuery] = []
    with ExitStack() as stack:
        for job in jobs:
            with temporary_settings(spark, ROCKSDB_STATE):
                query = job(AVAILABLE_NOW_TRIGGER if once else PROCESSING_TIME_TRIGGER)
            stack.enter_context(running(query))
            queries.append(query)
            if once:
                _await_queries(queries)
        _await_queries(queries)


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, raising as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the listed stations every minute, and publish the complete pairs of boards."""
    api = HttpApi(
        args.api,
        f"{args.work_dir}/attempts",
        args.tasks,
        args.connections,
        args.retries,
    )
    topic = open_topic(spark, args.topic)
    if not (args.stations or args.station):
        raise SystemExit("poll needs --stations or --station")
    load_stations = partial(read_station_list, spark, args.stations, args.station)
    if args.once:
        poll_once(load_stations(), api, topic)
    else:
        _await_queries(
            [start_poller(spark, load_stations, api, topic, f"{args.work_dir}/poller")]
        )


def _read_filtered_topic(
    spark: SparkSession, args: Namespace, job_dir: str
) -> tuple[DataFrame, list[StreamingJob]]:
    """Return the topic stream and, with ``--max-ahead``, a job that stores the excluded boards."""
    messages = open_topic(spark, args.topic).stream()
    if args.max_ahead is None:
        return messages, []
    job_dir = f"{job_dir}/future_boards"
    monitor = MONITORS["future_boards"](
        spark, f"{job_dir}/result", ahead_s=args.max_ahead
    )
    quarantine_job = partial(monitor.start, messages, f"{job_dir}/checkpoint")
    return drop_future_boards(messages, args.max_ahead), [quarantine_job]


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the board table, pairing arrivals with departures."""
    messages, jobs = _read_filtered_topic(spark, args, args.work_dir)
    table = open_board_table(spark, args.table)
    if args.sql_name:
        if not isinstance(table, KeyedTable):
            raise SystemExit(
                "--sql-name is for Parquet tables; a database has its own names"
            )
        table = CatalogTable(spark, table, args.sql_name)
    splitter = LateMessageSplitter(
        spark, f"{args.work_dir}/late_boards/result", args.lateness
    )
    if args.keep_late:
        jobs.append(
            partial(splitter.start, messages, f"{args.work_dir}/late_boards/checkpoint")
        )

    def start_pairing(trigger: Trigger) -> StreamingQuery:
        source_df = splitter.passed() if args.keep_late else messages
        paths = f"{args.work_dir}/rejects", f"{args.work_dir}/checkpoint"
        return start_board_job(
            source_df, table, *paths, args.lateness, trigger, args.pairs_at_once
        )

    _run_streaming_jobs(spark, [*jobs, start_pairing], args.once)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a monitor on the topic, such as the archive or the delay alerts."""
    monitor_dir = f"{args.work_dir}/{args.monitor}"
    messages, jobs = _read_filtered_topic(spark, args, monitor_dir)
    monitor = MONITORS[args.monitor](spark, f"{monitor_dir}/result", **dict(args.set))
    monitor_job = partial(monitor.start, messages, f"{monitor_dir}/checkpoint")
    _run_streaming_jobs(spark, [*jobs, monitor_job], args.once)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or write a monitor's current result."""
    monitor = MONITORS[args.monitor](spark, f"{args.work_dir}/{args.monitor}/result")
    _write_or_show(monitor.read(), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert all messages that the topic retains into the board table, in one batch."""
    messages = open_topic(spark, args.topic).read()
    table = open_board_table(spark, args.table)
    backfill(messages, table, f"{args.work_dir}/backfill-rejects")


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Apply retention to a Parquet board table, compact it, and print its obsolete directories."""
    table = board_table(spark, args.table)
    if args.keep_hours is not None:
        expire_observations(table, args.keep_hours * HOUR_S)
    table.compact()
    for path in table.vacuum():
        print(path)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement with the board table registered as board_history."""
    open_board_table(spark, args.table).read().createOrReplaceTempView("board_history")
    _write_or_show(spark.sql(args.statement), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of the board table to the session catalog for other SQL clients."""
    publish_table(open_board_table(spark, args.table).read(), args.name, args.folder)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the board table, the topic, the poller's log or the station list."""
    readers = {
        "history": ("table", lambda uri: open_board_table(spark, uri).read()),
        "messages": ("topic", lambda uri: open_topic(spark, uri).read()),
        "responses": (
            "work_dir",
            lambda path: attempt_log(spark, f"{path}/attempts").read(),
        ),
        "station_list": ("stations", lambda path: read_station_list(spark, path)),
    }
    report = catalog.reports()[args.report]
    inputs = {}
    for name in catalog.get_required_inputs(report):
        option, read = readers[name]
        if getattr(args, option) is None:
            raise SystemExit(f"{args.report} needs --{option.replace('_', '-')}")
        inputs[name] = read(getattr(args, option))
    _write_or_show(report(**inputs), args.output)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the plans over a folder of Parquet datasets."""
    _write_or_show(catalog.plans()[args.plan](spark, args.data_dir), args.output)


def _parse_parameter(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    return name, int(value)


def _add_choice(
    parser: ArgumentParser, name: str, functions: Mapping[str, Callable]
) -> None:
    parser.add_argument(name, choices=functions, metavar=name)
    lines = [
        f"  {key}: {inspect.getdoc(func).splitlines()[0]}"
        for key, func in functions.items()
    ]
    parser.epilog = "\n".join([f"{name}s:", *lines])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trackside")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        action: Command,
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for flag in (*required, *optional):
            subparser.add_argument(
                flag, required=flag in required, help=_SHARED_OPTIONS[flag]
            )
        return subparser

    poll = add_command(
        "poll", _poll, required=["--topic", "--work-dir"], optional=["--stations"]
    )
    poll.add_argument(
        "--station", action="append", default=[], help="an id, if there is no list"
    )
    poll.add_argument(
        "--api", required=True, help="the URL that query strings are appended to"
    )
    poll.add_argument("--tasks", type=int, default=2, help="tasks that send requests")
    poll.add_argument(
        "--connections", type=int, default=1, help="parallel requests per task"
    )
    poll.add_argument(
        "--retries", type=int, default=0, help="further attempts after a failure"
    )
    poll.add_argument(
        "--once", action="store_true", help="poll once, as from a scheduler"
    )

    stream = add_command(
        "stream", _stream, required=["--topic", "--table", "--work-dir"]
    )
    stream.add_argument(
        "--lateness", type=int, default=LATENESS_S, help="allowed, in seconds"
    )
    stream.add_argument(
        "--keep-late", action="store_true", help="judge lateness per minute"
    )
    stream.add_argument(
        "--pairs-at-once", action="store_true", help="let only half-rows wait"
    )
    stream.add_argument(
        "--sql-name", help="a catalog name that shows every micro-batch"
    )

    watch = add_command("watch", _watch, required=["--topic", "--work-dir"])
    watch.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="a parameter of the monitor, such as lateness_s=120",
    )
    show = add_command("show", _show, required=["--work-dir"], optional=["--output"])
    for command in (watch, show):
        command.add_argument("monitor", choices=MONITORS)
    for command in (stream, watch):
        command.add_argument(
            "--once", action="store_true", help="stop when caught up with the topic"
        )
        command.add_argument(
            "--max-ahead",
            type=int,
            help="set aside boards dated so many seconds after appending",
        )

    add_command("backfill", _backfill, required=["--topic", "--table", "--work-dir"])

    maintain = add_command("maintain", _maintain)
    maintain.add_argument("--table", required=True, help="a Parquet folder")
    maintain.add_argument(
        "--keep-hours", type=int, help="thin out observations older than this"
    )

    add_command("sql", _sql, required=["--table"], optional=["--output"]).add_argument(
        "statement"
    )

    publish = add_command("publish", _publish, required=["--table"])
    publish.add_argument("name", help="what the clients call the table")
    publish.add_argument("folder", help="a new folder for the copy")

    report = add_command("report", _report, optional=list(_SHARED_OPTIONS))
    _add_choice(report, "report", catalog.reports())

    run = add_command("run", _run, optional=["--output"])
    _add_choice(run, "plan", catalog.plans())
    run.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.action(spark or create_session("trackside"), args)
