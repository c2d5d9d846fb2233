"""Command-line interface. See `python -m eventfold --help`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventfold.eventlog.compaction import compact_log_folders
from eventfold.eventlog.replay import replay_folders
from eventfold.parcels.loading import load_entries
from eventfold.parcels.store import ParcelStore
from eventfold.plans import (
    eventlogs,
    lookups,
    messages,
    parcels,
    points,
    streams,
    tables,
)
from eventfold.session import build_session
from eventfold.sources import catalog
from eventfold.sources.expiry import Retention
from eventfold.sources.log_folders import LOG_FILE_PATTERN
from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA, POINT_EVENT_SCHEMA
from eventfold.sources.tables import dry_run, stream_files, trigger_bytes
from eventfold.sources.topics import subscribe_files, subscribe_kafka
from eventfold.streaming.admission import EventTimeOrderedJob
from eventfold.streaming.checkpoints import CheckpointManager
from eventfold.streaming.customers import CustomerTransactions
from eventfold.streaming.job import RunOptions, StreamJob
from eventfold.streaming.ledger import TransactionLedger
from eventfold.streaming.live_table import list_superseded_paths
from eventfold.streaming.logs import LogTail
from eventfold.streaming.points import PointParcelJoin
from eventfold.streaming.readings import JsonRunningLists, RunningLists
from eventfold.streaming.repair import JoinRepair

Command = Callable[[SparkSession, Namespace], int | None]

_MAX_DISPLAY_ROWS = 20
_PATTERN_HELP = "names of log files; 'events_*' for Spark's rolling logs"
_BYTES_HELP = "bytes of files per trigger, by default 256 MB for each core; the rest wait for the next"


def discover_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `eventfold.plans` modules, keyed by name."""
    return {
        name: function
        for module in (parcels, points, tables, messages, eventlogs, lookups, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.name == "list":
        for name, job in discover_builtin_jobs().items():
            print(f"{name:38} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("eventfold").setLevel(logging.INFO)
    return (
        options.command(
            build_session(f"eventfold {options.name}", options.master), options
        )
        or 0
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="eventfold", description="Batch and streaming jobs on keyed event data."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs.")

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_builtin_jobs(), metavar="JOB")
    run_parser.add_argument("data_dir")
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_group.add_argument(
        "--dry-run",
        action="store_true",
        help="compute the result and print only its row count",
    )

    histories_parser = add_command("load-histories", _load_histories)
    histories_parser.add_argument("json_lines")
    histories_parser.add_argument("output")

    state_parser = add_command("parcel-state", _parcel_state)
    state_parser.add_argument("updates", help="Parquet updates, numbered by batch_no")
    state_parser.add_argument("folder", help="where the states are kept")
    state_parser.add_argument("--initial", help="Parquet state before the first batch")
    _add_retention_arguments(state_parser, versions=None)

    replay_parser = add_command("replay-logs", _replay_logs)
    replay_parser.add_argument("root", help="one log folder, or a folder of them")
    replay_parser.add_argument("output")
    replay_parser.add_argument(
        "--pattern", default=LOG_FILE_PATTERN, help=_PATTERN_HELP
    )
    replay_parser.add_argument(
        "--kinds", help="Parquet table of the known kinds and their properties"
    )

    compact_parser = add_command("compact-logs", _compact_logs)
    compact_parser.add_argument("root", help="one log folder, or a folder of them")
    compact_parser.add_argument("target", help="a new folder for the compacted logs")
    compact_parser.add_argument(
        "output", help="where the report and the quarantine are stored"
    )
    compact_parser.add_argument(
        "--pattern", default=LOG_FILE_PATTERN, help=_PATTERN_HELP
    )

    follow_parser = add_command("follow-logs", _follow_logs)
    follow_parser.add_argument("root", help="one log folder, or a folder of them")
    follow_parser.add_argument(
        "--pattern", default=LOG_FILE_PATTERN, help=_PATTERN_HELP
    )
    follow_parser.add_argument(
        "--max-files",
        type=int,
        default=10_000,
        help="files per trigger; the rest wait for the next",
    )
    _add_stream_arguments(follow_parser)

    lists_parser = add_command("running-lists", _running_lists)
    lists_parser.add_argument("topic")
    lists_parser.add_argument(
        "--json", action="store_true", help="payloads are JSON, not comma-separated"
    )
    lists_parser.add_argument(
        "--watch",
        action="store_true",
        help="print each trigger's sensors with their whole lists",
    )
    _add_topic_arguments(lists_parser)
    _add_stream_arguments(lists_parser)

    customers_parser = add_command("join-customers", _join_customers)
    customers_parser.add_argument("table", metavar="NAMESPACE.TABLE")
    customers_parser.add_argument(
        "--topics", nargs=2, default=["customers", "transactions"], metavar="TOPIC"
    )
    customers_parser.add_argument(
        "--within-hours",
        type=float,
        help="pair only this soon after a customer message",
    )
    _add_topic_arguments(customers_parser)
    _add_stream_arguments(customers_parser)

    ledger_parser = add_command("ledger", _ledger)
    ledger_parser.add_argument("topic")
    ledger_parser.add_argument(
        "--retry-seconds",
        type=float,
        default=10,
        help="an equal message this soon after is a retry",
    )
    _add_topic_arguments(ledger_parser)
    _add_stream_arguments(ledger_parser)

    points_parser = add_command("join-points", _join_points)
    _add_service_point_arguments(points_parser)
    points_parser.add_argument("--max-bytes", type=int, help=_BYTES_HELP)
    points_parser.add_argument(
        "--max-lag-hours",
        type=_hours,
        help="wait no longer than this for a slow or silent feed",
    )
    points_parser.add_argument(
        "--max-lead-hours",
        type=_hours,
        help="rows timed further in the future make none late",
    )
    _add_stream_arguments(points_parser)

    repair_parser = add_command("repair-points", _repair_points)
    _add_service_point_arguments(repair_parser)
    repair_parser.add_argument(
        "folder", help="the folder of join-points, which may be running"
    )

    rescale_parser = add_command("rescale", _rescale)
    rescale_parser.add_argument("folder", help="the folder of a stopped job")
    rescale_parser.add_argument("partitions", type=int)

    add_command("superseded", _superseded).add_argument(
        "folder", help="the folder of a job"
    )
    return parser


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _add_service_point_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "point_events", help="folder in which Parquet service-point events land"
    )
    parser.add_argument(
        "parcel_events", help="folder in which Parquet parcel events land"
    )
    parser.add_argument("table", metavar="NAMESPACE.TABLE")


def _add_topic_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS")
    source_group.add_argument(
        "--files", metavar="PATH", help="Parquet messages to follow instead of a broker"
    )
    parser.add_argument("--max-bytes", type=int, help=_BYTES_HELP)
    parser.add_argument(
        "--max-messages",
        type=int,
        default=10_000_000,
        help="Kafka messages per trigger",
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "folder", help="where checkpoints and results are kept; give it again to resume"
    )
    parser.add_argument(
        "--interval", default=RunOptions.interval, help="time between triggers"
    )
    parser.add_argument("--state-partitions", type=int)
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop when all input is taken, and show the result",
    )
    _add_retention_arguments(parser, Retention.versions)


def _add_retention_arguments(parser: ArgumentParser, versions: int | None) -> None:
    parser.add_argument(
        "--keep-versions",
        type=int,
        default=versions,
        help=f"by default {versions or 'all'}",
    )
    parser.add_argument(
        "--keep-minutes",
        type=float,
        default=0,
        help="how long readers can finish on an older version",
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in job on a data directory."""
    result = discover_builtin_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    elif options.dry_run:
        print(f"{dry_run(result)} rows")
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _load_histories(spark: SparkSession, options: Namespace) -> None:
    """Load nested status histories from JSON lines and store one row per entry."""
    print(f"{load_entries(spark, options.json_lines, options.output).count()} entries")


def _parcel_state(spark: SparkSession, options: Namespace) -> None:
    """Apply unprocessed update batches to the parcel state table."""
    initial_state = spark.read.parquet(options.initial) if options.initial else None
    store = ParcelStore(
        spark, options.folder, initial_state, retention=_retention(options)
    )
    state = store.replay(spark.read.parquet(options.updates))
    print(f"{state.count()} parcels")


def _replay_logs(spark: SparkSession, options: Namespace) -> int:
    """Replay event-log folders into tables. Exits with 1 if a log is corrupt or missing."""
    known_kinds = spark.read.parquet(options.kinds) if options.kinds else None
    replay = replay_folders(
        spark, options.root, options.output, known_kinds, options.pattern
    )
    replay.summary.groupBy("outcome").count().show()
    return 0 if replay.errors().isEmpty() else 1


def _compact_logs(spark: SparkSession, options: Namespace) -> None:
    """Write compacted copies of event-log folders, keeping only failed and unfinished work."""
    report = compact_log_folders(
        spark, options.root, options.target, options.output, options.pattern
    ).report
    report.groupBy().sum().toDF(*report.columns[1:]).show()


def _follow_logs(spark: SparkSession, options: Namespace) -> None:
    """Tail new and growing log files to track each application's progress."""
    source_kwargs = {
        "root": options.root,
        "pattern": options.pattern,
        "max_files": options.max_files,
    }
    _stream(
        LogTail(spark, options.folder, _build_run_options(options), **source_kwargs),
        options,
    )


def _running_lists(spark: SparkSession, options: Namespace) -> None:
    """Maintain running lists of values and seconds per sensor from a topic."""
    job_class = JsonRunningLists if options.json else RunningLists
    watch_kwargs = (
        {"chunk_seconds": None, "watch": _show_lists} if options.watch else {}
    )
    job = job_class(spark, options.folder, _build_run_options(options), **watch_kwargs)
    _stream(job, options, _subscribe_topic(spark, options, options.topic))


def _show_lists(touched: DataFrame, trigger: int) -> None:
    print(f"Trigger {trigger}")
    touched.drop("chunk").show(_MAX_DISPLAY_ROWS, truncate=False)


def _join_customers(spark: SparkSession, options: Namespace) -> None:
    """Join transactions to their customer messages and append the results to a table."""
    join_window = (
        None if options.within_hours is None else timedelta(hours=options.within_hours)
    )
    job = CustomerTransactions(
        _resolve_table(spark, options),
        options.folder,
        _build_run_options(options),
        join_window,
    )
    _stream(
        job,
        options,
        *(_subscribe_topic(spark, options, topic) for topic in options.topics),
    )


def _ledger(spark: SparkSession, options: Namespace) -> None:
    """Maintain each customer's daily ledger and balance from a topic of transactions."""
    job = TransactionLedger(
        spark,
        options.folder,
        _build_run_options(options),
        timedelta(seconds=options.retry_seconds),
    )
    _stream(job, options, _subscribe_topic(spark, options, options.topic))


def _join_points(spark: SparkSession, options: Namespace) -> None:
    """Join service-point events to parcel events at the same point within a day and append the results to a table."""
    run_options = replace(
        _build_run_options(options),
        max_feed_lag=options.max_lag_hours,
        max_clock_lead=options.max_lead_hours,
    )
    job = PointParcelJoin(_resolve_table(spark, options), options.folder, run_options)
    sources = [
        (options.point_events, POINT_EVENT_SCHEMA),
        (options.parcel_events, PARCEL_EVENT_SCHEMA),
    ]
    max_bytes = options.max_bytes or trigger_bytes(spark)
    _stream(
        EventTimeOrderedJob(job),
        options,
        *(
            stream_files(spark, *source, max_bytes_per_trigger=max_bytes)
            for source in sources
        ),
    )
    print(f"{job.progress().dropped.total()} rows came too late")


def _repair_points(spark: SparkSession, options: Namespace) -> None:
    """Backfill the pairs that join-points missed due to late data. The TABLE_complete view then has all pairs."""
    repair = JoinRepair(PointParcelJoin(_resolve_table(spark, options), options.folder))
    sources = [
        (options.point_events, POINT_EVENT_SCHEMA),
        (options.parcel_events, PARCEL_EVENT_SCHEMA),
    ]
    count_before = repair.pairs.read().count()
    repair.run(
        lambda: [spark.read.schema(schema).parquet(path) for path, schema in sources]
    )
    print(f"{repair.pairs.read().count() - count_before} pairs added")


def _rescale(spark: SparkSession, options: Namespace) -> None:
    """Repartition a stopped job's state store."""
    rescaled = CheckpointManager(spark, options.folder).rescale(options.partitions)
    print(
        f"Moved {', '.join(rescaled)}"
        if rescaled
        else "No state store here; just resume with other --state-partitions"
    )


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List paths from a job's earlier runs that no retained version references."""
    for path in [
        *list_superseded_paths(spark, options.folder),
        *ParcelStore(spark, options.folder).states.superseded(),
    ]:
        print(path)


def _build_run_options(options: Namespace) -> RunOptions:
    return RunOptions(
        options.interval, options.state_partitions, retention=_retention(options)
    )


def _retention(options: Namespace) -> Retention | None:
    if options.keep_versions is None:
        return None
    return Retention(options.keep_versions, timedelta(minutes=options.keep_minutes))


def _subscribe_topic(spark: SparkSession, options: Namespace, topic: str) -> DataFrame:
    if options.kafka:
        return subscribe_kafka(
            spark, options.kafka, topic, max_messages_per_trigger=options.max_messages
        )
    return subscribe_files(
        spark,
        options.files,
        topic,
        max_bytes_per_trigger=options.max_bytes or trigger_bytes(spark),
    )


def _resolve_table(spark: SparkSession, options: Namespace) -> catalog.Table:
    namespace, _, name = options.table.rpartition(".")
    return catalog.Namespace(spark, namespace or "default").table(
        name, location=f"{options.folder}/table"
    )


def _stream(job: StreamJob, options: Namespace, *inputs: DataFrame) -> None:
    if options.drain:
        job.drain(*inputs).show(_MAX_DISPLAY_ROWS)
    else:
        job.start(*inputs)
        job.wait()
