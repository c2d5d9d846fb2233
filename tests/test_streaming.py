"""Tests for streaming jobs across stops, crashes and restarts. All messages are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, raise_error

from eventfold.parcels.changes import (
    CHANGE_SCHEMA,
    changes_to_state,
    batch_to_changes,
    combine_changes,
    state_to_changes,
)
from eventfold.plans import messages, messages_sql, parcels_sql, points_sql
from eventfold.plans.streams import state_per_partition
from eventfold.plans.workspace import read_topic
from eventfold.points.lateness import find_missed_pairs
from eventfold.points.matching import match_events
from eventfold.session import session_settings
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.sources.tables import read_table
from eventfold.streaming.archive import TopicArchive, archive_volume
from eventfold.streaming.customers import (
    CurrentCustomers,
    CustomerSpending,
    CustomerTransactions,
)
from eventfold.streaming.job import RunOptions, StreamJob, to_format
from eventfold.streaming.live_table import LiveTable
from eventfold.streaming.logs import LogTail
from eventfold.streaming.monitor import monitored
from eventfold.streaming.parcels import OverdueParcels, ParcelStatus
from eventfold.streaming.points import (
    DistinctParcelEvents,
    HourlyMatches,
    IdlePointAlerts,
    LateRows,
    PointParcelJoin,
    PointTotals,
)
from eventfold.streaming.readings import (
    JsonRunningLists,
    ReadingSessions,
    ReadingWindows,
    RunningLists,
)
from eventfold.streaming.sinks import Changelog
from tests.comparison import assert_same_rows, connect_duckdb
from tests.landing import MicroBatchSource, delete_last_commit
from tests.rows import parse_utc, make_df, collect_rows, collect_sorted_rows

ROCKSDB_OPTIONS = RunOptions(state_partitions=2)
# Simulate large tables: every micro-batch is compacted into buckets, and any frequent key is salted.
SMALL_BUCKET_OPTIONS = RunOptions(state_partitions=100, bucket_bytes=4096)


@pytest.fixture
def check(awkward_dir, tmp_path):
    """Run a job on half of the batches, simulate a crash, restart it on the rest, and compare with reference SQL."""

    def run(make_job, tables, sql: str, view=lambda result: result) -> StreamJob:
        source = MicroBatchSource(tmp_path / "landing", tables)
        crashed_job = make_job()
        crashed_job.drain(*source.land(2))
        delete_last_commit(crashed_job)
        streams = source.land()
        resumed_job = make_job()
        assert_same_rows(
            view(resumed_job.drain(*streams)),
            connect_duckdb(awkward_dir).sql(sql).to_arrow_table(),
        )
        return resumed_job

    return run


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def topic(spark, awkward_dir):
    return lambda name: read_topic(spark, awkward_dir, name)


@pytest.fixture
def feeds(table):
    return [table("mpok_events"), table("parcel_events")]


def _count_evicted_state_rows(job: StreamJob, output_name: str) -> int:
    progress_reports = job.queries[output_name].recentProgress
    return sum(
        operator.numRowsRemoved
        for report in progress_reports
        for operator in report.stateOperators
    )


def test_running_lists(spark, folder, check, topic):
    check(
        lambda: RunningLists(spark, folder, ROCKSDB_OPTIONS, chunk_seconds=60),
        [topic("readings")],
        messages_sql.RUNNING_LISTS,
    )


def test_json_running_lists(spark, folder, check, topic):
    job = check(
        lambda: JsonRunningLists(spark, folder, ROCKSDB_OPTIONS),
        [topic("readings-json")],
        messages_sql.JSON_RUNNING_LISTS,
    )
    assert set(collect_rows(job.quarantine.read(), "problem")) == {
        ("bad_json",),
        ("no_id",),
    }


def test_reading_windows(spark, folder, check, topic):
    job = check(
        lambda: ReadingWindows(spark, folder, ROCKSDB_OPTIONS),
        [topic("readings")],
        messages_sql.READING_WINDOWS,
    )
    assert _count_evicted_state_rows(job, "windows") > 0


def test_reading_sessions(spark, folder, check, topic):
    check(
        lambda: ReadingSessions(spark, folder, ROCKSDB_OPTIONS),
        [topic("readings")],
        messages_sql.READING_SESSIONS,
    )


def test_customer_spending(spark, folder, check, topic):
    check(
        lambda: CustomerSpending(spark, folder, ROCKSDB_OPTIONS),
        [topic("transactions")],
        messages_sql.SPENDING,
    )


def test_current_customers(spark, folder, check, topic):
    job = check(
        lambda: CurrentCustomers(spark, folder, ROCKSDB_OPTIONS),
        [topic("customers")],
        messages_sql.CURRENT_CUSTOMERS,
    )
    assert (
        job.quarantine.read().count()
        == topic("customers").filter("msg_key IS NULL").count()
        > 0
    )


def test_customer_transactions(namespace, folder, check, topic):
    options = iter([SMALL_BUCKET_OPTIONS, ROCKSDB_OPTIONS])
    job = check(
        lambda: CustomerTransactions(namespace.table("pairs"), folder, next(options)),
        [topic("customers"), topic("transactions")],
        messages_sql.CUSTOMER_PAIRS,
    )
    assert set(collect_rows(job.quarantine.read(), "problem")) == {
        ("no_key",),
        ("no_name",),
        ("bad_total",),
    }


def test_customer_transactions_within_a_day(namespace, folder, check, topic):
    job = check(
        lambda: CustomerTransactions(
            namespace.table("pairs"), folder, within=timedelta(hours=24)
        ),
        [topic("customers"), topic("transactions")],
        messages_sql.CUSTOMER_PAIRS_WITHIN_A_DAY,
    )
    assert set(collect_rows(job.quarantine.read(), "problem")) == {
        ("no_key",),
        ("no_name",),
        ("bad_total",),
    }


def test_join_matches_out_of_order_messages_and_prunes_files_by_time_range(
    spark, namespace, folder, tmp_path
):
    def make_topic(name: str, payload: bytes, days_by_batch: list[list[int]]):
        days = [
            (day, batch_no)
            for batch_no, days in enumerate(days_by_batch)
            for day in days
        ]
        rows = [
            (
                b"1",
                payload,
                name,
                0,
                day,
                parse_utc("2025-03-01") + timedelta(days=day),
                1,
                batch,
            )
            for day, batch in days
        ]
        return make_df(spark, TABLE_SCHEMAS["customer_messages"], rows)

    customers_df = make_topic("customers", b"Ann", [[0, 20], [], [9]])
    payments_df = make_topic("transactions", b'{"total": 1}', [[10, 21], [1, 5], [20]])
    job = CustomerTransactions(
        namespace.table("pairs"), folder, within=timedelta(hours=24)
    )
    pairs_df = job.drain(
        *_land_tables(tmp_path, customers=customers_df, payments=payments_df)
    )
    assert collect_sorted_rows(pairs_df, "customer_offset", "txn_offset") == [
        (0, 1),
        (9, 10),
        (20, 20),
        (20, 21),
    ]
    since, until = (
        round(parse_utc(day).timestamp() * 1e6) for day in ("2025-03-10", "2025-03-11")
    )
    assert {
        path.split("/")[-2]
        for path in job.join.right.earlier(3, None, since, until).inputFiles()
    } == {"version=0"}


def test_watermark_has_microsecond_precision(spark, namespace, folder, tmp_path):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    watermark = parse_utc("2025-03-05") + 500 * microsecond
    points = [
        (0, watermark - day, 1, 0),
        (1, watermark - day - microsecond, 2, 0),
        (2, watermark - day, 3, 0),
    ]
    points += [(3, watermark - microsecond, 4, 0), (4, watermark + 30 * day, 9, 0)]
    parcels = [
        (0, True, 8, watermark + day, 0),
        *((n + 2, True, 4, watermark + n * microsecond, 1) for n in (-1, 0, 1)),
    ]
    feeds = [
        make_df(spark, TABLE_SCHEMAS["mpok_events"], points),
        make_df(spark, TABLE_SCHEMAS["parcel_events"], parcels),
    ]
    streams = MicroBatchSource(tmp_path / "landing", feeds).land()

    joined_df = PointParcelJoin(
        namespace.table("pairs"), f"{folder}/join", ROCKSDB_OPTIONS
    ).drain(*streams)
    assert collect_rows(joined_df, "parcel_id") == [(3,)]
    assert collect_sorted_rows(
        joined_df.union(find_missed_pairs(*feeds).select(*joined_df.columns))
    ) == collect_sorted_rows(match_events(*feeds))
    distinct_df = DistinctParcelEvents(
        spark, f"{folder}/distinct", ROCKSDB_OPTIONS
    ).drain(streams[1])
    assert collect_sorted_rows(distinct_df, "id") == [(0,), (3,)]
    assert collect_rows(
        IdlePointAlerts(spark, f"{folder}/idle", ROCKSDB_OPTIONS).drain(*streams),
        "mpok_event_id",
    ) == [(1,)]


def test_topic_archive(namespace, folder, check, table):
    message_tables = [table(name) for name in messages.MESSAGE_TABLES]
    job = check(
        lambda: TopicArchive(namespace.table("archive"), folder),
        message_tables,
        messages_sql.ARCHIVE_VOLUME,
        view=archive_volume,
    )
    assert job.messages.catalogued.partition_columns() == [
        "topic",
        "broker_date",
        "__part",
    ]


def test_parcel_status(spark, folder, check, table):
    updates_df = table("parcel_updates")
    job = check(
        lambda: ParcelStatus(spark, folder, initial=table("parcel_states")),
        [updates_df],
        parcels_sql.STATE_FROM_STORED,
    )
    assert (
        job.quarantine.read().count() == updates_df.filter("code IS NULL").count() > 0
    )


@pytest.mark.parametrize("compact_every", [1, 2, 3])
def test_parcel_changes_combine_across_compactions(
    spark, awkward_dir, folder, table, compact_every
):
    updates_df = table("parcel_updates")
    live_table = LiveTable(
        spark,
        folder,
        CHANGE_SCHEMA,
        combine_changes,
        compact_every,
        obsolete=col("deleted"),
    )
    live_table.start_from(state_to_changes(table("parcel_states")))
    for trigger, (batch_no,) in enumerate(
        collect_sorted_rows(updates_df.select("batch_no").distinct())
    ):
        live_table.apply(
            batch_to_changes(updates_df.filter(col("batch_no") == batch_no)), trigger
        )
    expected = (
        connect_duckdb(awkward_dir).sql(parcels_sql.STATE_FROM_STORED).to_arrow_table()
    )
    assert_same_rows(changes_to_state(live_table.read()), expected)


def test_overdue_parcels(spark, folder, check, table):
    job = check(
        lambda: OverdueParcels(spark, folder),
        [table("parcel_updates")],
        parcels_sql.OVERDUE_PARCELS,
    )
    assert job.waiting.versions() == [0, 1, 2, 3]


def test_point_parcel_join(namespace, folder, check, feeds):
    job = check(
        lambda: PointParcelJoin(namespace.table("pairs"), folder, SMALL_BUCKET_OPTIONS),
        feeds,
        points_sql.ON_TIME_PAIRS,
    )
    _, input_counts, dropped_counts = job.progress()
    assert (
        0
        < job.join.right.held_rows()
        < input_counts["parcel"] - dropped_counts["parcel"]
    )


def test_hourly_matches(spark, folder, check, feeds):
    check(
        lambda: HourlyMatches(spark, folder, ROCKSDB_OPTIONS),
        feeds,
        points_sql.HOURLY_PAIRS,
    )


def test_idle_point_alerts_when_every_point_is_salted(
    spark, folder, check, feeds, monkeypatch
):
    monkeypatch.setattr("eventfold.operators.splits._LEAST_ROWS", 2)
    job = check(
        lambda: IdlePointAlerts(spark, folder, SMALL_BUCKET_OPTIONS),
        feeds,
        points_sql.IDLE_EVENTS,
    )
    assert job.join.salting().left and job.join.salting().right


def test_late_rows(spark, folder, check, feeds):
    job = check(lambda: LateRows(spark, folder), feeds, points_sql.LATE_ROWS)
    assert (
        job.dropped.read().count() == job.result().agg(F.sum("dropped")).first()[0] > 0
    )


def test_distinct_parcel_events(spark, folder, check, feeds):
    job = check(
        lambda: DistinctParcelEvents(spark, folder, SMALL_BUCKET_OPTIONS),
        feeds[1:],
        points_sql.DISTINCT_ON_TIME_EVENTS,
    )
    assert 0 < job.seen.held_rows() < job.result().count()
    assert (
        job.quarantine.read().count()
        == feeds[1].filter("parcel_origin_timestamp IS NULL").count()
        > 0
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_point_totals_are_independent_of_partition_count(
    spark, folder, check, feeds, partitions
):
    options = replace(ROCKSDB_OPTIONS, state_partitions=partitions)
    job = check(
        lambda: PointTotals(spark, folder, options), feeds[1:], points_sql.POINT_TOTALS
    )
    assert collect_sorted_rows(job.state().select("partition_id").distinct()) == [
        (n,) for n in range(partitions)
    ]


def test_state_per_partition_matches_key_and_event_counts(spark, awkward_dir, feeds):
    expected_groups = (
        feeds[1]
        .filter("was_in_mpok AND mpok_id IS NOT NULL")
        .groupBy(pmod(F.hash("mpok_id"), lit(3)))
    )
    partition_stats_df = state_per_partition(spark, awkward_dir, partitions=3)
    assert collect_sorted_rows(partition_stats_df) == collect_sorted_rows(
        expected_groups.agg(count_distinct("mpok_id"), count("*"))
    )


def _make_messages(spark, topic: str, *batches: list[tuple]):
    records = [
        (batch_no, *message)
        for batch_no, batch in enumerate(batches)
        for message in batch
    ]
    rows = [
        (key, value, topic, 0, offset, parse_utc("2025-03-03"), 1, batch_no)
        for offset, (batch_no, key, value) in enumerate(records)
    ]
    return make_df(spark, TABLE_SCHEMAS["reading_messages"], rows)


def _land_tables(tmp_path, **tables) -> list:
    return MicroBatchSource(tmp_path / "landing", list(tables.values())).land()


def test_each_trigger_emits_only_updated_sensors(spark, folder, tmp_path):
    payloads = [
        [b"a,1,1", b"b,2,100"],
        [b"a,3,200,extra"],
        [b"a,4,2"],
        [b"b,x,300", b"c"],
    ]
    readings_df = _make_messages(
        spark,
        "readings",
        *([(None, payload) for payload in batch] for batch in payloads),
    )
    job = RunningLists(spark, folder, ROCKSDB_OPTIONS, chunk_seconds=None)
    job.drain(*_land_tables(tmp_path, readings=readings_df))
    assert collect_sorted_rows(job.changelog(), "trigger", "id", "vs", "seconds") == [
        (0, "a", [1], [1]),
        (0, "b", [2], [100]),
        (1, "a", [1, 3], [1, 200]),
        (2, "a", [1, 4, 3], [1, 2, 200]),
        (3, "b", [2], [100, 300]),
        (3, "c", [], []),
    ]


def test_customer_joins_with_transactions_from_later_batches(
    spark, namespace, folder, tmp_path
):
    customers_df = _make_messages(spark, "customers", [(b"1", b"Ann")])
    payloads = [
        json.dumps({"customer_id": 1, "total": total}, indent=2).encode()
        for total in (200.0, 105)
    ]
    transactions_df = _make_messages(
        spark, "transactions", [], *([(b"1", payload)] for payload in payloads)
    )
    job = CustomerTransactions(namespace.table("pairs"), folder, ROCKSDB_OPTIONS)
    pairs_df = job.drain(
        *_land_tables(tmp_path, customers=customers_df, transactions=transactions_df)
    )
    assert collect_sorted_rows(pairs_df, "customer_key", "customer_name", "total") == [
        ("1", "Ann", Decimal(105)),
        ("1", "Ann", Decimal(200)),
    ]


def test_join_window_is_inclusive_and_rejected_events_do_not_advance_watermark(
    spark, namespace, folder, tmp_path
):
    start = parse_utc("2022-12-01 00:00:01")
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    far_future = start + 30 * day
    points = [(0, start, 0, 0), (1, far_future, 5, 0)]
    parcels = [
        (9, False, 0, far_future, 0),
        (8, True, None, far_future, 0),
        (2, True, 0, start - second, 0),
    ]
    parcels += [
        (0, True, 0, start, 1),
        (1, True, 0, start + day, 1),
        (3, True, 0, start + day + second, 1),
        (4, True, 9, start, 1),
    ]
    streams = _land_tables(
        tmp_path,
        a=make_df(spark, TABLE_SCHEMAS["mpok_events"], points),
        b=make_df(spark, TABLE_SCHEMAS["parcel_events"], parcels),
    )
    pairs_df = PointParcelJoin(namespace.table("pairs"), folder, ROCKSDB_OPTIONS).drain(
        *streams
    )
    assert collect_sorted_rows(pairs_df) == [
        (0, start, 0, 0, True, 0, start),
        (0, start, 0, 1, True, 0, start + day),
    ]


def test_log_progress_reads_each_file_once(spark, folder, tmp_path):
    def write_log(name: str, *lines: object) -> None:
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{json.dumps(line)}\n" for line in lines))

    def make_job_event(event_type: str, job_id: int) -> dict:
        return {"Event": f"SparkListenerJob{event_type}", "Job ID": job_id}

    def run_log_tail():
        job = LogTail(spark, folder, root=str(tmp_path / "logs"), max_files=1)
        job.drain()
        return job.applications

    task_event = {"Event": "SparkListenerTaskEnd", "Task Info": {"Task ID": 63}}
    write_log(
        "a/eventlog-2",
        make_job_event("End", 0),
        make_job_event("Start", 64),
        task_event,
        "junk",
    )
    write_log("_b/eventlog", {"Event": "SparkListenerLogStart"})
    assert collect_sorted_rows(run_log_tail().result()) == [
        ("_b", 0, 0, 0, False),
        ("a", 1, 1, 1, False),
    ]

    write_log(
        "a/eventlog-1",
        make_job_event("Start", 0),
        task_event,
        {"Event": "SparkListenerApplicationEnd"},
    )
    write_log("a/stdout", make_job_event("Start", 1))
    job = run_log_tail()
    assert collect_sorted_rows(job.result()) == [
        ("_b", 0, 0, 0, False),
        ("a", 2, 1, 1, True),
    ]
    assert collect_rows(job.progress.changes.read(), "log_dir") == [("a",)]
    assert collect_rows(job.quarantine.read(), "log_dir", "file_name", "line") == [
        ("a", "eventlog-2", '"junk"')
    ]


class _NoopSink(StreamJob):
    name = "discard"

    def outputs(self, df):
        return {"rows": to_format(df, "noop")}

    def result(self):
        raise NotImplementedError


def test_monitor_records_triggers_beyond_recent_progress_limit(spark, folder, tmp_path):
    [stream] = _land_tables(
        tmp_path,
        readings=_make_messages(
            spark, "readings", *([(None, b"a")] * n for n in range(1, 8))
        ),
    )
    job = _NoopSink(spark, folder, RunOptions(interval="0 seconds"))
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        with monitored(job, "rows", stream) as progress_log:
            job.queries["rows"].processAllAvailable()
    triggers = progress_log.read().orderBy("trigger_id").collect()
    assert len(job.queries["rows"].recentProgress) <= 3
    assert [row.input_rows for row in triggers] == list(range(1, 8))
    assert all(row.lag_ms >= row.duration_ms > 0 for row in triggers)


def test_failing_job_raises_and_restores_session_state(spark, folder, tmp_path, feeds):
    original_conf = dict(spark.conf.getAll)
    [stream] = _land_tables(tmp_path, events=feeds[0])
    with pytest.raises(StreamingQueryException, match="lost"):
        Changelog(spark, folder, ROCKSDB_OPTIONS).drain(
            stream.select(raise_error("lost").cast("int").alias("id"))
        )
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_backlog_size_determines_partition_count_but_not_state_store(spark):
    small_options, large_options = (
        RunOptions.for_backlog(spark, size) for size in (1_000, 10**14)
    )
    assert not small_options.state_on_heap and not large_options.state_on_heap
    assert (
        small_options.state_partitions == 2
        and large_options.state_partitions > 1_000_000
    )
