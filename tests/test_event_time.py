"""Tests for job-managed watermarks and backlog processing in event-time order. All events are synthetic."""

from __future__ import annotations

import glob
import random
import time
from datetime import timedelta

import pytest

from eventfold.points.lateness import find_missed_pairs
from eventfold.points.matching import MatchRules, match_events
from eventfold.sources.journal import Journal
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.sources.versions import VersionedFolder
from eventfold.streaming.admission import EventTimeOrderedJob
from eventfold.streaming.feeds import Watermark
from eventfold.streaming.job import RunOptions
from eventfold.streaming.points import (
    ClosedHours,
    DistinctParcelEvents,
    HourlyMatches,
    IdlePointAlerts,
    LateRows,
    PointParcelJoin,
)
from tests.landing import MicroBatchSource, crash_at
from tests.rows import parse_utc, make_df, collect_rows, collect_sorted_rows

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
BASE_TIMESTAMPS = [
    parse_utc("0001-01-01"),
    parse_utc("1970-01-01"),
    parse_utc("2300-01-01"),
    parse_utc("9999-12-20"),
]
NO_DELAY_RULES = MatchRules(point_delay=timedelta(0), parcel_delay=timedelta(0))


def _make_feeds(spark, points: list[tuple], parcels: list[tuple]):
    """Build the service point and parcel event DataFrames from (event time, point ID, batch number) tuples."""
    point_rows = [(row_id, *row) for row_id, row in enumerate(points)]
    parcel_rows = [
        (row_id, True, point_id, ts, batch)
        for row_id, (ts, point_id, batch) in enumerate(parcels)
    ]
    return [
        make_df(spark, TABLE_SCHEMAS["mpok_events"], point_rows),
        make_df(spark, TABLE_SCHEMAS["parcel_events"], parcel_rows),
    ]


@pytest.fixture(scope="module")
def eras(spark):
    """Build feeds with one matching pair per base timestamp, plus next-batch rows on either side of the watermark."""
    points, parcels = [], []
    for batch, base_ts in enumerate(BASE_TIMESTAMPS):
        points += [
            (base_ts, 1, batch),
            (base_ts, 5, batch),
            (base_ts + 3 * DAY, 2, batch),
            (base_ts + 9 * DAY, 3, batch),
        ]
        parcels += [(base_ts, 1, batch), (base_ts + 5 * DAY, 4, batch)]
        points += [(base_ts, 1, batch + 1)]
        parcels += [
            (base_ts + 4 * DAY, 2, batch + 1),
            (base_ts + 4 * DAY + TICK, 6, batch + 1),
        ]
        points += [(base_ts + 3 * DAY + TICK, 6, batch)]
    return _make_feeds(spark, points, parcels)


def test_watermark_requires_data_from_all_feeds_and_is_monotonic():
    delays = {"a": 2 * TICK, "b": 5 * TICK}
    initial = Watermark({}, None)
    after_a = initial.advanced({"a": -10}, delays, None)
    after_both = after_a.advanced({"b": 100}, delays, None)
    assert (
        after_a.micros,
        after_both.micros,
        initial.advanced({"a": 1}, {}, None).micros,
    ) == (None, -12, None)
    assert [
        after_both.advanced({"a": 200}, delays, pending).micros
        for pending in (None, 50, -99)
    ] == [95, 49, -12]


def test_join_plus_missed_pairs_matches_backfill_and_counts_drops_at_extreme_timestamps(
    namespace, folder, tmp_path, eras
):
    job = PointParcelJoin(namespace.table("pairs"), folder)
    joined_df = job.drain(*MicroBatchSource(tmp_path / "landing", eras).land())
    assert collect_sorted_rows(joined_df, "mpok_id", "mpok_origin_timestamp") == [
        *((1, base_ts) for base_ts in BASE_TIMESTAMPS),
        *((6, base_ts + 3 * DAY + TICK) for base_ts in BASE_TIMESTAMPS),
    ]
    assert collect_sorted_rows(
        joined_df.union(find_missed_pairs(*eras).select(*joined_df.columns))
    ) == collect_sorted_rows(match_events(*eras))
    assert job.progress().dropped == {"mpok": 4, "parcel": 4}
    assert collect_sorted_rows(job.dropped.read(), "feed", "event_time") == [
        *(("mpok", base_ts) for base_ts in BASE_TIMESTAMPS),
        *(("parcel", base_ts + 4 * DAY) for base_ts in BASE_TIMESTAMPS),
    ]
    assert job.join.left.held_rows() == 5


def test_idle_alerts_and_late_row_counts_at_extreme_timestamps(
    spark, folder, tmp_path, eras
):
    streams = MicroBatchSource(tmp_path / "landing", eras).land()
    alerts_df = IdlePointAlerts(spark, f"{folder}/idle").drain(*streams)
    assert collect_sorted_rows(alerts_df.groupBy("aggregate_id").count()) == [
        (2, 3),
        (3, 3),
        (5, 4),
    ]
    late_counts_df = (
        LateRows(spark, f"{folder}/late").drain(*streams).filter("feed = 'parcel'")
    )
    assert collect_sorted_rows(
        late_counts_df, "batch_no", "watermark_ts", "dropped"
    ) == [
        (0, None, 0),
        *(
            (batch, base_ts + 4 * DAY, 1)
            for batch, base_ts in enumerate(BASE_TIMESTAMPS, 1)
        ),
    ]


def test_first_batch_has_no_late_rows(spark, folder, tmp_path):
    rows = [
        (ts, 1, 0)
        for ts in (
            BASE_TIMESTAMPS[0],
            BASE_TIMESTAMPS[1] - 2 * DAY,
            BASE_TIMESTAMPS[1],
            BASE_TIMESTAMPS[3],
        )
    ]
    point_stream, parcel_stream = MicroBatchSource(
        tmp_path / "landing",
        _make_feeds(spark, rows + [(BASE_TIMESTAMPS[2], 1, 1)], rows),
    ).land()
    assert (
        DistinctParcelEvents(spark, f"{folder}/distinct").drain(parcel_stream).count()
        == 4
    )
    hourly_df = HourlyMatches(spark, f"{folder}/hourly").drain(
        point_stream, parcel_stream
    )
    assert collect_sorted_rows(hourly_df) == [(1, ts, 1) for ts, _, _ in rows]
    closed_hours_job = ClosedHours(spark, f"{folder}/closed")
    assert (
        collect_sorted_rows(closed_hours_job.drain(point_stream))
        == collect_sorted_rows(hourly_df)[:3]
    )
    assert closed_hours_job.progress().dropped == {"mpok": 1}


def _make_unordered_feeds(spark, files: int, num_days: int = 40):
    """Build feeds where every file spans all days. A third of parcel events are at the Unix epoch (unset clock)."""
    rng = random.Random(files)

    def generate_rows(count: int) -> list[tuple]:
        timestamps = [
            parse_utc("2025-03-01") + rng.randrange(4 * num_days) * 6 * HOUR
            for _ in range(count)
        ]
        return [(ts, rng.randrange(6), rng.randrange(files)) for ts in timestamps]

    epoch_rows = [(BASE_TIMESTAMPS[1], 0, i % files) for i in range(400)]
    return _make_feeds(
        spark, generate_rows(200) + epoch_rows[:2], generate_rows(800) + epoch_rows
    )


@pytest.mark.parametrize(
    "files, max_bytes, rules",
    [(4, None, MatchRules()), (2, 8_000, NO_DELAY_RULES), (3, 10**9, MatchRules())],
)
def test_unordered_files_match_backfill_at_any_byte_limit(
    spark, namespace, folder, tmp_path, files, max_bytes, rules
):
    feeds = _make_unordered_feeds(spark, files)
    job = PointParcelJoin(namespace.table("pairs"), folder, rules=rules)
    batch_sizes = []
    state_sizes = []
    original_process = job.process

    def process_and_record(batch) -> None:
        original_process(batch)
        batch_sizes.append(sum(extent.rows for extent in batch.extents.values()))
        state_sizes.append(job.join.left.held_rows() + job.join.right.held_rows())

    job.process = process_and_record
    pairs_df = EventTimeOrderedJob(job, max_bytes).drain(
        *MicroBatchSource(tmp_path / "landing", feeds).land()
    )
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(match_events(*feeds))
    assert sum(batch_sizes) == 1402 and job.progress().dropped.total() == 0
    if max_bytes != 10**9:
        assert (
            len(batch_sizes) >= 4
            and max(batch_sizes) < 1402 / 3
            and max(state_sizes) < 1402 * 0.6
        )
    assert not glob.glob(f"{folder}/shel*/*")


@pytest.mark.parametrize(
    "job_class, inputs",
    [
        (HourlyMatches, [0, 1]),
        (IdlePointAlerts, [0, 1]),
        (ClosedHours, [0]),
        (DistinctParcelEvents, [1]),
    ],
)
def test_backlog_result_matches_single_trigger_for_each_event_time_job(
    spark, folder, tmp_path, job_class, inputs
):
    null_time_feeds = _make_feeds(
        spark, *[[(None, 1, batch) for batch in (0, 1) * 30]] * 2
    )
    feeds = [
        _make_unordered_feeds(spark, files=2)[index].union(null_time_feeds[index])
        for index in inputs
    ]
    single_trigger_job, rate_limited_job = (
        job_class(spark, f"{folder}/{name}", RunOptions(state_partitions=2))
        for name in "ab"
    )
    single_trigger_job.take(single_trigger_job.rows(*feeds), 0)
    result_df = EventTimeOrderedJob(rate_limited_job).drain(
        *MicroBatchSource(tmp_path / "landing", feeds).land()
    )
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(single_trigger_job.result())
        != []
    )
    assert (
        rate_limited_job.last_trigger() >= 1
        and rate_limited_job.progress() == single_trigger_job.progress()
    )


def test_backlog_processing_recovers_from_crash_in_every_phase(
    spark, namespace, folder, tmp_path
):
    feeds = _make_unordered_feeds(spark, files=3)
    streams = MicroBatchSource(tmp_path / "landing", feeds).land()

    def drain(max_bytes: int | None = None):
        return EventTimeOrderedJob(
            PointParcelJoin(namespace.table("pairs"), folder), max_bytes
        ).drain(*streams)

    def path_contains(fragment: str):
        return lambda target, *_: fragment in target.path_of(0)

    with crash_at(VersionedFolder, "write", 2, path_contains("/shelves/")):
        drain()
    for journal_dir in ("/backlogs/", "/sightings/", "/table/", "/progress/"):
        with crash_at(
            Journal,
            "write",
            1 + (journal_dir == "/sightings/"),
            path_contains(journal_dir),
        ):
            drain()
    assert (
        collect_sorted_rows(drain(max_bytes=1))
        == collect_sorted_rows(drain())
        == collect_sorted_rows(match_events(*feeds))
    )
    with pytest.raises(ValueError, match="admission by event time"):
        PointParcelJoin(namespace.table("pairs"), folder).drain(*streams)


def test_running_job_processes_new_files_and_drops_only_rows_late_on_arrival(
    spark, namespace, folder, tmp_path
):
    start = parse_utc("2025-03-01")
    rows = [
        (start + 9 * DAY, 1, 0),
        (start + 20 * DAY, 1, 1),
        (start, 1, 1),
        (start + 11 * DAY, 1, 1),
    ]
    source = MicroBatchSource(
        tmp_path / "landing",
        _make_feeds(spark, [(ts, 1, 0) for ts, _, _ in rows], rows),
    )
    job = PointParcelJoin(
        namespace.table("pairs"), folder, RunOptions(interval="200 milliseconds")
    )

    def wait_for_parcel_events(count: int) -> None:
        deadline = time.monotonic() + 180
        while job.progress().arrived["parcel"] < count:
            assert time.monotonic() < deadline and not queries[
                "clock"
            ].awaitTermination(0.2)

    ordered_job = EventTimeOrderedJob(job)
    try:
        queries = ordered_job.start(*source.land(1))
        wait_for_parcel_events(1)
        source.land()
        wait_for_parcel_events(4)
    finally:
        ordered_job.stop()
    assert collect_sorted_rows(job.result(), "parcel_id") == [(0,), (1,), (3,)]
    assert collect_rows(job.dropped.read(), "event_time") == [(start,)]
    assert spark.streams.active == []
