"""Tests for join watermark limits and the repair of matches lost to late data. All events are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from eventfold import cli
from eventfold.points.matching import match_events
from eventfold.sources.journal import Journal
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.streaming.feeds import Watermark
from eventfold.streaming.job import RunOptions
from eventfold.streaming.points import (
    ClosedHours,
    DistinctParcelEvents,
    PointParcelJoin,
)
from eventfold.streaming.repair import JoinRepair
from tests.landing import MicroBatchSource, crash_at
from tests.rows import parse_utc, make_df, collect_sorted_rows

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
START = parse_utc("2021-03-01")
OPTIONS = RunOptions(state_partitions=2)


def _make_feeds(spark, point_rows: list[tuple], parcel_rows: list[tuple]):
    """Build the point and parcel event DataFrames from (id, timestamp, service point, batch) tuples."""
    sightings = [
        (parcel_id, True, point_id, timestamp, batch_no)
        for parcel_id, timestamp, point_id, batch_no in parcel_rows
    ]
    return [
        make_df(spark, TABLE_SCHEMAS["mpok_events"], point_rows),
        make_df(spark, TABLE_SCHEMAS["parcel_events"], sightings),
    ]


def _match_journal_path(path_fragment: str):
    return lambda journal, *_: path_fragment in journal.path_of(0)


def _fail_on_feed_read():
    raise AssertionError("Nothing is due, so the feeds need not be read")


def test_repaired_join_matches_backfill_after_every_batch(
    spark, namespace, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventfold.streaming.repair._COPIES_AT_ONCE", 4)
    rng = random.Random(0)
    epoch = parse_utc("1970-01-01")

    def generate_rows(count: int) -> list[tuple]:
        """Generate rows around 1970, many with late duplicates, plus one row dated year 1 in every batch."""
        batches = [rng.randrange(3) for _ in range(count)]
        timestamps = [
            epoch + rng.randrange(-12, 8 * batch_no) * 6 * HOUR for batch_no in batches
        ]
        year_one_rows = [
            (0, parse_utc("0001-01-02"), 1, batch_no) for batch_no in range(3)
        ]
        return year_one_rows + [
            (rng.randrange(2), timestamp, rng.randrange(3), batch_no)
            for timestamp, batch_no in zip(timestamps, batches)
        ]

    feeds = _make_feeds(
        spark,
        generate_rows(120) + [(0, None, 1, 1)],
        generate_rows(300) + [(0, None, 1, 1), (0, epoch, None, 2)],
    )
    source = MicroBatchSource(tmp_path / "landing", feeds)
    job = PointParcelJoin(namespace.table("pairs"), folder, OPTIONS)
    for batch_no in range(3):
        joined_df, ingested_feeds = job.drain(*source.land(1)), [
            feed.filter(f"batch_no <= {batch_no}") for feed in feeds
        ]
        backfill_rows = collect_sorted_rows(match_events(*ingested_feeds))
        assert (
            collect_sorted_rows(JoinRepair(job).run(lambda: ingested_feeds))
            == backfill_rows
        )
        assert (joined_df.count() < len(backfill_rows)) == (batch_no > 0)


def test_dropped_event_stays_pending_until_window_closes_and_retries_are_idempotent(
    spark, namespace, folder, tmp_path
):
    point_rows = [
        (0, START + DAY, 9, 0),
        (1, START - HOUR, 1, 1),
        (2, START + 9 * DAY, 9, 2),
    ]
    parcel_rows = [
        (0, START + DAY, 8, 0),
        (1, START + HOUR, 1, 1),
        (2, START + 23 * HOUR, 1, 2),
    ]
    feeds = _make_feeds(spark, point_rows, [*parcel_rows, (3, START + 9 * DAY, 8, 2)])
    source = MicroBatchSource(tmp_path / "landing", feeds)
    job = PointParcelJoin(namespace.table("pairs"), folder, OPTIONS)
    assert JoinRepair(job).run(_fail_on_feed_read).isEmpty()

    job.drain(*source.land(2))
    with pytest.raises(ValueError, match="lack 1 of the rows"):
        JoinRepair(job).run(lambda: [feed.filter("batch_no < 1") for feed in feeds])
    partial_df = JoinRepair(job).run(
        lambda: [feed.filter("batch_no < 2") for feed in feeds]
    )
    assert collect_sorted_rows(partial_df, "parcel_id") == [(1,)]

    assert job.drain(*source.land()).isEmpty()
    for journal_dir in ("/repairs/manifests/", "/repaired/"):
        with crash_at(Journal, "write", 1, _match_journal_path(journal_dir)):
            JoinRepair(job).run(lambda: feeds)
    assert collect_sorted_rows(JoinRepair(job).run(lambda: feeds), "parcel_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        JoinRepair(job).run(_fail_on_feed_read), "parcel_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(job.dropped.read(), "feed", "id", "trigger") == [
        ("mpok", 1, 1)
    ]


def test_repair_rejects_view_not_owned_by_job(namespace, folder):
    namespace.table("pairs_complete").point_to("SELECT 1 AS mine")
    with pytest.raises(ValueError, match="is not the view of the job"):
        JoinRepair(PointParcelJoin(namespace.table("pairs"), folder))


def test_slow_feed_delays_watermark_by_at_most_max_feed_lag():
    delays = {"a": 2 * TICK, "b": 5 * TICK}
    initial_watermark = Watermark({}, None)
    cases = [
        ({}, None),
        ({"a": 100}, None),
        ({"a": 100, "b": 0}, None),
        ({"a": 100, "b": 99}, None),
        ({"a": 100}, 50),
    ]
    assert [
        initial_watermark.advanced(event_times, delays, pending, 10).micros
        for event_times, pending in cases
    ] == [None, 88, 88, 94, 49]
    with pytest.raises(ValueError, match="negative"):
        RunOptions(max_feed_lag=-TICK)


def test_state_stays_bounded_with_idle_feed_and_missed_pairs_are_repaired(
    spark, namespace, folder, tmp_path
):
    parcel_rows = [(day, START + day * DAY, 1, day // 10) for day in range(30)]
    feeds = _make_feeds(
        spark, [(day, START + day * DAY, 1, 3) for day in (0, 15, 29)], parcel_rows
    )
    job = PointParcelJoin(
        namespace.table("pairs"),
        folder,
        RunOptions(state_partitions=2, max_feed_lag=2 * DAY),
    )
    source = MicroBatchSource(tmp_path / "landing", feeds)
    job.drain(*source.land(3))
    assert job.join.right.held_rows() == 10
    assert collect_sorted_rows(job.drain(*source.land()), "mpok_event_id") == [(29,)]
    assert collect_sorted_rows(
        JoinRepair(job).run(lambda: feeds)
    ) == collect_sorted_rows(match_events(*feeds))


@pytest.mark.parametrize("lead, kept", [(None, [0, 1]), (HOUR, [0, 1, 2])])
def test_max_clock_lead_prevents_future_timestamps_from_advancing_watermark(
    spark, folder, tmp_path, lead, kept
):
    far_future = parse_utc("9999-01-01")
    parcel_rows = [
        (0, START, 1, 0),
        (1, far_future, 1, 0),
        (1, far_future, 1, 1),
        (2, START, 1, 1),
        (3, START - DAY, 1, 1),
    ]
    job = DistinctParcelEvents(
        spark, folder, RunOptions(state_partitions=2, max_clock_lead=lead)
    )
    deduplicated_df = job.drain(
        *MicroBatchSource(
            tmp_path / "landing", _make_feeds(spark, [], parcel_rows)[1:]
        ).land()
    )
    assert collect_sorted_rows(deduplicated_df, "id") == [
        (parcel_id,) for parcel_id in kept
    ]


def test_retried_trigger_reuses_processing_time_of_first_attempt(
    spark, folder, tmp_path, monkeypatch
):
    point_rows = [
        (0, START + hours * HOUR, 1, int(hours > 30)) for hours in (0, 2, 30, 40)
    ]
    streams = MicroBatchSource(
        tmp_path / "landing", _make_feeds(spark, point_rows, [])[:1]
    ).land()

    def drain_at(now):
        monkeypatch.setattr(
            "eventfold.streaming.feeds.time_ns", lambda: int(now.timestamp()) * 10**9
        )
        return ClosedHours(
            spark, folder, RunOptions(state_partitions=2, max_clock_lead=HOUR)
        ).drain(*streams)

    with crash_at(Journal, "write", 1, _match_journal_path("/progress/")):
        drain_at(START + 2 * HOUR)
    assert collect_sorted_rows(drain_at(START + 9 * DAY), "hour_start") == [
        (timestamp,) for _, timestamp, _, _ in point_rows[:3]
    ]


def test_cli_sets_max_feed_lag_and_max_clock_lead(
    spark, namespace, tmp_path, monkeypatch
):
    jobs, empty_dir = [], str(tmp_path)
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    monkeypatch.setattr(cli, "_stream", lambda job, *args: jobs.append(job))
    watermark_args = ["--max-lag-hours", "48", "--max-lead-hours", "0.5"]
    cli.main(
        [
            "join-points",
            empty_dir,
            empty_dir,
            f"{namespace.name}.pairs",
            f"{empty_dir}/_job",
            *watermark_args,
        ]
    )
    assert (jobs[0].job.options.max_feed_lag, jobs[0].job.options.max_clock_lead) == (
        2 * DAY,
        HOUR / 2,
    )
