"""Tests for the state that service-point and parcel event jobs keep between triggers. All events are synthetic."""

from __future__ import annotations

from datetime import timedelta

from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA
from eventfold.streaming.buffer import JoinBuffer
from eventfold.streaming.job import RunOptions
from eventfold.streaming.points import DistinctParcelEvents
from tests.landing import MicroBatchSource, crash_at
from tests.rows import parse_utc, make_df, sort_nulls_first, collect_sorted_rows

START = parse_utc("2025-03-01")
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
OPTIONS = RunOptions(state_partitions=2)


def _make_parcel_events(spark, rows):
    return make_df(spark, f"{PARCEL_EVENT_SCHEMA}, batch_no int", rows)


def test_dedup_state_keeps_only_events_after_watermark_without_scanning_for_stats(
    spark, folder, monkeypatch
):
    scanned_parts = []
    original_measured = JoinBuffer._measured
    monkeypatch.setattr(
        JoinBuffer,
        "_measured",
        lambda buffer, part: scanned_parts.append(part)
        or original_measured(buffer, part),
    )
    event_times = [START - DAY, START, START + TICK, START + DAY]
    job = DistinctParcelEvents(spark, folder, OPTIONS)
    job.take(
        job.rows(
            _make_parcel_events(
                spark, [(n, True, 1, time, 0) for n, time in enumerate(event_times)] * 2
            )
        ),
        0,
    )
    assert job.result().count() == 4
    assert collect_sorted_rows(job.seen.earlier(1), "id") == [(2,), (3,)]
    assert job.seen.held_rows() == 2 and not scanned_parts


def test_deduplicates_events_with_nulls_after_crash_and_triggers_without_new_events(
    spark, folder, tmp_path
):
    events = [
        (None, None, None, START + TICK),
        (1, False, None, START + DAY),
        (None, True, 1, START + DAY),
    ]
    new_event = (1, None, None, START + DAY)
    batches = [
        events * 2,
        events,
        [(2, True, 1, None)],
        [(3, True, 1, START)],
        [*events, new_event],
        [new_event],
    ]
    rows = [
        (*event, batch_no) for batch_no, batch in enumerate(batches) for event in batch
    ]
    streams = MicroBatchSource(
        tmp_path / "landing", [_make_parcel_events(spark, rows)]
    ).land()
    with crash_at(JoinBuffer, "add"):
        DistinctParcelEvents(spark, folder, OPTIONS).drain(*streams)
    job = DistinctParcelEvents(spark, folder, OPTIONS)
    assert collect_sorted_rows(job.drain(*streams)) == sort_nulls_first(
        [*((*event, 0) for event in events), (*new_event, 4)]
    )
    assert job.seen.held_rows() == 4
