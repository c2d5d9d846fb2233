"""Tests that old versions expire and their files are deleted without breaking retries or readers."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from eventfold.parcels.state import compute_final_state
from eventfold.parcels.store import ParcelStore
from eventfold.sources.expiry import VersionExpiredError, ExpiryTracker, Retention
from eventfold.sources.files import Storage
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.streaming.job import RunOptions
from eventfold.streaming.live_table import LiveTable, upsert_by_key
from eventfold.streaming.named_table import NamedLiveTable
from eventfold.streaming.sinks import Changelog, TableAppender
from tests.landing import MicroBatchSource, crash_at, delete_last_commit
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _files(folder: str) -> int:
    return sum(
        not name.startswith(".") for _, _, names in os.walk(folder) for name in names
    )


def _apply_trigger(table: LiveTable, trigger: int, **columns: list[int]) -> None:
    """Write and commit a trigger's rows directly to avoid the overhead of a Spark job."""
    path = Path(table.changes.new_path(trigger))
    path.mkdir(parents=True)
    pq.write_table(pa.table(columns), path / "rows.parquet")
    Path(table.changes.marker_of(trigger)).touch()
    table.commit(trigger)


def test_files_and_partitions_stay_bounded_over_hundreds_of_triggers(
    spark, namespace, folder
):
    table = NamedLiveTable(
        namespace.table("rows"),
        folder,
        "n bigint",
        compact_every=10,
        retention=Retention(3),
    )
    file_counts, partition_counts = [], []
    for trigger in range(200):
        _apply_trigger(table, trigger, n=[trigger])
        if trigger == 4:
            hold, held_df = table.hold(), table.read()
        file_counts.append(_files(folder))
        if trigger % 7 == 0:
            partition_counts.append(len(table.catalogued.partition_names()))
    assert (
        max(file_counts[100:]) <= max(file_counts[:100]) < 50
        and max(partition_counts) < 20
    )
    assert collect_sorted_rows(spark.table(table.table.name)) == [
        (n,) for n in range(200)
    ]
    assert (
        collect_sorted_rows(held_df)
        == collect_sorted_rows(table.read(4))
        == [(n,) for n in range(5)]
    )
    assert table.versions() == [4, 197, 198, 199] and table.superseded() == []

    hold.release()
    table.expire(Retention(1))
    assert not os.path.exists(table.changes.path_of(0))
    for retried_trigger in (0, 199):
        table.apply(spark.range(1).toDF("n"), retried_trigger)
    assert table.read().count() == 200


def test_expired_version_cannot_be_read_or_held(spark, folder):
    table = LiveTable(
        spark,
        folder,
        "k bigint, v bigint",
        upsert_by_key("k"),
        compact_every=2,
        retention=Retention(2),
    )
    for trigger in range(4):
        _apply_trigger(table, trigger, k=[1], v=[trigger])
    assert collect_rows(table.read(2)) == [(1, 2)]
    for operation in (
        lambda: table.read(1),
        lambda: table.hold(1),
        lambda: table.hold(9),
        lambda: table.horizon.hold(1),
    ):
        with pytest.raises(VersionExpiredError):
            operation()
    assert table.versions() == [2, 3]


def test_holds_end_on_lease_expiry_or_release_by_any_process(spark, folder, new_run):
    tracker = ExpiryTracker(spark, folder)
    versions = [0, 1, 2, 3]
    tracker.hold(0, lease=timedelta(0))
    tracker.hold(1, "nightly+report/1")
    with tracker.hold(2), tracker.hold(1):
        assert tracker.advance(versions, Retention(1), str) == [0]
    assert tracker.remaining(versions) == [1, 3]
    new_run()
    renewed_hold = ExpiryTracker(spark, folder).hold(1, "nightly+report/1")
    assert tracker.remaining(versions) == [1, 3]
    renewed_hold.release()
    assert tracker.remaining(versions) == [3]


def test_hold_acquired_during_expiry_is_honoured(spark, folder, monkeypatch):
    tracker = ExpiryTracker(spark, folder)
    original_touch = Storage.touch

    def acquire_hold_then_touch(storage: Storage, path: str) -> None:
        if "_horizon/" in path:
            ExpiryTracker(spark, folder).hold(0)
        original_touch(storage, path)

    monkeypatch.setattr(Storage, "touch", acquire_hold_then_touch)
    assert tracker.advance([0, 1, 2], Retention(1), str) == [1]


def test_grace_period_retains_recently_superseded_versions(spark, folder):
    table = LiveTable(
        spark, folder, "n bigint", retention=Retention(1, grace=timedelta(minutes=10))
    )
    for trigger in range(4):
        _apply_trigger(table, trigger, n=[trigger])
        if trigger < 2:
            os.utime(f"{folder}/manifests/{trigger}.json", (time.time() - 3600,) * 2)
    assert table.versions() == [1, 2, 3]


def test_expiry_only_deletes_files_created_by_current_run(spark, folder, new_run):
    def open_table() -> LiveTable:
        return LiveTable(
            spark, folder, "n bigint", compact_every=2, retention=Retention(1)
        )

    _apply_trigger(open_table(), 0, n=[0])
    new_run()
    for trigger in (1, 2):
        _apply_trigger(open_table(), trigger, n=[trigger])
    assert open_table().changes.versions() == [0, 2] and open_table().versions() == [2]
    assert open_table().superseded() == [
        f"{folder}/changes/version=0",
        f"{folder}/manifests/0.json",
    ]
    storage = Storage(spark, folder)
    assert not storage.remove_own(storage.claim(folder)) and os.path.exists(folder)


def test_catalog_table_syncs_with_manifest_after_crash_and_rejects_other_jobs(
    spark, namespace, folder
):
    catalog_table = namespace.table("rows")
    table = NamedLiveTable(
        catalog_table, folder, "n bigint", compact_every=2, retention=Retention(1)
    )
    assert collect_rows(catalog_table.read()) == []
    _apply_trigger(table, 0, n=[0])
    with crash_at(type(catalog_table), "point_to"):
        _apply_trigger(table, 1, n=[1])
    assert collect_rows(catalog_table.read()) == [(0,)]
    NamedLiveTable(catalog_table, folder, "n bigint").apply(
        spark.range(1, 2).toDF("n"), 1
    )
    assert collect_sorted_rows(catalog_table.read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="not the table of the job"):
        NamedLiveTable(catalog_table, f"{folder}-other", "n bigint")


def test_sinks_compact_output_and_are_idempotent_on_retry(
    spark, namespace, folder, tmp_path
):
    options = RunOptions(retention=Retention(1), compact_every=3)
    source = MicroBatchSource(
        tmp_path / "landing", [make_df(spark, "batch_no int", [(n,) for n in range(9)])]
    )
    appender = TableAppender(namespace.table("rows"), f"{folder}/sink", options)
    jobs = [Changelog(spark, f"{folder}/log", options), appender]
    for num_batches in (5, None):
        streams = source.land(num_batches)
        for job in jobs:
            job.drain(*streams)
            delete_last_commit(job)
    assert collect_sorted_rows(Changelog(spark, f"{folder}/log").result()) == [
        (n, n) for n in range(9)
    ]
    assert collect_sorted_rows(appender.result()) == [(n,) for n in range(9)]
    assert _files(f"{folder}/log/rows") < 10 and _files(f"{folder}/sink/table") < 10


def test_parcel_store_retains_only_recent_and_held_versions(spark, folder):
    def make_update(code: str | None, batch: int, *statuses: str) -> tuple:
        return (
            code,
            [{"status": status, "status_date": f"day {batch}"} for status in statuses],
            batch,
        )

    rows = [
        make_update(code, batch, "PDD" if batch % 2 else "DOR")
        for batch in range(9)
        for code in (f"{batch % 3}", None)
    ]
    updates = make_df(
        spark,
        TABLE_SCHEMAS["parcel_updates"],
        rows + [make_update("gone", 0, "PDD"), make_update("gone", 2)],
    )

    def get_updates_through(batch: int):
        return updates.filter(col("batch_no") <= batch)

    unbounded_store = ParcelStore(spark, folder)
    unbounded_store.replay(get_updates_through(3), buckets=2)
    with unbounded_store.states.hold(0):
        unbounded_store.states.expire(Retention(versions=2))
        assert unbounded_store.states.versions() == [0, 2, 3]
        store = ParcelStore(spark, folder, retention=Retention(versions=2))
        with crash_at(type(store.states), "expire", 2):
            store.replay(updates, buckets=2)
        store.replay(updates, buckets=2)
        assert store.states.versions() == [0, 7, 8] and store.states.superseded() == []
        for batch in (0, 7, 8):
            assert collect_sorted_rows(store.states.read(batch)) == collect_sorted_rows(
                compute_final_state(get_updates_through(batch))
            )
    for expired_version in (0, 6):
        with pytest.raises(VersionExpiredError):
            store.states.read(expired_version)

    assert collect_sorted_rows(
        store.merge(get_updates_through(0), batch_no=0)
    ) == collect_sorted_rows(compute_final_state(updates))
    store.merge(updates.limit(0))
    assert sorted(name for name in os.listdir(f"{folder}/states") if "=" in name) == [
        "version=8",
        "version=9",
    ]
    assert store.quarantine.read().count() == 9
