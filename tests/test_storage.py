"""Tests for versioned folders, live tables, exports and catalog tables, with a focus on interrupted runs."""

from __future__ import annotations

import glob
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, raise_error, xxhash64

from eventfold.points.lateness import find_missed_pairs, repair
from eventfold.points.loading import load_deliveries
from eventfold.session import session_settings
from eventfold.sources import files
from eventfold.sources.expiry import Retention
from eventfold.sources.exports import export_sorted
from eventfold.sources.files import Storage
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.sources.tables import read_table
from eventfold.sources.versions import VersionedFolder
from eventfold.streaming.live_table import LiveTable, upsert_by_key
from tests.rows import (
    parse_utc,
    make_df,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)


def _get_data_file_mtimes(root) -> dict[str, float]:
    return {
        path: os.path.getmtime(path)
        for path in glob.glob(f"{root}/**/*.parquet", recursive=True)
    }


def test_incomplete_versions_are_ignored(spark, folder):
    versions = VersionedFolder(spark, folder, "id bigint")
    assert versions.read().count() == versions.read_many().count() == 0
    versions.write(spark.range(1), -1)
    versions.write(spark.range(2), 10)
    with pytest.raises(Exception, match="lost"):
        versions.write(
            spark.range(3).select(raise_error("lost").cast("bigint").alias("id")), 11
        )
    assert (versions.versions(), versions.newest(), versions.newest(below=10)) == (
        [-1, 10],
        10,
        -1,
    )
    assert collect_sorted_rows(VersionedFolder(spark, folder).read_many()) == [
        (0, -1),
        (0, 10),
        (1, 10),
    ]
    assert versions.add(spark.range(4)).count() == 4


def test_live_table_is_consistent_across_compaction_and_retries(spark, folder, new_run):
    table = LiveTable(
        spark,
        folder,
        "k string, v int",
        upsert_by_key("k"),
        compact_every=2,
        lookup_key="k",
    )
    expected = {}
    for trigger, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {}, {"c": 3, "b": None}, {"a": 4}]
    ):
        expected |= changes
        for _ in range(2):
            table.apply(make_df(spark, "k string, v int", changes.items()), trigger)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read_touched(trigger)) == sorted(
            changes.items()
        )
    new_run()
    table.expire(Retention(versions=1))
    assert table.snapshots.versions() and table.changes.path_of(0) in table.superseded()
    assert not any(
        f"{path}/" in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )
    assert collect_sorted_rows(
        LiveTable(spark, folder, "k string, v int", upsert_by_key("k")).read()
    ) == sorted(expected.items())


def test_small_batches_on_large_live_table_have_bounded_io(spark, folder, monkeypatch):
    table = LiveTable(
        spark,
        folder,
        "k long, v long",
        upsert_by_key("k"),
        4,
        lookup_key="k",
        bucket_bytes=100_000,
    )
    table.start_from(
        spark.range(150_000).select(col("id").alias("k"), xxhash64("id").alias("v"))
    )
    storage = Storage(spark, folder)
    snapshot_size = storage.size(table.snapshots.path_of(-1))
    monkeypatch.setattr(
        Storage, "glob", lambda *_: pytest.fail("A trigger listed the table's history")
    )
    for trigger in range(12):
        size_before = storage.size(folder)
        table.apply(
            make_df(spark, "k long, v long", [(trigger, -1)]).coalesce(1), trigger
        )
        input_files = table.read_touched(trigger).inputFiles()
        assert storage.size(folder) - size_before < snapshot_size / 100
        assert (
            len(input_files) <= 8
            and sum(map(storage.size, input_files)) < snapshot_size / 8
        )
    assert collect_rows(table.read_touched(11)) == [(11, -1)]
    assert collect_rows(table.read().agg(count("*"), count_if(col("v") == -1))) == [
        (150_000, 12)
    ]


def test_exported_file_names_follow_sort_order(spark, folder):
    rows = [(None if n % 50 == 0 else f"{n * 7919 % 300}", n) for n in range(1_000)]
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxRecordsPerFile": 50},
    ):
        exported_df = export_sorted(
            make_df(spark, "k string, n int", rows), ["k", "n"], folder
        )
    paths = sorted(_get_data_file_mtimes(folder))
    assert len(paths) > 8
    assert [
        tuple(row.values())
        for path in paths
        for row in pq.read_table(path, partitioning=None).to_pylist()
    ] == sort_nulls_first(rows)
    assert collect_sorted_rows(exported_df) == [
        (n, *row) for n, row in enumerate(sort_nulls_first(rows), 1)
    ]


def test_scratch_folders_use_shared_storage(spark, monkeypatch):
    with files.scratch_folder(spark, "test") as scratch:
        assert scratch.startswith(files.shared_folder(spark))
        assert files.Storage(spark, scratch).exists(scratch)
    assert not files.Storage(spark, scratch).exists(scratch)

    monkeypatch.setattr(files, "SHARED_FOLDER_SETTING", "spark.eventfold.never.set")
    monkeypatch.setattr(files, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="all executors"):
        files.new_work_folder(spark, "test")


def test_incremental_load_inserts_only_new_rows(spark, namespace, folder, tmp_path):
    monday, tuesday, wednesday = (
        parse_utc(f"2025-03-0{day} 01:00") for day in (3, 4, 5)
    )
    first_batch = [
        (1, None, None, monday, 0),
        (1, None, None, monday, 0),
        (2, True, 7, tuesday, 0),
        (3, True, 7, None, 0),
    ]
    second_batch = [
        (1, None, None, monday, 1),
        (4, True, 7, tuesday, 1),
        (5, True, 7, wednesday, 1),
    ]
    table = namespace.table("events")
    load_deliveries(
        make_df(spark, TABLE_SCHEMAS["parcel_events"], first_batch), table, folder
    )
    monday_mtimes = _get_data_file_mtimes(
        tmp_path / "namespace/events/event_date=2025-03-03"
    )

    for _ in range(2):
        loaded_df = load_deliveries(
            make_df(spark, TABLE_SCHEMAS["parcel_events"], first_batch + second_batch),
            table,
            folder,
        )
        assert collect_sorted_rows(loaded_df, "id", "batch_no", "event_date") == [
            (1, 0, date(2025, 3, 3)),
            (2, 0, date(2025, 3, 4)),
            (4, 1, date(2025, 3, 4)),
            (5, 1, date(2025, 3, 5)),
        ]
        # Simulate a run that wrote a new partition's files but stopped before registering it in the catalog.
        os.rename(
            tmp_path / "namespace/events/event_date=2025-03-05", tmp_path / "aside"
        )
        spark.sql(
            f"ALTER TABLE {table.name} DROP PARTITION (event_date = '2025-03-05')"
        )
        os.rename(
            tmp_path / "aside", tmp_path / "namespace/events/event_date=2025-03-05"
        )
    assert (
        _get_data_file_mtimes(tmp_path / "namespace/events/event_date=2025-03-03")
        == monday_mtimes
        != {}
    )
    assert collect_rows(VersionedFolder(spark, folder).read_many(), "id") == [(3,)]


def test_repair_is_incremental_and_idempotent(spark, awkward_dir, folder):
    feeds = [
        read_table(spark, awkward_dir, name)
        for name in ("mpok_events", "parcel_events")
    ]
    expected = collect_sorted_rows(find_missed_pairs(*feeds))
    assert (
        0
        < repair(*(feed.filter(col("batch_no") <= 3) for feed in feeds), folder).count()
        < len(expected)
    )
    for _ in range(2):
        assert collect_sorted_rows(repair(*feeds, folder)) == expected
