"""Tests for message archive retention and compaction. All messages are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from eventfold.messages.retention import append_messages, maintain_archive
from eventfold.sources.catalog import Table
from eventfold.sources.schemas import MESSAGE_SCHEMA
from tests.rows import parse_utc, make_df, collect_sorted_rows

# Each message is (source, key, value, day); its list index is its offset.
MESSAGES = [
    ("customer_messages", b"gone", b"Old name", 0),
    ("customer_messages", b"", b"Stays", 0),
    ("customer_messages", b"gone", None, 1),
    ("customer_messages", b"renamed", b"Old name", 1),
    ("customer_messages", None, b"No key", 1),
    ("reading_messages", b"sensor", b"1,2,3", 2),
    ("customer_messages", b"renamed", b"New name", 3),
    ("reading_messages", None, None, 3),
    ("reading_messages", b"sensor", b"\xff", 10),
]
RETAINED_ROWS = [(1,), (6,), (7,), (8,)]


def _populate_table(spark, table: Table) -> Table:
    rows = [
        (
            source,
            key,
            value,
            "it's a/b",
            0,
            offset,
            parse_utc("2025-03-03 23:59") + timedelta(days=day),
            1,
        )
        for offset, (source, key, value, day) in enumerate(MESSAGES)
    ]
    for batch in (rows[::2], rows[1::2]):
        append_messages(
            table,
            make_df(spark, f"source_table string, {MESSAGE_SCHEMA}", batch).coalesce(1),
        )
    return table


def _files(root: Path) -> dict[Path, str]:
    return {
        file: file.parent.name.removeprefix("broker_date=")
        for file in root.rglob("*.parquet")
    }


def test_rejects_external_table(spark, namespace, tmp_path):
    table = _populate_table(
        spark, namespace.table("archive", str(tmp_path / "outside"))
    )
    with pytest.raises(ValueError, match="external"):
        maintain_archive(table)
    assert table.read().count() == len(MESSAGES)


def test_rewrites_only_affected_partitions(spark, namespace, tmp_path):
    table = _populate_table(spark, namespace.table("archive"))
    files_before = _files(tmp_path)
    assert collect_sorted_rows(maintain_archive(table), "msg_offset") == RETAINED_ROWS
    files_after = _files(tmp_path)
    assert sorted(files_after.values()) == ["2025-03-03", "2025-03-06", "2025-03-13"]
    assert [
        broker_date for file, broker_date in files_after.items() if file in files_before
    ] == ["2025-03-13"]
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 3
    assert namespace.table_names() == ["archive"]
    assert collect_sorted_rows(maintain_archive(table), "msg_offset") == RETAINED_ROWS
    assert _files(tmp_path) == files_after


def test_interrupted_maintenance_does_not_lose_data_or_restore_deleted_customers(
    spark, namespace, tmp_path, monkeypatch
):
    table = _populate_table(spark, namespace.table("archive"))

    def delete_files_and_crash(self, df):
        for file, broker_date in _files(tmp_path / "namespace" / "archive").items():
            if broker_date in ("2025-03-04", "2025-03-06"):
                file.unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "replace_partitions", delete_files_and_crash)
        maintain_archive(table)
    assert collect_sorted_rows(maintain_archive(table), "msg_offset") == RETAINED_ROWS
    assert namespace.table_names() == ["archive"]


def test_retention_period_is_configurable(spark, namespace):
    table = _populate_table(spark, namespace.table("archive"))
    assert collect_sorted_rows(
        maintain_archive(table, retention_days=0), "msg_offset"
    ) == [(1,), (6,), (8,)]
