"""Tests for restoring a published table to its previous version. All rows are synthetic."""

from __future__ import annotations

import pytest

from eventfold.sources.catalog import Table
from eventfold.sources.published import PublishedTable
from tests.landing import crash_at
from tests.rows import make_df, collect_sorted_rows

OLD = [(1, "a", None), (2, "b", None), (3, "b", "fresh")]
NEW = [(9,)]


@pytest.fixture
def swapped(spark, namespace) -> PublishedTable:
    """Return a table after schema changes, an append, and replacement by a new version."""
    table = PublishedTable(namespace.table("events"))
    df = make_df(
        spark, "id int, note string, day string", [(1, "x", "a"), (2, "y", "b")]
    )
    table.publish(df, ["day"], {"by": "me"})
    table.rename_column("id", "secret_token")
    table.drop_column("note")
    table.append(
        make_df(spark, "secret_token int, day string, note string", OLD[2:]),
        add_columns=True,
    )
    table.publish(make_df(spark, "other int", NEW))
    return table


def test_restores_final_state_of_previous_version_without_writing_data_files(
    swapped, tmp_path
):
    original_files = set(tmp_path.rglob("*.parquet"))
    restored_df = swapped.restore()
    assert (restored_df.columns, collect_sorted_rows(restored_df)) == (
        ["secret_token", "day", "note"],
        OLD,
    )
    assert (swapped.properties(), swapped.partition_columns()) == (
        {"by": "me"},
        ["day"],
    )
    swapped.drop_column("note")
    assert collect_sorted_rows(swapped.restore()) == NEW
    assert collect_sorted_rows(swapped.restore()) == [row[:2] for row in OLD]
    assert (
        set(tmp_path.rglob("*.parquet")) == original_files != set()
        and swapped.superseded() == []
    )


@pytest.mark.parametrize(
    "step, recovered", [("rename_to", NEW), ("set_properties", OLD), ("point_to", OLD)]
)
def test_restore_is_atomic_at_every_crash_point(swapped, step, recovered):
    with crash_at(Table, step):
        swapped.restore()
    assert collect_sorted_rows(swapped.read()) == NEW
    swapped.recover()
    assert collect_sorted_rows(swapped.read()) == recovered


def test_restore_fails_without_retained_version(spark, namespace):
    table = PublishedTable(namespace.table("events"), keep=0)
    for _ in range(2):
        table.publish(make_df(spark, "other int", NEW))
    with pytest.raises(LookupError, match="no earlier version"):
        table.restore()
