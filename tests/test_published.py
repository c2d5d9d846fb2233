"""Tests for published tables: atomic version swaps and schema evolution without rewriting data."""

from __future__ import annotations

import glob
import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, raise_error

from eventfold.session import session_settings
from eventfold.sources import published
from eventfold.sources.catalog import Namespace, Table
from eventfold.sources.files import Storage
from eventfold.sources.published import PublishedTable
from eventfold.sources.schemas import SchemaError
from tests.landing import crash_at
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _get_data_file_mtimes(root) -> dict[str, float]:
    return {
        path: os.path.getmtime(path)
        for path in glob.glob(f"{root}/**/*.parquet", recursive=True)
    }


@pytest.fixture
def table(namespace) -> PublishedTable:
    return PublishedTable(namespace.table("events"), keep=0)


def test_publishing_twice_retains_one_version(spark, tmp_path):
    namespace = Namespace(spark, "published_twice", str(tmp_path / "a folder + 100%25"))
    table = PublishedTable(namespace.table("events"), keep=0)
    df = make_df(
        spark, "p string, id bigint", [("x", 1), (None, 2), ("x", 1)]
    ).coalesce(1)
    for _ in range(2):
        published_df = table.publish(
            df, partition_by=["p"], properties={"team": "it's ours"}
        )
    assert collect_sorted_rows(published_df) == [(1, "x"), (1, "x"), (2, None)]
    assert (table.partition_columns(), table.properties()) == (
        ["p"],
        {"team": "it's ours"},
    )
    assert (namespace.table_names(), namespace.storage().table_names()) == (
        ["events"],
        ["events__v2"],
    )
    assert len(_get_data_file_mtimes(tmp_path)) == 2 and table.superseded() == []


def test_rebuild_retains_old_version_until_new_version_is_complete(
    spark, namespace, table
):
    table.publish(
        make_df(spark, "id bigint, old int, p string", [(1, 2, "x")]),
        ["p"],
        {"team": "a"},
    )
    with pytest.raises(Exception, match="lost"):
        table.rebuild(lambda df: df.withColumn("old", raise_error("lost").cast("int")))
    assert collect_rows(table.read()) == [(1, 2, "x")]

    assert collect_rows(table.rebuild(lambda df: df.drop("old"))) == [(1, "x")]
    assert (table.partition_columns(), table.properties()) == (["p"], {"team": "a"})
    assert namespace.table_names() == ["events"]


@pytest.mark.parametrize(
    "owner, step, found, verdict, survivor",
    [
        (Table, "create", "old", None, "old"),
        (published, "_write", "old", "undone", "old"),
        (Table, "rename_to", "old", "undone", "old"),
        (Table, "point_to", "old", "finished", "new"),
        (Table, "drop", "new", "finished", "new"),
        (Storage, "remove_own", "new", None, "new"),
    ],
)
def test_publish_is_atomic_at_every_crash_point(
    spark, namespace, table, owner, step, found, verdict, survivor
):
    def read_rows() -> list:
        return [row.asDict() for row in spark.table(table.name).collect()]

    table.publish(spark.sql("SELECT 'old' AS old"))
    with crash_at(owner, step):
        table.publish(spark.sql("SELECT 'new' AS new"))
    assert read_rows() == [{found: found}]
    assert PublishedTable(namespace.table("events"), keep=0).recover() == verdict
    assert read_rows() == [{survivor: survivor}]
    assert len(namespace.storage().table_names()) == 1 and table.recover() is None


def test_concurrent_reader_always_sees_consistent_snapshot(spark, namespace):
    table = PublishedTable(namespace.table("events"), keep=5)
    reader_session = spark.newSession()
    done = threading.Event()

    def publish(num_rows: int) -> None:
        table.publish(spark.range(num_rows, numPartitions=1).toDF(f"of_{num_rows}"))

    def poll_row_counts() -> list[int]:
        row_counts = []
        while not done.is_set():
            df = reader_session.table(table.name)
            row_counts.append(len(df.collect()))
            assert df.columns == [f"of_{row_counts[-1]}"]
        return row_counts

    publish(1)
    initial_df = reader_session.table(table.name)
    with ThreadPoolExecutor(1) as pool:
        reader_future = pool.submit(poll_row_counts)
        try:
            for num_rows in range(2, 7):
                publish(num_rows)
        finally:
            done.set()
    assert reader_future.result() == sorted(reader_future.result()) and collect_rows(
        initial_df
    ) == [(0,)]


def test_files_from_previous_run_are_listed_as_superseded_but_not_deleted(
    spark, table, tmp_path, new_run
):
    table.publish(spark.range(1))
    original_mtimes = _get_data_file_mtimes(tmp_path)
    new_run()
    assert table.publish(spark.range(2)).count() == 2
    [superseded_path] = table.superseded()
    assert (
        _get_data_file_mtimes(superseded_path.removeprefix("file:")) == original_mtimes
    )


def test_publish_does_not_overwrite_unpublished_table(spark, namespace, table):
    spark.range(1).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="was not published"):
        table.publish(spark.range(2))
    assert spark.table(table.name).count() == 1


def test_adds_column_without_rewriting_existing_files(spark, table, tmp_path):
    table.publish(make_df(spark, "id bigint, p string", [(1, "x")]), partition_by=["p"])
    original_mtimes = _get_data_file_mtimes(tmp_path)
    evolved_df = make_df(spark, "z int, p string, id bigint", [(5, "y", 2)])
    with pytest.raises(SchemaError, match="z is not a column"):
        table.append(evolved_df)
    with pytest.raises(SchemaError, match="id is bigint in the table but string"):
        table.append(evolved_df.withColumn("id", lit("2")), add_columns=True)
    assert table.read().columns == ["id", "p"]

    table.append(evolved_df, add_columns=True)
    table.append(make_df(spark, "id bigint", [(3,)]))
    assert collect_sorted_rows(table.read(), "id", "z", "p") == [
        (1, None, "x"),
        (2, 5, "y"),
        (3, None, None),
    ]
    assert original_mtimes.items() <= _get_data_file_mtimes(tmp_path).items()


def test_rename_and_drop_are_metadata_only_and_readded_column_is_null(
    spark, table, tmp_path
):
    table.publish(
        make_df(spark, "a int, b string, note string, p int", [(1, "x", "secret", 0)]),
        partition_by=["p"],
    )
    original_mtimes = _get_data_file_mtimes(tmp_path)
    for old_name, new_name in [
        ("a", "the `odd` one.*/"),
        ("B", "a"),
        ("the `odd` one.*/", "b"),
        ("p", "part"),
    ]:
        table.rename_column(old_name, new_name)
    table.drop_column("note")
    with crash_at(Table, "point_to"):
        table.add_columns("note string")
    assert table.read().columns == ["b", "a", "part"]
    table.add_columns("note string")
    assert _get_data_file_mtimes(tmp_path) == original_mtimes

    table.append(make_df(spark, "note string, a string, part int", [("new", "y", 1)]))
    assert collect_sorted_rows(table.read()) == [
        (None, "y", 1, "new"),
        (1, "x", 0, None),
    ]
    assert collect_rows(table.read().filter("note IS NULL"), "b") == [(1,)]
    plan = (
        table.read()
        .filter("part = 1 AND b > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(p_4" in plan and "GreaterThan(a_1,0)" in plan

    with session_settings(spark, {"spark.sql.parquet.fieldId.read.enabled": True}):
        by_field_id_df = spark.read.schema(table.schema()).parquet(
            *_get_data_file_mtimes(tmp_path)
        )
        assert collect_sorted_rows(by_field_id_df, "b", "a", "note") == [
            (None, "y", "new"),
            (1, "x", None),
        ]


def test_rejects_invalid_schema_changes(spark, table):
    table.publish(make_df(spark, "a int, p int", [(1, 0)]), partition_by=["p"])
    drops = [(table.drop_column, name) for name in ("a", "p", "unknown")]
    for operation, *args in [
        (table.add_columns, "A int"),
        (table.rename_column, "a", "P"),
        *drops,
    ]:
        with pytest.raises(SchemaError):
            operation(*args)
    assert table.read().columns == ["a", "p"]
