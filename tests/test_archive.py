"""Test partitioning, exactly-once writes and compaction in the streaming archive. All messages are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from eventfold.sources.catalog import Table
from eventfold.sources.expiry import Retention
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.streaming.archive import TopicArchive
from eventfold.streaming.job import RunOptions
from eventfold.streaming.live_table import LiveTable
from tests.landing import MicroBatchSource, crash_at, delete_last_commit
from tests.rows import parse_utc, make_df, collect_sorted_rows

TOPICS = ["plain", "007", "a/b=c", "100% [odd]: it's *", "größe", None]


def _make_messages(spark, num_batches: int, topics):
    """Build batches that alternate between two dates, so the first date keeps receiving late messages."""
    rows = [
        (
            None,
            b"\xff%d" % batch,
            topic,
            0,
            batch,
            parse_utc(f"2025-03-0{3 + batch % 2} 23:30"),
            1,
            batch,
        )
        for batch in range(num_batches)
        for topic in topics
    ]
    return make_df(spark, TABLE_SCHEMAS["reading_messages"], rows)


def _with_broker_date(messages_df):
    return messages_df.withColumn(
        "broker_date", expr("DATE '2025-03-03' + batch_no % 2")
    ).drop("batch_no")


def _count_files_read(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def test_archives_any_topic_exactly_once_across_compactions_retries_and_crashes(
    spark, namespace, folder, tmp_path
):
    def create_job() -> TopicArchive:
        return TopicArchive(
            namespace.table("archive"),
            folder,
            RunOptions(compact_every=3, retention=Retention(2)),
        )

    messages_df = _make_messages(spark, 8, TOPICS)
    source, job = MicroBatchSource(tmp_path / "landing", [messages_df]), create_job()
    assert job.result().isEmpty()
    job.drain(*source.land(2))
    retention_hold = job.messages.hold()
    delete_last_commit(job)
    with crash_at(Table, "add_partitions", call=2):
        create_job().drain(*source.land(2))
    with crash_at(Table, "point_to", call=3):
        create_job().drain(*source.land(2))

    job = create_job()
    assert (
        collect_sorted_rows(job.drain(*source.land()))
        == collect_sorted_rows(job.messages.read())
        == collect_sorted_rows(_with_broker_date(messages_df))
    )
    assert any(part.buckets for part in job.messages.parts())
    assert collect_sorted_rows(
        job.messages.read(retention_hold.version)
    ) == collect_sorted_rows(_with_broker_date(messages_df.filter("batch_no < 2")))
    for topic in TOPICS:
        partition_df = job.result().filter(
            col("topic").eqNullSafe(topic) & (col("broker_date") == "2025-03-03")
        )
        assert partition_df.count() == 4 and 0 < _count_files_read(partition_df) <= len(
            job.messages.parts()
        )


def test_file_and_partition_counts_stay_bounded_over_hundreds_of_triggers(
    spark, namespace, folder, tmp_path
):
    job = TopicArchive(
        namespace.table("archive"),
        folder,
        RunOptions(compact_every=10, retention=Retention(3)),
    )
    messages_df = _make_messages(spark, 200, TOPICS[:1])
    source = MicroBatchSource(tmp_path / "landing", [messages_df])
    for _ in range(4):
        job.take_available(*source.land(50))
        assert len(list(Path(folder).rglob("*.parquet"))) < 25
        assert len(job.messages.catalogued.partition_names()) < 25
    assert (
        job.messages.versions() == [197, 198, 199] and job.messages.superseded() == []
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        _with_broker_date(messages_df)
    )


def test_partitioned_table_accepts_empty_batches(spark, folder):
    table = LiveTable(
        spark, folder, "id bigint, day int", compact_every=2, partition_by=["day"]
    )
    for batch_id, row_count in enumerate([0, 0, 3, 0, 0, 1]):
        table.apply(spark.range(row_count).withColumn("day", lit(batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 2), (0, 5), (1, 2), (2, 2)]
    with pytest.raises(ValueError, match="either"):
        LiveTable(
            spark, folder, "id bigint, day int", lookup_key="id", partition_by=["day"]
        )
