"""Tests for rescaling a stopped streaming query to a different number of state partitions."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from eventfold.plans import messages_sql, points_sql
from eventfold.plans.workspace import read_topic
from eventfold.session import session_settings
from eventfold.sources.files import Storage
from eventfold.sources.tables import read_table
from eventfold.streaming.checkpoints import rescale_checkpoint
from eventfold.streaming.customers import CustomerSpending
from eventfold.streaming.job import RunOptions
from eventfold.streaming.points import PointTotals
from eventfold.streaming.readings import ReadingWindows, RunningLists
from tests.comparison import assert_same_rows, connect_duckdb
from tests.landing import MicroBatchSource, crash_at, delete_last_commit
from tests.rows import make_df, collect_sorted_rows


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: connect_duckdb(awkward_dir).sql(sql).to_arrow_table()


def _read_file_contents(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_rescale_from_4_to_16_partitions_matches_uninterrupted_run(
    spark, awkward_dir, folder, tmp_path, expected
):
    readings_df = read_topic(spark, awkward_dir, "readings")
    source = MicroBatchSource(tmp_path / "landing", [readings_df])
    job = RunningLists(spark, folder, RunOptions(state_partitions=4))
    before_rescale = job.drain(*source.land(2)).toArrow()
    job.rescale(16)
    assert_same_rows(job.state(), before_rescale)

    # Corrupt the consumed input files so the resumed job cannot reprocess them.
    for file in (tmp_path / "landing").rglob("*.parquet"):
        file.write_bytes(b"gone")
    resumed_job = RunningLists(spark, folder, RunOptions(state_partitions=4))
    assert_same_rows(
        resumed_job.drain(*source.land()), expected(messages_sql.RUNNING_LISTS)
    )
    assert_same_rows(resumed_job.state(), expected(messages_sql.RUNNING_LISTS))
    progress_reports = resumed_job.queries["lists"].recentProgress
    assert [
        (report.batchId, report.stateOperators[0].numShufflePartitions)
        for report in progress_reports
    ] == [(2, 16), (3, 16)]


@pytest.mark.parametrize(
    "job_class, topic, sql, on_heap",
    [
        (ReadingWindows, "readings", messages_sql.READING_WINDOWS, False),
        (CustomerSpending, "transactions", messages_sql.SPENDING, True),
    ],
    ids=["watermark", "heap"],
)
def test_scales_up_before_crash_and_down_after(
    spark, awkward_dir, folder, tmp_path, expected, job_class, topic, sql, on_heap
):
    source = MicroBatchSource(
        tmp_path / "landing", [read_topic(spark, awkward_dir, topic)]
    )
    job = job_class(
        spark, folder, RunOptions(state_partitions=2, state_on_heap=on_heap)
    )
    job.drain(*source.land(1))
    job.rescale(3)
    job.drain(*source.land(2))
    delete_last_commit(job)
    job.rescale(1)
    assert_same_rows(job.drain(*source.land()), expected(sql))


def test_failed_rescale_keeps_old_checkpoint_active(
    spark, awkward_dir, folder, tmp_path, expected, monkeypatch
):
    source = MicroBatchSource(
        tmp_path / "landing", [read_table(spark, awkward_dir, "parcel_events")]
    )
    job = PointTotals(spark, folder, RunOptions(state_partitions=2))
    job.drain(*source.land(1))
    old_checkpoint = job.checkpoint("totals")
    original_contents = _read_file_contents(job.checkpoint("totals"))
    with crash_at(Storage, "rename", 2):
        job.rescale(3)
    assert (
        job.checkpoint("totals") == old_checkpoint
        and original_contents.items() <= _read_file_contents(old_checkpoint).items()
    )
    assert os.listdir(f"{folder}/checkpoints") == ["totals"]

    job.drain(*source.land(1))
    # Simulate state that is too large for a single trigger.
    monkeypatch.setattr(
        "eventfold.streaming.checkpoints.trigger_bytes", lambda spark: 1
    )
    job.rescale(3)
    assert_same_rows(job.drain(*source.land()), expected(points_sql.POINT_TOTALS))
    assert (
        job.state()
        .filter(pmod(F.hash("key.mpok_id"), lit(3)) != col("partition_id"))
        .isEmpty()
    )


def test_rescale_checkpoint_preserves_exactly_once_file_sink_and_rejects_joins(
    spark, folder, tmp_path
):
    df = make_df(
        spark,
        "n int, batch_no int",
        [(n + batch_no, batch_no) for batch_no in range(3) for n in range(5)],
    )
    source = MicroBatchSource(tmp_path / "landing", [df])

    def start_query(
        stream_df, checkpoint: str, output_dir: str = "out", **trigger_options: object
    ):
        with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
            writer = stream_df.writeStream.trigger(
                **trigger_options or {"availableNow": True}
            )
            return writer.start(
                f"{folder}/{output_dir}", checkpointLocation=f"{folder}/{checkpoint}"
            )

    numbers_df = source.land(2)[0].select("n")
    query = start_query(numbers_df.dropDuplicates(), "old", processingTime="1 second")
    try:
        query.processAllAvailable()
        with pytest.raises(RuntimeError, match="still running"):
            rescale_checkpoint(spark, f"{folder}/old", f"{folder}/new", 3)
    finally:
        query.stop()
    rescale_checkpoint(spark, f"{folder}/old", f"{folder}/new", 3)
    source.land()
    start_query(numbers_df.dropDuplicates(), "new").awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out")) == [
        (n,) for n in range(7)
    ]

    start_query(
        numbers_df.join(numbers_df, "n"), "join", "pairs", once=True
    ).awaitTermination()
    with pytest.raises(ValueError, match="symmetricHashJoin"):
        rescale_checkpoint(spark, f"{folder}/join", f"{folder}/other", 2)
    with pytest.raises(FileExistsError):
        rescale_checkpoint(spark, f"{folder}/old", f"{folder}/new", 2)
