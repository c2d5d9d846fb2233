"""Process a backlog in bounded micro-batches without turning any of it into late data.

A rate-limited file source orders files by modification time rather than event time, so early triggers
would advance the watermark past rows that have not been read yet. Here the rate-limited triggers only
range-partition their rows into staging files, each covering a short event-time range. Once all available
input is staged, an index of those ranges is used to process the files in event-time order, keeping all
feeds aligned and holding the watermark before the earliest pending row.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, floor, lead, unix_micros, xxhash64

from eventfold.sources.files import Storage
from eventfold.sources.journal import Journal
from eventfold.sources.tables import trigger_bytes
from eventfold.sources.versions import VersionedFolder
from eventfold.streaming.feeds import FeedJob
from eventfold.streaming.job import StreamOutput, PollingJob, StreamJob, to_batches

_MIN_STAGING_FILES = 16
_INDEX_SCHEMA = "trigger bigint, intake bigint, file_name string, file_size bigint, first bigint, last bigint, pending bigint"


class _Backlog(NamedTuple):
    """The input available at a point in time: its staging batch IDs and the range of job triggers that process it."""

    intakes: list[int]
    first_trigger: int
    last_trigger: int


class EventTimeOrderedJob(PollingJob):
    """Run a job over each backlog in event-time order, so its result is independent of the rate limit.

    A row is late only if it was behind the watermark when it arrived. The job's state is bounded by what its
    windows and delays require, plus about one staging file per staging batch. Each trigger reads about
    `max_bytes` of staging files, which defaults to the average staging batch size, capped at the
    cluster's per-trigger limit. A run interrupted at any point is resumed by the next run.
    """

    name = "in_time_order"

    def __init__(self, job: FeedJob, max_bytes: int | None = None):
        super().__init__(job.spark, job.folder, job.options)
        job.require_unchanged("admission", "by event time")
        self.job, self.max_bytes = job, max_bytes
        self.index = VersionedFolder(
            job.spark, f"{job.folder}/shelf_index", _INDEX_SCHEMA
        )
        self._intake = _StagingJob(job)
        self._backlogs = Journal(job.spark, f"{job.folder}/backlogs")
        self._storage = Storage(job.spark, job.folder)

    def result(self) -> DataFrame:
        return self.job.result()

    def catch_up(self, *streams: DataFrame) -> None:
        last_indexed = self._backlogs.newest()
        if last_indexed is not None:
            self._release(_Backlog(*self._backlogs.read(last_indexed)))
        self._intake.take_available(self.job.rows(*streams))
        if batch_ids := [
            v
            for v in self._intake.shelves.versions()
            if last_indexed is None or v > last_indexed
        ]:
            backlog = self._indexed(batch_ids)
            self._backlogs.write(batch_ids[-1], backlog)
            self._backlogs.trim()
            self._release(backlog)

    def _indexed(self, batch_ids: list[int]) -> _Backlog:
        """Index each staging file's time range, its assigned trigger, and the earliest event time in any later file."""
        staging = self._intake.shelves
        first_trigger = self._next_trigger()
        total_bytes = sum(
            self._storage.size(staging.path_of(batch_id)) for batch_id in batch_ids
        )
        byte_limit = self.max_bytes or min(
            trigger_bytes(self.spark), total_bytes // len(batch_ids) + 1
        )
        event_micros = unix_micros(self.job.time)
        file_ranges_df = (
            staging.read_many(batch_ids)
            .groupBy(
                col("version").alias("intake"),
                "_metadata.file_name",
                "_metadata.file_size",
            )
            .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        )
        # An unpartitioned window is acceptable here: there is only one row per file in the backlog.
        time_window = Window.orderBy("first", "intake", "file_name")
        index_df = file_ranges_df.withColumns(
            {
                "load": floor(
                    (F.sum("file_size").over(time_window) - col("file_size"))
                    / byte_limit
                ),
                "pending": lead("first").over(time_window),
            }
        )
        trigger = dense_rank().over(Window.orderBy("load")).cast("bigint") + (
            first_trigger - 1
        )
        self.index.write(index_df.withColumn("trigger", trigger), batch_ids[-1])
        last_trigger = self.index.read(batch_ids[-1]).agg(F.max("trigger")).first()[0]
        return _Backlog(
            batch_ids,
            first_trigger,
            first_trigger - 1 if last_trigger is None else last_trigger,
        )

    def _release(self, backlog: _Backlog) -> None:
        staging = self._intake.shelves
        for trigger in range(self._next_trigger(), backlog.last_trigger + 1):
            files = (
                self.index.read(backlog.intakes[-1])
                .filter(col("trigger") == trigger)
                .collect()
            )
            paths = [
                f"{staging.path_of(file.intake)}/{file.file_name}" for file in files
            ]
            pending_times = [
                file.pending
                for file in files
                if file.pending is not None and trigger < backlog.last_trigger
            ]
            self.job.take(
                self.spark.read.schema(staging.schema).parquet(*paths),
                trigger,
                max(pending_times, default=None),
            )
        for path in [
            *map(staging.path_of, backlog.intakes),
            self.index.path_of(backlog.intakes[-1]),
        ]:
            self._storage.remove_own(path)

    def _next_trigger(self) -> int:
        last_trigger = self.job.last_trigger()
        return 0 if last_trigger is None else last_trigger + 1


class _StagingJob(StreamJob):
    """Range-partition each micro-batch into staging files by event time. It is stateless and drops no rows."""

    name = "intake"

    def __init__(self, job: FeedJob):
        super().__init__(job.spark, job.folder, job.options)
        self.shelves = VersionedFolder(
            job.spark, f"{job.folder}/shelves", job.row_schema
        )
        self._time = job.time

    def outputs(self, df: DataFrame) -> Mapping[str, StreamOutput]:
        return {"intake": to_batches(df, self._shelve)}

    def result(self) -> DataFrame:
        return self.shelves.read_many()

    def _shelve(self, df: DataFrame, batch_id: int) -> None:
        num_partitions = max(_MIN_STAGING_FILES, self.options.partitions(self.spark))
        # The row hash prevents skew when many rows share a timestamp, e.g. from a clock that was never set.
        self.shelves.write(
            df.repartitionByRange(num_partitions, self._time, xxhash64(*df.columns)),
            batch_id,
        )
