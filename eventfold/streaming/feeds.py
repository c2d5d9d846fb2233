"""Streaming jobs that manage their own watermark over one or more timestamped feeds.

Spark's watermark has millisecond precision and starts at 1970-01-01, so from the first batch it drops
rows timestamped at or before the epoch without reporting which ones. This watermark has microsecond
precision, is unset until every feed has delivered a row, and supports any timestamp. It is persisted
after each batch, and every dropped row is counted and written to a side table.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from time import time_ns
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from eventfold.functions.times import MICROSECOND
from eventfold.operators.splits import BatchStats, measure
from eventfold.session import run_concurrently
from eventfold.sources.journal import Journal
from eventfold.sources.schemas import to_struct_type
from eventfold.streaming.buffer import JoinBuffer
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.live_table import LiveTable

LATE = "late"


class Watermark(NamedTuple):
    """The maximum event time seen per feed and the inclusive cutoff for late rows, both in microseconds."""

    newest: Mapping[str, int]
    micros: int | None

    def advanced(
        self,
        batch_max_times: Mapping[str, int],
        delays: Mapping[str, timedelta],
        min_pending_time: int | None,
        max_lag: int | None = None,
    ) -> Watermark:
        """Return the watermark after a batch: the minimum across feeds of maximum event time minus delay.

        `max_lag` caps how far behind the fastest feed any other is considered to be, even one with no rows yet.
        The watermark stays below `min_pending_time`, the earliest known unprocessed event time, and never decreases.
        """
        max_times = {
            **self.newest,
            **{
                feed: max(time, self.newest.get(feed, time))
                for feed, time in batch_max_times.items()
            },
        }
        feed_watermarks = [
            max_times[feed] - delay // MICROSECOND
            for feed, delay in delays.items()
            if feed in max_times
        ]
        candidates = (
            [min(feed_watermarks)]
            if feed_watermarks and len(feed_watermarks) == len(delays)
            else []
        )
        if feed_watermarks and max_lag is not None:
            candidates.append(max(feed_watermarks) - max_lag)
        if not candidates:
            return Watermark(max_times, self.micros)
        micros = (
            max(candidates)
            if min_pending_time is None
            else min(max(candidates), min_pending_time - 1)
        )
        return Watermark(
            max_times, micros if self.micros is None else max(micros, self.micros)
        )

    def shifted(self, offset: timedelta) -> int | None:
        return None if self.micros is None else self.micros + offset // MICROSECOND

    def instant(self) -> Column:
        """Return the watermark as a timestamp column, which is null while the watermark is unset."""
        return timestamp_micros(lit(self.micros).cast("bigint"))


class FeedProgress(NamedTuple):
    """A job's watermark and per-feed counts of rows received and rows dropped as late."""

    watermark: Watermark
    arrived: Counter[str]
    dropped: Counter[str]


class _WatermarkLimits(NamedTuple):
    """The latest event time that may advance a batch's watermark and the maximum feed lag, in microseconds."""

    ceiling: int | None = None
    max_lag: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, tagged with a `problem` where applicable, and the watermarks before and after it."""

    trigger: int
    rows: DataFrame
    extents: Mapping[tuple[str, str | None], BatchStats]
    before: Watermark
    after: Watermark

    def usable(self, feed: str) -> DataFrame:
        """Return a feed's valid rows. If there are none, `limit(0)` lets the optimizer prune the plan."""
        valid_df = self.rows.filter((col("feed") == feed) & col("problem").isNull())
        return valid_df if self.extent(feed).rows else valid_df.limit(0)

    def extent(self, feed: str) -> BatchStats:
        """Return statistics for a feed's valid rows."""
        return self.extents.get((feed, None), BatchStats())


class FeedJob(StreamJob):
    """A job that stores state in its own tables, so it can resume with any number of partitions.

    `delays` sets the allowed lateness per feed; if it is empty, no row is ever late. Late rows go to `dropped`
    with their batch ID in `trigger`, and other invalid rows go to `quarantine`. A batch is committed once its
    progress is persisted. Until then, a retry replays it from the previous progress; table writes are idempotent.
    """

    # The schema of `feeds` excluding `feed` and `problem`, and the names of the key and event-time columns.
    schema: ClassVar[str]
    key: ClassVar[str]
    time: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions,
        delays: Mapping[str, timedelta],
    ):
        super().__init__(spark, folder, options)
        self.delays = delays
        self.row_schema = to_struct_type(f"feed string, {self.schema}, problem string")
        self.dropped = self.live_table(
            "dropped", f"feed string, {self.schema}, trigger bigint"
        )
        self.quarantine = self.live_table("quarantine", self.row_schema)
        self._journal = Journal(spark, f"{folder}/progress")
        self._guarded = Journal(spark, f"{folder}/guards")

    @abstractmethod
    def feeds(self, *streams: DataFrame) -> DataFrame:
        """Union the input streams, tagging each row with its `feed` and any invalid row with its `problem`."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process one micro-batch. May be called more than once for the same batch."""

    def due_at(self) -> Column:
        """Return the timestamp that is compared with the watermark to detect late rows."""
        return col(self.time)

    def rows(self, *streams: DataFrame) -> DataFrame:
        """Return the output of `feeds`, conformed to the schema that `take` expects."""
        return self.feeds(*streams).to(self.row_schema)

    def outputs(self, *streams: DataFrame) -> Mapping[str, StreamOutput]:
        self.require_unchanged("admission", "by arrival")
        return {"feeds": to_batches(self.rows(*streams), self.take)}

    def buffer(
        self, name: str, schema: str, key: str | None = None, time: str | None = None
    ) -> JoinBuffer:
        return JoinBuffer(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key or self.key,
            time or self.time,
            self.options,
        )

    def last_trigger(self) -> int | None:
        return self._journal.newest()

    def progress(self) -> FeedProgress:
        """Return the job's progress as of its last committed batch."""
        watermark, input_counts, dropped_counts = self._journal.read(
            self.last_trigger()
        ) or (({}, None), {}, {})
        return FeedProgress(
            Watermark(*watermark), Counter(input_counts), Counter(dropped_counts)
        )

    def take(
        self, df: DataFrame, batch_id: int, min_pending_time: int | None = None
    ) -> None:
        """Run a batch unless it is already committed. `min_pending_time` is the earliest event time still queued."""
        if self._journal.has_reached(batch_id):
            return
        watermark, input_counts, dropped_counts = self.progress()
        problem = col("problem")
        df = df.withColumn(
            "problem",
            coalesce(problem, when(self.due_at() <= watermark.instant(), LATE)),
        )
        df.persist()
        try:
            key = when(problem.isNull(), col(self.key))
            event_micros = unix_micros(self.time)
            batch_stats = measure(
                df,
                ["feed", "problem"],
                key,
                event_micros,
                self.options.partitions(self.spark),
            )
            max_times, (max_allowed_time, max_lag) = {}, self._guards(batch_id)
            for (feed, reason), stats in batch_stats.items():
                input_counts[feed] += stats.rows
                dropped_counts[feed] += stats.rows if reason == LATE else 0
                if reason is None and stats.last is not None:
                    max_times[feed] = stats.last
            if max_allowed_time is not None and any(
                time > max_allowed_time for time in max_times.values()
            ):
                in_range_df = df.filter(
                    problem.isNull() & (event_micros <= max_allowed_time)
                )
                max_times = dict(
                    in_range_df.groupBy("feed").agg(F.max(event_micros)).collect()
                )
            batch = MicroBatch(
                batch_id,
                df,
                batch_stats,
                watermark,
                watermark.advanced(max_times, self.delays, min_pending_time, max_lag),
            )
            reasons = {reason for _, reason in batch_stats} - {None}
            run_concurrently(
                self.spark,
                lambda: self.process(batch),
                lambda: _quarantine_rows(batch, reasons & {LATE}, self.dropped),
                lambda: _quarantine_rows(batch, reasons - {LATE}, self.quarantine),
            )
        finally:
            df.unpersist()
        self._journal.write(
            batch_id, FeedProgress(batch.after, input_counts, dropped_counts)
        )
        self._journal.trim()

    def _guards(self, batch_id: int) -> _WatermarkLimits:
        """Return a batch's watermark limits, persisting them first so that any retry computes the same watermark."""
        if self._guarded.has_reached(batch_id):
            return _WatermarkLimits(*self._guarded.read(batch_id))
        max_lead = self.options.max_clock_lead
        max_lag = self.options.max_feed_lag
        max_allowed_time = (
            None if max_lead is None else time_ns() // 1000 + max_lead // MICROSECOND
        )
        limits = _WatermarkLimits(
            max_allowed_time, None if max_lag is None else max_lag // MICROSECOND
        )
        self._guarded.write(batch_id, limits)
        self._guarded.trim()
        return limits


def _quarantine_rows(batch: MicroBatch, reasons: set[str], table: LiveTable) -> None:
    if reasons:
        rejected_df = batch.rows.filter(col("problem").isin(*reasons))
        table.apply(
            rejected_df.withColumn("trigger", lit(batch.trigger).cast("bigint")),
            batch.trigger,
        )
