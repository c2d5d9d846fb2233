"""Stream-stream joins that apply the batch join logic to each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from eventfold.functions.times import MICROSECOND
from eventfold.operators.skew import SaltingPlan
from eventfold.operators.splits import BatchStats, plan_stream_join_salting
from eventfold.session import run_concurrently
from eventfold.streaming.buffer import JoinBuffer
from eventfold.streaming.feeds import MicroBatch


@dataclass(frozen=True)
class StreamJoin:
    """Join two buffered feeds using `pair`, a function that joins static DataFrames given a salting plan.

    With `within`, a right row matches only from the left row's event time up to that interval later. Each batch
    then reads only rows in its join window, and rows are evicted once the watermark passes their window.
    Hot keys are detected from the rows received so far, so a key is salted starting with the batch in
    which it becomes hot, and gets more salt buckets as it grows.
    """

    left_feed: str
    left: JoinBuffer
    right_feed: str
    right: JoinBuffer
    pair: Callable[[DataFrame, DataFrame, SaltingPlan], DataFrame]
    within: timedelta | None = None

    def salting(self) -> SaltingPlan:
        return plan_stream_join_salting(self.left.splits(), self.right.splits())

    def take(self, batch: MicroBatch, emit: Callable[[DataFrame, int], None]) -> None:
        """Buffer a batch's rows and call `emit` with their join results and the batch ID."""
        batch_id = batch.trigger
        left_stats = batch.extent(self.left_feed)
        right_stats = batch.extent(self.right_feed)
        left_cutoff = (
            None
            if self.within is None
            else batch.after.shifted(MICROSECOND - self.within)
        )
        right_cutoff = None if self.within is None else batch.after.shifted(MICROSECOND)
        run_concurrently(
            batch.rows.sparkSession,
            lambda: emit(self._new_pairs(batch, left_stats, right_stats), batch_id),
            lambda: self.left.add(
                batch.usable(self.left_feed), batch_id, left_cutoff, left_stats
            ),
            lambda: self.right.add(
                batch.usable(self.right_feed), batch_id, right_cutoff, right_stats
            ),
        )

    def _new_pairs(
        self, batch: MicroBatch, left_stats: BatchStats, right_stats: BatchStats
    ) -> DataFrame:
        batch_id = batch.trigger
        salting = plan_stream_join_salting(
            self.left.splits_for(batch_id, left_stats),
            self.right.splits_for(batch_id, right_stats),
        )
        new_left = self.left.shaped(batch.usable(self.left_feed))
        new_right = self.right.shaped(batch.usable(self.right_feed))
        buffered_right = self.right.earlier(
            batch_id, new_left, *self._reach(left_stats, ahead=True)
        )
        buffered_left = self.left.earlier(
            batch_id, new_right, *self._reach(right_stats, ahead=False)
        )
        # Use two joins so that previously buffered rows are not joined to each other again.
        return self.pair(new_left, buffered_right.union(new_right), salting).union(
            self.pair(buffered_left, new_right, salting)
        )

    def _reach(self, stats: BatchStats, ahead: bool) -> tuple[int | None, int | None]:
        if self.within is None or stats.first is None:
            return None, None
        window_micros = self.within // MICROSECOND
        return (
            (stats.first, stats.last + window_micros)
            if ahead
            else (stats.first - window_micros, stats.last)
        )
