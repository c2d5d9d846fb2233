"""Detect a stream's hot keys from the rows received so far and choose their salt counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.skew import (
    SaltingPlan,
    key_fingerprint,
    frequent_items,
    next_power_of_two,
    sketch_shard,
)

# Minimum target row count for each split of a hot key.
_LEAST_ROWS = 32


class BatchStats(NamedTuple):
    """A batch's row count, min and max timestamps in microseconds, and estimated row counts of its heavy hitters."""

    rows: int = 0
    first: int | None = None
    last: int | None = None
    heavy: Sequence[Sequence[int]] = ()

    def overlaps(self, start: int | None, end: int | None) -> bool:
        """Return whether the batch may have rows in the inclusive time range. None means unbounded on that side."""
        if self.first is None:
            return start is None and end is None
        return (start is None or start <= self.last) and (
            end is None or self.first <= end
        )


def measure(
    df: DataFrame,
    group_columns: Sequence[str],
    key: Column,
    time_micros: Column,
    partitions: int,
) -> dict[tuple, BatchStats]:
    """Compute `BatchStats` for a small number of groups in one pass. Memory use depends only on `partitions`.

    A key is a heavy hitter if it would fill about a quarter of an average partition.
    """
    min_share = 1 / (4 * partitions)
    top_items = F.filter(
        frequent_items("key", min_share),
        lambda entry: entry["item"].isNotNull() & (entry["count"] >= _LEAST_ROWS / 2),
    )
    per_shard = (
        df.select(
            *group_columns,
            key_fingerprint(key).alias("key"),
            time_micros.alias("micros"),
        )
        .groupBy(*group_columns, sketch_shard("key"))
        .agg(F.count("*"), F.min("micros"), F.max("micros"), top_items)
    )
    stats_by_group = defaultdict(list)
    for *group, _, count, min_time, max_time, heavy_hitters in per_shard.collect():
        stats_by_group[tuple(group)].append(
            BatchStats(count, min_time, max_time, heavy_hitters)
        )

    def merge_stats(shard_stats: list[BatchStats]) -> BatchStats:
        total_rows = sum(stats.rows for stats in shard_stats)
        times = [
            time
            for stats in shard_stats
            for time in (stats.first, stats.last)
            if time is not None
        ]
        heavy_hitters = sorted(
            [key, row_count]
            for stats in shard_stats
            for key, row_count in stats.heavy
            if row_count >= min_share * total_rows
        )
        return BatchStats(
            total_rows,
            min(times, default=None),
            max(times, default=None),
            heavy_hitters,
        )

    return {
        group: merge_stats(shard_stats) for group, shard_stats in stats_by_group.items()
    }


class HotKeySplits(NamedTuple):
    """Salt counts for a stream's hot keys, by fingerprint. Every change increments `generation`."""

    generation: int
    parts: Mapping[int, int]

    def learned(
        self,
        retained_stats: Sequence[BatchStats],
        new_stats: BatchStats,
        partitions: int,
    ) -> HotKeySplits:
        """Return the updated splits after adding a new batch to the retained batches.

        No split should exceed half an average partition, either across all rows or within the new batch.
        A key's salt count never decreases; the key is evicted once it is not a heavy hitter in any batch.
        """
        salt_counts = {}
        for batch_stats in ([*retained_stats, new_stats], [new_stats]):
            target_rows = max(
                _LEAST_ROWS, sum(stats.rows for stats in batch_stats) / (2 * partitions)
            )
            for key, row_count in sum(
                (Counter(dict(stats.heavy)) for stats in batch_stats), Counter()
            ).items():
                salt_counts[key] = max(
                    salt_counts.get(key, 1),
                    self.parts.get(key, 1),
                    next_power_of_two(row_count / target_rows),
                )
        salt_counts = {key: count for key, count in salt_counts.items() if count > 1}
        return (
            self
            if salt_counts == self.parts
            else HotKeySplits(self.generation + 1, salt_counts)
        )


def plan_stream_join_salting(left: HotKeySplits, right: HotKeySplits) -> SaltingPlan:
    """Plan salting for a stream-stream join. A key hot on both sides gets a grid of about its larger salt count."""
    salt_counts = dict(left.parts), dict(right.parts)
    for key in left.parts.keys() & right.parts.keys():
        while salt_counts[0][key] * salt_counts[1][key] > 2 * max(
            left.parts[key], right.parts[key]
        ):
            max(salt_counts, key=lambda side: side[key])[key] //= 2
    return SaltingPlan(*salt_counts)
