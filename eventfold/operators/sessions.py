"""Gap-based sessionization that supports late-arriving events.

Sessions are stored as fragments that never cross a time slice boundary. Fragments from any two
batches can be merged slice by slice, and only those near a boundary are compared across slices,
so a hot key is spread over as many tasks as it has slices.

A fragment consists of the key columns, `first_second`, `last_second` and any columns to be summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when


@dataclass(frozen=True)
class Sessionizer:
    """Groups events by `keys` into sessions that end after more than `gap` seconds of inactivity."""

    keys: Sequence[str]
    sums: Sequence[str]
    gap: int
    slice_seconds: int = 3600

    def fragments(self, events: DataFrame, time_column: str) -> DataFrame:
        """Build session fragments from events whose `time_column` holds epoch seconds."""
        per_second = events.groupBy(
            *self.keys, col(time_column).alias("first_second")
        ).agg(*self._sums())
        return self.merge(per_second.withColumn("last_second", col("first_second")))

    def merge(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments in the same slice that overlap or are at most `gap` seconds apart."""
        return self._unite(fragments, self._slice_of(col("first_second")))

    def stitch(self, merged_fragments: DataFrame) -> DataFrame:
        """Combine merged fragments across slice boundaries into complete sessions."""
        start_slice = self._slice_of(col("first_second") - self.gap)
        end_slice = self._slice_of(col("last_second") + self.gap)
        return self._unite(
            merged_fragments, when(start_slice == end_slice, start_slice)
        )

    def _slice_of(self, epoch_seconds: Column) -> Column:
        return epoch_seconds - pmod(epoch_seconds, lit(self.slice_seconds))

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.sums]

    def _unite(self, fragments: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys, "_part").orderBy(
            "first_second", "last_second"
        )
        max_previous_end = F.max("last_second").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = max_previous_end.isNull() | (
            col("first_second") > max_previous_end + self.gap
        )
        return (
            fragments.withColumn("_part", partition_key)
            .withColumn("_opened", when(is_session_start, col("first_second")))
            .withColumn("_session", F.max("_opened").over(window))
            .groupBy(*self.keys, "_part", "_session")
            .agg(F.max("last_second").alias("last_second"), *self._sums())
            .select(
                *self.keys,
                col("_session").alias("first_second"),
                "last_second",
                *self.sums,
            )
        )
