"""Streaming join state, buffered in shared storage and looked up by key and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, unix_micros

from eventfold.operators.skew import ROW_INDEX_COLUMN
from eventfold.operators.splits import BatchStats, HotKeySplits, measure
from eventfold.sources.expiry import Retention
from eventfold.sources.tables import empty_table
from eventfold.streaming.job import RunOptions
from eventfold.streaming.live_table import LiveTable, Part

# Spark's default Parquet timestamps have no statistics, so time filters use this epoch-microsecond copy.
_MICROS_COLUMN = "_micros"


class JoinBuffer(LiveTable):
    """Buffer rows by `key` and `time`. Each gets a row index so that a salted join can distribute duplicates.

    Every part records its time range and hot keys. The ranges let a micro-batch prune non-overlapping
    parts and evict whole parts without reading them. The hot keys determine the `splits`, which are
    stored with each part: a compacted part distributes hot keys using the splits of its own generation,
    and lookups use those same splits even if later generations split the keys further.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        time: str,
        options: RunOptions,
    ):
        # A retried micro-batch reads the previous version; older versions are never read.
        settings = options.table_settings() | {"retention": Retention(versions=2)}
        super().__init__(
            spark,
            path,
            f"{schema}, {ROW_INDEX_COLUMN} bigint, {_MICROS_COLUMN} bigint",
            lookup_key=key,
            **settings,
        )
        self._time = time
        self._partitions = options.partitions(spark)
        self._nothing = empty_table(spark, self.changes.schema).drop(_MICROS_COLUMN)

    def shaped(self, df: DataFrame) -> DataFrame:
        """Add a row index to incoming rows and align their columns with the buffered rows."""
        return df.withColumn(ROW_INDEX_COLUMN, monotonically_increasing_id()).select(
            *self._nothing.columns
        )

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        evict_before: int | None = None,
        stats: BatchStats | None = None,
    ) -> None:
        """Append a micro-batch and evict rows older than `evict_before`, in epoch microseconds.

        Evicted rows remain readable within this micro-batch. If `stats` is omitted, it is computed from the data.
        """
        if self.has(batch_id):
            return
        parts = [
            part
            for part in self.parts()
            if _get_extent(part).overlaps(evict_before, None)
        ]
        if stats is None or stats.rows:
            self.changes.write(
                self.shaped(df).withColumn(_MICROS_COLUMN, unix_micros(self._time)),
                batch_id,
            )
            new_part = self._written(batch_id)
            stats = stats or self._measured(new_part)
            splits = self.splits_for(batch_id, stats)
            new_part = new_part._replace(
                splits=sorted(splits.parts.items()), notes=(splits.generation, stats)
            )
            parts = self._compacted(
                [*parts, new_part],
                None if evict_before is None else col(_MICROS_COLUMN) >= evict_before,
            )
            if parts[-1].buckets:
                parts[-1] = parts[-1]._replace(
                    notes=(splits.generation, self._measured(parts[-1]))
                )
        self._commit(parts, batch_id)

    def earlier(
        self,
        batch_id: int,
        keys_df: DataFrame | None = None,
        since: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Return rows buffered before `batch_id` with event times between `since` and `until`, inclusive.

        If `keys_df` is given, the result includes all such rows for its keys, but may contain false positives.
        """
        parts = [
            part
            for part in self._listed(self.newest(below=batch_id))
            if _get_extent(part).overlaps(since, until)
        ]
        if not parts:
            return self._nothing
        df = _filter_time_range(self._rows(parts, keys_df), since, until).drop(
            "version"
        )
        # Pre-filter large parts by key to reduce the shuffle.
        return (
            df
            if keys_df is None or all(part.buckets <= 1 for part in parts)
            else self._likely(df, keys_df)
        )

    def so_far(
        self,
        batch_id: int,
        keys_df: DataFrame | None,
        since: int | None,
        until: int | None,
    ) -> DataFrame:
        """Like `earlier`, but also include the rows added by `batch_id`."""
        df = self.earlier(batch_id, keys_df, since, until)
        has_batch_part = any(
            part.version == batch_id for part in self._listed(batch_id)
        )
        return (
            df.union(_filter_time_range(self.changes.read(batch_id), since, until))
            if has_batch_part
            else df
        )

    def splits(self) -> HotKeySplits:
        """Return the hot key splits as of the latest micro-batch."""
        return _get_splits(self.parts())

    def splits_for(self, batch_id: int, stats: BatchStats) -> HotKeySplits:
        """Compute the hot key splits for a micro-batch with the given stats, whether or not it has been added yet."""
        previous_parts = self._listed(self.newest(below=batch_id))
        return _get_splits(previous_parts).learned(
            list(map(_get_extent, previous_parts)), stats, self._partitions
        )

    def held_rows(self) -> int:
        return sum(_get_extent(part).rows for part in self.parts())

    def _measured(self, part: Part) -> BatchStats:
        return measure(
            self._rows([part]),
            [],
            col(self._key),
            col(_MICROS_COLUMN),
            self._partitions,
        ).get((), BatchStats())

    def _in_file_order(self, df: DataFrame, bucket_col: str) -> DataFrame:
        return df.sortWithinPartitions(bucket_col, _MICROS_COLUMN)


def _get_extent(part: Part) -> BatchStats:
    return BatchStats(*part.notes[1])


def _get_splits(parts: list[Part]) -> HotKeySplits:
    return (
        HotKeySplits(parts[-1].notes[0], dict(parts[-1].splits))
        if parts
        else HotKeySplits(0, {})
    )


def _filter_time_range(
    df: DataFrame, since: int | None, until: int | None
) -> DataFrame:
    predicates = [
        f"{_MICROS_COLUMN} {op} {bound}"
        for op, bound in ((">=", since), ("<=", until))
        if bound is not None
    ]
    return (df.filter(" AND ".join(predicates)) if predicates else df).drop(
        _MICROS_COLUMN
    )
