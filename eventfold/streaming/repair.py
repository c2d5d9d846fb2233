"""Recover the pairs that a streaming join missed because of its watermark, without stopping the join.

A pair is missing if and only if the join dropped one of its rows, and the join records every dropped row. A
repair joins those rows to the stored feeds, so it is independent of micro-batch boundaries. It processes
only pending dropped rows (flagged `due`): those dropped since the last repair, and events whose window was
still open then. Any other row can gain a match only through a new drop, which makes the matching row pending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from eventfold.functions.times import MICROSECOND, period_index
from eventfold.operators.keyed import union_all
from eventfold.points.lateness import union_feeds
from eventfold.points.matching import PARCEL_TIME, POINT_TIME, plan_point_salting, match
from eventfold.sources.files import scratch_folder
from eventfold.sources.journal import Journal
from eventfold.sources.versions import write_next_version
from eventfold.streaming.named_table import NamedLiveTable
from eventfold.streaming.points import PointParcelJoin

# Number of hash buckets for (service point, period) keys. Bounds the size of the broadcast bucket filter.
_NUM_HASH_BUCKETS = 1 << 18
_COPIES_AT_ONCE = 10_000
_ROW_KEY = ("feed", "id", "mpok_id", "event_time")


class _RepairCheckpoint(NamedTuple):
    """The join's last trigger and watermark (in microseconds) at the start of a repair."""

    trigger: int
    watermark: int


class JoinRepair:
    """Append a join's missing pairs to the table `<name>_repairs`. The view `<name>_complete` unions both tables.

    Once the join has consumed all input and a repair has run, the view equals the backfill. It never contains
    more copies of a pair than the backfill. The join's own tables are only read, so repairs can run in another
    process, but only one at a time. If a repair is interrupted at any point, the next one completes its work.
    """

    def __init__(self, job: PointParcelJoin):
        self.job, self.spark = job, job.spark
        namespace = job.table.namespace
        name = job.table.short_name
        repairs = namespace.table(f"{name}_repairs")
        self.complete = namespace.table(f"{name}_complete")
        view_sql = (
            f"SELECT * FROM {job.table.name} UNION ALL SELECT * FROM {repairs.name}"
        )
        if self.complete.exists() and self.complete.view_text() != view_sql:
            raise ValueError(
                f"{self.complete.name} exists and is not the view of the job in {job.folder}"
            )
        schema = job.pairs.changes.schema
        settings = job.options.table_settings()
        self.pairs = NamedLiveTable(
            repairs, f"{job.folder}/repairs", schema, **settings
        )
        self.complete.point_to(view_sql)
        self._journal = Journal(job.spark, f"{job.folder}/repaired")
        self._period = max(job.rules.window, timedelta(seconds=1))

    def run(self, read_feeds: Callable[[], Sequence[DataFrame]]) -> DataFrame:
        """Append the pairs missed since the last repair and return the complete view.

        `read_feeds` returns the stored service-point events and parcel events, and is called only if a dropped
        row is pending. The feeds must contain everything the join has consumed by then, and may contain more.
        """
        batch_id = self.job.last_trigger()
        watermark = self.job.progress().watermark.micros
        if None not in (batch_id, watermark, self.job.dropped.newest()):
            with self.job.dropped.hold() as snapshot, scratch_folder(
                self.spark, "join-repair"
            ) as scratch_dir:
                self._add_lost(
                    self.job.dropped.read(snapshot.version).withColumn(
                        "due", self._due()
                    ),
                    read_feeds,
                    scratch_dir,
                )
            self._journal.write(
                _next_number(self._journal.newest()),
                _RepairCheckpoint(batch_id, watermark),
            )
            self._journal.trim()
        return self.complete.read()

    def _due(self) -> Column:
        entry = self._journal.read(self._journal.newest())
        if entry is None:
            return lit(True)
        last_repair = _RepairCheckpoint(*entry)
        window_was_open = (
            unix_micros("event_time")
            > last_repair.watermark - self.job.rules.window // MICROSECOND
        )
        return (coalesce("trigger", lit(-1)) > last_repair.trigger) | (
            (col("feed") == "mpok") & window_was_open
        )

    def _add_lost(
        self,
        dropped_df: DataFrame,
        read_feeds: Callable[[], Sequence[DataFrame]],
        scratch_dir: str,
    ) -> None:
        period = period_index("event_time", self._period)
        candidate_buckets = array(
            _hash_bucket(period),
            _hash_bucket(period + when(col("feed") == "mpok", 1).otherwise(-1)),
        )
        buckets_df = write_next_version(
            dropped_df.filter("due")
            .select(explode(candidate_buckets).alias("slot"))
            .distinct(),
            f"{scratch_dir}/slots",
        )
        if buckets_df.isEmpty():
            return

        def filter_to_buckets(df: DataFrame, time_col: str = "event_time") -> DataFrame:
            return df.join(
                broadcast(buckets_df),
                _hash_bucket(period_index(time_col, self._period)) == col("slot"),
                "left_semi",
            )

        counts_df = write_next_version(
            _count_copies(
                filter_to_buckets(union_feeds(*read_feeds(), carried=())),
                filter_to_buckets(dropped_df),
            ),
            f"{scratch_dir}/rows",
        )
        if missing_count := counts_df.filter("in_time < 0").count():
            raise ValueError(
                f"The stored feeds lack {missing_count} of the rows that the join has dropped"
            )
        repaired_df = filter_to_buckets(self.pairs.read(), POINT_TIME)
        deltas_df = union_all(
            self._lost(counts_df).select(*repaired_df.columns, "owed"),
            repaired_df.withColumn("owed", lit(-1)),
        )
        unrepaired_df = (
            deltas_df.groupBy(*repaired_df.columns)
            .agg(F.sum("owed").alias("owed"))
            .filter("owed > 0")
        )
        self.pairs.apply(
            _replicate_rows(
                unrepaired_df, "owed", self.job.options.partitions(self.spark)
            ),
            _next_number(self.pairs.newest()),
        )

    def _lost(self, counts_df: DataFrame) -> DataFrame:
        """Return the distinct pairs with a pending row. `owed` is the number of copies the join missed."""
        points = counts_df.filter("feed = 'mpok'").withColumnsRenamed(
            {"mpok_id": "aggregate_id", "event_time": POINT_TIME}
        )
        parcels = counts_df.filter("feed = 'parcel'").withColumns(
            {PARCEL_TIME: col("event_time"), "was_in_mpok": lit(True)}
        )
        match_args = self.job.rules, plan_point_salting(points, parcels)
        pairs = match(points.filter("due"), parcels, *match_args).union(
            match(points.filter("NOT due"), parcels.filter("due"), *match_args)
        )
        missing_copies = expr(
            "mpok_event_copies * parcel_copies - mpok_event_in_time * parcel_in_time"
        )
        return pairs.withColumn("owed", missing_copies)


def _count_copies(stored_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Return each distinct row with its total `copies`, the number not dropped (`in_time`) and its `due` flag."""
    combined_df = union_all(
        stored_df.select(*_ROW_KEY), dropped_df.select(*_ROW_KEY, "due")
    )
    copies = count_if(col("due").isNull())
    return combined_df.groupBy(*_ROW_KEY).agg(
        copies.alias("copies"),
        (copies - count("due")).alias("in_time"),
        (count_if("due") > 0).alias("due"),
    )


def _replicate_rows(df: DataFrame, count_col: str, num_partitions: int) -> DataFrame:
    """Each row so many times. The copies of one row are made by several tasks if they are many."""
    chunks_df = df.withColumn(
        "_left", explode(sequence(count_col, lit(1), lit(-_COPIES_AT_ONCE)))
    )
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_AT_ONCE)))
    # Without an explicit count, AQE would coalesce these partitions, since it cannot predict the explode's fan-out.
    repartitioned_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    return repartitioned_df.withColumn("_left", explode(copy_indices)).drop(
        count_col, "_left"
    )


def _hash_bucket(period: Column) -> Column:
    return pmod(
        xxhash64(col("mpok_id").cast("bigint"), period.cast("bigint")),
        lit(_NUM_HASH_BUCKETS),
    )


def _next_number(number: int | None) -> int:
    return 0 if number is None else number + 1
