"""Streaming jobs for service-point events and parcel events.

Two-stream jobs take the service-point stream first and the parcel stream second. Their watermark is the
minimum of the two feeds' watermarks and is unset until both have received a row. Rows at or before the
watermark are dropped, and buffered rows are evicted once they can no longer match. Wrap a job in
`EventTimeOrderedJob` if its input may be a backlog too large for one trigger.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when, xxhash64

from eventfold.functions.columns import first_matching_check_name
from eventfold.functions.times import MICROSECOND, period_start, shifted
from eventfold.operators.joins import JoinSide, asof_join
from eventfold.operators.keyed import join_null_safe
from eventfold.operators.skew import SaltingPlan
from eventfold.operators.splits import BatchStats
from eventfold.points.lateness import union_feeds
from eventfold.points.matching import (
    PARCEL_COLUMNS,
    PARCEL_TIME,
    POINT_TIME,
    MatchRules,
    match_events,
    sightings,
)
from eventfold.sources.catalog import Table
from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA, POINT_EVENT_SCHEMA
from eventfold.streaming.feeds import LATE, FeedJob, MicroBatch
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_format
from eventfold.streaming.joins import StreamJoin
from eventfold.streaming.live_table import LiveTable

_HOUR = timedelta(hours=1)
_PAIR_SCHEMA = (
    f"mpok_event_id bigint, {POINT_TIME} timestamp, aggregate_id bigint, "
    f"parcel_id bigint, was_in_mpok boolean, mpok_id bigint, {PARCEL_TIME} timestamp"
)


class _MatchingJob(FeedJob):
    schema, key, time = (
        "id bigint, mpok_id bigint, event_time timestamp",
        "mpok_id",
        "event_time",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        rules: MatchRules = MatchRules(),
    ):
        super().__init__(
            spark,
            folder,
            options,
            {"mpok": rules.point_delay, "parcel": rules.parcel_delay},
        )
        self.rules = rules
        self.require_unchanged("window", str(rules.window))

    def feeds(self, point_events: DataFrame, parcel_events: DataFrame) -> DataFrame:
        return union_feeds(point_events, parcel_events, carried=())

    @cached_property
    def join(self) -> StreamJoin:
        point_buffer = self.buffer("point_events", self.schema)
        sighting_buffer = self.buffer("sightings", self.schema)
        return StreamJoin(
            "mpok",
            point_buffer,
            "parcel",
            sighting_buffer,
            self._pairs,
            self.rules.window,
        )

    def _pairs(
        self, points_df: DataFrame, sightings_df: DataFrame, salting: SaltingPlan
    ) -> DataFrame:
        point_events = points_df.withColumnsRenamed(
            {"mpok_id": "aggregate_id", "event_time": POINT_TIME}
        )
        parcel_events = sightings_df.withColumns(
            {PARCEL_TIME: col("event_time"), "was_in_mpok": lit(True)}
        )
        return match_events(point_events, parcel_events, self.rules, salting)


class PointParcelJoin(_MatchingJob):
    """Join service-point events to parcel sightings and append the matched pairs to a catalog table."""

    name = "point_parcel_join"

    def __init__(
        self,
        table: Table,
        folder: str,
        options: RunOptions = RunOptions(),
        rules: MatchRules = MatchRules(),
    ):
        super().__init__(table.spark, folder, options, rules)
        self.table, self.pairs = table, self.named_table(table, _PAIR_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        self.join.take(batch, self.pairs.apply)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyMatches(_MatchingJob):
    """Count the matching pairs per service point and UTC hour of the sighting.

    Each trigger adds its partial counts to the table, so open windows are also up to date.
    """

    name = "hourly_matches"

    @cached_property
    def table(self) -> LiveTable:
        return self.live_table(
            "hours",
            "mpok_id bigint, hour_start timestamp, pairs bigint",
            _sum_pair_counts,
        )

    def process(self, batch: MicroBatch) -> None:
        self.join.take(batch, self._count)

    def result(self) -> DataFrame:
        return self.table.read()

    def _count(self, pairs_df: DataFrame, trigger_id: int) -> None:
        hour_start = period_start(PARCEL_TIME, _HOUR).alias("hour_start")
        self.table.apply(
            _sum_pair_counts(
                pairs_df.select("mpok_id", hour_start, lit(1).alias("pairs"))
            ),
            trigger_id,
        )


def _sum_pair_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("mpok_id", "hour_start").agg(F.sum("pairs").alias("pairs"))


class IdlePointAlerts(_MatchingJob):
    """Append an alert for each service-point event whose window closes without a parcel sighting.

    Matching pairs are never materialized. When the watermark passes the end of an event's window, an
    as-of join finds the latest sighting at that service point as of the window end.
    """

    name = "idle_point_alerts"

    @cached_property
    def alerts(self) -> LiveTable:
        return self.live_table(
            "alerts",
            f"mpok_event_id bigint, aggregate_id bigint, {POINT_TIME} timestamp",
        )

    def process(self, batch: MicroBatch) -> None:
        point_buffer = self.join.left
        sighting_buffer = self.join.right
        window = self.rules.window
        previous_cutoff = batch.before.shifted(-window)
        cutoff = batch.after.shifted(-window)
        for feed, buffer in (("mpok", point_buffer), ("parcel", sighting_buffer)):
            buffer.add(batch.usable(feed), batch.trigger, cutoff, batch.extent(feed))
        if cutoff == previous_cutoff:
            return
        closing_df = point_buffer.so_far(
            batch.trigger, None, previous_cutoff, cutoff - 1
        )
        candidates_df = sighting_buffer.so_far(
            batch.trigger, closing_df, previous_cutoff, batch.after.micros
        )
        joined_df = asof_join(
            JoinSide(
                closing_df.withColumn("closed_at", shifted("event_time", window)),
                "mpok_id",
                "closed_at",
            ),
            JoinSide(
                candidates_df.selectExpr("mpok_id AS seen_in", "event_time AS seen_at"),
                "seen_in",
                "seen_at",
            ),
            within=window,
            salting=self.join.salting(),
        )
        renames = {
            "id": "mpok_event_id",
            "mpok_id": "aggregate_id",
            "event_time": POINT_TIME,
        }
        self.alerts.apply(
            joined_df.filter(col("seen_at").isNull()).withColumnsRenamed(renames),
            batch.trigger,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LateRows(_MatchingJob):
    """Count the late rows dropped by the joins, per `batch_no` and feed. The rows themselves are in `dropped`."""

    name = "late_rows"
    schema = f"{_MatchingJob.schema}, batch_no int"

    @cached_property
    def accounts(self) -> LiveTable:
        schema = "batch_no int, feed string, watermark_ts timestamp, arrived bigint, dropped bigint"
        return self.live_table("accounts", schema)

    def feeds(self, point_events: DataFrame, parcel_events: DataFrame) -> DataFrame:
        return union_feeds(point_events, parcel_events)

    def process(self, batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy("batch_no", "feed").agg(
            count("*").alias("arrived"),
            count_if(col("problem") == LATE).alias("dropped"),
        )
        self.accounts.apply(
            counts_df.withColumn("watermark_ts", batch.before.instant()), batch.trigger
        )

    def result(self) -> DataFrame:
        return self.accounts.read()


class DistinctParcelEvents(FeedJob):
    """Deduplicate parcel events, appending each with the first batch in which it arrived on time.

    Events at or before the watermark are dropped and evicted from state; those with a null timestamp are
    quarantined. Each task deduplicates its own rows before the anti join against previously seen events.
    """

    name = "distinct_parcel_events"
    schema, key, time = f"{PARCEL_EVENT_SCHEMA}, batch_no int", "id", PARCEL_TIME

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        delay: timedelta = MatchRules.parcel_delay,
    ):
        super().__init__(spark, folder, options, {"parcel": delay})
        self.events = self.live_table("events", self.schema)
        self.seen = self.buffer(
            "seen", f"{PARCEL_EVENT_SCHEMA}, digest bigint", key="digest"
        )

    def feeds(self, parcel_events: DataFrame) -> DataFrame:
        return _tag_feed("parcel", parcel_events, PARCEL_TIME)

    def process(self, batch: MicroBatch) -> None:
        digest = xxhash64(*PARCEL_COLUMNS)
        stats = batch.extent("parcel")
        incoming_df = batch.usable("parcel")
        seen_df = self.seen.earlier(
            batch.trigger,
            incoming_df.withColumn("digest", digest),
            stats.first,
            stats.last,
        )
        distinct_df = incoming_df.groupBy(*PARCEL_COLUMNS).agg(
            F.min("batch_no").alias("batch_no")
        )
        new_df = join_null_safe(
            distinct_df, seen_df.select(*PARCEL_COLUMNS), PARCEL_COLUMNS, "left_anti"
        )
        # Keep only events after the new watermark in state; duplicates of the others will be dropped as late.
        cutoff = batch.after.shifted(MICROSECOND)
        event_micros = unix_micros(PARCEL_TIME)
        is_retained = lit(True) if cutoff is None else event_micros >= cutoff
        # Digests of distinct events have no hot keys, so metrics observed during the write give complete stats.
        observation = Observation()
        retained_micros = when(is_retained, event_micros)
        metrics = (
            count(retained_micros).alias("rows"),
            F.min(retained_micros).alias("first"),
            F.max(retained_micros).alias("last"),
        )
        self.events.apply(new_df.observe(observation, *metrics), batch.trigger)
        retained_df = self.events.changes.read(batch.trigger).filter(is_retained)
        self.seen.add(
            retained_df.withColumn("digest", digest),
            batch.trigger,
            cutoff,
            BatchStats(**observation.get),
        )

    def result(self) -> DataFrame:
        return self.events.read()


class ClosedHours(FeedJob):
    """Append event counts per service point and UTC hour once the watermark reaches the end of the hour.

    An event is late if its hourly window has closed. Events with a null timestamp are quarantined.
    """

    name = "closed_hours"
    schema, key, time = POINT_EVENT_SCHEMA, "aggregate_id", POINT_TIME

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        delay: timedelta = MatchRules.point_delay,
    ):
        super().__init__(spark, folder, options, {"mpok": delay})
        counts_schema = "aggregate_id bigint, hour_start timestamp, events bigint"
        self.open, self.closed = self.buffer(
            "open", counts_schema, time="hour_start"
        ), self.live_table("closed", counts_schema)

    def feeds(self, point_events: DataFrame) -> DataFrame:
        return _tag_feed("mpok", point_events, POINT_TIME)

    def due_at(self) -> Column:
        return shifted(period_start(POINT_TIME, _HOUR), _HOUR)

    def process(self, batch: MicroBatch) -> None:
        previous_cutoff, cutoff = (
            watermark.shifted(MICROSECOND - _HOUR)
            for watermark in (batch.before, batch.after)
        )
        hourly_groups = batch.usable("mpok").groupBy(
            "aggregate_id", period_start(POINT_TIME, _HOUR).alias("hour_start")
        )
        self.open.add(
            hourly_groups.agg(count("*").alias("events")), batch.trigger, cutoff
        )
        if cutoff != previous_cutoff:
            closing_df = self.open.so_far(
                batch.trigger, None, previous_cutoff, cutoff - 1
            )
            totals_df = closing_df.groupBy("aggregate_id", "hour_start").agg(
                F.sum("events").alias("events")
            )
            self.closed.apply(totals_df, batch.trigger)

    def result(self) -> DataFrame:
        return self.closed.read()


def _tag_feed(feed_name: str, rows: DataFrame, time_column: str) -> DataFrame:
    return rows.withColumns(
        {
            "feed": lit(feed_name),
            "problem": first_matching_check_name(no_time=col(time_column).isNull()),
        }
    )


class PointTotals(StreamJob):
    """Track each service point's sighting count and latest sighting time in the state store.

    The job writes no output. Its result is the state, read from the checkpoint.
    """

    name = "point_totals"

    def outputs(self, parcel_events: DataFrame) -> Mapping[str, StreamOutput]:
        totals_df = (
            sightings(parcel_events)
            .groupBy("mpok_id")
            .agg(count("*"), F.max(PARCEL_TIME))
        )
        return {"totals": to_format(totals_df, "noop", "update")}

    def state(self) -> DataFrame:
        """Read the `key`, `value` and `partition_id` of every row in the state store."""
        return self.spark.read.format("statestore").load(self.checkpoint("totals"))

    def result(self) -> DataFrame:
        return self.state().select(
            "key.mpok_id",
            col("value.count").alias("sightings"),
            col("value.max").alias("last_seen"),
        )
