"""Late data analysis: rows dropped by watermarks and the join matches missed as a result.

The two feeds are 'mpok' (service-point events) and 'parcel' (sightings). A row is late if its
event time is at or before the watermark set by earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    when,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.times import shifted
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import (
    SaltingPlan,
    broadcast_if_small,
    select_with_row_index,
)
from eventfold.points.matching import (
    PARCEL_COLUMNS,
    PARCEL_TIME,
    POINT_COLUMNS,
    POINT_TIME,
    MatchRules,
    match,
    sightings,
)
from eventfold.sources.versions import VersionedFolder

CANDIDATE_DELAYS = (
    timedelta(seconds=10),
    timedelta(minutes=3),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=3),
)


def union_feeds(
    point_events: DataFrame,
    parcel_events: DataFrame,
    carried: Sequence[str] = ("batch_no",),
) -> DataFrame:
    """Union both feeds as `feed`, `id`, `mpok_id`, `event_time` and the `carried` columns, dropping null timestamps."""

    def normalize_feed(
        feed_name: str, df: DataFrame, point_col: str, time_col: str
    ) -> DataFrame:
        return df.filter(col(time_col).isNotNull()).select(
            lit(feed_name).alias("feed"),
            "id",
            col(point_col).alias("mpok_id"),
            col(time_col).alias("event_time"),
            *carried,
        )

    return union_all(
        normalize_feed("mpok", point_events, "aggregate_id", POINT_TIME),
        normalize_feed("parcel", sightings(parcel_events), "mpok_id", PARCEL_TIME),
    )


def max_event_time(feed_name: str) -> Column:
    """Return an aggregate expression for one feed's maximum event time in the output of `union_feeds`."""
    return F.max(when(col("feed") == feed_name, col("event_time")))


def join_watermark(
    max_point_time: Column, max_parcel_time: Column, rules: MatchRules
) -> Column:
    """Return the minimum of the two feeds' watermarks, or null until both have received a row."""
    min_watermark = least(
        shifted(max_point_time, -rules.point_delay),
        shifted(max_parcel_time, -rules.parcel_delay),
    )
    return when(max_point_time.isNotNull() & max_parcel_time.isNotNull(), min_watermark)


def compute_batch_watermarks(
    point_events: DataFrame, parcel_events: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Compute the streaming join's `watermark` at the start of each batch."""
    batch_max_times = (
        union_feeds(point_events, parcel_events)
        .groupBy("batch_no")
        .agg(
            max_event_time("mpok").alias("point"),
            max_event_time("parcel").alias("parcel"),
        )
    )
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = join_watermark(
        F.max("point").over(prior_batches), F.max("parcel").over(prior_batches), rules
    )
    return batch_max_times.select("batch_no", watermark.alias("watermark"))


def find_missed_pairs(
    point_events: DataFrame,
    parcel_events: DataFrame,
    rules: MatchRules = MatchRules(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Return the matching pairs that the streaming join misses, with `late_side` indicating which side was late."""
    watermarks = broadcast_if_small(
        compute_batch_watermarks(point_events, parcel_events, rules)
    )

    def flag_late_rows(
        df: DataFrame, columns: Sequence[str], time_col: str
    ) -> DataFrame:
        is_late = coalesce(col(time_col) <= col("watermark"), lit(False))
        return select_with_row_index(
            df.join(watermarks, "batch_no"), *columns, is_late.alias("late")
        )

    pairs = match(
        flag_late_rows(point_events, POINT_COLUMNS, POINT_TIME),
        flag_late_rows(parcel_events, PARCEL_COLUMNS, PARCEL_TIME),
        rules,
        salting,
    )
    is_point_late = col("mpok_event_late")
    is_parcel_late = col("parcel_late")
    late_side = (
        when(is_point_late & is_parcel_late, "both")
        .when(is_point_late, "mpok")
        .otherwise("parcel")
    )
    return (
        pairs.filter(is_point_late | is_parcel_late)
        .withColumn("late_side", late_side)
        .drop("mpok_event_late", "parcel_late")
    )


def repair(
    point_events: DataFrame,
    parcel_events: DataFrame,
    table_path: str,
    rules: MatchRules = MatchRules(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Backfill missed pairs that are not yet in the table at `table_path`, and return the table.

    The comparison preserves duplicate counts, so a rerun adds only the pairs missed in later batches.
    """
    missed_pairs = find_missed_pairs(point_events, parcel_events, rules, salting)
    table = VersionedFolder(missed_pairs.sparkSession, table_path, missed_pairs.schema)
    table.add(
        missed_pairs.exceptAll(table.read_many().select(*missed_pairs.columns))
        if table.versions()
        else missed_pairs
    )
    return table.read_many().select(*missed_pairs.columns)


def compute_delay_profile(
    point_events: DataFrame,
    parcel_events: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
) -> DataFrame:
    """Count total and late rows for each candidate watermark delay, evaluating each feed independently."""
    events = union_feeds(point_events, parcel_events)
    prior_batches = (
        Window.partitionBy("feed")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_times = (
        events.groupBy("feed", "batch_no")
        .agg(F.max("event_time").alias("newest"))
        .select(
            "feed",
            "batch_no",
            F.max("newest").over(prior_batches).alias("newest_before"),
        )
    )
    delay_stats = [
        make_struct(
            delay_seconds=lit(int(delay.total_seconds())),
            total_rows=count("*"),
            late_rows=count_if(col("event_time") <= shifted("newest_before", -delay)),
        )
        for delay in delays
    ]
    return (
        events.join(broadcast_if_small(prior_max_times), ["feed", "batch_no"])
        .groupBy("feed")
        .agg(array(*delay_stats).alias("delays"))
        .select("feed", inline("delays"))
    )
