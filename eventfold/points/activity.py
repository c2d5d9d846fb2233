"""Activity metrics per service point."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from eventfold.functions.aggregates import Aggregate, make_struct
from eventfold.functions.columns import bitset_mask
from eventfold.functions.times import utc_date, utc_hour
from eventfold.points.matching import PARCEL_TIME, sightings

# 2^13 registers give a standard error of 1.15% in at most 8 KiB. Low-cardinality estimates are nearly exact.
_HLL_LG_CONFIG_K = 13


def active_hours_aggregate() -> Aggregate:
    """Build an aggregate over timestamps returning `hour_mask` (bit h for UTC hour h) and its bit count, `active_hours`."""

    def finish(mask: Column) -> Column:
        return make_struct(hour_mask=mask, active_hours=bit_count(mask))

    return Aggregate(
        start=lit(0).cast("bigint"),
        update=lambda mask, timestamp: mask.bitwiseOR(bitset_mask(utc_hour(timestamp))),
        merge=bit_or,
        finish=finish,
    )


def compute_active_hours(parcel_events: DataFrame) -> DataFrame:
    """Return the UTC hours of the day in which each service point has parcel sightings."""
    hours = active_hours_aggregate()(PARCEL_TIME).alias("hours")
    return (
        sightings(parcel_events)
        .groupBy("mpok_id")
        .agg(hours)
        .select("mpok_id", "hours.*")
    )


def build_daily_sketches(parcel_events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of parcel IDs per service point and UTC date."""
    return (
        sightings(parcel_events)
        .filter(col(PARCEL_TIME).isNotNull())
        .groupBy("mpok_id", utc_date(PARCEL_TIME).alias("event_date"))
        .agg(hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_parcels(
    sketches: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Merge the daily sketches in a date range to count active days and estimate distinct parcels per service point."""
    start_date, end_date = (
        lit(day.isoformat()).cast("date") for day in (first_day, last_day)
    )
    return (
        sketches.filter(col("event_date").between(start_date, end_date))
        .groupBy("mpok_id")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("parcels"),
        )
    )
