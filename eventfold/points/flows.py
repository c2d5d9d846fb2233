"""Parcel movements and route traffic between service points."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct, unix_micros

from eventfold.functions.times import period_index
from eventfold.operators.quantiles import quantile, ranked_histogram
from eventfold.operators.slices import with_sliced_window_columns, lag
from eventfold.points.matching import PARCEL_TIME, sightings

_ROUTE_KEY = ["from_mpok_id", "to_mpok_id"]
# Travel times are ranked in slices of 2^28 microseconds, about four and a half minutes.
_TRAVEL_SLICE_BITS = 28


def extract_parcel_moves(parcel_events: DataFrame) -> DataFrame:
    """Return one row, with `travel_micros`, per pair of consecutive sightings of a parcel at different points.

    Sightings are deduplicated and ordered by event time, then service point, regardless of arrival
    order. Null timestamps are dropped. Sorting uses hourly slices, so a parcel's history does not
    have to fit in one task.
    """
    order_cols = [PARCEL_TIME, "mpok_id"]
    sightings_df = (
        sightings(parcel_events)
        .select("id", *order_cols)
        .dropna(subset=PARCEL_TIME)
        .distinct()
    )
    hour_index = period_index(PARCEL_TIME, timedelta(hours=1))
    return (
        with_sliced_window_columns(
            sightings_df,
            ["id"],
            hour_index,
            order_cols,
            before=lag(struct(*order_cols)),
        )
        .filter(col("before.mpok_id") != col("mpok_id"))
        .select(
            "id",
            col("before.mpok_id").alias("from_mpok_id"),
            col("mpok_id").alias("to_mpok_id"),
            (unix_micros(PARCEL_TIME) - unix_micros(f"before.{PARCEL_TIME}")).alias(
                "travel_micros"
            ),
        )
    )


def aggregate_route_traffic(moves: DataFrame) -> DataFrame:
    """Compute each route's move count, distinct parcels, exact median travel time and share of its origin's moves.

    `moves` is scanned three times, so pass a materialized DataFrame.
    """
    traffic = moves.groupBy(*_ROUTE_KEY).agg(
        count("*").alias("moves"), count_distinct("id").alias("parcels")
    )
    medians = (
        ranked_histogram(
            moves, _ROUTE_KEY, "travel_micros", slice_bits=_TRAVEL_SLICE_BITS
        )
        .groupBy(*_ROUTE_KEY)
        .agg((quantile("travel_micros", 0.5) / 1e6).alias("median_seconds"))
    )
    departures = moves.groupBy("from_mpok_id").agg(count("*").alias("departures"))
    return (
        traffic.join(medians, _ROUTE_KEY)
        .join(departures, "from_mpok_id")
        .select(
            *traffic.columns,
            "median_seconds",
            (col("moves") / col("departures")).alias("share"),
        )
    )
