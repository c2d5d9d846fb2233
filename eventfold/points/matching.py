"""Match parcel sightings to service-point events.

A sighting matches an event at the same service point if it falls within the match window
(24 hours by default) starting at the event. Both bounds are inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfold.operators.joins import JoinSide, asof_join, interval_join
from eventfold.operators.skew import SaltingPlan, select_with_row_index

POINT_TIME = "mpok_origin_timestamp"
PARCEL_TIME = "parcel_origin_timestamp"
POINT_COLUMNS = ("id", POINT_TIME, "aggregate_id")
PARCEL_COLUMNS = ("id", "was_in_mpok", "mpok_id", PARCEL_TIME)


@dataclass(frozen=True)
class MatchRules:
    """The match window duration and each feed's streaming watermark delay."""

    window: timedelta = timedelta(hours=24)
    point_delay: timedelta = timedelta(minutes=3)
    parcel_delay: timedelta = timedelta(days=1)


def sightings(parcel_events: DataFrame) -> DataFrame:
    """Return the parcel events that occurred at a known service point."""
    return parcel_events.filter(col("was_in_mpok") & col("mpok_id").isNotNull())


def plan_point_salting(
    point_events: DataFrame, parcel_events: DataFrame, num_partitions: int | None = None
) -> SaltingPlan:
    """Build a salting plan for the skewed service-point keys in two materialized feeds."""
    return SaltingPlan.measure(
        point_events.select("aggregate_id"),
        sightings(parcel_events).select("mpok_id"),
        num_partitions,
    )


def match(
    point_events: DataFrame,
    parcel_events: DataFrame,
    rules: MatchRules = MatchRules(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Return all matching pairs. Columns on both sides are prefixed: `id` becomes `mpok_event_id` and `parcel_id`."""
    return interval_join(
        *_build_join_sides(point_events, sightings(parcel_events)),
        rules.window,
        salting=salting,
    )


def match_events(
    point_events: DataFrame,
    parcel_events: DataFrame,
    rules: MatchRules = MatchRules(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Run `match` on the inputs projected to `POINT_COLUMNS` and `PARCEL_COLUMNS`."""
    points = select_with_row_index(point_events, *POINT_COLUMNS)
    parcels = select_with_row_index(parcel_events, *PARCEL_COLUMNS)
    return match(points, parcels, rules, salting)


def attribute_sightings(
    point_events: DataFrame,
    parcel_events: DataFrame,
    rules: MatchRules = MatchRules(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """As-of join each distinct, timestamped sighting to its latest matching event.

    Unmatched sightings get null event columns. Ties are broken by the highest event id.
    """
    sightings_df = (
        sightings(parcel_events)
        .select("id", "mpok_id", PARCEL_TIME)
        .filter(col(PARCEL_TIME).isNotNull())
    )
    point_side, parcel_side = _build_join_sides(
        point_events.select(*POINT_COLUMNS), sightings_df.distinct()
    )
    return asof_join(
        parcel_side,
        point_side,
        tie_break=["id"],
        within=rules.window,
        salting=salting.swapped(),
    ).select("parcel_id", "mpok_id", PARCEL_TIME, "mpok_event_id", POINT_TIME)


def _build_join_sides(
    point_events: DataFrame, sightings_df: DataFrame
) -> tuple[JoinSide, JoinSide]:
    return JoinSide(point_events, "aggregate_id", POINT_TIME, "mpok_event_"), JoinSide(
        sightings_df, "mpok_id", PARCEL_TIME, "parcel_"
    )
