"""Count the parcels seen after each service-point event, in time linear in the input size."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import any_true, sum_or_zero
from eventfold.functions.times import MICROSECOND, period_index
from eventfold.operators.keyed import union_all
from eventfold.operators.slices import (
    last_non_null,
    with_sliced_window_columns,
    running_sum,
)
from eventfold.points.matching import (
    PARCEL_TIME,
    POINT_COLUMNS,
    POINT_TIME,
    MatchRules,
    sightings,
)

_EVENT_KEY = ["mpok_event_id", "aggregate_id", POINT_TIME]
_COUNTERS = ("sightings", "arrivals", "departures")
# Each slice spans 2^29 microseconds, about nine minutes.
_SWEEP_SLICE_BITS = 29
_ROWS_PER_TASK = 500_000


def count_parcels_per_event(
    point_events: DataFrame, parcel_events: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return distinct counts of matching `sightings` and `parcels`, plus `first_seen`, per distinct event.

    Unmatched events are kept with zero counts. A sweep over each service point's timeline avoids
    materializing event-sighting pairs. Each point is shuffled once and processed in one partition,
    except for hot keys, which are split into time slices. This call eagerly counts rows per point
    to detect hot keys and scale the number of tasks with the input size.
    """
    events = point_events.select(*POINT_COLUMNS)
    sightings_df = (
        sightings(parcel_events).select("mpok_id", "id", PARCEL_TIME).dropna()
    )
    can_match = col("aggregate_id").isNotNull() & col(POINT_TIME).isNotNull()
    timeline = union_all(
        sightings_df.select("mpok_id", "id", _negated_micros(PARCEL_TIME).alias("age")),
        events.filter(can_match).select(
            col("aggregate_id").alias("mpok_id"),
            col("id").alias("mpok_event_id"),
            _negated_micros(POINT_TIME).alias("age"),
        ),
    )
    num_tasks, hot_keys = _plan_tasks_and_hot_keys(timeline)
    is_hot_key = col("mpok_id").isin(hot_keys)
    # Route unmatchable events through the sliced path, where null keys do not all land in one task.
    sliced_events = events.filter(
        ~can_match | col("aggregate_id").isin(hot_keys)
    ).distinct()
    return union_all(
        _sweep_unsliced(timeline.filter(~is_hot_key), rules.window, num_tasks),
        _sweep_in_slices(
            sliced_events, sightings_df.filter(is_hot_key), rules.window, num_tasks
        ),
    )


def _plan_tasks_and_hot_keys(timeline: DataFrame) -> tuple[int, list[int]]:
    """Return the task count for the larger feed and the hot keys that would fill over a quarter of a task."""
    key_counts = (
        timeline.groupBy("mpok_id")
        .agg(count("*").alias("rows"), count("id").alias("sightings"))
        .persist()
    )
    try:
        num_rows, num_sightings = key_counts.agg(
            sum_or_zero("rows"), sum_or_zero("sightings")
        ).first()
        required_tasks = math.ceil(
            max(num_sightings, num_rows - num_sightings) / _ROWS_PER_TASK
        )
        num_tasks = max(
            timeline.sparkSession.sparkContext.defaultParallelism, required_tasks
        )
        return num_tasks, [
            row.mpok_id
            for row in key_counts.filter(
                col("rows") > num_rows / (4 * num_tasks)
            ).collect()
        ]
    finally:
        key_counts.unpersist()


def _period(time_col: str, window: timedelta) -> Column:
    return period_index(time_col, max(window, MICROSECOND))


def _negated_micros(time_col: str) -> Column:
    return -unix_micros(time_col)


def _session_boundary_flag(gap: Column, window: timedelta) -> Column:
    """Return 1 if the gap to a parcel's adjacent sighting exceeds `window` or is null, otherwise 0."""
    return when(gap <= window // MICROSECOND, 0).otherwise(1)


def _sweep_unsliced(
    timeline: DataFrame, window: timedelta, num_tasks: int
) -> DataFrame:
    """Compute per-event counts from a timeline of events and sightings (rows with a parcel `id`).

    Running totals accumulate in reverse time order. An event's parcel count is the number of
    departures at or after its timestamp minus the number of arrivals after its window ends.
    """
    age = col("age")
    is_sighting = col("id").isNotNull()
    chronological_window = Window.partitionBy("mpok_id", "id", "mpok_event_id").orderBy(
        desc("age")
    )
    gap_before = lag("age").over(chronological_window) - age
    gap_after = age - lead("age").over(chronological_window)
    flagged_df = timeline.repartition(num_tasks, "mpok_id").withColumns(
        {
            "is_copy": gap_before.eqNullSafe(0),
            "arrives": is_sighting & (_session_boundary_flag(gap_before, window) == 1),
            "departs": is_sighting & (_session_boundary_flag(gap_after, window) == 1),
        }
    )
    # Expanding frames are aggregated in one pass; a sliding frame would be recomputed for every row.
    reverse_time_window = Window.partitionBy("mpok_id").orderBy("age")
    from_event_frame = reverse_time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after_window_frame = reverse_time_window.rangeBetween(
        Window.unboundedPreceding, -(window // MICROSECOND + 1)
    )
    distinct_sightings = count_if(is_sighting & ~col("is_copy"))
    totals = flagged_df.withColumns(
        {
            "sightings": distinct_sightings.over(from_event_frame)
            - distinct_sightings.over(after_window_frame),
            "parcels": count_if("departs").over(from_event_frame)
            - count_if("arrives").over(after_window_frame),
            "first_age": F.max(when(is_sighting, age)).over(from_event_frame),
        }
    )
    has_match = col("sightings") > 0
    return totals.filter(~is_sighting & ~col("is_copy")).select(
        "mpok_event_id",
        col("mpok_id").alias("aggregate_id"),
        timestamp_micros(-age).alias(POINT_TIME),
        *(
            when(has_match, col(name)).otherwise(0).alias(name)
            for name in ("sightings", "parcels")
        ),
        when(has_match, timestamp_micros(-col("first_age"))).alias("first_seen"),
    )


def _sweep_in_slices(
    events: DataFrame, sightings_df: DataFrame, window: timedelta, num_tasks: int
) -> DataFrame:
    # Compute running totals of sightings, arrivals and departures in reverse time order. An event's parcel count
    # is the departure total at its timestamp minus the arrival total just after its window ends.
    end_offset_micros = window // MICROSECOND + 1
    bounds = array(
        *(
            make_struct(age=_negated_micros(POINT_TIME) - offset, past=lit(is_end))
            for offset, is_end in ((0, False), (end_offset_micros, True))
        )
    )
    markers = union_all(
        _marks(sightings_df, window, num_tasks),
        events.dropna(subset=["aggregate_id", POINT_TIME]).select(
            col("aggregate_id").alias("mpok_id"), inline(bounds)
        ),
    )
    increments = markers.groupBy("mpok_id", "age").agg(
        *(sum_or_zero(counter).alias(f"new_{counter}") for counter in _COUNTERS),
        any_true(~col("past")).alias("at_event"),
        any_true("past").alias("past_window"),
    )
    totals = with_sliced_window_columns(
        increments,
        ["mpok_id"],
        shiftright("age", _SWEEP_SLICE_BITS),
        # The flags are not tie-breakers. They make both passes over the slices read the same columns and reuse a shuffle.
        ["age", "at_event", "past_window"],
        **{counter: running_sum(f"new_{counter}") for counter in _COUNTERS},
        first_seen=last_non_null(
            when(col("new_sightings") > 0, timestamp_micros(-col("age")))
        ),
    ).filter(col("at_event") | col("past_window"))
    join_condition = [
        col("aggregate_id") == col("mpok_id"),
        _negated_micros(POINT_TIME) == col("age"),
    ]
    return (
        events.withColumnRenamed("id", "mpok_event_id")
        .join(_compute_window_totals(totals, end_offset_micros), join_condition, "left")
        .select(*_EVENT_KEY, "sightings", "parcels", "first_seen")
        .fillna(0, ["sightings", "parcels"])
    )


def _marks(sightings_df: DataFrame, window: timedelta, num_tasks: int) -> DataFrame:
    """Return a marker row for each distinct sighting and for each session's arrival and departure.

    A session is a sequence of one parcel's sightings at one service point with no gap longer than `window`.
    """
    # The tasks that emit markers also hash-aggregate them. Adaptive query execution would size those
    # tasks by compressed bytes, which for such narrow rows means millions of hash table entries each.
    deduplicated_df = sightings_df.distinct().repartition(num_tasks, "id", PARCEL_TIME)
    # Sightings within one period belong to one session, so even a frequently seen parcel needs only one row per period.
    period_bounds = (
        deduplicated_df.groupBy("mpok_id", "id", _period(PARCEL_TIME, window))
        .agg(
            F.max(_negated_micros(PARCEL_TIME)).alias("first"),
            F.min(_negated_micros(PARCEL_TIME)).alias("last"),
        )
        .repartition(num_tasks, "mpok_id", "id")
    )
    chronological_window = Window.partitionBy("mpok_id", "id").orderBy(desc("first"))
    flagged_df = period_bounds.withColumns(
        {
            "arrives": _session_boundary_flag(
                lag("last").over(chronological_window) - col("first"), window
            ),
            "departs": _session_boundary_flag(
                col("last") - lead("first").over(chronological_window), window
            ),
        }
    )
    boundary_markers = array(
        make_struct(age=col("first"), arrivals=col("arrives"), departures=lit(0)),
        make_struct(age=col("last"), arrivals=lit(0), departures=col("departs")),
    )
    return union_all(
        deduplicated_df.select(
            "mpok_id",
            _negated_micros(PARCEL_TIME).alias("age"),
            lit(1).alias("sightings"),
        ),
        flagged_df.select("mpok_id", inline(boundary_markers)),
    )


def _compute_window_totals(totals: DataFrame, end_offset_micros: int) -> DataFrame:
    """Subtract the running totals after each event's window from those at its start, dropping empty windows."""
    start_totals = make_struct(
        age=col("age"), sightings=col("sightings"), parcels=col("departures")
    )
    negated_end_totals = make_struct(
        age=col("age") + end_offset_micros,
        sightings=-col("sightings"),
        parcels=-col("arrivals"),
    )
    signed_totals = array_compact(
        array(
            when(col("at_event"), start_totals),
            when(col("past_window"), negated_end_totals),
        )
    )
    return (
        totals.select("mpok_id", "first_seen", inline(signed_totals))
        .groupBy("mpok_id", "age")
        .agg(
            *(F.sum(name).alias(name) for name in ("sightings", "parcels")),
            F.min("first_seen").alias("first_seen"),
        )
        .filter(col("sightings") > 0)
    )
