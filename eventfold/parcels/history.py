"""Queries over each parcel's full history, independent of batch boundaries.

Most functions take the output of `explode_valid_entries`, so duplicate or out-of-order updates do
not affect the result. Entries are ordered by time, then by status descending, which puts a
handover before a delivery in the same minute.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    exists,
    explode,
    lit,
    sort_array,
    timestamp_seconds,
    transform,
    unix_seconds,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.times import format_minute, period_index
from eventfold.operators.slices import (
    SlicedWindowFunction,
    lead,
    group_sum,
    with_sliced_window_columns,
    lag,
    row_number,
)
from eventfold.parcels.entries import (
    StatusCodes,
    explode_valid_entries,
    pair_status_times,
    first_status_time,
    last_entry,
)
from eventfold.parcels.state import compute_final_state

_FLAG_COLUMNS = ("pdd", "currently_pdd", "dor")
_SLICE_LENGTH = timedelta(days=7)


def with_reverse_time_window(
    entries: DataFrame, **columns: SlicedWindowFunction
) -> DataFrame:
    """Add window columns over each parcel's distinct entries in reverse chronological order.

    Reversing the order makes both sort keys ascending. Hot parcel codes are sliced by time.
    """
    order_by = [-unix_seconds("status_time"), "status"]
    return with_sliced_window_columns(
        entries,
        ["code"],
        -period_index("status_time", _SLICE_LENGTH),
        order_by,
        **columns,
    )


def milestones(entries: DataFrame, codes: StatusCodes = StatusCodes()) -> DataFrame:
    """Return the times of each parcel's first handover, first delivery and latest entry."""
    return entries.groupBy("code").agg(
        first_status_time(codes.handed_over).alias("handed_over_at"),
        first_status_time(codes.delivered).alias("delivered_at"),
        F.max("status_time").alias("last_time"),
    )


def handed_over_before_delivery() -> Column:
    """Return a predicate on `milestones` rows that matches parcels handed over with no earlier delivery."""
    handover_time = col("handed_over_at")
    delivery_time = col("delivered_at")
    return handover_time.isNotNull() & (
        delivery_time.isNull() | (handover_time <= delivery_time)
    )


def flags_from_history(
    entries: DataFrame, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Build the state table from all entries. Delivery is terminal: later entries never reactivate a parcel."""
    is_handed_over = handed_over_before_delivery()
    is_delivered = col("delivered_at").isNotNull()
    return milestones(entries, codes).select(
        "code",
        format_minute("last_time").alias("status_date"),
        is_handed_over.alias("pdd"),
        (is_handed_over & ~is_delivered).alias("currently_pdd"),
        is_delivered.alias("dor"),
    )


def audit_state(updates: DataFrame, codes: StatusCodes = StatusCodes()) -> DataFrame:
    """Find parcels whose incremental flags differ from their full-history flags. Missing flags count as false."""
    states = {
        "folded": compute_final_state(updates, codes=codes),
        "history": flags_from_history(explode_valid_entries(updates), codes),
    }
    incremental, history = (
        state.select(
            "code", *(col(flag).alias(f"{name}_{flag}") for flag in _FLAG_COLUMNS)
        )
        for name, state in states.items()
    )
    incremental_flags, history_flags = (
        array(*state.columns[1:]) for state in (incremental, history)
    )
    return (
        incremental.join(history, "code", "full")
        .fillna(False)
        .filter(incremental_flags != history_flags)
    )


def compact_histories(entries: DataFrame) -> DataFrame:
    """Return one sorted, deduplicated nested history per parcel, with its entry count.

    Duplicates are removed map-side before the shuffle, so arrays grow no larger than the result.
    """
    reverse_sort_key = make_struct(
        age=-unix_seconds("status_time"), status=col("status")
    )
    statuses = transform(
        sort_array("distinct", asc=False),
        lambda entry: make_struct(
            status=entry.status,
            status_date=format_minute(timestamp_seconds(-entry.age)),
        ),
    )
    return (
        entries.groupBy("code")
        .agg(collect_set(reverse_sort_key).alias("distinct"))
        .select(
            "code", statuses.alias("statuses"), array_size("distinct").alias("entries")
        )
    )


def build_status_timeline(entries: DataFrame) -> DataFrame:
    """Return one row per period in which a parcel's status was unchanged. The last period has a null `valid_to`."""
    status_changes = with_reverse_time_window(
        entries.distinct(), earlier=lead("status")
    ).filter(~col("status").eqNullSafe(col("earlier")))
    periods = with_reverse_time_window(
        status_changes,
        valid_to=lag("status_time"),
        from_end=row_number(),
        count=group_sum(lit(1)),
    )
    period_no = (col("count") - col("from_end") + 1).cast("int")
    return periods.select(
        "code",
        period_no.alias("period_no"),
        "status",
        col("status_time").alias("valid_from"),
        "valid_to",
    )


def find_handovers_after_delivery(
    entries: DataFrame, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Find parcels handed over after their first delivery, with the earliest time and count of those handovers."""
    return (
        pair_status_times(entries, codes.delivered, codes.handed_over)
        .filter(col("other_time") > col("first_time"))
        .groupBy("code", col("first_time").alias("delivered_at"))
        .agg(F.min("other_time").alias("revived_at"), count("*").alias("revivals"))
    )


def collect_status_sets(
    updates: DataFrame, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Collect each parcel's distinct statuses and its last entry by batch, then date. Invalid dates are included."""
    update_summaries = updates.filter(col("code").isNotNull()).select(
        "code",
        make_struct(batch_no=col("batch_no"), entry=last_entry()).alias("last"),
        array_distinct("statuses.status").alias("distinct"),
    )
    return (
        update_summaries.select("code", "last", explode("distinct").alias("status"))
        .groupBy("code")
        .agg(
            sort_array(collect_set("status")).alias("statuses"),
            F.max("last").alias("last"),
        )
        .select(
            "code",
            "statuses",
            exists("statuses", lambda status: status == codes.delivered).alias(
                "ever_dor"
            ),
            col("last.entry.status").alias("last_status"),
            col("last.entry.status_date").alias("last_date"),
        )
    )
