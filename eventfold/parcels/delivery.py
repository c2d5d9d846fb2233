"""Delivery time and backlog metrics computed from valid status entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from eventfold.functions.columns import sum_or_zero
from eventfold.functions.times import minutes_between, utc_date
from eventfold.operators.quantiles import quantile, ranked_histogram
from eventfold.parcels.entries import StatusCodes, pair_status_times
from eventfold.parcels.history import handed_over_before_delivery, milestones


def get_first_handovers(
    entries: DataFrame, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Return each parcel's first handover and its first delivery at or after that time, if any."""
    delivery_time = when(col("other_time") >= col("first_time"), col("other_time"))
    return (
        pair_status_times(entries, codes.handed_over, codes.delivered)
        .groupBy("code", col("first_time").alias("handed_over_at"))
        .agg(F.min(delivery_time).alias("delivered_at"))
    )


def delivery_times(entries: DataFrame, codes: StatusCodes = StatusCodes()) -> DataFrame:
    """Compute parcel and delivery counts per handover date, with the mean and exact percentiles of delivery minutes."""
    durations = get_first_handovers(entries, codes).select(
        utc_date("handed_over_at").alias("handover_date"),
        minutes_between("handed_over_at", "delivered_at").alias("minutes"),
    )
    delivered_count = sum_or_zero(when(col("minutes").isNotNull(), col("occurrences")))
    return (
        ranked_histogram(durations, ["handover_date"], "minutes")
        .groupBy("handover_date")
        .agg(
            F.sum("occurrences").alias("parcels"),
            delivered_count.alias("delivered"),
            try_divide(
                F.sum(col("minutes") * col("occurrences")), delivered_count
            ).alias("mean_minutes"),
            quantile("minutes", 0.5).alias("p50_minutes"),
            quantile("minutes", 0.9).alias("p90_minutes"),
        )
    )


def daily_backlog(entries: DataFrame, codes: StatusCodes = StatusCodes()) -> DataFrame:
    """Compute daily handovers, deliveries and end-of-day backlog, including days with no activity.

    A parcel enters the backlog at its first handover and leaves permanently at its first delivery.
    The running total is computed over one row per day.
    """
    backlog_events = array(
        struct(utc_date("handed_over_at").alias("day"), lit(True).alias("enters")),
        struct(utc_date("delivered_at").alias("day"), lit(False).alias("enters")),
    )
    daily_counts = (
        milestones(entries, codes)
        .filter(handed_over_before_delivery())
        .select(inline(backlog_events))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            count_if("enters").alias("entered"),
            count_if(~col("enters")).alias("delivered"),
        )
    )
    day_window = Window.orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "waiting": F.sum(col("entered") - col("delivered")).over(day_window),
            "days": coalesce(datediff(lead("day").over(day_window), "day"), lit(1)),
        }
    )
    is_active_day = col("days_on") == 0
    return running_totals.withColumn(
        "days_on", explode(sequence(lit(0), col("days") - 1))
    ).select(
        date_add("day", "days_on").alias("backlog_date"),
        *(
            when(is_active_day, col(name)).otherwise(0).alias(name)
            for name in ("entered", "delivered")
        ),
        "waiting",
    )
