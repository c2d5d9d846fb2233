"""Extract status entries from the nested histories provided by senders.

An update is a parcel's `code` with a `statuses` array of `(status, status_date)`. Histories may be
resent in full, arrive late or contain invalid dates. Strings are always compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    inline,
    posexplode,
    transform,
    when,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.times import parse_minute


@dataclass(frozen=True)
class StatusCodes:
    """Status codes that mark a parcel as handed over, delivered or undeliverable."""

    handed_over: str = "PDD"
    delivered: str = "DOR"
    undeliverable: tuple[str, ...] = ("RET", "LST")


def flatten(updates: DataFrame) -> DataFrame:
    """Explode `statuses` into one row per entry, with the update's other columns and a 0-based `entry_no`.

    Null and empty arrays produce no rows; a null element produces null fields.
    """
    other_columns = [name for name in updates.columns if name != "statuses"]
    return updates.select(
        *other_columns, posexplode("statuses").alias("entry_no", "entry")
    ).select(*other_columns, "entry_no", "entry.status", "entry.status_date")


def last_entry() -> Column:
    """Return an update's last entry by date string, then array position, then status; null if it has no entries."""
    sortable_entries = transform(
        "statuses",
        lambda entry, position: make_struct(
            status_date=entry.status_date, entry_no=position, status=entry.status
        ),
    )
    return array_max(sortable_entries)


def explode_valid_entries(updates: DataFrame) -> DataFrame:
    """Return `code`, `status` and the parsed `status_time` timestamp of each valid entry, keeping duplicates.

    An entry is valid if it has a code, a status and a valid `yyyy-MM-dd HH:mm` date.
    """
    return (
        flatten(updates.select("code", "statuses"))
        .filter(col("code").isNotNull() & col("status").isNotNull())
        # Use a generator so that filtering out invalid dates does not parse the valid ones twice.
        .select(
            "code",
            "status",
            explode(array(parse_minute("status_date"))).alias("status_time"),
        )
        .filter(col("status_time").isNotNull())
    )


def first_status_time(status: str) -> Column:
    """Return an aggregate expression over valid entries for the earliest time of `status`."""
    return F.min(when(col("status") == status, col("status_time")))


def pair_status_times(
    entries: DataFrame, first_status: str, other_status: str
) -> DataFrame:
    """For each parcel with `first_status`, pair its earliest time (`first_time`) with each distinct `other_time`.

    `other_time` is when the parcel had `other_status`; a parcel that never had it produces one row
    with a null `other_time`.
    """
    matching_entries = entries.filter(col("status").isin(first_status, other_status))
    times = make_struct(
        first_time=first_status_time(first_status),
        other_time=first_status_time(other_status),
    )
    # The generator keeps either aggregate from being pruned, so both join branches share one scan and one shuffle.
    distinct_times = (
        matching_entries.groupBy("code", "status_time")
        .agg(array(times).alias("times"))
        .select("code", inline("times"))
    )
    first_times = (
        distinct_times.groupBy("code")
        .agg(F.min("first_time").alias("first_time"))
        .dropna()
    )
    return first_times.join(
        distinct_times.select("code", "other_time").dropna(), "code", "left"
    )
