"""Derive a batch's changes to the state table without reading that table.

A change is an upsert, or a delete if `deleted` is true. A null `pdd` or `currently_pdd` leaves the
parcel's existing flag unchanged. A state row is a change that sets every field, so any sequence of
states and changes can be merged into a single change. The rules match `eventfold.parcels.state`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from eventfold.parcels.entries import StatusCodes
from eventfold.parcels.state import select_latest_entries
from eventfold.sources.schemas import PARCEL_STATE_SCHEMA

CHANGE_SCHEMA = f"{PARCEL_STATE_SCHEMA}, deleted boolean"


def batch_to_changes(
    updates: DataFrame, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Return one change per parcel in the batch. Updates with a null code are ignored."""
    entry = col("entry")
    is_deleted = entry.isNull()
    is_handed_over = entry.status == codes.handed_over
    is_delivered = entry.status == codes.delivered
    return select_latest_entries(updates.filter(col("code").isNotNull())).select(
        "code",
        entry.status_date.alias("status_date"),
        when(is_handed_over, True).when(is_deleted, False).alias("pdd"),
        when(is_handed_over, True)
        .when(is_deleted | is_delivered, False)
        .alias("currently_pdd"),
        is_delivered.alias("dor"),
        is_deleted.alias("deleted"),
    )


def state_to_changes(state: DataFrame) -> DataFrame:
    return state.withColumn("deleted", lit(False))


def combine_changes(changes: DataFrame) -> DataFrame:
    """Merge consecutive changes, ordered by `version`, into one upsert or delete per parcel."""

    def get_latest(name: str) -> Column:
        return max_by(name, "version").alias(name)

    def get_latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("version"))).alias(name)

    return changes.groupBy("code").agg(
        get_latest("status_date"),
        get_latest_non_null("pdd"),
        get_latest_non_null("currently_pdd"),
        get_latest("dor"),
        get_latest("deleted"),
    )


def changes_to_state(changes: DataFrame) -> DataFrame:
    """Build the state table by applying one change per parcel to an empty state."""
    return (
        changes.filter(~col("deleted"))
        .drop("deleted")
        .fillna(False, ["pdd", "currently_pdd"])
    )
