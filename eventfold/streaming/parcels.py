"""Streaming jobs for parcel status updates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventfold.functions.times import minutes_between, shifted
from eventfold.parcels.changes import (
    CHANGE_SCHEMA,
    changes_to_state,
    batch_to_changes,
    combine_changes,
    state_to_changes,
)
from eventfold.parcels.entries import StatusCodes, explode_valid_entries
from eventfold.parcels.history import milestones
from eventfold.sources.schemas import (
    HISTORY_SCHEMA,
    PARCEL_STATE_SCHEMA,
    require_schema,
)
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.live_table import upsert_by_key


class ParcelStatus(StreamJob):
    """Incrementally maintain the parcel state table, seeded from `initial`. Each trigger is one batch.

    A trigger writes only its inserts, updates and deletes, so its cost is independent of the table
    size. Triggers are committed atomically. Updates with a null `code` are quarantined.
    """

    name = "parcel_status"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        initial: DataFrame | None = None,
        codes: StatusCodes = StatusCodes(),
    ):
        super().__init__(spark, folder, options)
        self.codes = codes
        self.table = self.live_table(
            "states", CHANGE_SCHEMA, combine_changes, obsolete=col("deleted")
        )
        self.quarantine = self.live_table("quarantine", HISTORY_SCHEMA)
        if initial is not None:
            self.table.start_from(
                state_to_changes(require_schema(initial, PARCEL_STATE_SCHEMA, "state"))
            )

    def outputs(self, updates_df: DataFrame) -> Mapping[str, StreamOutput]:
        return {
            "states": to_batches(
                require_schema(updates_df, HISTORY_SCHEMA, "updates"), self._take
            )
        }

    def result(self) -> DataFrame:
        return changes_to_state(self.table.read())

    def _take(self, updates_df: DataFrame, trigger_id: int) -> None:
        self.quarantine.apply(updates_df.filter(col("code").isNull()), trigger_id)
        self.table.apply(batch_to_changes(updates_df, self.codes), trigger_id)


class OverdueParcels(StreamJob):
    """Track undelivered parcels that were handed over more than `limit` ago.

    The current event time is the latest status date across all parcels, so a parcel can become overdue
    without an update of its own. A delivery removes it from the result, however late the update arrives.
    Each trigger merges and writes history only for the parcels in its batch. Overdue status and waiting
    time are computed on read from the current event time.
    """

    name = "overdue_parcels"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        limit: timedelta = timedelta(hours=48),
        codes: StatusCodes = StatusCodes(),
    ):
        super().__init__(spark, folder, options)
        self.limit, self.codes = limit, codes
        schema = "code string, handed_over_at timestamp, delivered_at timestamp, last_time timestamp"
        self.milestones = self.live_table(
            "milestones", schema, _merge_milestones, lookup_key="code"
        )
        self.clock = self.live_table("clock", "last_time timestamp", _merge_max_time)
        self.waiting = self.live_table(
            "waiting",
            "code string, handed_over_at timestamp, delivered_at timestamp",
            upsert_by_key("code"),
            obsolete=col("delivered_at").isNotNull(),
        )

    def outputs(self, updates_df: DataFrame) -> Mapping[str, StreamOutput]:
        return {"overdue": to_batches(explode_valid_entries(updates_df), self._take)}

    def result(self) -> DataFrame:
        # `clock` is committed first, so it has every version that `waiting` has.
        version = self.waiting.newest()
        max_event_time = self.clock.read(version).scalar()
        is_overdue = col("delivered_at").isNull() & (
            shifted("handed_over_at", self.limit) < max_event_time
        )
        waiting_minutes = minutes_between("handed_over_at", max_event_time).alias(
            "waiting_minutes"
        )
        return (
            self.waiting.read(version)
            .filter(is_overdue)
            .select("code", "handed_over_at", waiting_minutes)
        )

    def _take(self, entries_df: DataFrame, trigger_id: int) -> None:
        self.milestones.apply(milestones(entries_df, self.codes), trigger_id)
        self.clock.apply(
            _merge_max_time(self.milestones.changes.read(trigger_id)), trigger_id
        )
        self.waiting.apply(
            self.milestones.read_touched(trigger_id).filter(
                col("handed_over_at").isNotNull()
            ),
            trigger_id,
        )


def _merge_max_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("last_time").alias("last_time"))


def _merge_milestones(rows: DataFrame) -> DataFrame:
    return rows.groupBy("code").agg(
        F.min("handed_over_at").alias("handed_over_at"),
        F.min("delivered_at").alias("delivered_at"),
        F.max("last_time").alias("last_time"),
    )
