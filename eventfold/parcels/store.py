"""The persisted parcel state table and the batch jobs that update it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventfold.parcels.entries import StatusCodes
from eventfold.parcels.state import (
    apply_batch,
    apply_entries,
    build_change_feed,
    select_latest_entries,
)
from eventfold.session import get_shuffle_partitions
from eventfold.sources.buckets import bucketed_by
from eventfold.sources.expiry import ExpiringFolder, Retention
from eventfold.sources.schemas import (
    HISTORY_SCHEMA,
    PARCEL_STATE_SCHEMA,
    TABLE_SCHEMAS,
    require_schema,
)
from eventfold.sources.tables import empty_table
from eventfold.sources.versions import VersionedFolder
from eventfold.streaming.live_table import LiveTable

_CHANGE_FEED_SCHEMA = "batch_no int, code string, change_kind string, status_date string, pdd boolean, currently_pdd boolean, dor boolean"


class ParcelStore:
    """A folder with a state snapshot per batch in `states`, and updates with a null code in `quarantine`.

    A snapshot's version is the number of the batch that produced it. Each batch reads the latest
    committed snapshot before it and writes a new one, so a run can be interrupted at any point and retried.
    `initial` is the state before the first batch; it is empty by default.

    All snapshots are retained unless a `retention` policy is set, in which case it is applied after every batch.
    `states.hold` protects a snapshot from expiry, and `states.expire` applies a retention policy on demand.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: DataFrame | None = None,
        codes: StatusCodes = StatusCodes(),
        delete_emptied: bool = True,
        retention: Retention | None = None,
    ):
        self.states = ExpiringFolder(spark, f"{folder}/states", PARCEL_STATE_SCHEMA)
        self.quarantine = LiveTable(
            spark, f"{folder}/quarantine", HISTORY_SCHEMA, retention=retention
        )
        self.retention = retention
        self.codes = codes
        self.delete_emptied = delete_emptied
        self._initial = (
            empty_table(spark, PARCEL_STATE_SCHEMA)
            if initial is None
            else require_schema(initial, PARCEL_STATE_SCHEMA, "state")
        )

    def current(self) -> DataFrame:
        """Return the latest committed state."""
        return self._state_before(None)

    def merge(self, updates: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Apply all of `updates` as one batch, by default the next, and return the stored state.

        Idempotent: an already committed batch number is not reapplied. If its snapshot has since expired,
        the latest state is returned instead.
        """
        updates = require_schema(updates, HISTORY_SCHEMA, "updates")
        if batch_no is None:
            latest_version = self.states.newest()
            batch_no = 0 if latest_version is None else latest_version + 1
        if self.states.has_expired(batch_no):
            return self.current()
        if not self.states.has(batch_no):
            self.quarantine.apply(updates.filter(col("code").isNull()), batch_no)
            merged = apply_batch(
                self._state_before(batch_no), updates, self.codes, self.delete_emptied
            )
            self.states.write(merged, batch_no)
            self._expire()
        return self.states.read(batch_no)

    def replay(
        self,
        updates: DataFrame,
        buckets: int | None = None,
        entries_callback: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Apply the batches after the latest committed snapshot in `batch_no` order; return the final state.

        The updates are read and shuffled once, into `buckets` buckets by code (default: one per shuffle
        partition). Snapshots use the same bucketing, so each batch runs as one stage without a shuffle.
        `entries_callback` receives these batches' `select_latest_entries` output while the bucketed data still exists.
        """
        spark = updates.sparkSession
        updates = require_schema(updates, TABLE_SCHEMAS["parcel_updates"], "updates")
        pending_entries = select_latest_entries(
            _filter_after_batch(updates, self.states.newest()), per=["batch_no"]
        )
        with bucketed_by(
            spark, "code", buckets or get_shuffle_partitions(spark)
        ) as layout:
            bucketed_entries = layout.park(pending_entries, partition_by="batch_no")
            batch_numbers = sorted(
                row.batch_no
                for row in bucketed_entries.select("batch_no").distinct().collect()
            )
            if batch_numbers and not self.quarantine.has(batch_numbers[-1]):
                unchecked_updates = _filter_after_batch(
                    updates, self.quarantine.newest()
                )
                self.quarantine.apply(
                    unchecked_updates.filter(col("code").isNull()), batch_numbers[-1]
                )
            state = self.current()
            for batch_no in batch_numbers:
                batch = bucketed_entries.filter(col("batch_no") == batch_no)
                merged = apply_entries(state, batch, self.codes, self.delete_emptied)
                state = layout.save(
                    self.states.writer(merged), self.states.new_path(batch_no)
                )
                self._expire()
            if entries_callback:
                entries_callback(bucketed_entries)
        # A previous run may have stopped after committing its last batch but before expiring old snapshots.
        self._expire()
        return self.current()

    def kept_states(self) -> DataFrame:
        """Return all unexpired snapshots, each with the `batch_no` that produced it."""
        return self.states.read_many().select(
            col("version").cast("int").alias("batch_no"), *self.states.schema.names
        )

    def _expire(self) -> None:
        if self.retention:
            self.states.expire(self.retention)

    def _state_before(self, batch_no: int | None) -> DataFrame:
        version = self.states.newest(below=batch_no)
        return self._initial if version is None else self.states.read(version)


def extend_change_feed(
    updates: DataFrame,
    initial: DataFrame | None,
    folder: str,
    codes: StatusCodes = StatusCodes(),
) -> DataFrame:
    """Append the changes from new batches to the change feed in `folder`, and return the full feed.

    A run writes one version, numbered by its last batch and partitioned by `batch_no`.
    """
    feed = VersionedFolder(updates.sparkSession, folder, _CHANGE_FEED_SCHEMA)
    latest_version = feed.newest()
    last_batch = (
        _filter_after_batch(updates, latest_version).agg(F.max("batch_no")).first()[0]
    )
    if last_batch is not None:
        feed.write(
            _filter_after_batch(
                build_change_feed(updates, initial, codes), latest_version
            ),
            last_batch,
            partition_by=["batch_no"],
        )
    return feed.read_many().select(*feed.schema.names)


def _filter_after_batch(df: DataFrame, batch_no: int | None) -> DataFrame:
    return df if batch_no is None else df.filter(col("batch_no") > batch_no)
