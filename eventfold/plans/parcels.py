"""Jobs over `parcel_updates` (status histories) and `parcel_states` (the state before those updates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventfold.operators.skew import with_row_index
from eventfold.parcels import chances, delivery, history, model, state, validation
from eventfold.parcels.entries import explode_valid_entries, flatten
from eventfold.parcels.store import ParcelStore, extend_change_feed
from eventfold.session import estimate_partitions
from eventfold.sources.expiry import Retention
from eventfold.sources.exports import export_sorted
from eventfold.sources.files import new_work_folder
from eventfold.sources.tables import read_checked_table, read_table, table_bytes
from eventfold.sources.versions import VersionedFolder, write_next_version


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_updates")


def _read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_states")


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_valid_entries(_read_updates(spark, data_dir))


def _num_buckets(spark: SparkSession, data_dir: str) -> int:
    return estimate_partitions(spark, table_bytes(spark, data_dir, "parcel_updates"))


def parcel_status_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the parcel state table from scratch, writing a snapshot after each batch."""
    store = ParcelStore(spark, new_work_folder(spark, "parcel-replay"))
    return store.replay(_read_updates(spark, data_dir), _num_buckets(spark, data_dir))


def parcel_state_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored state, retaining only the last two versions plus the first, which a reader has pinned."""
    updates = _read_updates(spark, data_dir)
    num_buckets = _num_buckets(spark, data_dir)
    folder = new_work_folder(spark, "parcel-retention")
    store = ParcelStore(
        spark,
        folder,
        initial=_read_states(spark, data_dir),
        retention=Retention(versions=2),
    )
    first_batch_no = updates.agg(F.min("batch_no")).first()[0]
    if first_batch_no is not None:
        store.merge(updates.filter(col("batch_no") == first_batch_no), first_batch_no)
        # The caller reads the result later, so let the hold's lease expire instead of releasing it here.
        store.states.hold(first_batch_no)
        store.replay(updates, num_buckets)
    return store.kept_states()


def parcel_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the stored state as a single batch."""
    initial_states = read_checked_table(spark, data_dir, "parcel_states")
    updates = read_checked_table(spark, data_dir, "parcel_updates")
    return ParcelStore(
        spark, new_work_folder(spark, "parcel-merge"), initial=initial_states
    ).merge(updates)


def parcel_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest flags and whether it was marked delivered after any batch."""
    folder = new_work_folder(spark, "parcel-summary")
    summary = VersionedFolder(spark, f"{folder}/summary")

    # Reading the retained snapshots would cost O(batches * parcels). The replay's entries scale with
    # the number of updates and are already bucketed by code.
    def write_summary(entries: DataFrame) -> None:
        summary.add(
            state.summarize_state_transitions(
                state.state_transitions_from_entries(entries)
            )
        )

    ParcelStore(spark, folder).replay(
        _read_updates(spark, data_dir), _num_buckets(spark, data_dir), write_summary
    )
    return summary.read()


def parcel_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state table's change feed: the inserts, updates and deletes of each batch."""
    return extend_change_feed(
        _read_updates(spark, data_dir),
        _read_states(spark, data_dir),
        new_work_folder(spark, "parcel-changes"),
    )


def parcel_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the flags that each incoming entry would set on its parcel."""
    updates = _read_updates(spark, data_dir)
    initial_states = _read_states(spark, data_dir)
    return state.preview_entries(
        with_row_index(updates),
        initial_states,
        salting=state.plan_code_salting(updates, initial_states),
    )


def parcel_stale_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered parcels in the stored state that have no updates."""
    return state.find_stale_parcels(
        _read_states(spark, data_dir), _read_updates(spark, data_dir)
    )


def parcel_update_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per batch and write the invalid updates with their failure reasons."""
    updates = read_checked_table(spark, data_dir, "parcel_updates")
    return validation.validate_updates(
        updates, new_work_folder(spark, "parcel-validation")
    )


def parcel_status_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct entries to files, globally sorted by parcel, date and status."""
    sort_columns = ["code", "status_date", "status"]
    entries = flatten(_read_updates(spark, data_dir)).select(*sort_columns).distinct()
    return export_sorted(entries, sort_columns, new_work_folder(spark, "parcel-export"))


def parcel_status_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's distinct statuses and its latest entry."""
    return history.collect_status_sets(_read_updates(spark, data_dir))


def parcel_status_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a state table from full histories, treating delivery as a terminal state."""
    return write_next_version(
        history.flags_from_history(_read_entries(spark, data_dir)),
        new_work_folder(spark, "parcel-flags"),
    )


def parcel_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels whose incrementally computed flags differ from those derived from the full history."""
    return history.audit_state(_read_updates(spark, data_dir))


def parcel_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge resent and partial histories into one deduplicated history per parcel."""
    return write_next_version(
        history.compact_histories(_read_entries(spark, data_dir)),
        new_work_folder(spark, "parcel-histories"),
    )


def parcel_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each parcel's status validity intervals for point-in-time lookups."""
    return write_next_version(
        history.build_status_timeline(_read_entries(spark, data_dir)),
        new_work_folder(spark, "parcel-timeline"),
    )


def parcel_resurrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered parcels that were later reported as handed over again."""
    return history.find_handovers_after_delivery(_read_entries(spark, data_dir))


def parcel_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the time from handover to delivery by handover date."""
    return delivery.delivery_times(_read_entries(spark, data_dir))


def parcel_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels handed over, delivered and awaiting delivery on each day."""
    return delivery.daily_backlog(_read_entries(spark, data_dir))


def parcel_delivery_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery from each status."""
    return chances.compute_delivery_probabilities(
        _read_entries(spark, data_dir), new_work_folder(spark, "parcel-chances")
    )


def parcel_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict delivery within 24 hours and score the most recent handovers."""
    return model.run_backtest(
        _read_entries(spark, data_dir), new_work_folder(spark, "parcel-model")
    ).predictions
