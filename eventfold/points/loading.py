"""Load batches of parcel events into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventfold.functions.times import utc_date
from eventfold.points.matching import PARCEL_COLUMNS, PARCEL_TIME
from eventfold.sources.catalog import Table
from eventfold.sources.tables import split_by_batch
from eventfold.sources.versions import VersionedFolder


def with_event_date(parcel_events: DataFrame) -> DataFrame:
    return parcel_events.withColumn("event_date", utc_date(PARCEL_TIME))


def load_deliveries(
    parcel_events: DataFrame, table: Table, quarantine_path: str
) -> DataFrame:
    """Insert each batch's new events in `batch_no` order, and return the table.

    Each event is stored once, with its first `batch_no`, in its event date's partition however late
    it arrives. Events with a null timestamp are quarantined, and reruns do not add them again. The
    load is append-only and idempotent, so it is safe to reload a batch or retry an interrupted run.
    """
    events = with_event_date(parcel_events.select(*PARCEL_COLUMNS, "batch_no"))
    table.create(events.schema, partition_by=["event_date"])
    table.adopt_partitions()

    null_time_events = events.filter(col(PARCEL_TIME).isNull()).drop("event_date")
    quarantine = VersionedFolder(table.spark, quarantine_path, null_time_events.schema)
    quarantine.add(
        null_time_events.exceptAll(quarantine.read_many().drop("version"))
        if quarantine.versions()
        else null_time_events
    )

    with split_by_batch(
        events.filter(col(PARCEL_TIME).isNotNull()).distinct()
    ) as batches:
        for batch in batches.values():
            table.insert_new(batch, PARCEL_COLUMNS, day="event_date")
    return table.read()


def count_events_per_day(loaded_events: DataFrame) -> DataFrame:
    """Return the event count and the first and last contributing batch for each event date."""
    return loaded_events.groupBy("event_date").agg(
        count("*").alias("events"),
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
    )
