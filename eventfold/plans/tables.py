"""Jobs that publish `parcel_events` and `mpok_events` as catalog tables and then modify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.plans.workspace import create_work_table
from eventfold.points.loading import (
    count_events_per_day,
    load_deliveries,
    with_event_date,
)
from eventfold.sources.files import new_work_folder
from eventfold.sources.published import PublishedTable
from eventfold.sources.tables import read_table


def table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parcel events as a table partitioned by UTC date and read it back by name."""
    events = with_event_date(read_table(spark, data_dir, "parcel_events"))
    table = PublishedTable(create_work_table(spark, "parcel_events"))
    return table.publish(
        events, partition_by=["event_date"], properties={"source": "parcel_events"}
    )


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service-point events, then replace the table with a deduplicated version without `batch_no`."""
    table = PublishedTable(create_work_table(spark, "mpok_events"), keep=0)
    table.publish(read_table(spark, data_dir, "mpok_events"))
    return table.rebuild(
        lambda events: events.drop("batch_no")
        .withColumnRenamed("aggregate_id", "mpok_id")
        .distinct()
    )


def table_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parcel events, then rename, drop and re-add columns without rewriting data files."""
    table = PublishedTable(create_work_table(spark, "parcel_events"))
    table.publish(
        with_event_date(read_table(spark, data_dir, "parcel_events")),
        partition_by=["event_date"],
    )
    table.rename_column("id", "parcel_id")
    table.rename_column("event_date", "seen_on")
    table.drop_column("batch_no")
    table.add_columns("batch_no string")
    return table.read()


def table_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch's new parcel events into a date-partitioned table and count them per day."""
    events = read_table(spark, data_dir, "parcel_events")
    return count_events_per_day(
        load_deliveries(
            events,
            create_work_table(spark, "parcel_events"),
            new_work_folder(spark, "timeless-events"),
        )
    )
