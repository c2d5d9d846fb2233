"""Short streaming jobs that read a stored table as is and archive, count, join or aggregate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from eventfold.plans.workspace import (
    create_backlog_job,
    backlog_options,
    stream_table,
    stream_topics,
    subscribe,
    create_work_table,
)
from eventfold.points.matching import PARCEL_TIME, sightings
from eventfold.sources.files import new_work_folder
from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA, POINT_EVENT_SCHEMA
from eventfold.sources.tables import table_bytes, trigger_bytes
from eventfold.streaming.admission import EventTimeOrderedJob
from eventfold.streaming.customers import CustomerSpending
from eventfold.streaming.job import RunOptions
from eventfold.streaming.points import PointParcelJoin, PointTotals
from eventfold.streaming.sinks import Changelog, TableAppender

_STAGING_OVERHEAD_BYTES = 16 << 10


def subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the `readings` topic and return its raw messages."""
    job = TableAppender(
        create_work_table(spark, "readings"), new_work_folder(spark, "subscription")
    )
    return job.drain(subscribe(spark, data_dir, "readings"))


def drained_topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count per sensor topic after the stream has processed all available data."""
    job = create_backlog_job(
        Changelog, spark, data_dir, "reading_messages", mode="update"
    )
    running_counts = job.drain(
        stream_topics(spark, data_dir, "reading_messages").groupBy("topic").count()
    )
    return running_counts.groupBy("topic").agg(F.max("count").alias("messages"))


def appended_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sightings from the parcel stream to a catalog table and read them back."""
    job = TableAppender(
        create_work_table(spark, "sightings"), new_work_folder(spark, "sightings")
    )
    parcel_sightings = sightings(
        stream_table(spark, data_dir, "parcel_events", PARCEL_EVENT_SCHEMA)
    )
    return job.drain(parcel_sightings.select("id", "mpok_id", PARCEL_TIME))


def pairs_of_a_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming interval join on two unordered backlogs, ingested in event-time order so no row is late."""
    feed_schemas = {
        "mpok_events": POINT_EVENT_SCHEMA,
        "parcel_events": PARCEL_EVENT_SCHEMA,
    }
    options = backlog_options(spark, data_dir, *feed_schemas)
    job = PointParcelJoin(
        create_work_table(spark, "pairs"), new_work_folder(spark, "point-join"), options
    )
    # Cap the batch size so an interruption loses at most about a quarter of the work, regardless of backlog size.
    max_batch_bytes = min(
        trigger_bytes(spark),
        table_bytes(spark, data_dir, *feed_schemas) // 4 + _STAGING_OVERHEAD_BYTES,
    )
    return EventTimeOrderedJob(job, max_batch_bytes).drain(
        *(stream_table(spark, data_dir, *feed) for feed in feed_schemas.items())
    )


def spending_on_a_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer spending with a named query that triggers every second until it is stopped."""
    job = create_backlog_job(CustomerSpending, spark, data_dir, "transaction_messages")
    try:
        job.start(subscribe(spark, data_dir, "transactions"))[
            "spending"
        ].processAllAvailable()
    finally:
        job.stop()
    return job.result()


def state_per_partition(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Count service points and sightings per state partition for the given number of partitions."""
    job = PointTotals(
        spark,
        new_work_folder(spark, "point-totals"),
        RunOptions(state_partitions=partitions),
    )
    job.drain(stream_table(spark, data_dir, "parcel_events", PARCEL_EVENT_SCHEMA))
    return (
        job.state()
        .groupBy("partition_id")
        .agg(count("*").alias("points"), F.sum("value.count").alias("sightings"))
    )
