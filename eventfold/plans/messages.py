"""Jobs on the stored topics: `reading_messages`, `customer_messages` and `transaction_messages`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventfold.functions.text import as_text
from eventfold.messages import audit, customers, readings
from eventfold.plans.workspace import (
    create_backlog_job,
    backlog_options,
    stream_topics,
    read_topic,
    subscribe,
    create_work_table,
)
from eventfold.sources.files import new_work_folder
from eventfold.sources.tables import read_table
from eventfold.streaming.archive import TopicArchive, archive_volume
from eventfold.streaming.customers import (
    CurrentCustomers,
    CustomerSpending,
    CustomerTransactions,
)
from eventfold.streaming.ledger import TransactionLedger
from eventfold.streaming.readings import JsonRunningLists, ReadingSessions, RunningLists

MESSAGE_TABLES = ("reading_messages", "customer_messages", "transaction_messages")


def _read_customer_topics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_topic(spark, data_dir, "customers"), read_topic(
        spark, data_dir, "transactions"
    )


def decode_delimited_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store the comma-separated readings, quarantining incomplete records."""
    return readings.store_readings(
        read_topic(spark, data_dir, "readings"), new_work_folder(spark, "readings")
    )


def decode_keyed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store the JSON transactions, quarantining invalid records with a rejection reason."""
    return customers.store_transactions(
        read_topic(spark, data_dir, "transactions"),
        new_work_folder(spark, "transactions"),
    )


def custom_aggregate_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor value statistics using a custom aggregate whose state and result are structs."""
    return readings.sensor_statistics(
        readings.delimited_readings(read_topic(spark, data_dir, "readings"))
    )


def custom_aggregate_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's three largest values and their counts using an aggregate with a custom merge."""
    return readings.peak_values(
        readings.delimited_readings(read_topic(spark, data_dir, "readings"))
    )


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's transaction totals and current name, including deleted and unknown customers."""
    return customers.spend_totals(*_read_customer_topics(spark, data_dir))


def transaction_name_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer's name as of the transaction time."""
    topics = _read_customer_topics(spark, data_dir)
    return customers.join_customer_names_asof(
        *topics, customers.plan_customer_salting(*topics)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate payloads and the next offset to consume for each topic partition."""
    return audit.audit_offsets(
        {name: read_table(spark, data_dir, name) for name in MESSAGE_TABLES}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service points, sensors and customers that account for about 1% or more of their feed's rows."""
    return audit.find_hot_keys(
        {
            "parcel": read_table(spark, data_dir, "parcel_events").select(
                col("mpok_id").cast("string")
            ),
            "reading": read_table(spark, data_dir, "reading_messages").select(
                as_text("msg_key")
            ),
            "transaction": read_table(spark, data_dir, "transaction_messages").select(
                as_text("msg_key")
            ),
        }
    )


def stream_running_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running lists of each sensor's values and epoch seconds from the delimited readings topic."""
    job = create_backlog_job(RunningLists, spark, data_dir, "reading_messages")
    return job.drain(subscribe(spark, data_dir, "readings"))


def stream_json_running_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running lists of each sensor's values and epoch seconds from the JSON readings topic."""
    job = create_backlog_job(JsonRunningLists, spark, data_dir, "reading_messages")
    return job.drain(subscribe(spark, data_dir, "readings-json"))


def stream_reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's readings into sessions that close after more than 10 seconds of inactivity."""
    job = create_backlog_job(ReadingSessions, spark, data_dir, "reading_messages")
    return job.drain(subscribe(spark, data_dir, "readings"))


def stream_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and customer streams on the message key, with no time bound."""
    options = backlog_options(
        spark, data_dir, "customer_messages", "transaction_messages"
    )
    table = create_work_table(spark, "customer_transactions")
    work_dir = new_work_folder(spark, "customer-transactions")
    streams = (
        subscribe(spark, data_dir, topic) for topic in ("customers", "transactions")
    )
    return CustomerTransactions(table, work_dir, options).drain(*streams)


def stream_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running spending metrics per customer, using an aggregate shared with batch queries."""
    job = create_backlog_job(CustomerSpending, spark, data_dir, "transaction_messages")
    return job.drain(subscribe(spark, data_dir, "transactions"))


def stream_transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's daily ledger and balance, deduplicating retried payments."""
    job = create_backlog_job(TransactionLedger, spark, data_dir, "transaction_messages")
    return job.drain(subscribe(spark, data_dir, "transactions"))


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current customers by applying upserts and deletes."""
    job = create_backlog_job(CurrentCustomers, spark, data_dir, "customer_messages")
    return job.drain(subscribe(spark, data_dir, "customers"))


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topics into one raw archive table and report its volume per topic and day."""
    job = TopicArchive(
        create_work_table(spark, "message_archive"), new_work_folder(spark, "archive")
    )
    return archive_volume(
        job.drain(*(stream_topics(spark, data_dir, table) for table in MESSAGE_TABLES))
    )
