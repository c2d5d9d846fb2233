"""Streaming sources for topic messages, backed by Kafka or by files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.sources.tables import stream_files

# Maps Spark's Kafka source columns to their names in the message schema.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "broker_ts",
    "timestampType": "timestamp_type",
}


def kafka_options(
    servers: str, *topics: str, max_messages_per_trigger: int | None = None
) -> dict[str, str]:
    """Build Kafka reader options that start at the earliest offsets. Checkpointed offsets take precedence."""
    if not topics:
        raise ValueError("Name at least one topic")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    if max_messages_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_messages_per_trigger)
    return options


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return kafka_df.select(
        *(col(name).alias(alias) for name, alias in _KAFKA_COLUMNS.items())
    )


def subscribe_kafka(
    spark: SparkSession,
    servers: str,
    *topics: str,
    max_messages_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics. Spark's Kafka connector must be on the classpath."""
    options = kafka_options(
        servers, *topics, max_messages_per_trigger=max_messages_per_trigger
    )
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def subscribe_files(
    spark: SparkSession,
    path: str,
    *topics: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream messages from Parquet files for the given topics, or for all topics if none are given."""
    messages = stream_files(
        spark, path, MESSAGE_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger
    )
    return filter_by_topic(messages, *topics) if topics else messages


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(col("topic").isin(*topics))
