"""Helpers for the built-in jobs: reading topics, creating work tables and sizing streams."""

from __future__ import annotations

import posixpath
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from eventfold.sources.catalog import Namespace, Table
from eventfold.sources.files import new_work_folder
from eventfold.sources.tables import (
    read_table,
    stream_files,
    table_bytes,
    table_path,
    trigger_bytes,
)
from eventfold.sources.topics import filter_by_topic, subscribe_files
from eventfold.streaming.job import RunOptions, StreamJob

Job = TypeVar("Job", bound=StreamJob)

_TABLE_BY_TOPIC = {
    "readings": "reading_messages",
    "readings-json": "reading_messages",
    "heartbeats": "reading_messages",
    "customers": "customer_messages",
    "transactions": "transaction_messages",
}


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return filter_by_topic(read_table(spark, data_dir, _TABLE_BY_TOPIC[topic]), topic)


def stream_topics(
    spark: SparkSession, data_dir: str, table: str, *topics: str
) -> DataFrame:
    """Read a message table as a stream, limiting bytes per trigger to the cluster's capacity."""
    return subscribe_files(
        spark,
        table_path(data_dir, table),
        *topics,
        max_bytes_per_trigger=trigger_bytes(spark),
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    """Read any table as a stream, with the same per-trigger limit as `stream_topics`."""
    return stream_files(
        spark,
        table_path(data_dir, table),
        schema,
        max_bytes_per_trigger=trigger_bytes(spark),
    )


def subscribe(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_topics(spark, data_dir, _TABLE_BY_TOPIC[topic], topic)


def create_work_table(spark: SparkSession, name: str) -> Table:
    """Return a table in a new namespace under the shared folder."""
    location = new_work_folder(spark, "eventfold")
    return Namespace(
        spark, posixpath.basename(location).replace("-", "_"), location
    ).table(name)


def backlog_options(spark: SparkSession, data_dir: str, *tables: str) -> RunOptions:
    """Return run options for a stream that processes the given tables and then stops."""
    return RunOptions.for_backlog(spark, table_bytes(spark, data_dir, *tables))


def create_backlog_job(
    job_class: type[Job],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    **job_kwargs: object,
) -> Job:
    """Create a job in a new subfolder of the shared folder, sized to process the given tables and then stop."""
    return job_class(
        spark,
        new_work_folder(spark, job_class.name),
        backlog_options(spark, data_dir, *tables),
        **job_kwargs,
    )
