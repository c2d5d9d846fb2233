"""Retention and small-file compaction for a message archive.

The archive is a managed table of messages with their `source_table`, partitioned by `topic` and
`broker_date`. All changes go through the catalog, and concurrent writers are not supported.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from eventfold.functions.times import utc_date
from eventfold.messages.customers import MESSAGE_ORDER
from eventfold.operators.keyed import join_null_safe, latest_per_key, union_all
from eventfold.operators.skew import broadcast_if_small
from eventfold.sources.catalog import Table
from eventfold.sources.files import scratch_folder
from eventfold.sources.schemas import MESSAGE_SCHEMA, SchemaError, require_schema
from eventfold.sources.versions import write_next_version

PARTITION_COLUMNS = ["topic", "broker_date"]
_MESSAGE_ID_COLUMNS = ["source_table", "topic", "partition_no", "msg_offset"]

_PartitionKey = tuple[str, date]


def append_messages(table: Table, messages: DataFrame) -> None:
    """Append messages, which must have a `source_table` column, creating the archive table if needed."""
    dated_messages = messages.withColumn("broker_date", utc_date("broker_ts"))
    table.create(dated_messages.schema, PARTITION_COLUMNS)
    table.append(dated_messages)


def maintain_archive(
    table: Table,
    retention_days: int = 7,
    keyed_sources: Collection[str] = ("customer_messages",),
    target_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Expire messages dated more than `retention_days` before the latest date, compact files and return the table.

    For `keyed_sources`, the latest message per topic and key is retained regardless of age, unless it is a
    tombstone. A partition is rewritten only if it loses messages or has at least twice the files it needs
    at `target_file_bytes` each. The rows that determine its new content are first backed up to the table
    `<name>__saved`, so a run interrupted at any point is completed by the next one.
    """
    if retention_days < 0:
        raise ValueError("The retention cannot be negative")
    require_schema(table.read(), f"source_table string, {MESSAGE_SCHEMA}", table.name)
    if table.partition_columns() != PARTITION_COLUMNS:
        raise SchemaError(
            f"{table.name} must be partitioned by {' and '.join(PARTITION_COLUMNS)}"
        )
    if not table.is_managed():
        raise ValueError(
            f"{table.name} is external, so the catalog would leave its expired files in place"
        )
    backup = table.sibling("saved")
    _restore_from_backup(table, backup)

    archive = table.read()
    partition_stats = {
        (row.topic, row.broker_date): row
        for row in _partition_sizes(archive).collect()
        if row.broker_date
    }
    if not partition_stats:
        return archive
    cutoff_date = max(day for _, day in partition_stats) - timedelta(
        days=retention_days
    )
    is_expired = col("broker_date") < lit(cutoff_date)

    with scratch_folder(table.spark, "last-messages") as scratch_dir:
        keyed_messages = archive.filter(
            col("source_table").isin(*keyed_sources) & col("msg_key").isNotNull()
        )
        latest_messages = latest_per_key(
            keyed_messages, ["source_table", "topic", "msg_key"], MESSAGE_ORDER
        )
        latest_messages = write_next_version(
            latest_messages.filter(is_expired), scratch_dir
        )
        retained_counts_df = (
            latest_messages.dropna(subset="msg_value")
            .groupBy(*PARTITION_COLUMNS)
            .count()
        )
        retained_counts = {
            (topic, day): count for topic, day, count in retained_counts_df.collect()
        }
        file_counts = {}
        for partition, stats in partition_stats.items():
            num_retained = (
                retained_counts.get(partition, 0)
                if stats.broker_date < cutoff_date
                else stats.messages
            )
            num_files = math.ceil(
                stats.bytes * num_retained / stats.messages / target_file_bytes
            )
            if num_retained < stats.messages or stats.files >= 2 * num_files:
                file_counts[partition] = num_files
        if not file_counts:
            return archive
        # Back up tombstones too: without them, an interrupted run could restore a deleted key's older value.
        backup.create_from(
            union_all(archive.filter(~is_expired), latest_messages).filter(
                _partition_filter(file_counts)
            )
        )

    _rewrite_partitions(
        table,
        backup.read().filter(~is_expired | col("msg_value").isNotNull()),
        file_counts,
    )
    table.drop_partitions(
        [
            dict(zip(PARTITION_COLUMNS, partition))
            for partition, num_files in file_counts.items()
            if not num_files
        ]
    )
    backup.drop()
    return table.read()


def _restore_from_backup(table: Table, backup: Table) -> None:
    """Restore the backed-up messages that an interrupted run removed from the table."""
    backup.sibling("staging").drop()
    if backup.exists():
        partitions = backup.read().select(*PARTITION_COLUMNS).distinct().collect()
        table.append(
            join_null_safe(
                backup.read(),
                table.read().filter(_partition_filter(partitions)),
                _MESSAGE_ID_COLUMNS,
                "left_anti",
            )
        )
        backup.drop()


def _partition_sizes(archive: DataFrame) -> DataFrame:
    """Return each partition's message count, file count and size in bytes without reading any data columns."""
    return (
        archive.groupBy(
            *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
        )
        .count()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def _partition_filter(partitions: Iterable[_PartitionKey]) -> Column:
    days_by_topic: dict[str, list[date]] = {}
    for topic, day in partitions:
        days_by_topic.setdefault(topic, []).append(day)
    predicates = (
        col("topic").eqNullSafe(topic) & col("broker_date").isin(days_by_topic[topic])
        for topic in days_by_topic
    )
    return reduce(or_, predicates, lit(False))


def _rewrite_partitions(
    table: Table, retained_df: DataFrame, file_counts: dict[_PartitionKey, int]
) -> None:
    """Rewrite each non-empty partition with its target file count, spreading large partitions across tasks."""
    plan_rows = [
        (*partition, num_files)
        for partition, num_files in file_counts.items()
        if num_files
    ]
    if plan_rows:
        plan_df = broadcast_if_small(
            table.spark.createDataFrame(
                plan_rows, "topic string, broker_date date, _files int"
            )
        )
        file_index = pmod(xxhash64(*_MESSAGE_ID_COLUMNS), col("_files"))
        repartitioned = join_null_safe(
            retained_df, plan_df, PARTITION_COLUMNS
        ).repartition(sum(file_counts.values()), *PARTITION_COLUMNS, file_index)
        table.replace_partitions(
            repartitioned.drop("_files").sortWithinPartitions(
                *PARTITION_COLUMNS, *MESSAGE_ORDER
            )
        )
