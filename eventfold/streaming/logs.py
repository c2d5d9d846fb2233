"""Incrementally ingest event logs as files are created and appended to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    when,
)

from eventfold.eventlog.events import is_kind, parse_lines
from eventfold.eventlog.kinds import APP_END, JOB_END, JOB_START, TASK_END
from eventfold.functions.columns import bitset_mask, bitset_word_index, any_true
from eventfold.sources import log_offsets
from eventfold.sources.files import scratch_folder
from eventfold.sources.log_folders import (
    FILE_KEY,
    LOG_FILE_PATTERN,
    file_sort_key,
    list_log_folders,
    read_ranges,
)
from eventfold.sources.versions import write_next_version
from eventfold.streaming.job import (
    StreamOutput,
    PollingJob,
    RunOptions,
    StreamJob,
    to_batches,
)
from eventfold.streaming.live_table import upsert_by_key

_ID_SETS = {"started": JOB_START, "ended": JOB_END, "tasks": TASK_END}


class LogProgress(StreamJob):
    """Track each application's progress from a stream of log lines that may arrive out of order.

    Job and task IDs seen so far are stored as bitmaps, 64 bits per row. This makes updates idempotent,
    keeps state small, and distributes a very large log across many tasks. Each trigger recomputes
    counts only for the affected logs. Malformed lines are quarantined.
    """

    name = "log_progress"

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = RunOptions()
    ):
        super().__init__(spark, folder, options)
        self.seen = self.live_table(
            "seen",
            "log_dir string, word bigint, started bigint, ended bigint, tasks bigint, finished boolean",
            _merge_bitmaps,
            lookup_key="log_dir",
        )
        self.progress = self.live_table(
            "progress",
            "log_dir string, jobs_started bigint, jobs_open bigint, tasks_ended bigint, finished boolean",
            upsert_by_key("log_dir"),
        )
        self.quarantine = self.live_table(
            "quarantine", "log_dir string, file_name string, line string"
        )

    def outputs(self, lines: DataFrame) -> Mapping[str, StreamOutput]:
        return {"progress": to_batches(lines, self.take)}

    def result(self) -> DataFrame:
        return self.progress.read()

    def take(self, lines: DataFrame, trigger_id: int) -> None:
        bitmasks_df = _marks(lines).persist()
        is_malformed = col("line").isNotNull()
        try:
            self.quarantine.apply(bitmasks_df.filter(is_malformed), trigger_id)
            self.seen.apply(
                _merge_bitmaps(bitmasks_df.filter(~is_malformed)), trigger_id
            )
        finally:
            bitmasks_df.unpersist()
        self.progress.apply(
            _summarize_progress(self.seen.read_touched(trigger_id)), trigger_id
        )


class LogTail(PollingJob):
    """Tail the log directories under `root`, appending each line once to `lines` and updating `LogProgress`.

    The `readings` table tracks per-file offsets, so each trigger reads only new data from new or active
    files. Partially written lines are deferred, and an active file is not read again after it is renamed
    or compressed into an archive. Each trigger reads at most `max_files` files and leaves the rest for
    the next one. The job has no input streams.
    """

    name = "log_tail"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        *,
        root: str,
        pattern: str = LOG_FILE_PATTERN,
        max_files: int = 10_000,
    ):
        if max_files < 1:
            raise ValueError("A trigger must take at least one file")
        super().__init__(spark, folder, options)
        self.root = root
        self.pattern = pattern
        self.max_files = max_files
        self.applications = LogProgress(spark, folder, options)
        self.lines = self.live_table(
            "lines",
            "log_dir string, file_name string, block long, within long, line string",
        )
        self.readings = self.live_table(
            "readings",
            log_offsets.FILE_OFFSET_SCHEMA,
            upsert_by_key(*log_offsets.FILE_OFFSET_KEY),
        )

    def result(self) -> DataFrame:
        return self.applications.result()

    def catch_up(self) -> None:
        last_trigger_id = self.lines.newest()
        if last_trigger_id is not None and not self.readings.has(last_trigger_id):
            self._complete(last_trigger_id)
        trigger_id = 0 if last_trigger_id is None else last_trigger_id + 1
        with scratch_folder(self.spark, "log-tail") as temp_dir:
            listing_df = list_log_folders(
                self.spark, self.root, f"{temp_dir}/listing", self.pattern
            )
            files_df = listing_df.filter(col("file_name").isNotNull())
            while True:
                offsets_df = self.readings.read()
                changed_df = log_offsets.find_changed_files(
                    files_df, offsets_df
                ).orderBy("modified", "log_dir", file_sort_key())
                pending_df = write_next_version(
                    changed_df.limit(self.max_files), f"{temp_dir}/due"
                )
                if pending_df.isEmpty():
                    return
                plan_df = write_next_version(
                    log_offsets.plan_read_steps(
                        pending_df, files_df, offsets_df, self.root, trigger_id
                    ),
                    f"{temp_dir}/steps",
                )
                self._read(plan_df, trigger_id, temp_dir)
                self._complete(trigger_id)
                trigger_id += 1

    def _read(self, plan_df: DataFrame, trigger_id: int, temp_dir: str) -> None:
        """Ingest a trigger's lines. Offsets are staged before the commit so any later run can finish the trigger."""
        changes = self.lines.changes
        changes.write(
            read_ranges(log_offsets.get_read_ranges(plan_df), self.root), trigger_id
        )
        failed_df = (
            changes.read(trigger_id).filter(col("line").isNull()).select(*FILE_KEY)
        )
        if failed_df.isEmpty():
            failed_df = failed_df.limit(0)
        else:
            # These files were rotated after planning. Their archives will be read from the previous offsets.
            failed_df = write_next_version(failed_df, f"{temp_dir}/failed")
            changes.write(
                write_next_version(
                    changes.read(trigger_id).join(failed_df, FILE_KEY, "left_anti"),
                    f"{temp_dir}/lines",
                ),
                trigger_id,
            )
        self.readings.changes.write(
            log_offsets.get_updated_offsets(plan_df, failed_df), trigger_id
        )
        self.lines.commit(trigger_id)

    def _complete(self, trigger_id: int) -> None:
        self.applications.take(self.lines.changes.read(trigger_id), trigger_id)
        self.readings.commit(trigger_id)


def _marks(lines: DataFrame) -> DataFrame:
    """Encode each line's job or task ID as a bitmask, keeping the raw text only for malformed lines."""
    event_id = coalesce(
        *(
            when(is_kind(kind), kind.fields[kind.ids[0]].read("event"))
            for kind in _ID_SETS.values()
        )
    )
    return (
        parse_lines(lines, *(kind.only() for kind in _ID_SETS.values()))
        .withColumn("event_id", event_id)
        .select(
            "log_dir",
            "file_name",
            when(col("event_kind").isNull(), col("line")).alias("line"),
            coalesce(bitset_word_index("event_id"), lit(0)).alias("word"),
            *(
                _coalesce_zero(when(is_kind(kind), bitset_mask("event_id"))).alias(name)
                for name, kind in _ID_SETS.items()
            ),
            is_kind(APP_END).alias("finished"),
        )
    )


def _summarize_progress(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy("log_dir").agg(
        F.sum(bit_count("started")).alias("jobs_started"),
        F.sum(bit_count(col("started").bitwiseAND(bitwise_not("ended")))).alias(
            "jobs_open"
        ),
        F.sum(bit_count("tasks")).alias("tasks_ended"),
        any_true("finished").alias("finished"),
    )


def _coalesce_zero(bitmask: Column) -> Column:
    return coalesce(bitmask, lit(0).cast("bigint"))


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("log_dir", "word").agg(
        *(bit_or(name).alias(name) for name in _ID_SETS),
        any_true("finished").alias("finished"),
    )
