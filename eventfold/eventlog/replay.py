"""Replay application logs into typed event tables, preserving the order within each log.

Replay of a log stops at its first malformed line (the stop position). This is tolerated on the
last line, which the writer may have left incomplete, and is an error anywhere else. A file that
cannot be read to the end is also an error. Before the stop position, lines with unknown event
kinds or unknown properties are quarantined. A failure in one log never affects another.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, lit, when

from eventfold.eventlog.events import is_log_file, log_position
from eventfold.eventlog.kinds import EventKind
from eventfold.eventlog.screening import UNKNOWN_EVENT, UNKNOWN_PROPERTY
from eventfold.eventlog.sections import (
    LINE_LOCATION_COLUMNS,
    QUARANTINE,
    assign_sections,
    select_typed_table,
)
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import broadcast_if_small
from eventfold.sources.log_folders import LOG_FILE_PATTERN, scan_log_folders
from eventfold.sources.versions import VersionedFolder, write_next_version

logger = logging.getLogger(__name__)

_AFTER_STOP = "after_stop"
_FILE_KEY = ["log_dir", "file_name"]


class ReplayError(RuntimeError):
    """Raised when a folder has no log or a log is corrupt before its last line."""


@dataclass(frozen=True)
class ReplayResult:
    """The persisted results of a replay.

    summary: each folder's `outcome` (complete, truncated, failed or no_logs), counts and stop position.
    unknown: each unknown event kind and property, once per log.
    lines:   the lines up to each log's stop position, partitioned by `section` (event table or quarantine).
    skipped: the lines after a stop position. These are read lazily from the input rather than persisted.
    """

    summary: DataFrame
    unknown: DataFrame
    lines: DataFrame
    skipped: DataFrame

    def events(self, kind: EventKind) -> DataFrame:
        """Return the replayed events of one kind. Sort by `position` to restore log order."""
        return _select_events(self.lines, kind)

    def quarantine(self) -> DataFrame:
        """Return the lines that were not replayed, with the reason in `fault`."""
        quarantined = self.lines.filter(col("section") == QUARANTINE).select(
            *LINE_LOCATION_COLUMNS, "fault", "line"
        )
        return union_all(
            quarantined,
            self.skipped.select(
                *LINE_LOCATION_COLUMNS, lit(_AFTER_STOP).alias("fault"), "line"
            ),
        )

    def errors(self) -> DataFrame:
        """Return the summary rows for failed logs and for folders without logs."""
        return self.summary.filter(col("outcome").isin("failed", "no_logs"))

    def raise_for_errors(self) -> None:
        error_count = self.errors().count()
        if error_count:
            first_error = self.errors().orderBy("log_dir").first()
            raise ReplayError(
                f"{error_count} folders could not be replayed, such as {first_error.log_dir} ({first_error.outcome})"
            )


def replay_folders(
    spark: SparkSession,
    root: str,
    output_dir: str,
    known_kinds: DataFrame | None = None,
    pattern: str = LOG_FILE_PATTERN,
) -> ReplayResult:
    """Replay the log folders under `root` into `output_dir`.

    `known_kinds` lists the event kinds and properties to accept. By default, all built-in Spark
    event kinds are accepted with any properties.
    """
    scan = scan_log_folders(spark, root, f"{output_dir}/source", pattern)
    return _replay_lines(
        scan.lines.drop("seq_no"),
        scan.folders_without_logs,
        output_dir,
        known_kinds,
        scan.unreadable,
    )


def replay_table(
    folder_lines: DataFrame, output_dir: str, known_kinds: DataFrame | None = None
) -> ReplayResult:
    """Replay a table of lines from log folders into `output_dir`. It may include lines from non-log files."""
    other_folders = folder_lines.filter(~is_log_file()).select("log_dir")
    return _replay_lines(
        folder_lines.filter(is_log_file()), other_folders, output_dir, known_kinds
    )


def read_replayed_events(
    spark: SparkSession, output_dir: str, kind: EventKind
) -> DataFrame:
    """Read the events of one kind from the latest complete replay in `output_dir`, like `ReplayResult.events`.

    Use this instead of reading the `decoded` folder, which also contains events after a log's stop position.
    """
    decoded_versions, stop_versions = (
        VersionedFolder(spark, f"{output_dir}/{name}") for name in ("decoded", "stops")
    )
    version = stop_versions.newest()
    if version is None:
        raise FileNotFoundError(f"No complete replay in {output_dir}")
    return _select_events(
        _truncate_at_stop_positions(
            decoded_versions.read(version),
            broadcast_if_small(stop_versions.read(version)),
        ),
        kind,
    )


def _replay_lines(
    lines: DataFrame,
    other_folders: DataFrame,
    output_dir: str,
    known_kinds: DataFrame | None,
    unreadable_files: DataFrame | None = None,
) -> ReplayResult:
    """Replay log lines, reporting any of `other_folders` that have no log lines as `no_logs`.

    Each line is parsed once and written without a shuffle; stop positions are derived from that output.
    Order is determined by comparing positions, so no log is ever sorted or collected into a single task.
    """
    decoded_versions = VersionedFolder(lines.sparkSession, f"{output_dir}/decoded")
    decoded = decoded_versions.add(
        assign_sections(lines, known_kinds), partition_by=["section"]
    )
    version = decoded_versions.newest()
    file_stats = write_next_version(
        _files(decoded, unreadable_files), f"{output_dir}/files"
    )
    log_bounds = _compute_log_bounds(file_stats)

    # Join stop positions per file, so a very large log is not a hot key even without a broadcast.
    failed_logs = log_bounds.filter(col("stop") < col("last")).select("log_dir", "stop")
    file_stops = (
        file_stats.join(failed_logs, "log_dir")
        .filter(log_position() > col("stop"))
        .select(*_FILE_KEY, "stop")
    )
    # Reuse the version of the decoded lines, so both stay in sync even after an interrupted run.
    stop_versions = VersionedFolder(lines.sparkSession, f"{output_dir}/stops")
    stop_versions.write(file_stops, version)
    stop_positions = broadcast_if_small(stop_versions.read(version))
    processed_lines = _truncate_at_stop_positions(decoded, stop_positions)

    result = ReplayResult(
        summary=write_next_version(
            _build_summary(processed_lines, log_bounds, other_folders),
            f"{output_dir}/summary",
        ),
        unknown=write_next_version(
            _summarize_unknowns(processed_lines), f"{output_dir}/unknown"
        ),
        lines=processed_lines,
        skipped=lines.withColumn("position", log_position())
        .join(stop_positions, _FILE_KEY)
        .filter("position > stop")
        .drop("stop"),
    )
    error_count = result.errors().count()
    if error_count:
        logger.error(
            "%d folders have a damaged log or none; see %s/summary",
            error_count,
            output_dir,
        )
    return result


def _truncate_at_stop_positions(
    decoded: DataFrame, stop_positions: DataFrame
) -> DataFrame:
    return (
        decoded.join(stop_positions, _FILE_KEY, "left")
        .filter("stop IS NULL OR position <= stop")
        .drop("stop")
    )


def _select_events(lines: DataFrame, kind: EventKind) -> DataFrame:
    return (
        select_typed_table(lines, kind.table)
        .filter(col("event_kind") == kind.name)
        .drop("event_kind")
    )


def _files(decoded: DataFrame, unreadable_files: DataFrame | None) -> DataFrame:
    """Return each file's last line number (`line_no`) and first malformed line number (`malformed_at`)."""
    malformed_at = when(col("event_kind").isNull(), col("line_no")).alias(
        "malformed_at"
    )
    line_locations = decoded.select(*_FILE_KEY, malformed_at, "line_no")
    if unreadable_files is not None:
        # Treat a read failure as a malformed line with one more line after it, so the log counts as failed.
        read_failures = unreadable_files.select(
            "log_dir", "file_name", "line_no", col("line_no") + 1
        )
        line_locations = line_locations.union(read_failures)
    per_file = line_locations.groupBy("log_dir", "file_name")
    return per_file.agg(
        F.min("malformed_at").alias("malformed_at"), F.max("line_no").alias("line_no")
    )


def _compute_log_bounds(file_stats: DataFrame) -> DataFrame:
    stop_position = when(
        col("malformed_at").isNotNull(),
        log_position().withField("line_no", col("malformed_at")),
    )
    return file_stats.groupBy("log_dir").agg(
        F.min(stop_position).alias("stop"), F.max(log_position()).alias("last")
    )


def _build_summary(
    processed_lines: DataFrame, log_bounds: DataFrame, other_folders: DataFrame
) -> DataFrame:
    fault = col("fault")
    stop_position = col("stop")
    folders = union_all(other_folders, log_bounds.select("log_dir"))
    counts = (
        union_all(
            processed_lines.select("log_dir", "fault", lit(True).alias("is_line")),
            folders,
        )
        .groupBy("log_dir")
        .agg(
            count_if(col("is_line") & fault.isNull()).alias("replayed"),
            count_if(fault == UNKNOWN_EVENT).alias("unknown_events"),
            count_if(fault == UNKNOWN_PROPERTY).alias("unknown_properties"),
        )
    )
    outcome = (
        when(col("last").isNull(), "no_logs")
        .when(stop_position.isNull(), "complete")
        .when(stop_position == col("last"), "truncated")
        .otherwise("failed")
    )
    return counts.join(log_bounds, "log_dir", "left").select(
        "log_dir",
        outcome.alias("outcome"),
        *counts.columns[1:],
        stop_position.file.file_name.alias("stop_file"),
        stop_position.line_no.alias("stop_line"),
    )


def _summarize_unknowns(processed_lines: DataFrame) -> DataFrame:
    return (
        processed_lines.filter(
            (col("section") == QUARANTINE)
            & col("fault").isin(UNKNOWN_EVENT, UNKNOWN_PROPERTY)
        )
        .withColumn("property", explode_outer("unknown_properties"))
        .groupBy("log_dir", "event_kind", "property")
        .agg(count("*").alias("lines"))
    )
