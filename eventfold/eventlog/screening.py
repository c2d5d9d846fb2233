"""Detect malformed log lines, unknown event kinds and unknown properties.

`known_kinds` is a table of each accepted `event_kind` and its top-level `known_properties`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    json_object_keys,
    lit,
    when,
)

from eventfold.eventlog.events import is_kind, log_position, top_level_json, parse_lines
from eventfold.eventlog.kinds import EventKind
from eventfold.functions.columns import first_matching_check_name
from eventfold.operators.decode import with_columns_evaluated_once
from eventfold.operators.keyed import latest_per_key
from eventfold.operators.skew import broadcast_if_small
from eventfold.sources.log_folders import file_sort_key
from eventfold.sources.versions import write_next_version

MALFORMED = "malformed"
UNKNOWN_EVENT = "unknown_event"
UNKNOWN_PROPERTY = "unknown_property"
_MAX_BROADCAST_KINDS = 10_000


def validate_lines(
    lines: DataFrame, known_kinds: DataFrame | None, *kinds: EventKind
) -> DataFrame:
    """Parse lines using the fields of `kinds`, and add `unknown_properties` and `fault` (null if valid).

    If `known_kinds` is None, the given `kinds` are accepted with any properties.
    """
    parsed = parse_lines(lines, *kinds)
    if known_kinds is None:
        is_known = is_kind(*kinds)
        unknown_properties = lit(None).cast("array<string>")
    else:
        known_kinds = broadcast_if_small(
            known_kinds.select("event_kind", "known_properties"), _MAX_BROADCAST_KINDS
        )
        parsed = parsed.join(known_kinds, "event_kind", "left")
        is_known = col("known_properties").isNotNull()
        unknown_properties = when(
            is_known,
            array_except(json_object_keys(top_level_json()), "known_properties"),
        )
    fault = first_matching_check_name(
        **{
            MALFORMED: col("event_kind").isNull(),
            UNKNOWN_EVENT: ~is_known,
            UNKNOWN_PROPERTY: array_size("unknown_properties") > 0,
        }
    )
    return (
        with_columns_evaluated_once(parsed, unknown_properties=unknown_properties)
        .withColumn("fault", fault)
        .drop("known_properties")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return all malformed lines. Only a log's last line is `tolerated`, as its writer may have been interrupted."""
    last_line_per_file = lines.groupBy("log_dir", "file_name").agg(
        F.max("line_no").alias("line_no")
    )
    last_line_per_log = latest_per_key(
        last_line_per_file, ["log_dir"], [file_sort_key()]
    ).withColumn("is_last", lit(True))
    # Join on the full line location rather than `log_dir` alone, to avoid skew from heavily corrupted logs.
    join_keys = ["log_dir", "file_name", "line_no"]
    return (
        parse_lines(lines)
        .filter(col("event_kind").isNull())
        .join(last_line_per_log, join_keys, "left")
        .select(*join_keys, col("is_last").isNotNull().alias("tolerated"), "line")
    )


def report_unknown_events(
    lines: DataFrame, known_kinds: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Write lines with unknown event kinds to `quarantine_dir`, and return one row per log and kind."""
    first_position = F.min(log_position())
    return (
        _quarantine_lines(lines, known_kinds, UNKNOWN_EVENT, quarantine_dir)
        .groupBy("log_dir", "event_kind")
        .agg(
            count("*").alias("lines"),
            first_position.file.file_name.alias("first_file"),
            first_position.line_no.alias("first_line"),
        )
    )


def report_unknown_properties(
    lines: DataFrame, known_kinds: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Write lines with unknown properties to `quarantine_dir`, and return one row per event kind and property."""
    return (
        _quarantine_lines(lines, known_kinds, UNKNOWN_PROPERTY, quarantine_dir)
        .withColumn("property", explode("unknown_properties"))
        .groupBy("event_kind", "property")
        .agg(count("*").alias("lines"), count_distinct("log_dir").alias("logs"))
    )


def _quarantine_lines(
    lines: DataFrame, known_kinds: DataFrame, fault: str, quarantine_dir: str
) -> DataFrame:
    invalid_lines = validate_lines(lines, known_kinds).filter(col("fault") == fault)
    return write_next_version(
        invalid_lines.select(
            "log_dir",
            "file_name",
            "line_no",
            "event_kind",
            "unknown_properties",
            "line",
        ),
        quarantine_dir,
    )
