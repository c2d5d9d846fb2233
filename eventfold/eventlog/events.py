"""Parse log lines into typed events.

Logs can have duplicate or missing lines, and a task can end twice. Events are deduplicated per log by kind
and ids, keeping the last in log order. Malformed lines and events with missing ids are skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    try_element_at,
    try_subtract,
    when,
)
from pyspark.sql.types import StringType

from eventfold.eventlog.kinds import EventKind, build_event_schema
from eventfold.functions.json import split_json_layers, get_parse_type, strict_cast
from eventfold.operators.decode import with_columns_evaluated_once, with_json_object
from eventfold.sources.log_folders import ACTIVE_FILE_NAME, file_sort_key


def is_log_file() -> Column:
    """Check whether a line comes from an event log file rather than another file such as `stdout`."""
    return col("file_name").startswith(ACTIVE_FILE_NAME)


def filter_log_lines(folder_lines: DataFrame) -> DataFrame:
    """Keep only the lines that come from event log files."""
    return folder_lines.filter(is_log_file())


def log_position() -> Column:
    """Return a sort key that puts a log's lines in write order."""
    return struct(file_sort_key().alias("file"), "line_no")


def parse_lines(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Add each line's `event_kind` and an `event` struct containing the fields of `kinds`.

    The kind is null for malformed lines, meaning anything but a single JSON object with a string `Event`.
    Very deeply nested lines are also split into `layers`, and `event` holds only the outermost layer.
    """
    schema = build_event_schema(*kinds).add("Event", get_parse_type(StringType()))
    parsed = with_json_object(
        lines.withColumn("layers", split_json_layers("line")),
        top_level_json(),
        schema,
        "event",
    )
    return with_columns_evaluated_once(
        parsed, event_kind=strict_cast(col("event.Event"), StringType())
    )


def top_level_json() -> Column:
    """Return a parsed line's JSON text, excluding parts nested too deeply for Spark's JSON functions."""
    return coalesce(try_element_at("layers", lit(-1)), col("line"))


def is_kind(*kinds: EventKind) -> Column:
    return col("event_kind").isin([kind.name for kind in kinds])


def extract_fields(*kinds: EventKind) -> dict[str, Column]:
    """Map each field of `kinds` to a column over `parse_lines` output, null where a line's kind lacks the field."""
    return {
        name: coalesce(
            *(
                when(is_kind(kind), kind.fields[name].read("event"))
                for kind in kinds
                if name in kind.fields
            )
        )
        for name in dict.fromkeys(name for kind in kinds for name in kind.fields)
    }


def decode_events(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Return all events of the given kinds with one column per field, null where a kind lacks the field."""
    # Prefilter by substring to skip parsing most lines. Keep lines with Unicode escapes, which could encode a kind's name.
    may_match = reduce(
        or_,
        (
            col("line").contains(text)
            for text in [*(kind.name for kind in kinds), "\\u00"]
        ),
    )
    events = parse_lines(lines.filter(may_match), *kinds).filter(is_kind(*kinds))
    return events.withColumns(extract_fields(*kinds)).drop("event", "line", "layers")


def get_latest_events(lines: DataFrame, *kinds: EventKind) -> DataFrame:
    """Return the latest event per log, kind and ids, with its `position` in the log.

    All kinds share one scan and one shuffle, which Spark reuses for every `select_events_of_kind` call
    on the result. The shuffle is keyed by log and ids, so a large log is distributed across all tasks.
    """
    events = decode_events(lines.filter(col("log_dir").isNotNull()), *kinds)
    id_names = list(dict.fromkeys(name for kind in kinds for name in kind.ids))
    id_requirements = {
        name: is_kind(*(kind for kind in kinds if name in kind.ids))
        for name in id_names
    }
    valid_events = events.filter(
        ~reduce(
            or_,
            (
                is_required & col(name).isNull()
                for name, is_required in id_requirements.items()
            ),
            lit(False),
        )
    )
    # Read the kind and ids from the aggregated struct rather than the grouping keys. Otherwise, downstream
    # filters on them would be pushed below the shuffle, and every branch would rescan the logs.
    fields = dict.fromkeys(name for kind in kinds for name in kind.fields)
    latest = max_by(struct("event_kind", *fields, "position"), "position")
    return (
        valid_events.withColumn("position", log_position())
        .groupBy(
            *(
                when(is_required, col(name))
                for name, is_required in id_requirements.items()
            ),
            "log_dir",
            "event_kind",
        )
        .agg(latest.alias("event"))
        .select("log_dir", "event.*")
    )


def select_events_of_kind(
    events: DataFrame, kind: EventKind, *fields: str
) -> DataFrame:
    """Filter to events of `kind` and select `log_dir`, the id columns and `fields`."""
    return events.filter(is_kind(kind)).select("log_dir", *kind.ids, *fields)


def first_value_for_kind(kind: EventKind, value: str | Column) -> Column:
    """Aggregate a group to the `value` of its event of `kind`. Assumes at most one such event per group."""
    return F.max(when(is_kind(kind), col(value) if isinstance(value, str) else value))


def elapsed_ms() -> Column:
    return try_subtract("end_ms", "start_ms")
