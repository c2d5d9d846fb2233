"""Task failures by host and root cause, across all applications. The reports take a DataFrame of log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from eventfold.eventlog.events import elapsed_ms
from eventfold.eventlog.tasks import is_task_successful, get_task_end_events
from eventfold.functions.columns import sum_or_zero
from eventfold.operators.keyed import join_null_safe

# Regexes matching the variable parts of an error message, paired with their placeholders.
_NORMALIZATION_RULES = (
    (r"\"[^\"]*\"|(?<!\w)'[^']*'(?!\w)|`[^`]*`", "<text>"),
    (r"\b[a-zA-Z][\w+.-]*:/\S+|(?<![\w/])/[\w.-]\S*", "<path>"),
    (r"\b(?:[a-zA-Z][\w-]*[0-9][\w-]*)(?:\.[\w-]+)+(?::[0-9]+)?", "<host>"),
    (
        r"\b[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\b|\b0x[0-9a-fA-F]+\b",
        "<id>",
    ),
    (r"\b(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{7,}\b", "<id>"),
    (r"[0-9]+(?:[.,:][0-9]+)*", "<n>"),
    (r"\s+", " "),
)
_CAUSED_BY = "Caused by: "
_CLASS_PREFIX = r"\A((?:[a-zA-Z_]\w*\.)+[A-Z][\w$]*)(?::\s*|\z)"


def count_failures_by_host(lines: DataFrame) -> DataFrame:
    """Count unsuccessful tasks by host, reason and error class, with their `share` of the host's tasks."""
    task_ends = get_task_end_events(
        lines, "host", "reason", "error_class", "start_ms", "end_ms"
    )
    failures = (
        task_ends.filter(~is_task_successful())
        .groupBy("host", "reason", "error_class")
        .agg(
            count("*").alias("failures"),
            count_distinct("log_dir").alias("logs"),
            sum_or_zero(elapsed_ms()).alias("lost_ms"),
        )
    )
    per_host = task_ends.groupBy("host").agg(count("*").alias("tasks"))
    return (
        join_null_safe(failures, per_host, ["host"])
        .withColumn("share", col("failures") / col("tasks"))
        .drop("tasks")
    )


def normalize_message(message: Column) -> Column:
    """Replace quoted text, paths, hosts, ids and numbers in a message with placeholders."""
    for pattern, placeholder in _NORMALIZATION_RULES:
        message = regexp_replace(message, pattern, placeholder)
    return trim(message)


def summarize_failure_causes(lines: DataFrame) -> DataFrame:
    """Group unsuccessful tasks by root cause, with counts, lost time and an example error.

    The root cause is the innermost exception, identified by its class and `normalize_message` output.
    Tasks without an error message are grouped by their reason.
    """
    error = col("error")
    root_cause = substring_index(substring_index(error, _CAUSED_BY, -1), "\n", 1)
    root_cause_class = when(
        error.contains(_CAUSED_BY),
        nullif(regexp_extract(root_cause, _CLASS_PREFIX, 1), lit("")),
    )
    failed_tasks = get_task_end_events(
        lines, "host", "reason", "error_class", "error", "start_ms", "end_ms"
    ).filter(~is_task_successful())
    causes = (
        failed_tasks.withColumns(
            {
                "error_class": coalesce(root_cause_class, "error_class"),
                "pattern": normalize_message(
                    regexp_replace(root_cause, _CLASS_PREFIX, "")
                ),
            }
        )
        .groupBy("reason", "error_class", "pattern")
        .agg(
            count("*").alias("failures"),
            count_distinct("log_dir").alias("logs"),
            count_distinct("host").alias("hosts"),
            sum_or_zero(elapsed_ms()).alias("lost_ms"),
            coalesce(F.min(error), "reason").alias("example"),
        )
    )
    label = concat_ws(
        ": ", coalesce("error_class", "reason"), nullif("pattern", lit(""))
    )
    return causes.select(
        label.alias("cause"),
        "reason",
        "error_class",
        "failures",
        (col("failures") / failed_tasks.agg(count("*")).scalar()).alias("share"),
        "logs",
        "hosts",
        "lost_ms",
        "example",
    )
