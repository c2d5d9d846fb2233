"""Compact event logs by dropping successfully completed work and keeping failed or unfinished work.

A job is completed (the `settled` column) if its latest end event reports success. A stage is completed if it
has jobs and all of them are completed. The same holds for an SQL execution, which must also have ended without
an error. A job's stages and execution come from its latest start event. Events of completed entities are dropped,
including the task events of completed stages. All other events are kept unchanged and in order, so a compacted
log can be replayed like any other and compaction is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from eventfold.eventlog import kinds
from eventfold.eventlog.events import is_kind, parse_lines, extract_fields
from eventfold.functions.aggregates import make_struct
from eventfold.operators.joins import JoinSide, lookup_join
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import SaltingPlan
from eventfold.sources.files import scratch_folder
from eventfold.sources.log_folders import (
    LOG_FILE_PATTERN,
    scan_log_folders,
    write_log_folders,
)
from eventfold.sources.versions import write_next_version

# Event kinds to drop once their job, stage or execution is completed, keyed by that entity's id column.
_KINDS_BY_ENTITY_KEY = {
    "job_id": (
        kinds.JOB_START.only("stage_ids", "execution_id"),
        kinds.JOB_END.only("job_result"),
    ),
    "stage_id": (
        kinds.STAGE_SUBMITTED.only(),
        kinds.STAGE_COMPLETED.only(),
        kinds.TASK_START.only("stage_id"),
        kinds.TASK_END.only("stage_id"),
    ),
    "execution_id": (kinds.SQL_START.only(), kinds.SQL_END.only("error")),
}
_COMPACTION_KINDS = [kind for group in _KINDS_BY_ENTITY_KEY.values() for kind in group]


@dataclass(frozen=True)
class CompactionResult:
    """Tables written alongside the compacted logs.

    report:     counts of `kept`, `dropped` and `malformed` lines and of `unreadable_files` per `log_dir`.
    quarantine: malformed lines with their source file and line number.
    """

    report: DataFrame
    quarantine: DataFrame


def compact_log_folders(
    spark: SparkSession,
    root: str,
    target: str,
    output: str,
    pattern: str = LOG_FILE_PATTERN,
    lines_per_file: int = 500_000,
) -> CompactionResult:
    """Compact the logs under `root` into a new `target` directory, leaving the source unchanged.

    Each output file covers at most `lines_per_file` input lines, so large logs are written in parallel.
    Malformed lines and corrupt files do not abort a log. They are recorded in the quarantine and report in `output`.
    """
    with scratch_folder(spark, "log-compaction") as scratch_dir:
        scan = scan_log_folders(
            spark, root, f"{scratch_dir}/lines", pattern, line_end="\n"
        )
        lines = write_next_version(
            _parse_with_entity_keys(scan.lines), f"{scratch_dir}/subjects"
        )
        is_malformed = col("event_kind").isNull()
        retained_events = write_next_version(
            _get_retained_events(lines.filter(~is_malformed)), f"{scratch_dir}/kept"
        )

        file_name = format_string(
            "eventlog-%010d.gz",
            call_function("div", col("seq_no") - 1, lit(lines_per_file)),
        )
        write_log_folders(
            retained_events.withColumns(
                {"file_name": file_name, "line_no": col("seq_no")}
            ),
            target,
        )
        quarantine = lines.filter(is_malformed).select(
            "log_dir", "file_name", "line_no", "line"
        )
        report = _build_report(lines, retained_events, scan.unreadable)
        return CompactionResult(
            write_next_version(report, f"{output}/report"),
            write_next_version(quarantine, f"{output}/quarantine"),
        )


def _parse_with_entity_keys(lines: DataFrame) -> DataFrame:
    """Parse each line once, adding `event_kind`, a nullable entity key (`subject`) and the completion fields."""
    entity_key = coalesce(
        *(
            when(is_kind(*group), _build_entity_key(name, col(name)))
            for name, group in _KINDS_BY_ENTITY_KEY.items()
        )
    )
    parsed = (
        parse_lines(lines, *_COMPACTION_KINDS)
        .withColumns(extract_fields(*_COMPACTION_KINDS))
        .withColumn("subject", entity_key)
    )
    return parsed.select(
        *lines.columns,
        "event_kind",
        "subject",
        "stage_ids",
        "execution_id",
        "job_result",
        "error",
    )


def _build_entity_key(scope: str, entity_id: Column) -> Column:
    return when(
        entity_id.isNotNull(),
        make_struct(log_dir=col("log_dir"), scope=lit(scope), number=entity_id),
    )


def _get_retained_events(events: DataFrame) -> DataFrame:
    """Return `log_dir`, `seq_no` and `line` for events that do not belong to a completed entity."""
    columns = ["log_dir", "seq_no", "line"]
    has_entity_key = col("subject").isNotNull()
    keyed_events = events.filter(has_entity_key)
    completed = _get_completed_entities(keyed_events).select(
        col("subject").alias("settled_subject"), lit(True).alias("settled")
    )
    # Salt the join to handle skew: one large stage may account for most of a log's lines.
    salting = SaltingPlan.measure(
        keyed_events.select("subject"), keyed_events.select("subject").limit(0)
    )
    joined = lookup_join(
        JoinSide(keyed_events.select(*columns, "subject"), "subject"),
        JoinSide(completed, "settled_subject"),
        salting,
    )
    return union_all(
        joined.filter(col("settled").isNull()), events.filter(~has_entity_key)
    ).select(*columns)


def _get_completed_entities(events: DataFrame) -> DataFrame:
    """Return one row per successfully completed job, stage or SQL execution, keyed by `subject`."""

    def latest_value(kind: kinds.EventKind, value: Column) -> Column:
        return max_by(value, when(is_kind(kind), col("seq_no")))

    outcomes = (
        events.filter(is_kind(kinds.JOB_START, kinds.JOB_END, kinds.SQL_END))
        .groupBy("log_dir", "subject")
        .agg(
            latest_value(kinds.JOB_START, struct("stage_ids", "execution_id")).alias(
                "start"
            ),
            latest_value(kinds.JOB_END, col("job_result"))
            .eqNullSafe(kinds.JOB_SUCCEEDED)
            .alias("succeeded"),
            latest_value(kinds.SQL_END, coalesce("error", lit("")))
            .eqNullSafe("")
            .alias("ended_well"),
        )
    )
    entity_key = col("subject")
    execution_key = _build_entity_key("execution_id", col("start.execution_id"))
    stage_keys = transform(
        coalesce("start.stage_ids", array()),
        lambda stage_id: _build_entity_key("stage_id", stage_id),
    )
    # Propagate each job's outcome to the job itself, its stages and its SQL execution.
    entity_outcomes = outcomes.select(
        explode(
            array_compact(concat(array(entity_key, execution_key), stage_keys))
        ).alias("subject"),
        when(entity_key.scope == "job_id", col("succeeded")).alias("job_succeeded"),
        "ended_well",
    )
    has_ended = (col("subject.scope") != "execution_id") | bool_or("ended_well")
    return (
        entity_outcomes.groupBy("subject")
        .agg((bool_and("job_succeeded") & has_ended).alias("settled"))
        .filter("settled")
    )


def _build_report(
    lines: DataFrame, retained_events: DataFrame, unreadable_files: DataFrame
) -> DataFrame:
    categorized = union_all(
        lines.select(
            "log_dir",
            when(col("event_kind").isNull(), "malformed")
            .otherwise("event")
            .alias("what"),
        ),
        retained_events.select("log_dir", lit("kept").alias("what")),
        unreadable_files.select("log_dir", lit("unreadable").alias("what")),
    )

    def count_category(category: str) -> Column:
        return count_if(col("what") == category)

    return categorized.groupBy("log_dir").agg(
        count_category("kept").alias("kept"),
        (count_category("event") - count_category("kept")).alias("dropped"),
        count_category("malformed").alias("malformed"),
        count_category("unreadable").alias("unreadable_files"),
    )
