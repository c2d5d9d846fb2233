"""Per-stage status of each application as of the end of its event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    when,
)

from eventfold.eventlog.events import first_value_for_kind, is_kind, get_latest_events
from eventfold.eventlog.kinds import (
    JOB_END,
    JOB_START,
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    TASK_END,
    TASK_START,
    TASK_SUCCESS,
)
from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import any_true
from eventfold.operators.keyed import union_all

_ATTEMPT_KEY = ("stage_id", "stage_attempt")


def compute_stage_states(lines_df: DataFrame) -> DataFrame:
    """Return the state, job IDs and planned, done and running task counts of every stage attempt in a log.

    An attempt is 'active' until it completes, and then 'failed' or 'complete'. A stage that is listed by
    jobs but never ran is reported as attempt 0: it is 'pending' while any of those jobs has not ended, and
    'skipped' otherwise. A task counts as done only once, even if several of its attempts succeeded.
    """
    events_df = get_latest_events(
        lines_df,
        STAGE_SUBMITTED.only("planned_tasks"),
        STAGE_COMPLETED.only("planned_tasks", "error"),
        TASK_START.only(*_ATTEMPT_KEY),
        TASK_END.only(*_ATTEMPT_KEY, "task_index", "reason"),
        JOB_START.only("stage_ids"),
        JOB_END.only(),
    )
    unstarted_state = when(col("has_open_job"), "pending").otherwise("skipped")
    return (
        _aggregate_stage_attempts(events_df)
        .join(_aggregate_jobs_by_stage(events_df), ["log_dir", "stage_id"], "full")
        .select(
            "log_dir",
            "stage_id",
            coalesce("stage_attempt", lit(0)).alias("stage_attempt"),
            coalesce("stage_state", unstarted_state).alias("stage_state"),
            "failure_reason",
            coalesce("job_ids", array()).alias("job_ids"),
            "planned_tasks",
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("done_tasks", "running_tasks")
            ),
        )
    )


def _aggregate_stage_attempts(events_df: DataFrame) -> DataFrame:
    """Aggregate stage and task events per stage attempt.

    The distinct count is distributed by task index, so a very large attempt does not cause skew.
    """
    done_index = when(col("reason") == TASK_SUCCESS, col("task_index"))
    attempt_cols = {name: col(name) for name in _ATTEMPT_KEY}
    task_struct = make_struct(**attempt_cols, done_index=done_index, running=lit(False))
    task_events_df = (
        events_df.filter(is_kind(TASK_START, TASK_END))
        .groupBy("log_dir", "task_id")
        .agg(
            first_value_for_kind(TASK_START, task_struct).alias("start"),
            first_value_for_kind(TASK_END, task_struct).alias("end"),
        )
        .select(
            "log_dir",
            inline(
                array(
                    col("start").withField("running", col("end").isNull()), col("end")
                )
            ),
        )
    )
    stage_events_df = events_df.filter(is_kind(STAGE_SUBMITTED, STAGE_COMPLETED))
    attempt_events_df = union_all(
        task_events_df,
        stage_events_df.select(
            "log_dir", *_ATTEMPT_KEY, "event_kind", "planned_tasks", "error"
        ),
    )

    error = first_value_for_kind(STAGE_COMPLETED, "error")
    state = (
        when(~any_true(is_kind(STAGE_COMPLETED)), "active")
        .when(error.isNotNull(), "failed")
        .otherwise("complete")
    )
    planned_tasks = coalesce(
        *(
            first_value_for_kind(kind, "planned_tasks")
            for kind in (STAGE_COMPLETED, STAGE_SUBMITTED)
        )
    )
    return (
        attempt_events_df.dropna(subset=_ATTEMPT_KEY)
        .groupBy("log_dir", *_ATTEMPT_KEY)
        .agg(
            state.alias("stage_state"),
            error.alias("failure_reason"),
            planned_tasks.try_cast("int").alias("planned_tasks"),
            count_distinct("done_index").alias("done_tasks"),
            count_if("running").alias("running_tasks"),
        )
    )


def _aggregate_jobs_by_stage(events_df: DataFrame) -> DataFrame:
    """Return, per stage, the IDs of the jobs that list it and whether any of them has not ended."""
    return (
        events_df.filter(is_kind(JOB_START, JOB_END))
        .groupBy("log_dir", "job_id")
        .agg(
            first_value_for_kind(JOB_START, "stage_ids").alias("stage_ids"),
            any_true(is_kind(JOB_END)).alias("has_ended"),
        )
        .withColumn("stage_id", explode(array_compact("stage_ids")))
        .groupBy("log_dir", "stage_id")
        .agg(
            sort_array(collect_set("job_id")).alias("job_ids"),
            any_true(~col("has_ended")).alias("has_open_job"),
        )
    )
