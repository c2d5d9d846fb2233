"""Applications, their executors, jobs and SQL executions. All functions take log lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    try_subtract,
    when,
)

from eventfold.eventlog.events import (
    elapsed_ms,
    first_value_for_kind,
    is_kind,
    get_latest_events,
    select_events_of_kind,
)
from eventfold.eventlog.kinds import (
    APP_END,
    APP_START,
    EXECUTOR_ADDED,
    EXECUTOR_REMOVED,
    JOB_END,
    JOB_FAILED,
    JOB_START,
    SQL_END,
    SQL_START,
    STREAM_PROGRESS,
    TASK_END,
)
from eventfold.functions.columns import array_median, array_sum, any_true, sum_or_zero
from eventfold.functions.times import from_epoch_millis, period_index
from eventfold.operators.keyed import latest_per_key, union_all
from eventfold.operators.slices import with_sliced_window_columns, row_number


def applications(lines: DataFrame) -> DataFrame:
    """One row per started application: identity, duration, jobs, failed jobs, tasks and task time."""
    events = get_latest_events(
        lines,
        APP_START,
        APP_END,
        JOB_START.only(),
        JOB_END.only("job_result"),
        TASK_END.only("run_ms"),
    )
    identity = ["app_id", "app_name", "app_user"]
    figures = {
        "jobs": count_if(is_kind(JOB_START)),
        "failed_jobs": count_if(col("job_result") == JOB_FAILED),
        "tasks": count_if(is_kind(TASK_END)),
        "run_ms": sum_or_zero("run_ms"),
    }
    # The text columns are joined in afterwards, which leaves a hash aggregate over the many tasks.
    per_log = events.groupBy("log_dir").agg(
        F.max("end_ms").alias("end_ms"),
        *(figure.alias(name) for name, figure in figures.items()),
    )
    return (
        select_events_of_kind(events, APP_START, *identity, "start_ms")
        .join(per_log, "log_dir")
        .select(
            "log_dir",
            *identity,
            from_epoch_millis("start_ms").alias("started_at"),
            elapsed_ms().alias("duration_ms"),
            *figures,
        )
    )


def detect_run_regressions(lines: DataFrame, baseline_runs: int = 5) -> DataFrame:
    """Each finished run's task time against the median of the runs of its application just before it.

    Runs are numbered per application in time slices and then offer their task time to the next
    `baseline_runs` numbers, so an application that runs all the time does not land in one task.
    """
    events = get_latest_events(
        lines,
        APP_START.only("app_name", "start_ms"),
        APP_END.only(),
        TASK_END.only("run_ms"),
    )
    finished = (
        events.groupBy("log_dir")
        .agg(
            sum_or_zero("run_ms").alias("run_ms"),
            any_true(is_kind(APP_END)).alias("ended"),
        )
        .filter("ended")
    )
    runs = (
        select_events_of_kind(
            events,
            APP_START,
            "app_name",
            from_epoch_millis("start_ms").alias("started_at"),
        )
        .dropna()
        .join(finished, "log_dir")
    )
    numbered = with_sliced_window_columns(
        runs,
        ["app_name"],
        period_index("started_at", timedelta(hours=1)),
        ["started_at", "log_dir"],
        run_no=row_number(),
    )
    is_own = col("for_run") == col("run_no")
    baseline = array_median(collect_list(when(~is_own, col("run_ms"))))
    return (
        numbered.withColumn(
            "for_run", explode(sequence("run_no", col("run_no") + baseline_runs))
        )
        .groupBy("app_name", "for_run")
        .agg(
            F.max(when(is_own, struct("log_dir", "started_at", "run_ms"))).alias("run"),
            baseline.alias("baseline_ms"),
        )
        .filter(col("run").isNotNull())
        .select(
            "run.log_dir", "app_name", "run.started_at", "run.run_ms", "baseline_ms"
        )
        .withColumn("ratio", try_divide("run_ms", "baseline_ms"))
    )


def summarize_executors(lines: DataFrame) -> DataFrame:
    """Each added executor's lifetime, tasks, and the share of its core time that they used.

    An executor lives until it is removed or, failing that, until its application ends.
    """
    events = get_latest_events(
        lines,
        EXECUTOR_ADDED,
        EXECUTOR_REMOVED.only("end_ms"),
        APP_END,
        TASK_END.only("executor_id", "start_ms", "end_ms"),
    )
    key = ["log_dir", "executor_id"]
    work = events.groupBy(*key).agg(
        count_if(is_kind(TASK_END)).alias("tasks"),
        sum_or_zero(when(is_kind(TASK_END), elapsed_ms())).alias("busy_ms"),
        first_value_for_kind(EXECUTOR_REMOVED, "end_ms").alias("removed_ms"),
    )
    core_ms = col("alive_ms").cast("double") * col("cores")
    return (
        select_events_of_kind(events, EXECUTOR_ADDED, "host", "cores", "start_ms")
        .join(work, key)
        .join(select_events_of_kind(events, APP_END, "end_ms"), "log_dir", "left")
        .withColumn(
            "alive_ms", try_subtract(coalesce("removed_ms", "end_ms"), "start_ms")
        )
        .select(*key, "host", "cores", "alive_ms", "tasks", "busy_ms")
        .withColumn("utilization", when(core_ms > 0, col("busy_ms") / core_ms))
    )


def summarize_jobs(lines: DataFrame) -> DataFrame:
    """Each started job's description, SQL execution, stages, result and duration."""
    started = ["description", "execution_id", "stage_ids", "start_ms"]
    events = get_latest_events(
        lines, JOB_START.only(*started), JOB_END.only("job_result", "end_ms")
    )
    return (
        select_events_of_kind(events, JOB_START, *started)
        .join(
            select_events_of_kind(events, JOB_END, "job_result", "end_ms"),
            ["log_dir", "job_id"],
            "left",
        )
        .select(
            "log_dir",
            "job_id",
            "description",
            "execution_id",
            array_size("stage_ids").alias("stages"),
            from_epoch_millis("start_ms").alias("submitted_at"),
            "job_result",
            elapsed_ms().alias("duration_ms"),
        )
    )


def summarize_sql_executions(lines: DataFrame) -> DataFrame:
    """Each started SQL execution's description, duration and outcome: running, failed or completed."""
    events = get_latest_events(
        lines, SQL_START.only("description", "start_ms"), SQL_END
    )
    ends = select_events_of_kind(
        events,
        SQL_END,
        "end_ms",
        when(col("error") != "", "failed").otherwise("completed").alias("outcome"),
    )
    return (
        select_events_of_kind(events, SQL_START, "description", "start_ms")
        .join(ends, ["log_dir", "execution_id"], "left")
        .select(
            "log_dir",
            "execution_id",
            "description",
            from_epoch_millis("start_ms").alias("started_at"),
            elapsed_ms().alias("duration_ms"),
            coalesce("outcome", lit("running")).alias("outcome"),
        )
    )


def aggregate_sql_costs(lines: DataFrame) -> DataFrame:
    """Task time, input, shuffle and spill, rolled up through stages and jobs to each SQL execution.

    A stage that several jobs list belongs to the first of them, since later jobs reuse its output.
    """
    costs = ["run_ms", "input_bytes", "shuffle_write_bytes", "spilled_bytes"]
    events = get_latest_events(
        lines,
        JOB_START.only("execution_id", "stage_ids"),
        TASK_END.only("stage_id", *costs),
    )
    started = select_events_of_kind(events, JOB_START, "execution_id", "stage_ids")
    owners = (
        started.withColumn("stage_id", explode("stage_ids"))
        .groupBy("log_dir", "stage_id")
        .agg(min_by("execution_id", "job_id").alias("execution_id"))
    )
    per_stage = (
        select_events_of_kind(events, TASK_END, "stage_id", *costs)
        .groupBy("log_dir", "stage_id")
        .agg(count("*").alias("tasks"), *(F.sum(name).alias(name) for name in costs))
    )
    return (
        union_all(
            started.drop("stage_ids"), per_stage.join(owners, ["log_dir", "stage_id"])
        )
        .filter(col("execution_id").isNotNull())
        .groupBy("log_dir", "execution_id")
        .agg(
            count("job_id").alias("jobs"),
            *(sum_or_zero(name).alias(name) for name in ["tasks", *costs]),
        )
    )


def summarize_stream_progress(lines: DataFrame) -> DataFrame:
    """Per streaming query: its runs, batches, input, late rows, busy time and peak state.

    A batch that is reported again after a restart counts once, by its last report.
    """
    query = ["log_dir", "query_id"]
    reports = get_latest_events(
        lines, STREAM_PROGRESS.only("batch_ms", "sources", "operators")
    )
    runs = reports.groupBy(*query).agg(count_distinct("run_id").alias("runs"))
    figures = reports.select(
        *query,
        "batch_id",
        "position",
        "batch_ms",
        array_sum("sources.numInputRows").alias("input_rows"),
        array_sum("operators.numRowsDroppedByWatermark").alias("dropped_rows"),
        array_sum("operators.numRowsTotal").alias("state_rows"),
    )
    batches = (
        latest_per_key(figures, [*query, "batch_id"], ["position"])
        .groupBy(*query)
        .agg(
            count("*").alias("batches"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("dropped_rows").alias("dropped_rows"),
            sum_or_zero("batch_ms").alias("busy_ms"),
            F.max("state_rows").alias("peak_state_rows"),
        )
    )
    return runs.join(batches, query)
