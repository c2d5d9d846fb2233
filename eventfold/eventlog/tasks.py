"""Task and stage metrics and straggler detection, computed from event log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    get,
    inline,
    lit,
    max_by,
    percentile_approx,
    regr_intercept,
    regr_slope,
    shiftright,
    struct,
    try_add,
    try_divide,
    var_pop,
    when,
)

from eventfold.eventlog.events import (
    elapsed_ms,
    get_latest_events,
    select_events_of_kind,
)
from eventfold.eventlog.kinds import STAGE_COMPLETED, TASK_END, TASK_SUCCESS
from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import sum_or_zero
from eventfold.functions.times import from_epoch_millis
from eventfold.operators.keyed import join_null_safe
from eventfold.operators.quantiles import exact_quantiles, quantile, ranked_histogram
from eventfold.operators.slices import with_sliced_window_columns, running_sum

_STAGE_ATTEMPT_KEY = ["log_dir", "stage_id", "stage_attempt"]
_MIB = 1024 * 1024
# Each time slice spans 2^20 ms, about 17 minutes.
_SWEEP_SLICE_BITS = 20
# Each task ID slice holds at most 65,536 tasks.
_TASK_SLICE_BITS = 16


def is_task_successful() -> Column:
    return col("reason") == TASK_SUCCESS


def get_task_end_events(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Return `log_dir`, `task_id` and the given fields for every finished task."""
    return select_events_of_kind(
        get_latest_events(lines_df, TASK_END.only(*fields)), TASK_END, *fields
    )


def build_task_table(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per finished task, regardless of its end reason."""
    dimension_cols = ["stage_id", "stage_attempt", "executor_id", "host", "reason"]
    metric_cols = ["run_ms", "gc_ms", "peak_memory", "spilled_bytes", "input_bytes"]
    return get_task_end_events(
        lines_df,
        *dimension_cols,
        "start_ms",
        "end_ms",
        *metric_cols,
        "remote_bytes",
        "local_bytes",
    ).select(
        "log_dir",
        "task_id",
        *dimension_cols,
        from_epoch_millis("start_ms").alias("launched_at"),
        from_epoch_millis("end_ms").alias("finished_at"),
        *metric_cols,
        try_add("remote_bytes", "local_bytes").alias("shuffle_read_bytes"),
    )


def build_stage_table(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per finished stage attempt, including the failure reason if it failed."""
    fields = ["stage_name", "planned_tasks", "start_ms", "end_ms", "error"]
    return get_latest_events(lines_df, STAGE_COMPLETED.only(*fields)).select(
        *_STAGE_ATTEMPT_KEY,
        "stage_name",
        "planned_tasks",
        from_epoch_millis("start_ms").alias("submitted_at"),
        elapsed_ms().alias("duration_ms"),
        "error",
    )


def distribution_aggregates(
    prefix: str, condition: Column | None = None
) -> list[Column]:
    """Build the total, minimum, exact median and maximum aggregates over a `ranked_histogram` of `value`."""
    value = col("value") if condition is None else when(condition, col("value"))
    return [
        F.sum(value * col("occurrences")).alias(f"{prefix}_total"),
        F.min(value).alias(f"{prefix}_min"),
        quantile("value", 0.5, condition).alias(f"{prefix}_median"),
        F.max(value).alias(f"{prefix}_max"),
    ]


def compute_stage_metrics(lines_df: DataFrame) -> DataFrame:
    """Return task counts per stage attempt, with run time and peak memory statistics for successful tasks."""
    metric_structs = array(
        make_struct(
            metric=when(is_task_successful(), "run").otherwise("unsuccessful"),
            value=when(is_task_successful(), col("run_ms")),
        ),
        make_struct(
            metric=lit("memory"), value=when(is_task_successful(), col("peak_memory"))
        ),
    )
    metrics_df = get_task_end_events(
        lines_df, "stage_id", "stage_attempt", "reason", "run_ms", "peak_memory"
    ).select(*_STAGE_ATTEMPT_KEY, inline(metric_structs))
    is_run = col("metric") == "run"
    is_memory = col("metric") == "memory"
    return (
        ranked_histogram(metrics_df, [*_STAGE_ATTEMPT_KEY, "metric"], "value")
        .groupBy(*_STAGE_ATTEMPT_KEY)
        .agg(
            sum_or_zero(when(is_memory, col("occurrences"))).alias("tasks"),
            sum_or_zero(when(is_run, col("occurrences"))).alias("succeeded"),
            *distribution_aggregates("run", is_run),
            *distribution_aggregates("memory", is_memory),
        )
    )


def join_stage_attempts(tasks_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Join each task to its stage attempt's row, salting the join key by task ID slice to avoid skew."""
    salted_tasks_df = tasks_df.withColumn(
        "slice", shiftright("task_id", _TASK_SLICE_BITS)
    )
    salted_attempts_df = join_null_safe(
        salted_tasks_df.select(*_STAGE_ATTEMPT_KEY, "slice").distinct(),
        attempts_df,
        _STAGE_ATTEMPT_KEY,
    )
    return join_null_safe(
        salted_tasks_df, salted_attempts_df, [*_STAGE_ATTEMPT_KEY, "slice"]
    ).drop("slice")


def find_stragglers(lines_df: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return successful tasks whose run time exceeds `factor` times the exact median of their stage attempt."""
    tasks_df = get_task_end_events(
        lines_df, "stage_id", "stage_attempt", "host", "reason", "run_ms"
    ).filter(is_task_successful() & col("run_ms").isNotNull())
    medians_df = exact_quantiles(tasks_df, _STAGE_ATTEMPT_KEY, "run_ms", median_ms=0.5)
    return (
        join_stage_attempts(tasks_df, medians_df)
        .filter(col("run_ms") > factor * col("median_ms"))
        .select(
            "log_dir",
            "task_id",
            "stage_id",
            "stage_attempt",
            "host",
            "run_ms",
            "median_ms",
        )
    )


def compute_task_concurrency(lines_df: DataFrame) -> DataFrame:
    """Return, per log, the peak task concurrency, when it was first reached, and the time with any task running.

    Uses a sweep line where launches count +1 and finishes -1. The running sum is partitioned by
    time slice, so a log that spans weeks is not processed by a single task.
    """
    deltas = array(
        make_struct(at_ms=col("start_ms"), change=lit(1)),
        make_struct(at_ms=col("end_ms"), change=lit(-1)),
    )
    changes_df = (
        get_task_end_events(lines_df, "start_ms", "end_ms")
        .filter(col("end_ms") > col("start_ms"))
        .select("log_dir", inline(deltas))
        .groupBy("log_dir", "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    concurrency_df = with_sliced_window_columns(
        changes_df,
        ["log_dir"],
        shiftright("at_ms", _SWEEP_SLICE_BITS),
        ["at_ms"],
        running=running_sum("change"),
    )
    # Sum the durations of busy periods by adding each end time and subtracting each start time.
    running = col("running")
    at_ms = col("at_ms").cast("decimal(20,0)")
    signed_boundary_ms = when(running == 0, at_ms).when(
        running == col("change"), -at_ms
    )
    return concurrency_df.groupBy("log_dir").agg(
        F.max(running).alias("peak_tasks"),
        from_epoch_millis(max_by("at_ms", struct(running, -col("at_ms")))).alias(
            "peak_at"
        ),
        F.sum(signed_boundary_ms).cast("bigint").alias("active_ms"),
    )


def compute_run_time_percentiles(
    lines_df: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Return the approximate p50, p95 and p99 run times of successful tasks per host, across all logs.

    Percentiles come from mergeable sketches, with a rank error of at most 1/`accuracy` of the host's tasks.
    """
    percentiles = percentile_approx("run_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        get_task_end_events(lines_df, "host", "reason", "run_ms")
        .filter(is_task_successful())
        .dropna(subset=["host", "run_ms"])
        .groupBy("host")
        .agg(count("*").alias("tasks"), percentiles.alias("at"))
        .select(
            "host",
            "tasks",
            *(
                get("at", i).alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ),
        )
    )


def fit_run_time_model(lines_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of task run time on MiB read, per stage name across all logs."""
    stage_cols = ["stage_id", "stage_attempt"]
    bytes_read_cols = ["input_bytes", "remote_bytes", "local_bytes"]
    events_df = get_latest_events(
        lines_df,
        STAGE_COMPLETED.only("stage_name"),
        TASK_END.only(*stage_cols, "reason", "run_ms", *bytes_read_cols),
    )
    tasks_df = select_events_of_kind(
        events_df.filter(is_task_successful()),
        TASK_END,
        *stage_cols,
        "run_ms",
        (sum(map(col, bytes_read_cols)) / _MIB).alias("mib"),
    )
    samples_df = join_stage_attempts(
        tasks_df.dropna(),
        select_events_of_kind(events_df, STAGE_COMPLETED, "stage_name").dropna(),
    )
    # Detect constant columns by comparing min and max, since their floating-point variance may not be exactly 0.
    mib_varies, time_varies = (F.min(name) < F.max(name) for name in ("mib", "run_ms"))
    r_squared = try_divide(
        F.pow(covar_pop("run_ms", "mib"), 2), var_pop("run_ms") * var_pop("mib")
    )
    return samples_df.groupBy("stage_name").agg(
        count("*").alias("tasks"),
        when(mib_varies, regr_intercept("run_ms", "mib")).alias("base_ms"),
        when(mib_varies, regr_slope("run_ms", "mib")).alias("ms_per_mib"),
        when(mib_varies & time_varies, r_squared).alias("r_squared"),
    )
