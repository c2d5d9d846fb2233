"""Analyze the graphs embedded in events: SQL plan trees and job stage DAGs.

Each graph comes from a single log line, which bounds its size. It is traversed within its row, so
deeper graphs need no extra jobs or shuffles. All public functions take a DataFrame of log lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_add,
    try_parse_json,
    try_sum,
    try_variant_get,
    when,
)

from eventfold.eventlog.events import (
    decode_events,
    elapsed_ms,
    is_kind,
    get_latest_events,
    log_position,
    select_events_of_kind,
)
from eventfold.eventlog.kinds import (
    JOB_START,
    PLAN_UPDATE,
    SQL_METRIC_UPDATES,
    SQL_START,
    STAGE_COMPLETED,
    TASK_END,
)
from eventfold.eventlog.tasks import distribution_aggregates, is_task_successful
from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import sum_or_zero
from eventfold.operators.decode import with_columns_evaluated_once
from eventfold.operators.keyed import latest_per_key
from eventfold.operators.quantiles import ranked_histogram

PEAK_MEMORY = "peak memory"

_EXECUTION_KEY = ["log_dir", "execution_id"]
_METRICS_SCHEMA = "array<struct<name:string,accumulatorId:bigint>>"
_NODE_SCHEMA = "struct<nodeName:string,children:variant,metrics:variant>"
_OPERATOR_SCHEMA = (
    f"struct<node_path:string,node_name:string,metrics:{_METRICS_SCHEMA}>"
)
_PLAN_FIELDS = ("plan_json", "plan_layers")


def _flatten_plan_operators() -> Column:
    """Flatten a plan tree breadth-first into an array of structs with `node_path`, `node_name` and `metrics`."""

    def resolve_array(value: Column, data_type: str) -> Column:
        # Where a deeply nested plan was split, the array is replaced by an index into `plan_layers`.
        layer_index = when(
            col("plan_layers").isNotNull(), try_variant_get(value, "$", "int")
        )
        return try_variant_get(
            coalesce(try_parse_json(get("plan_layers", layer_index)), value),
            "$",
            data_type,
        )

    def parse_node(path: Column, node: Column) -> Column:
        return make_struct(path=path, node=try_variant_get(node, "$", _NODE_SCHEMA))

    def get_children(parent: Column) -> Column:
        children = transform(
            resolve_array(parent.node.children, "array<variant>"),
            lambda child, i: parse_node(
                concat(parent.path, lit("."), i.cast("string")), child
            ),
        )
        return F.filter(
            coalesce(children, array()), lambda child: child.node.isNotNull()
        )

    def to_operator(item: Column) -> Column:
        return make_struct(
            node_path=item.path,
            node_name=item.node.nodeName,
            metrics=resolve_array(item.node.metrics, _METRICS_SCHEMA),
        )

    def visit_level(state: Column, _: Column) -> Column:
        operators = concat(state.found, transform(state.level, to_operator))
        next_state = make_struct(
            level=flatten(transform(state.level, get_children)), found=operators
        )
        return when(array_size(state.level) == 0, state).otherwise(next_state)

    root = F.filter(
        array(parse_node(lit("0"), try_parse_json("plan_json"))),
        lambda item: item.node.isNotNull(),
    )
    # The number of levels is at most the number of "children" arrays plus one.
    levels = sequence(
        lit(0), regexp_count(concat_ws("", *_PLAN_FIELDS), lit('"children"'))
    )
    initial_state = make_struct(
        level=root, found=array().cast(f"array<{_OPERATOR_SCHEMA}>")
    )
    return aggregate(levels, initial_state, visit_level, lambda state: state.found)


def extract_plan_nodes(lines: DataFrame, adapted: bool = False) -> DataFrame:
    """Return one row per operator of every SQL plan, with its depth and subtree size.

    The root's `node_path` is '0'; each child appends a dot and its zero-based index to its parent's path.
    If `adapted` is true, use the latest adaptive query execution (AQE) plan and omit executions without one.
    """
    plans = get_latest_events(
        lines, (PLAN_UPDATE if adapted else SQL_START).only(*_PLAN_FIELDS)
    )
    flattened = with_columns_evaluated_once(
        with_columns_evaluated_once(plans, nodes=_flatten_plan_operators()),
        paths=col("nodes.node_path"),
    )

    def describe_node(node: Column) -> Column:
        path = node.node_path
        descendants = F.filter(
            "paths", lambda other: other.startswith(concat(path, lit(".")))
        )
        depth = regexp_count(path, lit(r"\."))
        subtree_size = array_size(descendants).cast("bigint") + 1
        return make_struct(
            node_path=path,
            depth=depth,
            node_name=node.node_name,
            subtree_nodes=subtree_size,
        )

    return flattened.select(*_EXECUTION_KEY, inline(transform("nodes", describe_node)))


def extract_final_plans(lines: DataFrame) -> DataFrame:
    """Return one row per operator of every final SQL plan, with the `name` and `total` of its `metrics`.

    The final plan is the latest AQE plan (flagged as `adapted`), falling back to the initial plan.
    Each total is the sum of the updates from the log's successful tasks plus the latest value that the
    driver reported for the execution. It is null if neither exists.
    """
    events = get_latest_events(
        lines,
        SQL_START.only(*_PLAN_FIELDS),
        PLAN_UPDATE.only(*_PLAN_FIELDS),
        TASK_END.only("reason", "accumulables"),
    )
    plans = events.filter(is_kind(SQL_START, PLAN_UPDATE)).withColumn(
        "adapted", is_kind(PLAN_UPDATE)
    )
    plans = latest_per_key(
        plans.select(*_EXECUTION_KEY, "adapted", *_PLAN_FIELDS),
        _EXECUTION_KEY,
        ["adapted"],
    )
    node_columns = [*_EXECUTION_KEY, "node_path", "adapted", "node_name"]
    # Give rows without an accumulator a unique join key that never matches, to avoid skew on null keys.
    placeholder_key = concat_ws("/", "execution_id", "node_path")
    accumulator = coalesce(col("metric.accumulatorId").cast("string"), placeholder_key)
    metrics = (
        plans.select(*_EXECUTION_KEY, "adapted", inline(_flatten_plan_operators()))
        .select(*node_columns, posexplode_outer("metrics").alias("place", "metric"))
        .withColumn("accumulator", accumulator)
    )
    task_totals = (
        select_events_of_kind(
            events.filter(is_task_successful()), TASK_END, inline("accumulables")
        )
        .groupBy("log_dir", "ID")
        .agg(try_sum(col("Update").try_cast("bigint")).alias("of_tasks"))
        .select("log_dir", col("ID").cast("string").alias("accumulator"), "of_tasks")
    )
    task_total = col("of_tasks")
    driver_value = col("reported")
    total = when(task_total.isNull(), driver_value).otherwise(
        try_add(task_total, coalesce(driver_value, lit(0)))
    )
    metric = when(
        col("place").isNotNull(), struct("place", "metric.name", total.alias("total"))
    )
    sorted_metrics = transform(
        sort_array(collect_list(metric)), lambda item: item.dropFields("place")
    )
    return (
        metrics.join(task_totals, ["log_dir", "accumulator"], "left")
        .join(
            _get_driver_accumulator_values(lines),
            [*_EXECUTION_KEY, "accumulator"],
            "left",
        )
        .groupBy(*node_columns)
        .agg(sorted_metrics.alias("metrics"))
    )


def _get_driver_accumulator_values(lines: DataFrame) -> DataFrame:
    """Return the latest driver-reported value for each execution and accumulator."""
    updates = decode_events(lines, SQL_METRIC_UPDATES).select(
        *_EXECUTION_KEY,
        log_position().alias("position"),
        posexplode("updates").alias("place", "pair"),
    )
    values = updates.withColumns(
        {"accumulator": get("pair", 0).cast("string"), "reported": get("pair", 1)}
    )
    values = values.drop("pair").dropna(
        subset=["execution_id", "accumulator", "reported"]
    )
    return latest_per_key(
        values, [*_EXECUTION_KEY, "accumulator"], ["position", "place"]
    ).drop("position", "place")


def summarize_operator_memory(lines: DataFrame) -> DataFrame:
    """Return the peak memory distribution across successful tasks for each plan operator that reports it."""
    events = get_latest_events(
        lines, SQL_START.only(*_PLAN_FIELDS), TASK_END.only("reason", "accumulables")
    )
    accumulator_key = ["log_dir", "accumulator_id"]
    operators = (
        select_events_of_kind(events, SQL_START, inline(_flatten_plan_operators()))
        .select(*_EXECUTION_KEY, "node_name", inline("metrics"))
        .filter(col("name") == PEAK_MEMORY)
        .groupBy(*_EXECUTION_KEY, col("accumulatorId").alias("accumulator_id"))
        .agg(F.min("node_name").alias("node_name"))
    )
    value_counts = (
        select_events_of_kind(
            events.filter(is_task_successful()), TASK_END, inline("accumulables")
        )
        .select(
            "log_dir",
            col("ID").alias("accumulator_id"),
            col("Update").try_cast("bigint").alias("value"),
        )
        .dropna()
        .groupBy(*accumulator_key, "value")
        .count()
        .join(operators, accumulator_key, "left_semi")
    )
    memory_stats = (
        ranked_histogram(value_counts, accumulator_key, "value", copies="count")
        .groupBy(*accumulator_key)
        .agg(F.sum("occurrences").alias("tasks"), *distribution_aggregates("memory"))
    )
    return operators.join(memory_stats, accumulator_key).select(
        *operators.columns, *memory_stats.columns[len(accumulator_key) :]
    )


def compute_critical_paths(lines: DataFrame) -> DataFrame:
    """Return each job's stage count and its longest dependency path, by stage count and by total duration.

    A stage's duration includes all of its attempts. Only parents in the same job with smaller IDs
    count as dependencies, so sorting stages by ID gives a topological order.
    """
    events = get_latest_events(
        lines, JOB_START.only("stage_infos"), STAGE_COMPLETED.only("start_ms", "end_ms")
    )
    durations = (
        select_events_of_kind(events, STAGE_COMPLETED, "start_ms", "end_ms")
        .groupBy("log_dir", "stage_id")
        .agg(sum_or_zero(elapsed_ms()).alias("duration_ms"))
    )
    job_key = ["log_dir", "job_id"]
    stage = make_struct(
        id=col("stage_id"), ms=coalesce("duration_ms", lit(0)), parents=col("parents")
    )
    stages_by_job = (
        select_events_of_kind(
            events, JOB_START, inline_outer("stage_infos").alias("stage_id", "parents")
        )
        .join(durations, ["log_dir", "stage_id"], "left")
        .groupBy(*job_key)
        .agg(
            sort_array(collect_list(when(col("stage_id").isNotNull(), stage))).alias(
                "stages"
            )
        )
    )

    def append_longest_path(paths: Column, stage: Column) -> Column:
        parent_paths = F.filter(
            paths,
            lambda path: (path.id < stage.id) & array_contains(stage.parents, path.id),
        )
        longest_path = make_struct(
            id=stage.id,
            depth=greatest(array_max(parent_paths.depth), lit(0)) + 1,
            ms=greatest(array_max(parent_paths.ms), lit(0)) + stage.ms,
        )
        return array_append(paths, longest_path)

    paths = aggregate(
        "stages",
        array().cast("array<struct<id:bigint,depth:int,ms:bigint>>"),
        append_longest_path,
    )
    return stages_by_job.select(*job_key, paths.alias("chains")).select(
        *job_key,
        array_size(array_distinct("chains.id")).alias("stages"),
        coalesce(array_max("chains.depth"), lit(0)).alias("depth"),
        coalesce(array_max("chains.ms"), lit(0)).alias("critical_ms"),
    )
