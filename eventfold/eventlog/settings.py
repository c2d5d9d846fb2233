"""Extract each application's Spark properties and detect changes between runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, posexplode_outer, when

from eventfold.eventlog.events import get_latest_events, select_events_of_kind
from eventfold.eventlog.kinds import APP_START, ENVIRONMENT
from eventfold.functions.times import from_epoch_millis, period_index
from eventfold.operators.keyed import latest_per_key
from eventfold.operators.slices import with_sliced_window_columns, lag

_RUN_COLUMNS = ["log_dir", "app_name", "started_at"]


def extract_application_settings(lines: DataFrame) -> DataFrame:
    """Return one row per log and `setting` in its latest environment event, with the app name and start time.

    A null `value` means the setting is absent. An environment with no settings yields one row with a
    null `setting`. Duplicate setting names are deduplicated by keeping the last entry.
    """
    events = get_latest_events(
        lines, ENVIRONMENT, APP_START.only("app_name", "start_ms")
    )
    app_starts = select_events_of_kind(
        events, APP_START, "app_name", from_epoch_millis("start_ms").alias("started_at")
    )
    entries = (
        select_events_of_kind(events, ENVIRONMENT, "spark_properties")
        .join(app_starts, "log_dir", "left")
        .select(
            *_RUN_COLUMNS,
            posexplode_outer("spark_properties").alias("place", "setting", "value"),
        )
    )
    return latest_per_key(entries, [*_RUN_COLUMNS, "setting"], ["place"]).drop("place")


def detect_setting_changes(settings: DataFrame) -> DataFrame:
    """Return the settings that were added, removed or changed since the application's previous run.

    `settings` is the persisted output of `extract_application_settings`. A run is a log with an application
    name and a start time. Runs with the same name are ordered by start time, then `log_dir`, in hourly
    slices so that a frequently run application is not a hot key. Values are compared as exact strings.
    """
    runs = settings.select(*_RUN_COLUMNS).dropna().distinct()
    hour_index = period_index("started_at", timedelta(hours=1))
    runs_with_previous = with_sliced_window_columns(
        runs,
        ["app_name"],
        hour_index,
        ["started_at", "log_dir"],
        previous_log_dir=lag("log_dir"),
    )
    # Explode each run into two join keys, to look up both its own settings and the previous run's.
    lookup_keys = runs_with_previous.dropna().withColumn(
        "source", explode(array("log_dir", "previous_log_dir"))
    )
    setting_values = settings.select(
        col("log_dir").alias("source"), "setting", "value"
    ).dropna()
    is_current_run = col("source") == col("log_dir")
    return (
        lookup_keys.join(setting_values, "source")
        .groupBy("log_dir", "setting", "app_name", "started_at", "previous_log_dir")
        .agg(
            F.max(when(~is_current_run, col("value"))).alias("old_value"),
            F.max(when(is_current_run, col("value"))).alias("new_value"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
