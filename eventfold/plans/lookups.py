"""Short ad-hoc queries over the stored tables, each with only one or two transformations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    get,
    inline,
    lit,
    max_by,
    sort_array,
    split,
    struct,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

from eventfold.eventlog import screening, tasks
from eventfold.eventlog.events import filter_log_lines
from eventfold.functions.aggregates import integer_sum, make_struct
from eventfold.functions.columns import any_true
from eventfold.functions.text import as_text, lenient_integer
from eventfold.functions.times import parse_minute, period_index, shifted, utc_date
from eventfold.messages import customers, readings
from eventfold.operators.joins import JoinSide, interval_join, lookup_join
from eventfold.operators.keyed import latest_per_key, upsert
from eventfold.operators.skew import with_row_index
from eventfold.operators.slices import with_sliced_window_columns, row_number
from eventfold.parcels import history, state
from eventfold.parcels.entries import StatusCodes, explode_valid_entries, last_entry
from eventfold.plans.parcels import parcel_status_transitions
from eventfold.plans.workspace import read_topic, create_work_table
from eventfold.points import lateness, matching
from eventfold.points.matching import (
    PARCEL_COLUMNS,
    PARCEL_TIME,
    POINT_COLUMNS,
    POINT_TIME,
    MatchRules,
)
from eventfold.sources.log_folders import file_sort_key
from eventfold.sources.published import PublishedTable
from eventfold.sources.schemas import PARCEL_STATE_SCHEMA
from eventfold.sources.tables import dry_run, empty_table, read_table
from eventfold.sources.topics import filter_by_topic

DELIMITED_TOPICS = ("readings", "heartbeats")

_HOUR = timedelta(hours=1)
_NUM_SHARDS = 16


def parcel_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored parcels with their delivery service and their status date parsed as a timestamp."""
    derived_columns = {
        "service": substring("code", 1, 2),
        "status_time": parse_minute("status_date"),
    }
    return read_table(spark, data_dir, "parcel_states").withColumns(derived_columns)


def parcel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored parcel's flags to a stage label for a tracking page."""
    stage = (
        when(col("dor"), "delivered")
        .when(col("currently_pdd"), "out for delivery")
        .when(col("pdd"), "handed over before")
        .otherwise("on its way")
    )
    return read_table(spark, data_dir, "parcel_states").select(
        "code", stage.alias("stage")
    )


def states_with_definite_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state with null flags replaced by false."""
    return read_table(spark, data_dir, "parcel_states").fillna(
        False, ["pdd", "currently_pdd", "dor"]
    )


def states_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored state and read it back by table name, as SQL users would."""
    table = PublishedTable(create_work_table(spark, "parcel_states"))
    table.publish(read_table(spark, data_dir, "parcel_states"))
    return spark.table(table.name)


def unmentioned_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored parcels that have no updates, regardless of delivery status."""
    updated_codes = (
        read_table(spark, data_dir, "parcel_updates").select("code").distinct()
    )
    return read_table(spark, data_dir, "parcel_states").join(
        updated_codes, "code", "left_anti"
    )


def opening_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listed status of each update, which distinguishes full from partial histories."""
    first_status = get("statuses", 0)["status"].alias("opening_status")
    return read_table(spark, data_dir, "parcel_updates").select(
        "code", "batch_no", first_status
    )


def last_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entry of each update, flattened into columns."""
    updates = read_table(spark, data_dir, "parcel_updates")
    return updates.select("code", "batch_no", last_entry().alias("entry")).select(
        "code", "batch_no", "entry.*"
    )


def updates_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that contain a delivery anywhere in their status history."""
    has_delivery = exists(
        "statuses", lambda entry: entry.status == StatusCodes().delivered
    )
    return read_table(spark, data_dir, "parcel_updates").filter(has_delivery)


def distinct_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid status entries, with dates parsed as timestamps."""
    return explode_valid_entries(
        read_table(spark, data_dir, "parcel_updates")
    ).distinct()


def updates_with_stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each update to its parcel's stored flags, which are null for new parcels."""
    updates = read_table(spark, data_dir, "parcel_updates").select("code", "batch_no")
    stored_states = read_table(spark, data_dir, "parcel_states").drop("status_date")
    join_sides = JoinSide(with_row_index(updates), "code"), JoinSide(
        stored_states, "code", prefix="stored_"
    )
    return lookup_join(*join_sides, state.plan_code_salting(updates, stored_states))


def stored_and_sent_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each updated parcel's stored status date and the latest status date in its updates."""
    sent = state.select_latest_entries(
        read_table(spark, data_dir, "parcel_updates")
    ).select("code", "entry.status_date")
    joined = (
        read_table(spark, data_dir, "parcel_states")
        .alias("stored")
        .join(sent.alias("sent"), "code")
    )
    return joined.select(
        "code",
        col("stored.status_date").alias("stored_date"),
        col("sent.status_date").alias("sent_date"),
    )


def flags_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming entries by status and the combination of flags they would produce."""
    transitions = parcel_status_transitions(spark, data_dir)
    return transitions.groupBy("status", "pdd", "currently_pdd", "dor").agg(
        count("*").alias("entries")
    )


def first_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial state by applying all updates to an empty table as one batch."""
    return state.apply_batch(
        empty_table(spark, PARCEL_STATE_SCHEMA),
        read_table(spark, data_dir, "parcel_updates"),
    )


def merged_without_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the stored state as one batch, without deleting parcels sent with no entries."""
    stored = read_table(spark, data_dir, "parcel_states")
    updates = read_table(spark, data_dir, "parcel_updates")
    return state.apply_batch(stored, updates, delete_emptied=False)


def state_after_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state after applying every batch in order, computed in a single pass."""
    return state.compute_final_state(
        read_table(spark, data_dir, "parcel_updates"),
        read_table(spark, data_dir, "parcel_states"),
    )


def summary_since_stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest flags and whether it was ever delivered, including its stored state."""
    transitions = state.compute_state_transitions(
        read_table(spark, data_dir, "parcel_updates"),
        read_table(spark, data_dir, "parcel_states"),
    )
    return state.summarize_state_transitions(transitions)


def parcel_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's first handover, first delivery and latest entry times from its full history."""
    return history.milestones(
        explode_valid_entries(read_table(spark, data_dir, "parcel_updates"))
    )


def states_corrected_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute parcel states from their status histories and upsert them into the stored state."""
    corrected = history.flags_from_history(
        explode_valid_entries(read_table(spark, data_dir, "parcel_updates"))
    )
    return upsert(read_table(spark, data_dir, "parcel_states"), corrected, ["code"])


def deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows deleted by update batches, using the state table's schema so they can be restored."""
    stored_states = read_table(spark, data_dir, "parcel_states")
    transitions = state.compute_state_transitions(
        read_table(spark, data_dir, "parcel_updates"), stored_states
    )
    deleted = transitions.filter(col("before").isNotNull() & col("after").isNull())
    return deleted.select("*", "before.*").select(*stored_states.columns)


def point_events_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-point events with columns renamed to match the parcel tables."""
    events = read_table(spark, data_dir, "mpok_events")
    return events.select(
        col("aggregate_id").alias("mpok_id"),
        col("id").alias("mpok_event_id"),
        POINT_TIME,
    )


def point_events_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-point events sorted by point, time, id and batch."""
    return read_table(spark, data_dir, "mpok_events").orderBy(
        "aggregate_id", POINT_TIME, "id", "batch_no"
    )


def point_events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service-point events per hour from the first event to the last, filling empty hours with zero."""
    event_hours = (
        read_table(spark, data_dir, "mpok_events")
        .select(period_index(POINT_TIME, _HOUR).alias("id"))
        .dropna()
    )
    min_hour, max_hour = event_hours.agg(F.min("id"), F.max("id")).first()
    all_hours = (
        spark.range(0) if min_hour is None else spark.range(min_hour, max_hour + 1)
    )
    return all_hours.join(event_hours.groupBy("id").count(), "id", "left").select(
        timestamp_seconds(col("id") * 3600).alias("hour_start"),
        coalesce("count", lit(0)).alias("events"),
    )


def matching_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service-point event with the inclusive end of its window for matching parcel sightings."""
    return read_table(spark, data_dir, "mpok_events").withColumn(
        "matches_until", shifted(POINT_TIME, MatchRules().window)
    )


def events_inside_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel events flagged as being in a service point."""
    return read_table(spark, data_dir, "parcel_events").filter("was_in_mpok")


def events_naming_a_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel events with a non-null service-point id, regardless of `was_in_mpok`."""
    return read_table(spark, data_dir, "parcel_events").filter(
        col("mpok_id").isNotNull()
    )


def contradictory_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel events whose `was_in_mpok` flag is inconsistent with `mpok_id`, ignoring null flags."""
    in_point = col("was_in_mpok")
    point_id = col("mpok_id")
    return read_table(spark, data_dir, "parcel_events").filter(
        (~in_point & (point_id >= 1))
        | (in_point & (point_id.isNull() | (point_id <= 0)))
    )


def timed_rows_of_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the timestamped service-point events and parcel sightings into one feed."""
    return lateness.union_feeds(
        read_table(spark, data_dir, "mpok_events"),
        read_table(spark, data_dir, "parcel_events"),
    )


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches possibly lost to clock skew: sightings 1 second to 1 hour before an event at the same point."""
    points = read_table(spark, data_dir, "mpok_events")
    parcels = read_table(spark, data_dir, "parcel_events")
    return interval_join(
        JoinSide(
            points.select(*POINT_COLUMNS), "aggregate_id", POINT_TIME, "mpok_event_"
        ),
        JoinSide(
            with_row_index(matching.sightings(parcels).select(*PARCEL_COLUMNS)),
            "mpok_id",
            PARCEL_TIME,
            "parcel_",
        ),
        since=-_HOUR,
        until=-timedelta(seconds=1),
        salting=matching.plan_point_salting(points, parcels),
    )


def sightings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcel sightings per service point and UTC date."""
    sightings = matching.sightings(read_table(spark, data_dir, "parcel_events"))
    return sightings.groupBy("mpok_id", utc_date(PARCEL_TIME).alias("event_date")).agg(
        count("*").alias("sightings")
    )


def events_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcel events per shard (parcel id modulo 16) to check for skew."""
    shard = (col("id") % _NUM_SHARDS).alias("shard")
    return (
        read_table(spark, data_dir, "parcel_events")
        .groupBy(shard)
        .agg(count("*").alias("events"))
    )


def last_known_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service point of each parcel's latest event, or null if that event has none."""
    latest_point_id = max_by(
        "mpok_id", struct(PARCEL_TIME, "batch_no", "mpok_id")
    ).alias("mpok_id")
    return (
        read_table(spark, data_dir, "parcel_events").groupBy("id").agg(latest_point_id)
    )


def last_parcel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each parcel."""
    order_columns = [PARCEL_TIME, "batch_no", "mpok_id", "was_in_mpok"]
    return latest_per_key(
        read_table(spark, data_dir, "parcel_events"), ["id"], order_columns
    )


def parcels_ever_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each parcel has ever been in a service point."""
    return (
        read_table(spark, data_dir, "parcel_events")
        .groupBy("id")
        .agg(any_true("was_in_mpok").alias("ever_in_mpok"))
    )


def customer_messages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer messages with keys and names decoded as strings."""
    return read_topic(spark, data_dir, "customers").select(
        "partition_no",
        "msg_offset",
        as_text("msg_key").alias("customer_key"),
        as_text("msg_value").alias("customer_name"),
    )


def spellings_of_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct transaction key as a customer id, to find padded and mistyped keys."""
    keys = (
        read_topic(spark, data_dir, "transactions")
        .select(as_text("msg_key").alias("customer_key"))
        .distinct()
    )
    return keys.withColumn("customer_id", lenient_integer("customer_key"))


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming job's per-customer spending metrics from the stored transactions."""
    return customers.spending_per_customer(read_topic(spark, data_dir, "transactions"))


def partitions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partitions containing each transaction key. Message order is undefined across partitions."""
    partitions = sort_array(collect_set("partition_no")).alias("partitions")
    return (
        read_topic(spark, data_dir, "transactions")
        .groupBy(as_text("msg_key").alias("customer_key"))
        .agg(partitions)
    )


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset to consume for each sensor topic partition, as a (partition, offset) struct."""
    position = make_struct(
        partition_no=col("partition_no"),
        msg_offset=F.max("msg_offset") + lit(1).cast("bigint"),
    )
    messages = read_table(spark, data_dir, "reading_messages")
    return (
        messages.groupBy("topic", "partition_no")
        .agg(position.alias("position"))
        .drop("partition_no")
    )


def reading_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each delimited reading into raw tokens, for debugging decoding failures."""
    tokens = split(as_text("msg_value"), ",").alias("tokens")
    return read_topic(spark, data_dir, "readings").select(
        "partition_no", "msg_offset", tokens
    )


def reading_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delimited reading's event time and its broker ingestion delay in seconds."""
    delay = (unix_seconds("broker_ts") - unix_seconds("event_time")).alias(
        "delay_seconds"
    )
    decoded = readings.delimited_readings(read_topic(spark, data_dir, "readings"))
    return decoded.select("partition_no", "msg_offset", "event_time", delay)


def typed_delimited_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both delimited topics, readings and heartbeats, into typed rows."""
    decoded = readings.delimited_readings(
        filter_by_topic(
            read_table(spark, data_dir, "reading_messages"), *DELIMITED_TOPICS
        )
    )
    return decoded.select(
        "topic", "partition_no", "msg_offset", "id", "v", "second", "event_time"
    )


def typed_json_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON readings into typed rows that include their message keys."""
    decoded = readings.json_readings(read_topic(spark, data_dir, "readings-json"))
    return decoded.select(
        "partition_no",
        "msg_offset",
        as_text("msg_key").alias("sensor_key"),
        "valid_json",
        "id",
        "v",
        "second",
    )


def hourly_sensor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each sensor's values and epoch seconds into ordered lists per event-time hour."""
    valid_readings = readings.filter_valid_timestamps(
        readings.delimited_readings(read_topic(spark, data_dir, "readings"))
    )
    return readings.collect_ordered_lists(
        valid_readings,
        [
            "id",
            timestamp_seconds(period_index("event_time", _HOUR) * 3600).alias(
                "hour_start"
            ),
        ],
    )


def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's values by merging per-batch partial aggregates."""
    sum_aggregate = integer_sum()
    decoded = readings.delimited_readings(read_topic(spark, data_dir, "readings"))
    partial_states = decoded.groupBy("id", "batch_no").agg(
        sum_aggregate.state("v").alias("state")
    )
    return partial_states.groupBy("id").agg(
        sum_aggregate.of_states("state").alias("total")
    )


def decoding_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages in the three structured topics, discard the output and return row counts."""
    decoders = {
        "readings": readings.delimited_readings,
        "readings-json": readings.json_readings,
        "transactions": customers.decode_transactions,
    }
    counts = [
        make_struct(
            topic=lit(topic),
            decoded=lit(dry_run(decode(read_topic(spark, data_dir, topic)))).cast(
                "bigint"
            ),
        )
        for topic, decode in decoders.items()
    ]
    return spark.range(1).select(inline(array(*counts)))


def log_files_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the files of each event log in replay order."""
    files = (
        filter_log_lines(read_table(spark, data_dir, "eventlog_lines"))
        .select("log_dir", "file_name")
        .distinct()
    )
    day_key = file_sort_key().withField(
        "file_name", substring("file_name", 1, len("eventlog-yyyy-MM-dd"))
    )
    return with_sliced_window_columns(
        files, ["log_dir"], day_key, [file_sort_key()], file_no=row_number()
    )


def log_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each log with malformed lines, report whether it is truncated and how many other lines are corrupt."""
    malformed = screening.find_malformed_lines(
        filter_log_lines(read_table(spark, data_dir, "eventlog_lines"))
    )
    return malformed.groupBy("log_dir").agg(
        any_true("tolerated").alias("truncated"),
        count_if(~col("tolerated")).alias("damaged_lines"),
    )


def unknown_properties_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per log, event kind and unknown property, to find the applications that write them."""
    lines = filter_log_lines(read_table(spark, data_dir, "eventlog_lines"))
    validated = screening.validate_lines(
        lines, read_table(spark, data_dir, "eventlog_kinds")
    )
    unknown_properties = validated.select(
        "log_dir", "event_kind", explode("unknown_properties").alias("property")
    )
    return unknown_properties.groupBy(*unknown_properties.columns).agg(
        count("*").alias("lines")
    )


def completed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per finished stage attempt."""
    return tasks.build_stage_table(
        filter_log_lines(read_table(spark, data_dir, "eventlog_lines"))
    )
