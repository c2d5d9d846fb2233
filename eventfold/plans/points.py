"""Jobs over `mpok_events` (service-point events) and `parcel_events` (parcel sightings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.operators.skew import with_row_index
from eventfold.plans.workspace import create_backlog_job, stream_table
from eventfold.points import activity, counting, flows, lateness, matching
from eventfold.points.matching import plan_point_salting
from eventfold.sources.files import new_work_folder
from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA
from eventfold.sources.tables import read_table
from eventfold.sources.versions import write_next_version
from eventfold.streaming.points import PointTotals


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "mpok_events"), read_table(
        spark, data_dir, "parcel_events"
    )


def mpok_parcel_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the interval join of all service-point events to parcels seen there in the next 24 hours."""
    feeds = _read_feeds(spark, data_dir)
    pairs = matching.match_events(
        *map(with_row_index, feeds), salting=plan_point_salting(*feeds)
    )
    return write_next_version(pairs, new_work_folder(spark, "point-pairs"))


def mpok_event_parcel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels seen in the 24 hours after each service-point event, including events with no matches."""
    return counting.count_parcels_per_event(*_read_feeds(spark, data_dir))


def mpok_parcel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sighting to the latest event at its service point in the preceding 24 hours."""
    point_events, parcel_events = _read_feeds(spark, data_dir)
    return matching.attribute_sightings(
        point_events,
        parcel_events,
        salting=plan_point_salting(point_events, parcel_events),
    )


def mpok_parcel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each parcel's moves between service points and return traffic and travel time per route."""
    moves = flows.extract_parcel_moves(read_table(spark, data_dir, "parcel_events"))
    return flows.aggregate_route_traffic(
        write_next_version(moves, new_work_folder(spark, "parcel-moves"))
    )


def mpok_join_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pairs that the streaming join misses because it drops late rows."""
    feeds = _read_feeds(spark, data_dir)
    return lateness.repair(
        *map(with_row_index, feeds),
        new_work_folder(spark, "point-repair"),
        salting=plan_point_salting(*feeds),
    )


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed that each of five candidate watermark delays would drop."""
    return lateness.compute_delay_profile(*_read_feeds(spark, data_dir))


def custom_aggregate_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service point's active hours of the day using an aggregate with a single-integer buffer."""
    return activity.compute_active_hours(read_table(spark, data_dir, "parcel_events"))


def approx_parcels_per_mpok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service point's distinct parcel count from stored daily sketches."""
    sketches = activity.build_daily_sketches(
        read_table(spark, data_dir, "parcel_events")
    )
    return activity.estimate_distinct_parcels(
        write_next_version(sketches, new_work_folder(spark, "point-sketches"))
    )


def stream_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per service point in a streaming aggregation and read its state from the checkpoint."""
    job = create_backlog_job(PointTotals, spark, data_dir, "parcel_events")
    return job.drain(
        stream_table(spark, data_dir, "parcel_events", PARCEL_EVENT_SCHEMA)
    )
