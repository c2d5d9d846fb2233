"""DuckDB reference queries for `eventfold.plans.tables`, run against views named after the input tables."""

EVENTS_WITH_DATE = "SELECT *, make_timestamp(epoch_us(parcel_origin_timestamp))::DATE AS event_date FROM parcel_events"

DISTINCT_POINT_EVENTS = "SELECT DISTINCT id, mpok_origin_timestamp, aggregate_id AS mpok_id FROM mpok_events"

LOADED_EVENTS_PER_DAY = f"""
SELECT event_date, count(*) AS events, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (
    SELECT id, was_in_mpok, mpok_id, parcel_origin_timestamp, event_date, min(batch_no) AS batch_no
    FROM ({EVENTS_WITH_DATE}) WHERE event_date IS NOT NULL GROUP BY ALL
) GROUP BY event_date"""

RESHAPED_EVENTS = """
SELECT id AS parcel_id, was_in_mpok, mpok_id, parcel_origin_timestamp, parcel_origin_timestamp::DATE AS seen_on,
       NULL::VARCHAR AS batch_no
FROM parcel_events"""
