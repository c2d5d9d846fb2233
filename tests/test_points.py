"""Tests for counting the parcels seen after each service-point event without materializing join pairs."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from eventfold.plans import points_sql
from eventfold.points.counting import count_parcels_per_event
from eventfold.points.matching import MatchRules
from eventfold.sources.schemas import PARCEL_EVENT_SCHEMA, POINT_EVENT_SCHEMA
from eventfold.sources.tables import read_table
from tests.comparison import assert_same_rows, connect_duckdb
from tests.rows import (
    parse_utc,
    make_df,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("folder_name", ["data_dir", "awkward_dir"])
def test_sweep_line_counts_match_sql(spark, request, folder_name):
    input_dir = request.getfixturevalue(folder_name)
    feeds = read_table(spark, input_dir, "mpok_events"), read_table(
        spark, input_dir, "parcel_events"
    )
    expected = (
        connect_duckdb(input_dir).sql(points_sql.PARCELS_PER_EVENT).to_arrow_table()
    )
    assert_same_rows(count_parcels_per_event(*feeds), expected)


@pytest.mark.parametrize("hours", [0, 6, 24])
def test_counts_match_brute_force(spark, hours):
    rng = random.Random(hours)
    window = timedelta(hours=hours)

    def random_timestamp():
        offset = timedelta(
            hours=3 * rng.randrange(-20, 20), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return None if rng.random() < 0.05 else parse_utc("1970-01-01") + offset

    events = [(n % 70, random_timestamp(), rng.choice([1, 1, 2, 3])) for n in range(80)]
    sightings = [
        (
            rng.randrange(12),
            rng.choice([True, True, False, None]),
            rng.choice([1, 2, None]),
            random_timestamp(),
        )
        for _ in range(600)
    ]

    def compute_expected(start, point_id) -> tuple:
        at_point = [
            (parcel_id, t)
            for parcel_id, is_inside, parcel_point_id, t in set(sightings)
            if is_inside and parcel_point_id == point_id and t and start
        ]
        matches = [
            (parcel_id, t) for parcel_id, t in at_point if start <= t <= start + window
        ]
        return (
            len(matches),
            len(dict(matches)),
            min((t for _, t in matches), default=None),
        )

    result = count_parcels_per_event(
        make_df(spark, POINT_EVENT_SCHEMA, events * 2),
        make_df(spark, PARCEL_EVENT_SCHEMA, sightings * 2),
        MatchRules(window=window),
    )
    assert collect_sorted_rows(result) == sort_nulls_first(
        (n, point_id, t, *compute_expected(t, point_id))
        for n, t, point_id in set(events)
    )


def test_hot_key_in_both_feeds_does_not_materialize_pairs(spark):
    # On average each event precedes half of the sightings, so a join would produce five billion pairs.
    num_rows = 100_000
    timestamp = timestamp_seconds(col("id") / 2)
    point_id = lit(7).cast("bigint")
    events_df = (
        spark.range(num_rows)
        .select("id", timestamp, point_id)
        .toDF(*make_df(spark, POINT_EVENT_SCHEMA, []).columns)
    )
    sightings_df = spark.range(num_rows).select(
        col("id") % 1_000, lit(True), point_id, timestamp
    )
    result = count_parcels_per_event(
        events_df, sightings_df.toDF(*make_df(spark, PARCEL_EVENT_SCHEMA, []).columns)
    )
    expected = [(n, num_rows - n, min(num_rows - n, 1_000)) for n in range(num_rows)]
    assert (
        sorted(collect_rows(result, "mpok_event_id", "sightings", "parcels"))
        == expected
    )


def _make_hourly_feeds(
    spark, num_events: int, num_sightings: int
) -> tuple[DataFrame, DataFrame]:
    """Build feeds for ten points, each with an hourly event and a new parcel sighting one second later."""
    point_id = col("id") % 10
    epoch_seconds = floor(col("id") / 10) * 3_600
    events_df = spark.range(num_events).select(
        "id", timestamp_seconds(epoch_seconds), point_id
    )
    sightings_df = spark.range(num_sightings).select(
        "id", lit(True), point_id, timestamp_seconds(epoch_seconds + 1)
    )
    return (
        events_df.toDF(*make_df(spark, POINT_EVENT_SCHEMA, []).columns),
        sightings_df.toDF(*make_df(spark, PARCEL_EVENT_SCHEMA, []).columns),
    )


def _iter_shuffle_row_counts(plan) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if plan.nodeName().endswith("QueryStage"):
        yield from _iter_shuffle_row_counts(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_shuffle_row_counts(plan.children().apply(index))


def test_sweep_line_deltas_are_aggregated_once_and_only_at_sighting_timestamps(spark):
    num_events, num_sightings = 100, 5_000
    result = count_parcels_per_event(
        *_make_hourly_feeds(spark, num_events, num_sightings)
    )
    assert [(row.sightings, row.parcels) for row in result.collect()] == [
        (24, 24)
    ] * num_events
    *other_row_counts, delta_row_count = sorted(
        _iter_shuffle_row_counts(
            result._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert delta_row_count <= 2 * num_sightings + 2 * num_events
    assert max(other_row_counts) <= num_sightings + 2 * num_events


def test_partition_count_scales_with_sighting_count(spark):
    def get_partition_counts(num_sightings: int) -> list[int]:
        plan = (
            count_parcels_per_event(*_make_hourly_feeds(spark, 10, num_sightings))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return sorted(
            {int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)}
        )

    assert (get_partition_counts(100_000_000), get_partition_counts(300_000_000)) == (
        [200],
        [600],
    )


def test_non_skewed_keys_are_shuffled_once(spark):
    num_events = 4_000
    num_sightings = 40_000
    num_points = 2_000
    point_id = col("id") % num_points
    epoch_seconds = floor(col("id") / num_points) * 3_600
    events_df = spark.range(num_events).select(
        "id", timestamp_seconds(epoch_seconds), point_id
    )
    sightings_df = spark.range(num_sightings).select(
        "id", lit(True), point_id, timestamp_seconds(epoch_seconds)
    )
    result = count_parcels_per_event(
        events_df.toDF(*make_df(spark, POINT_EVENT_SCHEMA, []).columns),
        sightings_df.toDF(*make_df(spark, PARCEL_EVENT_SCHEMA, []).columns),
    )
    assert (
        sorted(row.parcels for row in result.collect())
        == [19] * num_points + [20] * num_points
    )
    assert (
        sum(
            _iter_shuffle_row_counts(
                result._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        == num_sightings + num_events
    )


@pytest.mark.parametrize("hours", [0, 6, 24])
def test_nulls_duplicates_and_window_bounds_are_handled_regardless_of_skew(
    spark, hours
):
    rng = random.Random(hours)
    window = timedelta(hours=hours)

    def random_timestamp():
        offset = timedelta(
            hours=3 * rng.randrange(-10, 10), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return None if rng.random() < 0.05 else parse_utc("1970-01-01") + offset

    def random_point_id():
        return rng.choice([None, 0, 0, *(rng.randrange(1, 300) for _ in range(7))])

    events = [
        (rng.choice([None, 1, 2, 3]), random_timestamp(), random_point_id())
        for _ in range(1_000)
    ]
    sightings = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([True] * 6 + [False, None]),
            random_point_id(),
            random_timestamp(),
        )
        for _ in range(6_000)
    ]
    valid_sightings = {row for row in sightings if row[1] and None not in row}

    def compute_expected(start, point_id) -> tuple:
        matches = [
            (n, t)
            for n, _, parcel_point_id, t in valid_sightings
            if parcel_point_id == point_id and start and start <= t <= start + window
        ]
        return (
            len(matches),
            len(dict(matches)),
            min((t for _, t in matches), default=None),
        )

    feeds = make_df(spark, POINT_EVENT_SCHEMA, events + events[::3]), make_df(
        spark, PARCEL_EVENT_SCHEMA, sightings + sightings[::3]
    )
    result = count_parcels_per_event(*feeds, MatchRules(window=window))
    assert collect_sorted_rows(result) == sort_nulls_first(
        (n, point_id, t, *compute_expected(t, point_id))
        for n, t, point_id in set(events)
    )


def test_empty_feeds(spark):
    event = (1, parse_utc("2025-03-01"), 7)
    empty_events_df = make_df(spark, POINT_EVENT_SCHEMA, [])
    empty_sightings_df = make_df(spark, PARCEL_EVENT_SCHEMA, [])
    assert (
        collect_rows(count_parcels_per_event(empty_events_df, empty_sightings_df)) == []
    )
    assert collect_rows(
        count_parcels_per_event(
            make_df(spark, POINT_EVENT_SCHEMA, [event]), empty_sightings_df
        )
    ) == [(1, 7, event[1], 0, 0, None)]
