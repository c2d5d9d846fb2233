"""Tests comparing the skew-handling operators with standard window functions and brute-force results."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, last, when

from eventfold.operators.joins import (
    JoinSide,
    asof_join,
    interval_join,
    keyed_join,
    lookup_join,
)
from eventfold.operators.keyed import latest_per_key, upsert
from eventfold.operators.quantiles import exact_quantiles
from eventfold.operators.sessions import Sessionizer
from eventfold.operators.skew import SaltingPlan, broadcast_if_small, with_row_index
from eventfold.operators.slices import (
    lead,
    group_sum,
    last_non_null,
    with_sliced_window_columns,
    lag,
    row_number,
    running_sum,
)
from tests.rows import (
    parse_utc,
    make_df,
    sort_nulls_first,
    collect_rows,
    collect_sorted_rows,
)

SKEWED_KEYS = ["hot"] * 4 + ["a", "b", None]


@pytest.mark.parametrize("slice_length", [1, 16, 10_000])
def test_sliced_windows_match_standard_windows(spark, slice_length):
    rng = random.Random(slice_length)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            t,
            rng.randrange(-3, 4),
            rng.choice([None, None, "x", "y"]),
        )
        for t in range(-100, 100)
    ]
    df = make_df(spark, "k string, t int, n int, label string", rows)
    sliced = with_sliced_window_columns(
        df,
        ["k"],
        floor(col("t") / slice_length),
        ["t"],
        number=row_number(),
        so_far=running_sum("n"),
        total=group_sum("n"),
        before=lag("label"),
        after=lead("label"),
        known=last_non_null("label"),
    )
    window = Window.partitionBy("k").orderBy("t")
    expected = df.withColumns(
        {
            "number": F.row_number().over(window),
            "so_far": F.sum("n").over(window),
            "total": F.sum("n").over(Window.partitionBy("k")),
            "before": F.lag("label").over(window),
            "after": F.lead("label").over(window),
            "known": last("label", ignorenulls=True).over(window),
        }
    )
    assert collect_sorted_rows(sliced) == collect_sorted_rows(expected)


def test_exact_quantiles(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            rng.choice([None, 7, 7, rng.randrange(-(2**21), 2**21)]),
        )
        for _ in range(500)
    ]
    rows += [("one", 5), ("none", None)]
    probabilities = {"low": 0, "p10": 0.1, "median": 0.5, "high": 1}
    result = {
        key: quantiles
        for key, *quantiles in collect_rows(
            exact_quantiles(
                make_df(spark, "k string, v bigint", rows), ["k"], "v", **probabilities
            )
        )
    }
    assert result.pop("none") == [None] * 4
    for key in {*SKEWED_KEYS, "one"}:
        values = [v for k, v in rows if k == key and v is not None]
        assert result[key] == pytest.approx(
            np.quantile(values, list(probabilities.values())).tolist()
        )


def test_latest_per_key_preserves_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "keyless"),
    ]
    latest = latest_per_key(
        make_df(spark, "k string, t int, v string", rows), ["k"], ["t"]
    )
    assert collect_sorted_rows(latest) == [(None, 1, "keyless"), ("a", 2, None)]


def test_upsert(spark):
    target = make_df(spark, "k string, v int", [("kept", 1), ("changed", 1), (None, 1)])
    changes = make_df(spark, "v int, k string", [(2, "changed"), (2, "new"), (2, None)])
    assert collect_sorted_rows(upsert(target, changes, ["k"])) == [
        (None, 2),
        ("changed", 2),
        ("kept", 1),
        ("new", 2),
    ]


def _make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_timestamp():
        return parse_utc("2025-03-08") + timedelta(
            hours=6 * rng.randrange(14), microseconds=rng.choice([-1, 0, 0, 1])
        )

    rows = [
        (
            n,
            rng.choice(SKEWED_KEYS),
            None if rng.random() < 0.05 else random_timestamp(),
        )
        for n in range(count)
    ]
    return rows + rows[:5]


def _make_join_sides(spark, left_rows, right_rows) -> tuple[JoinSide, JoinSide]:
    schema = "id int, k string, t timestamp"
    return JoinSide(make_df(spark, schema, left_rows), "k", "t", "left_"), JoinSide(
        make_df(spark, schema, right_rows), "k", "t", "right_"
    )


def _make_salting_variants(left: JoinSide, right: JoinSide) -> list[SaltingPlan]:
    """Return an unsalted plan and plans that salt every key on the left, the right and both sides."""
    full_plan = SaltingPlan.measure(
        left.rows.select("k"), right.rows.select("k"), partitions=128
    )
    assert full_plan.left.keys() == full_plan.right.keys() and len(full_plan.left) == 3
    return [
        SaltingPlan(),
        SaltingPlan(left=full_plan.left),
        SaltingPlan(right=full_plan.right),
        full_plan,
    ]


@pytest.mark.parametrize("since, until", [(0, 24), (-6, 6), (0, 0), (-30, -12)])
def test_interval_join_against_brute_force(spark, since, until):
    since, until = timedelta(hours=since), timedelta(hours=until)
    left_rows = _make_timestamped_rows(1, 40)
    right_rows = _make_timestamped_rows(2, 150)
    left, right = _make_join_sides(spark, left_rows, right_rows)
    expected = sort_nulls_first(
        a + b
        for a in left_rows
        for b in right_rows
        if None not in a + b and a[1] == b[1] and since <= b[2] - a[2] <= until
    )
    assert expected
    for salting in _make_salting_variants(left, right):
        joined = interval_join(left, right, until, since, salting)
        assert joined.columns == [
            "left_id",
            "left_k",
            "left_t",
            "right_id",
            "right_k",
            "right_t",
        ]
        assert collect_sorted_rows(joined) == expected


def test_keyed_and_lookup_joins_against_brute_force(spark):
    left_rows = _make_timestamped_rows(5, 60)
    right_rows = _make_timestamped_rows(6, 30)
    deduplicated_right = {row[1]: row for row in right_rows if row[1] != "b"}
    left, right = _make_join_sides(spark, left_rows, right_rows)
    expected_keyed = sort_nulls_first(
        a + b
        for a in left_rows
        for b in right_rows
        if a[1] is not None and a[1] == b[1]
    )
    lookup = {
        key: (n, t) for n, key, t in deduplicated_right.values() if key is not None
    }
    expected_lookup = sort_nulls_first(
        row + lookup.get(row[1], (None, None)) for row in left_rows
    )
    for salting in _make_salting_variants(left, right):
        assert collect_sorted_rows(keyed_join(left, right, salting)) == expected_keyed
        assert (
            collect_sorted_rows(
                lookup_join(
                    *_make_join_sides(spark, left_rows, deduplicated_right.values()),
                    salting,
                )
            )
            == expected_lookup
        )


def test_joins_reject_invalid_arguments(spark):
    left, right = _make_join_sides(spark, [], [])
    with pytest.raises(ValueError, match="before it begins"):
        interval_join(left, right, until=timedelta(0), since=timedelta(hours=1))
    stream = spark.readStream.load(format="rate")
    with pytest.raises(ValueError, match="two streams"):
        interval_join(
            *(JoinSide(stream, "value", "timestamp", prefix) for prefix in "ab"),
            until=timedelta(hours=1),
        )
    with pytest.raises(ValueError, match="prefixes"):
        keyed_join(left, left)


@pytest.mark.parametrize("within", [None, timedelta(hours=6)])
def test_asof_join_against_brute_force(spark, within):
    left_rows = _make_timestamped_rows(3, 150)
    right_rows = _make_timestamped_rows(4, 30)

    def find_asof_match(key, timestamp) -> tuple:
        candidates = [
            (t, n)
            for n, k, t in right_rows
            if None not in (k, t, timestamp) and k == key and t <= timestamp
        ]
        return max(
            (
                row
                for row in candidates
                if within is None or timestamp - row[0] <= within
            ),
            default=(None, None),
        )[::-1]

    sides = _make_join_sides(spark, left_rows, right_rows)
    for salting in _make_salting_variants(*sides):
        joined = asof_join(
            *sides, ["id"], within, salting, slice_length=timedelta(hours=4)
        )
        assert collect_sorted_rows(joined) == sort_nulls_first(
            row + find_asof_match(*row[1:]) for row in left_rows
        )


@pytest.mark.parametrize(
    "copies", [False, True], ids=["different rows", "copies of one row"]
)
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_balances_hot_key_with_a_third_of_the_rows(
    spark, folder, hot_side, copies
):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    spark.range(30_000).select(
        key.alias("k"), (key if copies else col("id")).alias("v")
    ).write.parquet(folder)
    skewed_df = with_row_index(spark.read.parquet(folder))
    small_df = spark.range(-1, 10)
    sides = (
        (skewed_df.select("k"), small_df)
        if hot_side == "left"
        else (small_df, skewed_df.select("k"))
    )
    salting = SaltingPlan.measure(*sides, partitions=16)
    assert (len(salting.left), len(salting.right)) == (
        (1, 0) if hot_side == "left" else (0, 1)
    )
    salts = (salting.left_salts if hot_side == "left" else salting.right_salts)(
        skewed_df, "k"
    )
    max_group_size = (
        skewed_df.select("k", salts.alias("salt"))
        .groupBy("k", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 30_000 / 16 / 2


def test_only_small_tables_are_broadcast(spark):
    small_df = broadcast_if_small(spark.range(3), max_rows=3)
    large_df = spark.range(4)
    assert collect_sorted_rows(small_df) == [(0,), (1,), (2,)]
    assert "broadcast" in small_df._jdf.queryExecution().analyzed().toString()
    assert broadcast_if_small(large_df, max_rows=3) is large_df
    assert broadcast_if_small(large_df, max_bytes=16) is large_df


@pytest.mark.parametrize("slice_seconds", [7, 60, 3600])
def test_sessionizer_merges_fragments_across_batches(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    events = [
        (rng.choice(SKEWED_KEYS), rng.randrange(-300, 600), 1) for _ in range(250)
    ]
    sessionizer = Sessionizer(["k"], ["n"], gap=10, slice_seconds=slice_seconds)
    first_fragments, second_fragments = (
        sessionizer.fragments(
            make_df(spark, "k string, second bigint, n int", events[i::2]), "second"
        )
        for i in (0, 1)
    )

    expected = []
    for key, event_time, _ in sort_nulls_first(events):
        if expected and expected[-1][0] == key and event_time - expected[-1][2] <= 10:
            expected[-1] = (key, expected[-1][1], event_time, expected[-1][3] + 1)
        else:
            expected.append((key, event_time, event_time, 1))
    assert (
        collect_sorted_rows(
            sessionizer.stitch(
                sessionizer.merge(first_fragments.union(second_fragments))
            )
        )
        == expected
    )
