"""Tests for incremental hot key detection in streams. All messages are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from eventfold.operators.splits import (
    BatchStats,
    HotKeySplits,
    plan_stream_join_salting,
)
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.streaming.buffer import JoinBuffer
from eventfold.streaming.customers import CustomerTransactions
from eventfold.streaming.job import RunOptions
from tests.landing import MicroBatchSource
from tests.rows import parse_utc, make_df, collect_rows, collect_sorted_rows


def test_hot_key_split_grows_with_load_and_is_dropped_after_eviction():
    uniform = BatchStats(80_000)
    warm = BatchStats(8_000, heavy=[[2, 2_000]])
    hot = BatchStats(8_000, heavy=[[2, 8_000]])
    splits, history = HotKeySplits(0, {}), []
    for buffered, new in [
        ([], uniform),
        ([uniform], warm),
        ([uniform, warm], hot),
        ([uniform, warm, hot], uniform),
        ([uniform], uniform),
    ]:
        history.append(splits := splits.learned(buffered, new, partitions=8))
    assert history == [(0, {}), (1, {2: 4}), (2, {2: 16}), (2, {2: 16}), (3, {})]
    assert (
        HotKeySplits(0, {})
        .learned([], BatchStats(20, heavy=[[2, 20]]), partitions=1_000)
        .parts
        == {}
    )


def test_salt_grid_is_bounded_for_keys_hot_on_both_sides():
    salting = plan_stream_join_salting(
        HotKeySplits(1, {2: 4096, 4: 2, 6: 8}), HotKeySplits(1, {2: 4096, 4: 4096})
    )
    assert (salting.left, salting.right) == ({2: 64, 4: 2, 6: 8}, {2: 128, 4: 4096})


def test_salting_scales_with_load_when_key_becomes_hot_after_restart(
    spark, namespace, folder, tmp_path
):
    def make_topic(name: str, payload: bytes, keys_by_batch: list[list[int]]):
        keys = [
            (b"%d" % key, batch)
            for batch, keys in enumerate(keys_by_batch)
            for key in keys
        ]
        rows = [
            (key, payload, name, 0, offset, parse_utc("2025-03-03"), 1, batch)
            for offset, (key, batch) in enumerate(keys)
        ]
        return make_df(spark, TABLE_SCHEMAS["customer_messages"], rows)

    all_keys = list(range(600))
    customer_keys = [all_keys, [], [7], [7, 8]]
    txn_keys = [all_keys, all_keys + [7] * 150, all_keys + [7] * 3_000, [7]]
    topics = [
        make_topic("customers", b"Ann", customer_keys),
        make_topic("transactions", b'{"total": 1}', txn_keys),
    ]
    source = MicroBatchSource(tmp_path / "landing", topics)
    salt_counts = []
    for partitions in (4, 8, 16, 16):
        options = RunOptions(state_partitions=partitions, bucket_bytes=4096)
        job = CustomerTransactions(namespace.table("pairs"), folder, options)
        pairs_df = job.drain(*source.land(1))
        salt_counts.append(list(job.join.right.splits().parts.values()))
    assert (
        salt_counts == [[], [4], [32], [32]] and job.join.right.splits().generation == 2
    )

    customer_counts, txn_counts = (
        Counter(sum(keys, [])) for keys in (customer_keys, txn_keys)
    )
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == sum(customer_counts[key] * txn_counts[key] for key in customer_counts)
    )
    buffered_df = job.join.right.earlier(4)
    rows_per_salt_df = buffered_df.groupBy(
        "msg_key", job.join.salting().right_salts(buffered_df, "msg_key")
    ).count()
    assert rows_per_salt_df.agg(F.max("count")).first()[0] < txn_counts.total() / 16


def test_lookups_cover_all_split_generations_and_cold_keys_skip_hot_buckets(
    spark, folder
):
    options = RunOptions(state_partitions=8, bucket_bytes=40_000)
    buffer = JoinBuffer(spark, folder, "k long, v long, t timestamp", "k", "t", options)
    # Each part is too large to be merged with the next. Key 7 has no skew in the first part and increasing skew later.
    for trigger, (num_rows, num_hot_rows) in enumerate(
        [(80_000, 0), (24_000, 4_000), (8_000, 6_000)]
    ):
        key = when(col("id") < num_hot_rows, 7).otherwise(col("id"))
        batch_df = spark.range(num_rows, numPartitions=1).select(
            key.alias("k"), xxhash64("id").alias("v")
        )
        buffer.add(batch_df.withColumn("t", timestamp_seconds(lit(trigger))), trigger)
    assert [
        [len(buckets) for buckets in part.own_buckets().values()]
        for part in buffer.parts()
    ] == [[], [4], [4]]
    assert [
        [salt_count for _, salt_count in part.splits] for part in buffer.parts()
    ] == [[], [4], [16]]

    def read_candidates(key: int):
        return buffer.earlier(3, make_df(spark, "k long", [(key,)]))

    assert read_candidates(7).filter("k = 7").count() == 10_001
    assert (
        read_candidates(7_000).filter("k = 7000").count() == 3
        and read_candidates(7_000).count() < 5_000
    )


def test_buffer_stays_bounded_when_far_future_rows_block_part_eviction(spark, folder):
    buffer = JoinBuffer(
        spark, folder, "k long, t timestamp", "k", "t", RunOptions(compact_every=3)
    )
    for trigger in range(9):
        now = parse_utc("2025-03-03") + timedelta(hours=trigger)
        batch_df = make_df(
            spark,
            "k long, t timestamp",
            [(key, now) for key in range(100)] + [(-1, parse_utc("9999-01-01"))],
        )
        buffer.add(
            batch_df.coalesce(1), trigger, evict_before=round(now.timestamp() * 1e6)
        )
        assert buffer.held_rows() < 320
    assert collect_sorted_rows(buffer.read().filter("k <= 0"), "k") == [(-1,)] * 9 + [
        (0,)
    ]
    recently_evicted_df = buffer.earlier(8, until=round(now.timestamp() * 1e6))
    assert collect_rows(recently_evicted_df.agg(F.max("t"))) == [
        (now - timedelta(hours=1),)
    ]
