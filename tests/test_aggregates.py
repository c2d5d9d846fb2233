"""Test that user-defined aggregates return the same result regardless of partitioning and merge order."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from eventfold.functions.aggregates import (
    Aggregate,
    integer_statistics,
    integer_sum,
    make_struct,
    sum_and_count,
)
from eventfold.operators.fold import Fold, top_k_distinct
from eventfold.sources.tables import dry_run
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _group_by_parity(spark, partitions: int):
    return spark.range(0, 5, 1, partitions).groupBy((col("id") % 2).alias("gid"))


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_scalar_and_struct_state(spark, partitions):
    result_df = _group_by_parity(spark, partitions).agg(
        integer_sum()("id").alias("sum"), sum_and_count()("id").alias("both")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 6, {"total": 6, "n": 3}),
        (1, 4, {"total": 4, "n": 2}),
    ]
    assert dry_run(result_df) == 2


def test_finish_function_determines_result(spark):
    scalar_agg = Aggregate(
        lit(0), lambda state, value: lit(1), F.max, finish=lambda state: lit(3)
    )
    struct_agg = Aggregate(
        make_struct(id=lit(0)),
        lambda state, value: state,
        {"id": F.max},
        lambda state: make_struct(id=lit(3)),
    )
    result_df = _group_by_parity(spark, 2).agg(
        scalar_agg("id").alias("scalar"), struct_agg("id").alias("struct")
    )
    assert collect_sorted_rows(result_df) == [(0, 3, {"id": 3}), (1, 3, {"id": 3})]


def test_merges_stored_partial_states(spark):
    sum_count_agg = sum_and_count()
    values_df = make_df(spark, "part int, v int", [(0, 1), (0, 2), (1, 4), (2, None)])
    states_df = values_df.groupBy("part").agg(sum_count_agg.state("v").alias("state"))
    assert collect_rows(
        states_df.agg(sum_count_agg.of_states("state").alias("both"))
    ) == [({"total": 7, "n": 3},)]


def test_statistics_are_accurate_at_int32_limits(spark):
    int_max = 2**31 - 1
    groups = {
        "close": [int_max, int_max - 1, int_max],
        "equal": [-int_max] * 9,
        "wide": [int_max, -int_max - 1, 3],
        "negative": [-7, -2],
    }
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]] + [
        ("none", None)
    ]
    result = dict(
        collect_rows(
            make_df(spark, "g string, v int", rows)
            .groupBy("g")
            .agg(integer_statistics()("v").alias("s"))
        )
    )
    assert result.pop("none") == {
        "n": 0,
        "total": 0,
        "low": None,
        "high": None,
        "mean": None,
        "variance": None,
    }
    for name, values in groups.items():
        expected = [
            len(values),
            sum(values),
            min(values),
            max(values),
            statistics.mean(values),
            statistics.pvariance(values),
        ]
        assert list(result[name].values()) == pytest.approx(expected, rel=1e-12)
    assert result["equal"]["variance"] == 0


@pytest.mark.parametrize("parts", [1, 3, 65_536])
def test_top_k_distinct_matches_brute_force(spark, parts):
    rng = random.Random(parts)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(-4, 5)]))
        for _ in range(400)
    ]
    rows += [("few", 1), ("none", None)]
    result_df = top_k_distinct(3).per_group(
        make_df(spark, "k string, v int", rows).repartition(5), ["k"], "v", "top", parts
    )
    counts_by_key = {
        key: Counter(v for k, v in rows if k == key and v is not None)
        for key, _ in rows
    }
    assert dict(collect_rows(result_df)) == {
        key: [
            {"value": v, "copies": n}
            for v, n in sorted(value_counts.items(), reverse=True)[:3]
        ]
        for key, value_counts in counts_by_key.items()
    }


def test_fold_includes_duplicate_values(spark):
    modulus = 1_000_003
    product_fold = Fold(
        start=lit(1).cast("bigint"),
        update=lambda state, value: state * value % modulus,
        merge=lambda left, right: left * right % modulus,
        finish=lambda state: -state,
    )
    values_df = spark.range(100_001).select(
        lit("k").alias("k"), when(col("id") < 5, 2).otherwise(3).alias("v")
    )
    assert collect_rows(product_fold.per_group(values_df, ["k"], "v", "product")) == [
        ("k", -(2**5 * pow(3, 99_996, modulus) % modulus))
    ]


def test_fold_bounds_partial_state_count_and_supports_tree_aggregation(spark):
    length_fold = Fold(
        start=lit(0),
        update=lambda state, text: state + length(text),
        merge=lambda a, b: a + b,
    )
    values_df = spark.range(20_000).select(
        (col("id") % 5).alias("k"), col("id").cast("string").alias("v")
    )
    assert (
        length_fold.partial_states(values_df, ["k"], "v", fan_in=65_536).count()
        <= 5 * 8
    )
    expected = sorted(collect_rows(values_df.groupBy("k").agg(F.sum(length("v")))))
    assert (
        sorted(
            collect_rows(
                length_fold.per_group(
                    values_df, ["k"], "v", "length", fan_in=16, levels=3
                )
            )
        )
        == expected
    )
