"""Equi-joins, lookup joins, interval joins and as-of joins, with salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, struct, when, xxhash64

from eventfold.functions.times import period_index, shifted
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import ROW_INDEX_COLUMN, SaltingPlan
from eventfold.operators.slices import last_non_null, with_sliced_window_columns

SALT_COLUMN = "_salt"
_RIGHT_SALT_COLUMN = "_right_salt"


@dataclass(frozen=True)
class JoinSide:
    """One input of a join. `prefix` is prepended to column names that appear on both sides."""

    rows: DataFrame
    key: str
    time: str | None = None
    prefix: str = ""


def keyed_join(
    left: JoinSide, right: JoinSide, salting: SaltingPlan = SaltingPlan()
) -> DataFrame:
    """Inner join on the join key. `salting` splits hot keys.

    In a stream-stream join the state is unbounded: rows are never evicted.
    """
    left, right = _disambiguate_columns(*_salt_sides(left, right, salting))
    return left.rows.join(right.rows, _salted_join_condition(left, right)).drop(
        SALT_COLUMN, _RIGHT_SALT_COLUMN
    )


def lookup_join(
    left: JoinSide, right: JoinSide, salting: SaltingPlan = SaltingPlan()
) -> DataFrame:
    """Left join to a lookup table with at most one row per key. `salting` splits the left side's hot keys.

    Adaptive query execution detects skew by compressed size, so it misses hot keys whose rows are duplicates.
    """
    left, right = _disambiguate_columns(
        *_salt_sides(left, right, SaltingPlan(left=salting.left))
    )
    return left.rows.join(right.rows, _salted_join_condition(left, right), "left").drop(
        right.key, SALT_COLUMN, _RIGHT_SALT_COLUMN
    )


def interval_join(
    left: JoinSide,
    right: JoinSide,
    until: timedelta,
    since: timedelta = timedelta(0),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Inner join on the join key where the right timestamp is `since` to `until` after the left timestamp.

    Both bounds are inclusive and nulls never match. `salting` splits hot keys. A time bucket is
    added to the join key, so each row is compared only with rows that are close in time.
    """
    if until < since:
        raise ValueError(f"The interval ends ({until}) before it begins ({since})")
    if left.rows.isStreaming and right.rows.isStreaming:
        raise ValueError(
            "This would keep two streams for good; join them with eventfold.streaming.joins.StreamJoin"
        )

    left, right = _disambiguate_columns(
        *_salt_sides(
            _drop_unmatchable_rows(left), _drop_unmatchable_rows(right), salting
        )
    )
    lower_bound = shifted(left.time, since)
    upper_bound = shifted(left.time, until)
    bucket_width = max(until - since, timedelta(seconds=1))
    buckets = sequence(
        period_index(lower_bound, bucket_width), period_index(upper_bound, bucket_width)
    )
    left_df = left.rows.withColumn("_when", explode(buckets))
    right_df = right.rows.withColumn(
        "_right_when", period_index(right.time, bucket_width)
    )
    time_conditions = [
        col("_when") == col("_right_when"),
        col(right.time).between(lower_bound, upper_bound),
    ]
    joined = left_df.join(
        right_df, [*_salted_join_condition(left, right), *time_conditions]
    )
    return joined.drop("_when", "_right_when", SALT_COLUMN, _RIGHT_SALT_COLUMN)


def asof_join(
    left: JoinSide,
    right: JoinSide,
    tie_break: Sequence[str] = (),
    within: timedelta | None = None,
    salting: SaltingPlan = SaltingPlan(),
    slice_length: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are resolved by the highest `tie_break` values. The right columns are null if
    there is no match or the match is older than `within`. The right key column is dropped.

    To avoid a many-to-many join, both sides are unioned and sorted into one timeline per key, and the
    right rows are forward-filled. A key that is hot on the left is salted across several timelines;
    a key that is hot on the right has its timeline partitioned into time slices.
    """
    left, renamed_right = _disambiguate_columns(left, _drop_unmatchable_rows(right))
    rename_map = dict(zip(right.rows.columns, renamed_right.rows.columns))
    sort_columns = [renamed_right.time, *(rename_map[name] for name in tie_break)]
    value_columns = [
        name for name in renamed_right.rows.columns if name != renamed_right.key
    ]
    ordered_values = struct(
        *sort_columns, *(name for name in value_columns if name not in sort_columns)
    )

    left_salting = SaltingPlan(
        left={
            key: num_salts
            for key, num_salts in salting.left.items()
            if key not in salting.right
        }
    )
    deduped_right = renamed_right.rows.groupBy(
        col(renamed_right.key).alias(left.key), col(renamed_right.time).alias(left.time)
    ).agg(F.max(ordered_values).alias("_row"))
    # Left rows with a null key or timestamp never match, so they can be spread across any partitions.
    salt = when(
        _has_key_and_time(left), left_salting.left_salts(left.rows, left.key)
    ).otherwise(xxhash64(*left.rows.columns))
    timeline = union_all(
        left.rows.select("*", salt.alias(SALT_COLUMN)),
        deduped_right.withColumn(
            SALT_COLUMN, left_salting.right_salts(deduped_right, left.key)
        ),
    )
    partition_by = [left.key, SALT_COLUMN]
    order_by = [left.time, col("_row").isNull()]
    forward_fill = last_non_null("_row")
    if salting.right:
        slice_by = when(
            salting.right_parts(left.key) > 1, period_index(left.time, slice_length)
        )
        timeline = with_sliced_window_columns(
            timeline, partition_by, slice_by, order_by, _match=forward_fill
        )
    else:
        timeline = timeline.withColumn(
            "_match",
            forward_fill.local(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )

    match = col("_match")
    if within is not None:
        match = when(
            col(left.time) <= shifted(match[renamed_right.time], within), match
        )
    matched_columns = (match[name].alias(name) for name in value_columns)
    return (
        timeline.filter(col("_row").isNull())
        .select(*left.rows.columns, *matched_columns)
        .drop(ROW_INDEX_COLUMN)
    )


def _salted_join_condition(left: JoinSide, right: JoinSide) -> list[Column]:
    return [
        col(left.key) == col(right.key),
        col(SALT_COLUMN) == col(_RIGHT_SALT_COLUMN),
    ]


def _has_key_and_time(side: JoinSide) -> Column:
    return col(side.key).isNotNull() & col(side.time).isNotNull()


def _drop_unmatchable_rows(side: JoinSide) -> JoinSide:
    return replace(side, rows=side.rows.filter(_has_key_and_time(side)))


def _disambiguate_columns(left: JoinSide, right: JoinSide) -> tuple[JoinSide, JoinSide]:
    common_columns = set(left.rows.columns) & set(right.rows.columns)
    if common_columns and left.prefix == right.prefix:
        raise ValueError(
            f"Both sides have {sorted(common_columns)}; give them different prefixes"
        )

    def add_prefix(side: JoinSide) -> JoinSide:
        rename_map = {name: side.prefix + name for name in common_columns}
        return replace(
            side,
            rows=side.rows.withColumnsRenamed(rename_map),
            key=rename_map.get(side.key, side.key),
            time=rename_map.get(side.time, side.time),
        )

    return add_prefix(left), add_prefix(right)


def _salt_sides(
    left: JoinSide, right: JoinSide, salting: SaltingPlan
) -> tuple[JoinSide, JoinSide]:
    left_df = left.rows.withColumn(SALT_COLUMN, salting.left_salts(left.rows, left.key))
    right_df = right.rows.withColumn(
        _RIGHT_SALT_COLUMN, salting.right_salts(right.rows, right.key)
    )
    return replace(left, rows=left_df.drop(ROW_INDEX_COLUMN)), replace(
        right, rows=right_df.drop(ROW_INDEX_COLUMN)
    )
