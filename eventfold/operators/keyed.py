"""Deduplication, null-safe join, upsert and union helpers for keyed DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from eventfold.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key by `order_by`, with nulls lowest. The ordering should have no ties.

    This uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle. Null keys form their own group.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    rename_map = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in rename_map.items()
    ]
    return left.join(right.withColumnsRenamed(rename_map), conditions, how).drop(
        *rename_map.values()
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`: replace rows with matching keys, insert new keys and keep the rest."""
    return join_null_safe(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
