"""Detect hot keys and mitigate join skew with salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from eventfold.functions.columns import ColumnOrName, to_column
from eventfold.session import get_shuffle_partitions

ROW_INDEX_COLUMN = "_row_index"

_SKETCH_SHARDS = 16
_MAX_SKETCH_SIZE = 1_000_000


def frequent_items(key: str, min_share: float) -> Column:
    """Return an aggregate listing the `item` and `count` of keys with roughly `min_share` or more of a group's rows."""
    sketch_size = min(math.ceil(16 / min_share), _MAX_SKETCH_SIZE)
    return call_function(
        "approx_top_k",
        col(key),
        lit(min(math.ceil(2 / min_share), sketch_size)),
        lit(sketch_size),
    )


def sketch_shard(key: str) -> Column:
    """Return a shard ID to add to the grouping keys, so no single task merges all `frequent_items` sketches."""
    return pmod(xxhash64(key), lit(_SKETCH_SHARDS))


def next_power_of_two(number: float) -> int:
    """Return the smallest power of two greater than or equal to `number`, with a minimum of 1."""
    return 1 << max(math.ceil(number) - 1, 0).bit_length()


def frequent_keys(
    rows: DataFrame, group_columns: Sequence[str], key: str, min_share: float
) -> DataFrame:
    """Find the non-null keys with roughly `min_share` or more of their group's rows, in a single pass.

    Returns the group columns, the key, `estimated_rows` and `total_rows`. The estimation error is
    less than a quarter of `min_share` times the total. Memory and shuffle volume depend only on
    `min_share`: every task keeps frequent-items sketches, and keys are sharded so that no single
    task has to merge them all.
    """
    shards = (
        rows.filter(col(key).isNotNull())
        .groupBy(*group_columns, sketch_shard(key))
        .agg(frequent_items(key, min_share).alias("top"), F.count("*").alias("rows"))
    )
    return (
        shards.groupBy(*group_columns)
        .agg(
            flatten(collect_list("top")).alias("top"), F.sum("rows").alias("total_rows")
        )
        .select(
            *group_columns, inline("top").alias(key, "estimated_rows"), "total_rows"
        )
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )


@dataclass(frozen=True)
class SaltingPlan:
    """Salt counts for the hot keys on each side of a join. Other keys are not salted.

    A key's left and right salts form a grid. Each row gets one salt for its own side and is
    replicated across the salts of the other, so each pair of rows matches in exactly one cell and
    the join result is independent of the plan. Keys of any type are identified by fingerprint.
    """

    left: Mapping[int, int] = field(default_factory=dict)
    right: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, left_keys: DataFrame, right_keys: DataFrame, partitions: int | None = None
    ) -> SaltingPlan:
        """Build a plan from each side's join key column so that no salted key exceeds half an average partition.

        `partitions` defaults to the session's shuffle partitions. At most about twice that many keys can be hot.
        """
        min_share = 1 / (
            2 * (partitions or get_shuffle_partitions(left_keys.sparkSession))
        )
        # Fingerprints are even, so the lowest bit is free to encode the join side.
        left, right = (
            keys.toDF("key").select((key_fingerprint("key") + side).alias("key"))
            for side, keys in enumerate([left_keys, right_keys])
        )
        hot_keys = frequent_keys(left.union(right), [], "key", min_share).collect()
        required_salts = {
            row.key: 2 * row.estimated_rows / (min_share * row.total_rows)
            for row in hot_keys
        }
        # Left and right salt counts multiply, so a key that is hot on both sides needs fewer salts on each.
        required_salts = {
            key: math.sqrt(count) if key ^ 1 in required_salts else count
            for key, count in required_salts.items()
        }
        salt_counts = {
            key: 2 ** math.ceil(math.log2(count))
            for key, count in required_salts.items()
        }
        return cls(
            *(
                {
                    key - side: count
                    for key, count in salt_counts.items()
                    if key & 1 == side
                }
                for side in (0, 1)
            )
        )

    def swapped(self) -> SaltingPlan:
        """Return the plan for the same join with left and right swapped."""
        return SaltingPlan(self.right, self.left)

    def left_parts(self, key: ColumnOrName) -> Column:
        return _salt_count_for_key(key, self.left)

    def right_parts(self, key: ColumnOrName) -> Column:
        return _salt_count_for_key(key, self.right)

    def left_salts(self, rows: DataFrame, key: str) -> Column:
        """Return the left salt column, which replicates each row once for each of its consecutive grid cells."""
        grid_width = self.right_parts(key)
        first_salt = (
            _row_salt(rows, self.left_parts(key)) * grid_width if self.left else lit(0)
        )
        return (
            explode(sequence(first_salt, first_salt + grid_width - 1))
            if self.right
            else first_salt
        )

    def right_salts(self, rows: DataFrame, key: str) -> Column:
        """Return the right salt column, which replicates each row once for each of its grid cells."""
        grid_width = self.right_parts(key)
        first_salt = _row_salt(rows, grid_width) if self.right else lit(0)
        return (
            explode(
                sequence(first_salt, self.left_parts(key) * grid_width - 1, grid_width)
            )
            if self.left
            else first_salt
        )


def with_row_index(from_files: DataFrame) -> DataFrame:
    """Mark rows that come straight from Parquet files, so that a salted join can spread copies of one row.

    The join drops the mark. Without it, equal rows share a salt.
    """
    return from_files.withColumn(ROW_INDEX_COLUMN, col("_metadata.row_index"))


def select_with_row_index(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns`, plus the index column from `with_row_index` if present."""
    return rows.select(*columns, *({ROW_INDEX_COLUMN} & set(rows.columns)))


def _row_salt(rows: DataFrame, salt_count: Column) -> Column:
    # Hash the row's content so that the salt is deterministic across task retries.
    return when(
        salt_count > 1, pmod(xxhash64(*rows.columns), salt_count).cast("int")
    ).otherwise(0)


def _salt_count_for_key(key: ColumnOrName, salt_counts: Mapping[int, int]) -> Column:
    salt_count_expr = lit(1)
    for count in sorted(set(salt_counts.values())):
        fingerprints = [
            fingerprint
            for fingerprint, salt_count in salt_counts.items()
            if salt_count == count
        ]
        salt_count_expr = when(
            key_fingerprint(key).isin(fingerprints), count
        ).otherwise(salt_count_expr)
    return salt_count_expr


def key_fingerprint(key: ColumnOrName) -> Column:
    """Hash a key of any type to an even integer. A null key yields null."""
    key = to_column(key)
    return when(key.isNotNull(), xxhash64(key.cast("string")).bitwiseAND(-2))


def broadcast_if_small(
    rows: DataFrame, max_rows: int = 200_000, max_bytes: int = 32 << 20
) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and add a broadcast hint if it is small; otherwise return it unchanged.

    Spark cannot estimate the size of an aggregate in advance and would shuffle the large side of
    the join before the actual size is known.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > max_bytes:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))
