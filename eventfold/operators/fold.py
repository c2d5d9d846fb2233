"""User-defined aggregates with arbitrary update and merge expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventfold.functions.aggregates import make_struct, unchanged
from eventfold.functions.columns import ColumnOrName, array_sum, to_column


@dataclass(frozen=True)
class Fold:
    """An aggregate whose phases are arbitrary column expressions, evaluated in the JVM.

    start:  the initial state, representing an empty group.
    update: adds one value to a state. Null values are skipped.
    merge:  combines two states. It must be associative and commutative, with `start` as identity.
    finish: converts the final state to the result.
    repeat: optionally builds the state for one value repeated n times, which avoids deriving
            that state from `update` and `merge`.

    Prefer `eventfold.functions.aggregates.Aggregate` where its merge suffices: it needs one
    shuffle instead of three and also supports streaming.
    """

    start: Column
    update: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = unchanged
    repeat: Callable[[Column, Column], Column] | None = None

    def per_group(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value: ColumnOrName,
        output_col: str,
        fan_in: int = 65_536,
        levels: int = 2,
    ) -> DataFrame:
        """Aggregate `value` to one row per group, with the result in `output_col`.

        Values are pre-aggregated to counts, so duplicates are cheap. Within each partition, a group's
        values are folded into one partial state per chunk of up to `fan_in`, and the states are merged
        by tree aggregation. Collected lists stay bounded by roughly `fan_in` while a group has fewer than
        `fan_in ** levels` distinct values, of any type. Each extra level adds one shuffle of states.
        """
        states = self.partial_states(df, keys, value, fan_in)
        for level in range(levels - 2, 0, -1):
            parent_id = pmod("_leaf", lit(fan_in**level)).alias("_leaf")
            states = states.groupBy(*keys, parent_id).agg(
                self._merged().alias("_state")
            )
        return states.groupBy(*keys).agg(self._merged(self.finish).alias(output_col))

    def partial_states(
        self, df: DataFrame, keys: Sequence[str], value: ColumnOrName, fan_in: int
    ) -> DataFrame:
        """Return the leaves of the aggregation tree: the keys, a `_leaf` id and a partial `_state`."""
        value_counts = df.groupBy(*keys, to_column(value).alias("_value")).agg(
            F.count("*").alias("_copies")
        )
        # Sorting makes a group's values contiguous and keeps chunk boundaries deterministic across task retries.
        chunk_id = call_function("div", monotonically_increasing_id(), lit(fan_in))
        chunked = value_counts.sortWithinPartitions(*keys, "_value").withColumn(
            "_leaf", xxhash64(chunk_id)
        )
        items = collect_list(
            when(col("_value").isNotNull(), struct("_value", "_copies"))
        )
        return chunked.groupBy(*keys, "_leaf").agg(
            aggregate(items, self.start, self._take_item).alias("_state")
        )

    def _merged(self, finish: Callable[[Column], Column] = unchanged) -> Column:
        return aggregate(collect_list("_state"), self.start, self.merge, finish)

    def _take_item(self, state: Column, item: Column) -> Column:
        value, count = item["_value"], item["_copies"]
        repeated_state = (self.repeat or self._by_doubling)(value, count)
        return when(count == 1, self.update(state, value)).otherwise(
            self.merge(state, repeated_state)
        )

    def _by_doubling(self, value: Column, count: Column) -> Column:
        # Double-and-add over the bits of the count builds the state for n occurrences in O(log n) steps.
        def double_and_add(acc: Column, bit: Column) -> Column:
            doubled = self.merge(acc, acc)
            return when(bit == "1", self.update(doubled, value)).otherwise(doubled)

        return aggregate(split(F.bin(count), ""), self.start, double_and_add)


def top_k_distinct(k: int, value_type: str = "int") -> Fold:
    """Build an aggregate of the top `k` distinct values, descending, as `array<struct<value, copies>>`.

    The state never holds more than `k` values.
    """

    def repeat(value: Column, count: Column) -> Column:
        return array(make_struct(value=value, copies=count.cast("bigint")))

    def merge(left: Column, right: Column) -> Column:
        combined = concat(left, right)

        def with_total_count(value: Column) -> Column:
            matches = F.filter(combined, lambda item: item["value"] == value)
            return make_struct(value=value, copies=array_sum(matches["copies"]))

        top_values = F.slice(
            sort_array(array_distinct(combined["value"]), asc=False), 1, k
        )
        is_below_top_k = get(right, 0)["value"] < get(left, k - 1)["value"]
        return (
            when(array_size(left) == 0, right)
            .when(is_below_top_k, left)
            .otherwise(transform(top_values, with_total_count))
        )

    return Fold(
        start=array().cast(f"array<struct<value:{value_type},copies:bigint>>"),
        update=lambda state, value: merge(state, repeat(value, lit(1))),
        merge=merge,
        repeat=repeat,
    )
