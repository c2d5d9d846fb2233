"""User-defined aggregates that run as fast as Spark's built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from eventfold.functions.columns import ColumnOrName, to_column

MergeFunction = Callable[[Column], Column]


def unchanged(state: Column) -> Column:
    return state


@dataclass(frozen=True)
class Aggregate:
    """An aggregate defined by four phases and used like a built-in one: `df.agg(my_aggregate("v"))`.

    start:  the initial state of a group, a scalar or a struct.
    update: adds one value to the state. Null values are skipped.
    merge:  combines partial states: an aggregate function such as `F.sum` or `F.bit_or`, or one
            per field of a struct state. `start` must be the identity element of the merge.
    finish: converts the final state to the result.

    Each field of the state becomes a native aggregation buffer. Partial states are therefore
    merged before the shuffle, a struct state uses hash rather than sort aggregation, and the same
    definition works in streaming queries. If the merge cannot be expressed as an aggregate
    function, see `eventfold.operators.fold.Fold`.
    """

    start: Column
    update: Callable[[Column, Column], Column]
    merge: MergeFunction | Mapping[str, MergeFunction]
    finish: Callable[[Column], Column] = unchanged

    def __call__(self, value: ColumnOrName) -> Column:
        return self.finish(self.state(value))

    def state(self, value: ColumnOrName) -> Column:
        """Return a group's partial state, before `finish`, so it can be stored and merged later."""
        value = to_column(value)
        return self._merged(self.update(self.start, value), present=value.isNotNull())

    def of_states(self, state: ColumnOrName) -> Column:
        """Merge a group's stored partial states and return the final result."""
        state = to_column(state)
        return self.finish(self._merged(state, present=state.isNotNull()))

    def _merged(self, partial_state: Column, present: Column) -> Column:
        if not isinstance(self.merge, Mapping):
            return coalesce(self.merge(when(present, partial_state)), self.start)
        return struct(
            *(
                coalesce(
                    merge_fn(when(present, partial_state[field])), self.start[field]
                ).alias(field)
                for field, merge_fn in self.merge.items()
            )
        )


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def integer_sum() -> Aggregate:
    """Return an aggregate that sums integers, yielding 0 for a group with no values."""
    return Aggregate(
        start=lit(0).cast("bigint"),
        update=lambda total, value: total + value,
        merge=F.sum,
    )


def sum_and_count() -> Aggregate:
    """Return an aggregate for the sum and count of integers, as `struct<total, n>`."""
    zero = lit(0).cast("bigint")
    return Aggregate(
        start=make_struct(total=zero, n=zero),
        update=lambda state, value: make_struct(
            total=state.total + value, n=state.n + 1
        ),
        merge={"total": F.sum, "n": F.sum},
    )


def integer_statistics() -> Aggregate:
    """Return an aggregate for the count, sum, min, max, mean and population variance of 32-bit integers.

    The state is exact, so the result does not depend on partitioning or merge order.
    """
    zero = lit(0).cast("bigint")
    null_int = lit(None).cast("int")
    decimal_type = "decimal(38,0)"

    def update(state: Column, value: Column) -> Column:
        return make_struct(
            n=state.n + 1,
            total=state.total + value,
            squares=state.squares + (value.cast("bigint") * value).cast(decimal_type),
            low=least(state.low, value),
            high=greatest(state.high, value),
        )

    def finish(state: Column) -> Column:
        n = nullif(state.n, zero)
        # Center the sum of squares on the integer part of the mean before casting to double.
        # This avoids catastrophic cancellation when values are large and the variance is small.
        quotient = call_function("div", state.total, n)
        remainder = state.total % n
        centered_squares = state.squares - quotient.cast(decimal_type) * (
            state.total.cast(decimal_type) + remainder
        )
        return make_struct(
            n=state.n,
            total=state.total,
            low=state.low,
            high=state.high,
            mean=state.total / n,
            variance=centered_squares.cast("double") / n
            - (remainder / n) * (remainder / n),
        )

    return Aggregate(
        start=make_struct(
            n=zero,
            total=zero,
            squares=zero.cast(decimal_type),
            low=null_int,
            high=null_int,
        ),
        update=update,
        merge={
            "n": F.sum,
            "total": F.sum,
            "squares": F.sum,
            "low": F.min,
            "high": F.max,
        },
        finish=finish,
    )
