"""The parcel state table: three flags per parcel, updated incrementally by each batch.

    status      pdd         currently_pdd   dor
    handover    true        true            false
    delivery    unchanged   false           true
    other       unchanged   unchanged       false
    null        unchanged   unchanged       null

Only a parcel's latest entry in a batch is applied, even if the stored state is newer. A parcel that
appears in a batch without any entries is deleted. For flags derived from the full history
instead, see `eventfold.parcels.history.flags_from_history`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import any_true
from eventfold.operators.joins import JoinSide, lookup_join
from eventfold.operators.keyed import union_all
from eventfold.operators.skew import SaltingPlan
from eventfold.parcels.entries import StatusCodes, flatten, last_entry

STATE_FIELDS = ("status_date", "pdd", "currently_pdd", "dor")


def next_flags(
    status: Column, pdd: Column, currently_pdd: Column, codes: StatusCodes
) -> dict[str, Column]:
    """Return the flags after applying a status. Null previous flags, as for a new parcel, default to false."""
    handed_over = status == codes.handed_over
    delivered = status == codes.delivered
    return {
        "pdd": when(handed_over, True).otherwise(coalesce(pdd, lit(False))),
        "currently_pdd": when(handed_over, True)
        .when(delivered, False)
        .otherwise(coalesce(currently_pdd, lit(False))),
        "dor": delivered,
    }


def select_latest_entries(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest `entry` for each code, also grouping by any columns in `per`.

    `entry` is null for a code that has only null or empty arrays. To minimize the shuffle, each array
    is first reduced to one entry, then partial aggregation leaves one row per group in each task.
    """
    return (
        updates.select(*per, "code", last_entry().alias("entry"))
        .groupBy(*per, "code")
        .agg(F.max("entry").alias("entry"))
    )


def apply_entries(
    state: DataFrame,
    latest_entries: DataFrame,
    codes: StatusCodes = StatusCodes(),
    delete_emptied: bool = True,
) -> DataFrame:
    """Merge one batch's `select_latest_entries` output into the state.

    A single full outer join handles inserts, updates, deletes and unchanged rows.
    """
    incoming = latest_entries.filter(col("code").isNotNull()).select(
        "code", "entry", lit(True).alias("sent")
    )
    if not delete_emptied:
        incoming = incoming.filter(col("entry").isNotNull())
    entry = col("entry")
    new_values = {
        "status_date": entry.status_date,
        **next_flags(entry.status, col("pdd"), col("currently_pdd"), codes),
    }
    return (
        state.join(incoming, "code", "full")
        .filter(col("sent").isNull() | entry.isNotNull())
        .select(
            "code",
            *(
                when(col("sent"), new_values[name]).otherwise(col(name)).alias(name)
                for name in STATE_FIELDS
            ),
        )
    )


def apply_batch(
    state: DataFrame,
    updates: DataFrame,
    codes: StatusCodes = StatusCodes(),
    delete_emptied: bool = True,
) -> DataFrame:
    """Apply one batch of updates and return the new state. Updates with a null code are ignored.

    With `delete_emptied=False`, a parcel that arrives without entries keeps its state.
    """
    return apply_entries(state, select_latest_entries(updates), codes, delete_emptied)


def compute_state_transitions(
    updates: DataFrame,
    initial: DataFrame | None = None,
    codes: StatusCodes = StatusCodes(),
) -> DataFrame:
    """Return each parcel's state transitions: `code`, `batch_no`, the `before` and `after` states, and `is_last`.

    A state is a struct, or null where the parcel is absent. Rows of `initial` appear with a null
    `batch_no`. This is equivalent to running `apply_batch` on each batch in order, but reads the updates
    once and never rewrites unchanged parcels. A window partition holds at most one row per batch.
    """
    return state_transitions_from_entries(
        select_latest_entries(updates, per=["batch_no"]), initial, codes
    )


def state_transitions_from_entries(
    latest_entries: DataFrame,
    initial: DataFrame | None = None,
    codes: StatusCodes = StatusCodes(),
) -> DataFrame:
    """Build the `compute_state_transitions` result from the per-batch output of `select_latest_entries`."""
    transitions = latest_entries.filter(col("code").isNotNull())
    stored = lit(None).cast(
        "struct<status_date:string,pdd:boolean,currently_pdd:boolean,dor:boolean>"
    )
    transitions = transitions.withColumn("stored", stored)
    if initial is not None:
        transitions = union_all(
            transitions, initial.select("code", struct(*STATE_FIELDS).alias("stored"))
        )

    parcel_window = Window.partitionBy("code").orderBy("batch_no")
    entry, stored, is_initial = col("entry"), col("stored"), col("stored").isNotNull()

    def forward_fill(flag: str, new_value: Column) -> Column:
        flag_value = (
            when(is_initial, stored[flag])
            .when(entry.isNull(), False)
            .otherwise(new_value)
        )
        return coalesce(
            last(flag_value, ignorenulls=True).over(parcel_window), lit(False)
        )

    handed_over = entry.status == codes.handed_over
    delivered = entry.status == codes.delivered
    next_state = make_struct(
        status_date=entry.status_date,
        pdd=forward_fill("pdd", when(handed_over, True)),
        currently_pdd=forward_fill(
            "currently_pdd", when(handed_over, True).when(delivered, False)
        ),
        dor=delivered,
    )
    return transitions.withColumn(
        "after", when(is_initial, stored).when(entry.isNotNull(), next_state)
    ).select(
        "code",
        "batch_no",
        lag("after").over(parcel_window).alias("before"),
        "after",
        lead("code").over(parcel_window).isNull().alias("is_last"),
    )


def compute_final_state(
    updates: DataFrame,
    initial: DataFrame | None = None,
    codes: StatusCodes = StatusCodes(),
) -> DataFrame:
    """Compute the state after all batches in one pass, without materializing intermediate states."""
    transitions = compute_state_transitions(updates, initial, codes)
    return transitions.filter(col("is_last") & col("after").isNotNull()).select(
        "code", "after.*"
    )


def build_change_feed(
    updates: DataFrame,
    initial: DataFrame | None = None,
    codes: StatusCodes = StatusCodes(),
) -> DataFrame:
    """Return each batch's inserts, updates and deletes with the new values, which are null for deletes."""
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        compute_state_transitions(updates, initial, codes)
        .filter(col("batch_no").isNotNull() & ~before.eqNullSafe(after))
        .select("batch_no", "code", change_kind.alias("change_kind"), "after.*")
    )


def summarize_states(states: DataFrame) -> DataFrame:
    """Return each parcel's latest flags by `version` and whether it was ever delivered."""
    return states.groupBy("code").agg(
        max_by("pdd", "version").alias("pdd"),
        max_by("currently_pdd", "version").alias("currently_pdd"),
        any_true("dor").alias("ever_dor"),
    )


def summarize_state_transitions(transitions: DataFrame) -> DataFrame:
    """Build the `summarize_states` result from `compute_state_transitions` output, without stored snapshots."""
    non_deleted = transitions.filter(col("after").isNotNull())
    return summarize_states(
        non_deleted.select("code", "after.*", struct("batch_no").alias("version"))
    )


def plan_code_salting(updates: DataFrame, state: DataFrame) -> SaltingPlan:
    """Build a salting plan for the hot keys in the stored `updates`, such as the code for unreadable labels."""
    return SaltingPlan.measure(updates.select("code"), state.select("code"))


def preview_entries(
    updates: DataFrame,
    state: DataFrame,
    codes: StatusCodes = StatusCodes(),
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Return the flags each entry would produce if applied alone; `known` marks parcels already in the state.

    The join runs before the arrays are exploded, so each code is shuffled once per update instead of once per entry.
    """
    stored_flags = state.select(
        "code", "pdd", "currently_pdd", lit(True).alias("known")
    )
    keyed_updates = updates.filter(col("code").isNotNull())
    joined = lookup_join(
        JoinSide(keyed_updates, "code"),
        JoinSide(stored_flags, "code", prefix="stored_"),
        salting,
    )
    flags = next_flags(col("status"), col("pdd"), col("currently_pdd"), codes)
    return flatten(joined).select(
        "code",
        "batch_no",
        "status",
        "status_date",
        col("known").isNotNull().alias("known"),
        *(flag.alias(name) for name, flag in flags.items()),
    )


def find_stale_parcels(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return stored parcels that are not marked as delivered and have no matching update."""
    undelivered = state.filter(~col("dor").eqNullSafe(True))
    return undelivered.join(updates.select("code").distinct(), "code", "left_anti")
