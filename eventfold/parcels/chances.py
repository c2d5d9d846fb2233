"""Compute the probability that a parcel in each status is eventually delivered.

The observed status transitions form an absorbing Markov chain that ends either in delivery or in a status
from which delivery is unreachable. A status's `chance` is its probability of ending in delivery.

The chain is solved by state elimination: each transition into a status is replaced by that status's outgoing
transitions, until all transitions lead directly to an absorbing state. This is exact however slowly the chain
mixes, and it needs no subtraction. Non-adjacent statuses are eliminated in the same iteration, so a long cycle
takes a logarithmic number of iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from eventfold.functions.columns import sum_or_zero
from eventfold.operators.keyed import union_all
from eventfold.operators.slices import lag
from eventfold.parcels.entries import StatusCodes
from eventfold.parcels.history import with_reverse_time_window
from eventfold.sources.versions import VersionedFolder, write_next_version


def transition_counts(entries: DataFrame) -> DataFrame:
    """Count transitions from each `status` to each `next_status`, which is null at the end of a history."""
    transitions = with_reverse_time_window(
        entries.distinct(), next_status=lag("status")
    )
    return transitions.groupBy("status", "next_status").agg(F.count("*").alias("steps"))


def compute_delivery_probabilities(
    entries: DataFrame, folder: str, codes: StatusCodes = StatusCodes()
) -> DataFrame:
    """Return each status's `transitions` count and delivery `chance`, writing intermediate results to `folder`."""
    counts = write_next_version(transition_counts(entries), f"{folder}/transitions")
    status = col("status")
    next_status = col("next_status")
    # Exclude self-transitions, which delay the outcome without changing it.
    transitions = counts.filter(
        ~status.isin(codes.delivered, *codes.undeliverable) & (next_status != status)
    )
    weighted = transitions.select(
        "status", "next_status", col("steps").cast("double").alias("weight")
    )
    delivered_share = sum_or_zero(
        when(next_status == codes.delivered, col("weight"))
    ) / F.sum("weight")
    probabilities = (
        reduce_to_absorbing_states(weighted, f"{folder}/moves")
        .groupBy("status")
        .agg(delivered_share.alias("chance"))
    )
    probability = when(status == codes.delivered, 1.0).otherwise(
        coalesce("chance", lit(0.0))
    )
    return (
        counts.groupBy("status")
        .agg(
            sum_or_zero(when(next_status.isNotNull(), col("steps"))).alias(
                "transitions"
            )
        )
        .join(probabilities, "status", "left")
        .select("status", "transitions", probability.alias("chance"))
    )


def reduce_to_absorbing_states(transitions: DataFrame, folder: str) -> DataFrame:
    """Reduce weighted transitions without self-loops to equivalent ones that lead directly to absorbing states.

    An absorbing state is a status with no outgoing transitions. A closed cycle collapses to one such status.
    """
    transition_store = VersionedFolder(
        transitions.sparkSession, f"{folder}/passes", transitions.schema
    )
    pivot_store = VersionedFolder(
        transitions.sparkSession, f"{folder}/pivots", "via string, total double"
    )
    for iteration in count():
        pivots = pivot_store.add(_select_pivots(transitions, iteration))
        if pivots.isEmpty():
            break
        outgoing = transitions.toDF("via", "to", "part").join(pivots, "via")
        rerouted = transitions.join(
            outgoing, col("next_status") == col("via"), "left"
        ).select(
            "status",
            coalesce("to", "next_status").alias("next_status"),
            (col("weight") * coalesce(col("part") / col("total"), lit(1.0))).alias(
                "weight"
            ),
        )
        pruned = rerouted.filter(
            (col("status") != col("next_status")) & (col("weight") > 0)
        )
        transitions = transition_store.add(
            pruned.groupBy("status", "next_status").agg(F.sum("weight").alias("weight"))
        )
    return transitions


def _select_pivots(transitions: DataFrame, seed: int) -> DataFrame:
    """Select the statuses that are cheaper to eliminate than all their neighbours, with their `total` outgoing weight."""
    endpoints = union_all(
        transitions.select("status", "weight"),
        transitions.select(col("next_status").alias("status")),
    )
    # The cost is the number of transitions created by eliminating a status. Tie-breaking is reseeded each iteration.
    cost = F.count("weight") * count_if(col("weight").isNull())
    sort_key = struct(cost.alias("cost"), xxhash64("status", lit(seed)), "status")
    candidates = (
        endpoints.groupBy("status")
        .agg(sort_key.alias("order"), F.sum("weight").alias("total"))
        .filter("order.cost > 0")
    )
    adjacent_pairs = transitions.join(
        candidates.select("status", col("order").alias("own")), "status"
    ).join(
        candidates.select(
            col("status").alias("next_status"), col("order").alias("other")
        ),
        "next_status",
    )
    excluded = adjacent_pairs.select(greatest("own", "other")["status"].alias("status"))
    return candidates.join(excluded.distinct(), "status", "left_anti").select(
        col("status").alias("via"), "total"
    )
