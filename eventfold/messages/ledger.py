"""A daily per-customer ledger that deduplicates retried payments.

A message is a retry if another with the same key and payload precedes it by at most the retry period. Time
is divided into fixed slots of that length. Within a slot, every duplicate after the first is a retry; the
first is also a retry if the previous slot's last duplicate is within the retry period. Only each slot's min
and max timestamps are therefore needed. They merge in any order, so duplicates collapse before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    sha2,
    shiftright,
    unhex,
    unix_micros,
    when,
)

from eventfold.functions.aggregates import make_struct
from eventfold.functions.columns import any_true
from eventfold.functions.text import as_text
from eventfold.functions.times import MICROSECOND, period_index, utc_date
from eventfold.operators.keyed import union_all

_MONEY_TYPE = "decimal(28,2)"
_SLOT_KEYS = ["payment", "slot", "customer_key", "total"]
_DAY_KEYS = ["customer_key", "ledger_date"]
_SLOT_BUCKET_BITS = 6

SLOTS_SCHEMA = (
    "payment binary, slot bigint, customer_key string, total decimal(18,2), first_at timestamp, last_at timestamp, "
    "shelf bigint"
)
LEDGER_SCHEMA = f"customer_key string, ledger_date date, booked bigint, retries bigint, amount {_MONEY_TYPE}, balance {_MONEY_TYPE}"


def aggregate_payment_slots(payments: DataFrame, retry_period: timedelta) -> DataFrame:
    """Return the first and last timestamp per time slot and `payment`, a hash of the key and payload."""
    digest = unhex(sha2(concat(unhex(sha2("msg_key", 256)), col("msg_value")), 256))
    return merge_slots(
        payments.select(
            digest.alias("payment"),
            period_index("broker_ts", max(retry_period, MICROSECOND)).alias("slot"),
            as_text("msg_key").alias("customer_key"),
            "total",
            col("broker_ts").alias("first_at"),
            col("broker_ts").alias("last_at"),
        )
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    """Aggregate to one row per payment and slot, and add `shelf`, a bucket of consecutive slots used for lookups."""
    merged = slots.groupBy(*_SLOT_KEYS).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return merged.withColumn("shelf", shiftright("slot", _SLOT_BUCKET_BITS))


def get_adjacent_slot_buckets(slots: DataFrame) -> DataFrame:
    """Return the buckets (`shelf`) that cover each slot and the slots immediately before and after it."""
    buckets = (
        shiftright(col("slot") + offset, _SLOT_BUCKET_BITS) for offset in (-1, 1)
    )
    return slots.select(explode(array(*buckets)).alias("shelf"))


def compute_ledger_deltas(
    payments: DataFrame,
    new_slots: DataFrame,
    stored_slots: DataFrame,
    retry_period: timedelta,
) -> DataFrame:
    """Compute the daily `booked`, `retries` and `amount` deltas for `payments`, whose slots are `new_slots`.

    `stored_slots` must include the stored slots equal or adjacent to the new ones. A late message can turn a
    booked payment into a retry, so each affected slot is evaluated both without and with the new messages.
    """
    is_new = col("is_new")
    is_same_slot = col("step") == 0
    affected_slots = (
        union_all(
            new_slots.withColumn("is_new", lit(True)),
            stored_slots.withColumn("is_new", lit(False)),
        )
        .withColumn("step", explode(array(lit(0), lit(1))))
        .withColumn("slot", col("slot") + col("step"))
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.min(when(is_same_slot & ~is_new, col("first_at"))).alias("first_before"),
            F.max(when(~is_same_slot & ~is_new, col("last_at"))).alias("prior_before"),
            F.min(when(is_same_slot, col("first_at"))).alias("first_now"),
            F.max(when(~is_same_slot, col("last_at"))).alias("prior_now"),
            any_true(is_new).alias("is_reached"),
        )
        .filter("is_reached")
    )

    def make_entry(first_col: str, prior_col: str, sign: int) -> Column:
        is_retry = (
            unix_micros(first_col) - unix_micros(prior_col)
            <= retry_period // MICROSECOND
        )
        return make_struct(
            ledger_date=when(is_retry, None).otherwise(utc_date(first_col)),
            booked=lit(sign),
        )

    entries = array(
        make_entry("first_before", "prior_before", -1),
        make_entry("first_now", "prior_now", 1),
    )
    booking_deltas = (
        affected_slots.select("customer_key", "total", inline(entries))
        .dropna(subset="ledger_date")
        .withColumns(
            {"retries": -col("booked"), "amount": col("total") * col("booked")}
        )
        .drop("total")
    )
    # Count every message as a retry; each booking then decrements that count.
    retry_deltas = payments.select(
        as_text("msg_key").alias("customer_key"),
        utc_date("broker_ts").alias("ledger_date"),
        lit(0).alias("booked"),
        lit(1).alias("retries"),
        lit(0).cast(_MONEY_TYPE).alias("amount"),
    )
    return union_all(booking_deltas, retry_deltas)


def recompute_daily_balances(stored_ledger: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply `deltas` and return the ledger rows from each customer's earliest changed day onward.

    `stored_ledger` must hold those customers' full history. The running balance is summed over one row
    per day, so the window size does not depend on a customer's message count.
    """
    running_window = Window.partitionBy("customer_key").orderBy("ledger_date")
    return (
        union_all(
            stored_ledger.drop("balance"), deltas.withColumn("is_changed", lit(True))
        )
        .groupBy(*_DAY_KEYS)
        .agg(
            F.sum("booked").alias("booked"),
            F.sum("retries").alias("retries"),
            F.sum("amount").cast(_MONEY_TYPE).alias("amount"),
            any_true("is_changed").alias("is_changed"),
        )
        .withColumns(
            {
                "balance": F.sum("amount").over(running_window).cast(_MONEY_TYPE),
                "is_due": F.max("is_changed").over(running_window),
            }
        )
        .filter("is_due")
        .drop("is_changed", "is_due")
    )
