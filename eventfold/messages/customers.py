"""Decode, aggregate and join the customer and transaction topics, both keyed by customer id.

A customer message holds the name as text. A later message updates the name, and a null value (tombstone)
deletes the customer. A transaction is a JSON object. Keys are compared as bytes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from eventfold.functions.aggregates import Aggregate, make_struct
from eventfold.functions.columns import first_matching_check_name
from eventfold.functions.text import as_text
from eventfold.operators.decode import decode_json
from eventfold.operators.joins import JoinSide, asof_join, interval_join, keyed_join
from eventfold.operators.keyed import latest_per_key
from eventfold.operators.skew import SaltingPlan, select_with_row_index
from eventfold.sources.versions import write_with_quarantine

TOTAL_FIELD = "total decimal(18,2)"
TRANSACTION_SCHEMA = f"customer_id bigint, {TOTAL_FIELD}"
MESSAGE_ORDER = ("broker_ts", "partition_no", "msg_offset")


def with_total(messages: DataFrame) -> DataFrame:
    """Add the transaction's `total`, or null if it cannot be parsed from the payload."""
    return decode_json(messages, as_text("msg_value"), TOTAL_FIELD).drop("valid_json")


def get_valid_payments(messages: DataFrame) -> DataFrame:
    """Return the transactions with a non-null key and `total`."""
    return with_total(messages.filter(col("msg_key").isNotNull())).filter(
        col("total").isNotNull()
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Add `customer_key`, `customer_id`, `total` and `problem`, the first failed validation check, if any."""
    first_failed_check = first_matching_check_name(
        bad_json=~col("valid_json"),
        bad_total=col("total").isNull(),
        key_mismatch=~coalesce(
            col("customer_key") == col("customer_id").cast("string"), lit(False)
        ),
    )
    return (
        decode_json(messages, as_text("msg_value"), TRANSACTION_SCHEMA)
        .withColumn("customer_key", as_text("msg_key"))
        .withColumn("problem", first_failed_check)
        .drop("valid_json")
    )


def store_transactions(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write one typed row per message, quarantining invalid rows with their raw payload."""
    decoded = decode_transactions(messages).select(
        "partition_no",
        "msg_offset",
        "customer_key",
        "customer_id",
        "total",
        "problem",
        "msg_value",
    )
    stored = write_with_quarantine(
        decoded, output_dir, col("problem").isNotNull(), evidence=["msg_value"]
    )
    return stored.drop("msg_value", "verdict")


def last_messages(customer_messages: DataFrame) -> DataFrame:
    """Return the latest message for each key, including tombstones."""
    keyed_messages = customer_messages.filter(col("msg_key").isNotNull()).select(
        "msg_key", "msg_value", *MESSAGE_ORDER
    )
    return latest_per_key(keyed_messages, ["msg_key"], MESSAGE_ORDER)


def spending_aggregate() -> Aggregate:
    """Build an aggregate of totals: the `transactions` count and the `spent`, `refunded` and `largest` amounts."""
    money_type = "decimal(28,2)"
    zero = lit(0).cast(money_type)

    def update(state: Column, total: Column) -> Column:
        return make_struct(
            transactions=state.transactions + 1,
            spent=(state.spent + greatest(total, zero)).cast(money_type),
            refunded=(state.refunded + greatest(-total, zero)).cast(money_type),
            largest=greatest(state.largest, total),
        )

    return Aggregate(
        start=make_struct(
            transactions=lit(0).cast("bigint"),
            spent=zero,
            refunded=zero,
            largest=lit(None).cast("decimal(18,2)"),
        ),
        update=update,
        merge={
            "transactions": F.sum,
            "spent": F.sum,
            "refunded": F.sum,
            "largest": F.max,
        },
        finish=lambda state: state.cast(
            f"struct<transactions:bigint,spent:{money_type},refunded:{money_type},largest:decimal(18,2)>"
        ),
    )


def spending_per_customer(transaction_messages: DataFrame) -> DataFrame:
    """Compute `spending_aggregate` per `customer_key`. Supports batch and streaming input."""
    return (
        get_valid_payments(transaction_messages)
        .groupBy(as_text("msg_key").alias("customer_key"))
        .agg(spending_aggregate()("total").alias("figures"))
        .select("customer_key", "figures.*")
    )


def spend_totals(
    customer_messages: DataFrame, transaction_messages: DataFrame
) -> DataFrame:
    """Return each key's transaction count and net amount, with the customer's current name and status.

    The `standing` column is 'active', 'removed' or, for a key with no customer message, 'unknown'. Both
    sides are aggregated to one row per key before the join.
    """
    totals = (
        get_valid_payments(transaction_messages)
        .groupBy("msg_key")
        .agg(count("*").alias("transactions"), F.sum("total").alias("spent"))
    )
    status = (
        when(col("msg_value").isNotNull(), "active")
        .when(col("msg_offset").isNotNull(), "removed")
        .otherwise("unknown")
    )
    return totals.join(last_messages(customer_messages), "msg_key", "left").select(
        as_text("msg_key").alias("customer_key"),
        as_text("msg_value").alias("customer_name"),
        status.alias("standing"),
        "transactions",
        "spent",
    )


def plan_customer_salting(
    customer_messages: DataFrame,
    transaction_messages: DataFrame,
    num_partitions: int | None = None,
) -> SaltingPlan:
    """Build a salting plan for the hot customer keys in the two stored topics."""
    return SaltingPlan.measure(
        customer_messages.select("msg_key"),
        transaction_messages.select("msg_key"),
        num_partitions,
    )


def join_customer_names_asof(
    customer_messages: DataFrame,
    transaction_messages: DataFrame,
    salting: SaltingPlan = SaltingPlan(),
) -> DataFrame:
    """Enrich each transaction with the customer's name as of its broker timestamp, and when that name was set."""
    joined = asof_join(
        JoinSide(
            with_total(transaction_messages).select("msg_key", "total", *MESSAGE_ORDER),
            "msg_key",
            "broker_ts",
        ),
        JoinSide(
            customer_messages.select("msg_key", "msg_value", *MESSAGE_ORDER),
            "msg_key",
            "broker_ts",
            "customer_",
        ),
        tie_break=["partition_no", "msg_offset"],
        salting=salting.swapped(),
    )
    customer_name = col("msg_value")
    return joined.select(
        "partition_no",
        "msg_offset",
        as_text("msg_key").alias("customer_key"),
        "total",
        as_text(customer_name).alias("customer_name"),
        when(customer_name.isNotNull(), col("customer_broker_ts")).alias("known_since"),
    )


def pair_screened(
    named: DataFrame,
    paid: DataFrame,
    salting: SaltingPlan = SaltingPlan(),
    within: timedelta | None = None,
) -> DataFrame:
    """Join customer messages that have a key and a name (`named`) to the output of `get_valid_payments` (`paid`).

    If `within` is set, a payment must follow the customer message by at most that interval.
    """
    named = select_with_row_index(
        named,
        "msg_key",
        "broker_ts",
        col("partition_no").alias("customer_partition"),
        col("msg_offset").alias("customer_offset"),
        as_text("msg_value").alias("customer_name"),
    )
    paid = select_with_row_index(
        paid,
        "msg_key",
        "broker_ts",
        col("partition_no").alias("txn_partition"),
        col("msg_offset").alias("txn_offset"),
        "total",
    )
    sides = JoinSide(named, "msg_key", "broker_ts", "customer_"), JoinSide(
        paid, "msg_key", "broker_ts", "txn_"
    )
    joined = (
        keyed_join(*sides, salting)
        if within is None
        else interval_join(*sides, within, salting=salting)
    )
    return joined.select(
        "txn_partition",
        "txn_offset",
        "customer_partition",
        "customer_offset",
        as_text("txn_msg_key").alias("customer_key"),
        "customer_name",
        "total",
    )
