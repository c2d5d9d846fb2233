"""Streaming jobs for the customer and transaction topics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventfold.functions.columns import first_matching_check_name
from eventfold.functions.text import as_text
from eventfold.messages.customers import (
    TOTAL_FIELD,
    last_messages,
    pair_screened,
    spending_per_customer,
    with_total,
)
from eventfold.operators.keyed import union_all
from eventfold.sources.catalog import Table
from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.streaming.feeds import FeedJob, MicroBatch
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.joins import StreamJoin
from eventfold.streaming.live_table import upsert_by_key

_MESSAGE_POSITION_SCHEMA = (
    "msg_key binary, broker_ts timestamp, partition_no int, msg_offset bigint"
)
_PAIR_SCHEMA = (
    "txn_partition int, txn_offset bigint, customer_partition int, customer_offset bigint, "
    f"customer_key string, customer_name string, {TOTAL_FIELD}"
)


class CustomerTransactions(FeedJob):
    """Join payments to customer messages by key and append the matches to a table.

    Takes the customer and transaction streams. There is no lateness limit, so all messages are retained,
    bucketed by key, and each batch reads only the buckets for its own keys. Invalid messages are
    quarantined. A customer key is salted as soon as it becomes hot in either topic.

    With `within`, a payment must follow the customer message by at most that interval. Messages outside
    a batch's join window are then skipped, and are read again only if a late message's window covers them.
    """

    name = "customer_transactions"
    schema, key, time = f"{MESSAGE_SCHEMA}, {TOTAL_FIELD}", "msg_key", "broker_ts"

    def __init__(
        self,
        table: Table,
        folder: str,
        options: RunOptions = RunOptions(),
        within: timedelta | None = None,
    ):
        super().__init__(table.spark, folder, options, delays={})
        self.require_unchanged("period", str(within))
        customer_buffer = self.buffer(
            "named", f"{_MESSAGE_POSITION_SCHEMA}, msg_value binary"
        )
        payment_buffer = self.buffer(
            "paid", f"{_MESSAGE_POSITION_SCHEMA}, {TOTAL_FIELD}"
        )
        self.join = StreamJoin(
            "customers",
            customer_buffer,
            "payments",
            payment_buffer,
            partial(pair_screened, within=within),
            within,
        )
        self.table, self.pairs = table, self.named_table(table, _PAIR_SCHEMA)

    def feeds(self, customers: DataFrame, transactions: DataFrame) -> DataFrame:
        no_key = col("msg_key").isNull()
        no_time = col("broker_ts").isNull() & (self.join.within is not None)
        customer_error = first_matching_check_name(
            no_key=no_key, no_name=col("msg_value").isNull(), no_time=no_time
        )
        payment_error = first_matching_check_name(
            no_key=no_key, bad_total=col("total").isNull(), no_time=no_time
        )
        invalid_payload = when(payment_error.isNotNull(), col("msg_value"))
        return union_all(
            customers.withColumns(
                {"feed": lit("customers"), "problem": customer_error}
            ),
            with_total(transactions).withColumns(
                {
                    "feed": lit("payments"),
                    "problem": payment_error,
                    "msg_value": invalid_payload,
                }
            ),
        )

    def process(self, batch: MicroBatch) -> None:
        self.join.take(batch, self.pairs.apply)

    def result(self) -> DataFrame:
        return self.table.read()


class CustomerSpending(StreamJob):
    """Maintain running spending aggregates per customer from the transaction stream."""

    name = "customer_spending"

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = RunOptions()
    ):
        super().__init__(spark, folder, options)
        schema = (
            "customer_key string, transactions bigint, spent decimal(28,2), refunded decimal(28,2), "
            "largest decimal(18,2)"
        )
        self.table = self.live_table("spending", schema, upsert_by_key("customer_key"))

    def outputs(self, transactions: DataFrame) -> Mapping[str, StreamOutput]:
        return {
            "spending": to_batches(
                spending_per_customer(transactions), self.table.apply, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentCustomers(StreamJob):
    """Maintain a table of current customers from the customer stream, applying renames and deletes.

    The latest message per key by broker timestamp wins, regardless of arrival order. Tombstones therefore
    stay in the table, filtered out of the result, so that an older message cannot restore a deleted customer.
    Messages without a key are quarantined.
    """

    name = "current_customers"

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = RunOptions()
    ):
        super().__init__(spark, folder, options)
        schema = "msg_key binary, msg_value binary, broker_ts timestamp, partition_no int, msg_offset bigint"
        self.table = self.live_table("customers", schema, last_messages)
        self.quarantine = self.live_table("quarantine", MESSAGE_SCHEMA)

    def outputs(self, customers: DataFrame) -> Mapping[str, StreamOutput]:
        return {"customers": to_batches(customers, self._take)}

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("msg_value").isNotNull())
            .select(
                as_text("msg_key").alias("customer_key"),
                as_text("msg_value").alias("customer_name"),
                col("broker_ts").alias("updated_at"),
            )
        )

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        self.quarantine.apply(messages.filter(col("msg_key").isNull()), batch_id)
        self.table.apply(last_messages(messages), batch_id)
