"""Incrementally maintain each customer's daily ledger from the transaction topic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventfold.functions.columns import first_matching_check_name
from eventfold.messages import ledger
from eventfold.messages.customers import with_total
from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.streaming.job import StreamOutput, RunOptions, StreamJob, to_batches
from eventfold.streaming.live_table import upsert_by_key


class TransactionLedger(StreamJob):
    """Track `booked` payments, their `amount`, `retries` and the `balance` per customer and UTC day.

    There is no lateness limit: a late message corrects subsequent bookings and all later balances. Each batch
    looks up only the minutes around its messages and its customers' daily rows. Messages without a key, a
    parsable total or a timestamp are quarantined. `retry_period` cannot change after the first run in a folder.
    """

    name = "transaction_ledger"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: RunOptions = RunOptions(),
        retry_period: timedelta = timedelta(seconds=10),
    ):
        if retry_period < timedelta(0):
            raise ValueError("The retry period cannot be negative")
        super().__init__(spark, folder, options)
        self.retry_period = retry_period
        upsert = upsert_by_key("customer_key", "ledger_date")
        self.table = self.live_table(
            "ledger", ledger.LEDGER_SCHEMA, upsert, lookup_key="customer_key"
        )
        self.slots = self.live_table(
            "slots", ledger.SLOTS_SCHEMA, ledger.merge_slots, lookup_key="shelf"
        )
        self.quarantine = self.live_table(
            "quarantine", f"{MESSAGE_SCHEMA}, problem string"
        )

    def outputs(self, transactions: DataFrame) -> Mapping[str, StreamOutput]:
        self.require_unchanged("retry_period", str(self.retry_period))
        problem = first_matching_check_name(
            no_key=col("msg_key").isNull(),
            bad_total=col("total").isNull(),
            no_time=col("broker_ts").isNull(),
        )
        return {
            "ledger": to_batches(
                with_total(transactions).withColumn("problem", problem), self._take
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        payments = messages.persist().filter(col("problem").isNull())
        new_slots = ledger.aggregate_payment_slots(
            payments, self.retry_period
        ).persist()
        try:
            self.quarantine.apply(messages.filter(col("problem").isNotNull()), batch_id)
            # Slots are written last, so if the ledger has not committed this batch, they cannot contain its messages.
            if not self.table.has(batch_id):
                existing_slots = self.slots.lookup(
                    ledger.get_adjacent_slot_buckets(new_slots)
                ).join(new_slots, "payment", "left_semi")
                deltas = ledger.compute_ledger_deltas(
                    payments, new_slots, existing_slots, self.retry_period
                )
                self.table.apply(
                    ledger.recompute_daily_balances(
                        self.table.lookup(new_slots), deltas
                    ),
                    batch_id,
                )
            self.slots.apply(new_slots, batch_id)
        finally:
            new_slots.unpersist()
            messages.unpersist()
