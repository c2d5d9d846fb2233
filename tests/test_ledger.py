"""Tests for the daily ledger with late messages, retries and crashes, using synthetic payments."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.streaming.job import RunOptions
from eventfold.streaming.ledger import TransactionLedger
from tests.landing import MicroBatchSource
from tests.rows import parse_utc, make_df, collect_sorted_rows

MIDNIGHT = parse_utc("2025-03-04 00:00")
OPTIONS = RunOptions(state_partitions=2)


def _make_landing(spark, tmp_path, payments: list[tuple]) -> MicroBatchSource:
    """Build a micro-batch source from `(key, total, seconds after midnight, batch)` tuples."""
    rows = [
        (
            key,
            f'{{"total":{total}}}'.encode(),
            "transactions",
            0,
            offset,
            MIDNIGHT + timedelta(seconds=second),
            1,
            batch,
        )
        for offset, (key, total, second, batch) in enumerate(payments)
    ]
    return MicroBatchSource(
        tmp_path / "landing", [make_df(spark, f"{MESSAGE_SCHEMA}, batch_no int", rows)]
    )


def _compute_expected_totals(payments: list[tuple], retry_period: float) -> list[tuple]:
    daily_totals = {}
    last_seen = {}
    balances = Counter()
    for key, total, second, _ in sorted(payments, key=lambda payment: payment[2]):
        is_retry = (key, total) in last_seen and second - last_seen[
            key, total
        ] <= retry_period
        last_seen[key, total] = second
        paid = 0 if is_retry else total
        balances[key] += paid
        group_key = (key.decode(), (MIDNIGHT + timedelta(seconds=second)).date())
        booked, retries, amount, _ = daily_totals.get(group_key, (0, 0, 0, 0))
        daily_totals[group_key] = (
            booked + (not is_retry),
            retries + is_retry,
            amount + paid,
            balances[key],
        )
    return sorted((*group_key, *metrics) for group_key, metrics in daily_totals.items())


def test_late_message_replaces_booking_and_corrects_later_balances(
    spark, tmp_path, folder
):
    first_batch = [
        (b"a", 5, 4, 0),
        (b"a", 7, 90_000, 0),
        (None, 1, 0, 0),
        (b"a", '"much"', 0, 0),
    ]
    source = _make_landing(
        spark, tmp_path, [*first_batch, (b"a", 5, -6, 1), (b"a", 2.005, -90_000, 1)]
    )
    job = TransactionLedger(spark, folder, OPTIONS)
    assert collect_sorted_rows(
        job.drain(*source.land(1)), "ledger_date", "booked", "balance"
    ) == [
        (date(2025, 3, 4), 1, 5),
        (date(2025, 3, 5), 1, 12),
    ]
    assert collect_sorted_rows(
        TransactionLedger(spark, folder, OPTIONS).drain(*source.land())
    ) == [
        ("a", date(2025, 3, 2), 1, 0, Decimal("2.01"), Decimal("2.01")),
        ("a", date(2025, 3, 3), 1, 0, 5, Decimal("7.01")),
        ("a", date(2025, 3, 4), 0, 1, 0, Decimal("7.01")),
        ("a", date(2025, 3, 5), 1, 0, 7, Decimal("14.01")),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "problem") == [
        ("bad_total",),
        ("no_key",),
    ]
    with pytest.raises(ValueError, match="retry_period"):
        TransactionLedger(spark, folder, OPTIONS, timedelta(seconds=11)).drain(
            *source.streams
        )


@pytest.mark.parametrize("period", [0, 7])
def test_ledger_is_unaffected_by_arrival_order_and_crashes(
    spark, tmp_path, folder, period
):
    rng = random.Random(period)
    payments = [
        (
            rng.choice([b"a", b"a ", b""]),
            rng.choice([3, -2]),
            rng.randrange(-500, 500),
            rng.randrange(3),
        )
        for _ in range(900)
    ]
    source = _make_landing(spark, tmp_path, payments)

    def drain(num_batches: int | None):
        return TransactionLedger(
            spark, folder, OPTIONS, timedelta(seconds=period)
        ).drain(*source.land(num_batches))

    drain(2)
    # Simulate a crash after the ledger is updated but before the slots table is.
    for metadata_dir in ("checkpoints/ledger/commits", "slots/manifests"):
        for file in [
            *Path(folder, metadata_dir).glob("1*"),
            *Path(folder, metadata_dir).glob(".1*"),
        ]:
            file.unlink()
    assert collect_sorted_rows(drain(None)) == _compute_expected_totals(
        payments, period
    )
