"""Tests for the parcel state rules on hand-computed cases, and for ParcelStore behaviour across runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from eventfold.parcels.entries import StatusCodes, explode_valid_entries
from eventfold.parcels.history import compact_histories, flags_from_history
from eventfold.parcels.state import apply_batch, compute_final_state, summarize_states
from eventfold.parcels.store import ParcelStore, extend_change_feed
from eventfold.parcels.validation import validate_updates
from eventfold.sources.schemas import PARCEL_STATE_SCHEMA, TABLE_SCHEMAS, SchemaError
from eventfold.sources.tables import read_table
from tests.rows import make_df, collect_rows, collect_sorted_rows

T, N = True, False


def _make_updates(spark, *updates: tuple):
    """Build a parcel updates DataFrame from `(batch_no, code, "PDD 12:00", ...)` tuples."""

    def parse_entry(text: str) -> dict:
        status, time = text.split()
        return {"status": status, "status_date": f"2022-12-06 {time}"}

    return make_df(
        spark,
        TABLE_SCHEMAS["parcel_updates"],
        [
            (code, list(map(parse_entry, entries)), batch)
            for batch, code, *entries in updates
        ],
    )


def _collect_state(state_df) -> list[tuple]:
    return [
        (code, date[-5:], *flags)
        for code, date, *flags in collect_sorted_rows(state_df)
    ]


def test_replay_stores_state_after_each_batch(spark, folder):
    store = ParcelStore(spark, folder)
    store.replay(
        _make_updates(
            spark,
            (1, "001", "PDD 12:00"),
            (2, "001", "PDD 12:00", "DOR 13:00"),
            (3, "002", "PDD 12:00"),
        )
    )
    assert _collect_state(store.states.read(1)) == [("001", "12:00", T, T, N)]
    assert _collect_state(store.states.read(2)) == [("001", "13:00", T, N, T)]
    assert _collect_state(store.current()) == [
        ("001", "13:00", T, N, T),
        ("002", "12:00", T, T, N),
    ]
    assert collect_sorted_rows(summarize_states(store.states.read_many())) == [
        ("001", T, N, T),
        ("002", T, T, N),
    ]


def test_incremental_and_full_history_states_differ_on_edge_cases(spark, folder):
    updates = _make_updates(
        spark,
        (1, "both at once", "PDD 12:00", "DOR 13:00"),
        (1, "emptied", "PDD 12:00"),
        (2, "emptied"),
        (1, "late", "DOR 13:00"),
        (2, "late", "PDD 12:00"),
        (1, "revived", "DOR 13:00"),
        (2, "revived", "PDD 14:00"),
        (1, "tied", "PDD 12:00", "DOR 12:00"),
        (1, None, "PDD 12:00"),
        (2, None, "PDD 12:00"),
    )
    store = ParcelStore(spark, folder)
    assert (
        _collect_state(store.replay(updates))
        == _collect_state(compute_final_state(updates))
        == [
            ("both at once", "13:00", N, N, T),
            ("late", "12:00", T, T, N),
            ("revived", "14:00", T, T, N),
            ("tied", "12:00", N, N, T),
        ]
    )
    assert _collect_state(flags_from_history(explode_valid_entries(updates))) == [
        ("both at once", "13:00", T, N, T),
        ("emptied", "12:00", T, T, N),
        ("late", "13:00", T, N, T),
        ("revived", "14:00", N, N, T),
        ("tied", "12:00", T, N, T),
    ]
    assert dict(
        collect_rows(summarize_states(store.states.read_many()), "code", "ever_dor")
    )["revived"]
    assert store.quarantine.read().count() == 2


def test_status_codes_and_deletion_are_configurable(spark):
    initial_state = make_df(
        spark,
        PARCEL_STATE_SCHEMA,
        [("a", "2022-12-06 11:00", T, T, None), ("b", "2022-12-06 11:00", T, T, N)],
    )
    updates = _make_updates(
        spark, (1, "a"), (1, "b", "DONE 12:00"), (1, "c", "OUT 12:00")
    )
    codes = StatusCodes(handed_over="OUT", delivered="DONE")
    assert _collect_state(
        apply_batch(initial_state, updates, codes, delete_emptied=False)
    ) == [
        ("a", "11:00", T, T, None),
        ("b", "12:00", T, N, T),
        ("c", "12:00", T, T, N),
    ]
    history_flags = flags_from_history(explode_valid_entries(updates), codes)
    assert _collect_state(history_flags) == [
        ("b", "12:00", N, N, T),
        ("c", "12:00", T, T, N),
    ]


def test_replay_resumes_from_last_complete_state(spark, awkward_dir, folder):
    updates = read_table(spark, awkward_dir, "parcel_updates")
    store = ParcelStore(spark, folder)
    store.replay(updates.filter(col("batch_no") <= 2))
    written_at = os.path.getmtime(f"{store.states.path_of(2)}/_SUCCESS")
    # Simulate partial output from a run that crashed while writing the next state.
    os.makedirs(store.states.path_of(3))
    with open(f"{store.states.path_of(3)}/part-0.parquet", "w") as file:
        file.write("half a file")

    expected = collect_sorted_rows(compute_final_state(updates))
    for _ in range(2):
        assert (
            collect_sorted_rows(ParcelStore(spark, folder).replay(updates)) == expected
        )
    assert os.path.getmtime(f"{store.states.path_of(2)}/_SUCCESS") == written_at
    assert (
        store.quarantine.read().count()
        == updates.filter(col("code").isNull()).count()
        > 0
    )


def test_merge_is_idempotent_and_preserves_state_on_failure(spark, awkward_dir, folder):
    updates = read_table(spark, awkward_dir, "parcel_updates")
    store = ParcelStore(
        spark, folder, initial=read_table(spark, awkward_dir, "parcel_states")
    )
    merged = collect_sorted_rows(store.merge(updates))
    assert collect_sorted_rows(store.merge(updates)) == merged

    failing_updates = updates.filter(col("code").isNotNull()).withColumn(
        "statuses",
        when(col("code") == "00", raise_error("lost")).otherwise(col("statuses")),
    )
    with pytest.raises(Exception, match="lost"):
        store.merge(failing_updates)
    assert collect_sorted_rows(store.current()) == merged


def test_input_schemas_are_validated(spark, folder):
    updates = _make_updates(spark, (1, "001", "PDD 12:00"))
    with pytest.raises(SchemaError, match="code should be string but is int"):
        ParcelStore(spark, folder).merge(updates.withColumn("code", lit(1)))
    with pytest.raises(SchemaError, match="pdd should be boolean but is missing"):
        ParcelStore(spark, folder, initial=updates)
    with pytest.raises(SchemaError, match="batch_no"):
        validate_updates(updates.drop("batch_no"), folder)


def test_change_feed_is_idempotent_and_replays_to_final_state(
    spark, awkward_dir, folder
):
    updates = read_table(spark, awkward_dir, "parcel_updates")
    initial_state = read_table(spark, awkward_dir, "parcel_states")
    extend_change_feed(updates.filter(col("batch_no") <= 2), initial_state, folder)
    feed = collect_sorted_rows(extend_change_feed(updates, initial_state, folder))
    assert (
        collect_sorted_rows(extend_change_feed(updates, initial_state, folder)) == feed
    )

    state = {code: tuple(values) for code, *values in collect_rows(initial_state)}
    for _, code, change_type, *values in feed:
        assert (code in state) == (change_type != "insert")
        state.pop(code, None)
        if change_type != "delete":
            state[code] = tuple(values)
    assert state == {
        code: tuple(values)
        for code, *values in collect_rows(compute_final_state(updates, initial_state))
    }


def test_compact_histories_is_idempotent(spark, awkward_dir):
    histories = compact_histories(
        explode_valid_entries(read_table(spark, awkward_dir, "parcel_updates"))
    )
    assert collect_sorted_rows(
        compact_histories(explode_valid_entries(histories))
    ) == collect_sorted_rows(histories)


def test_invalid_updates_are_quarantined_with_reasons(spark, folder):
    validate_updates(
        _make_updates(
            spark,
            (1, "fine", "PDD 12:00"),
            (1, "twice"),
            (1, "twice"),
            (1, None, "PDD 25:00"),
        ),
        folder,
    )
    quarantined_df = spark.read.parquet(f"{folder}/version=0/verdict=quarantined")
    assert collect_sorted_rows(quarantined_df, "code", "copies", "reasons") == [
        (None, 1, ["null_code", "bad_date"]),
        ("twice", 2, ["repeated", "no_history"]),
    ]
