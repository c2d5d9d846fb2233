"""Tests for lenient text parsing, strict JSON decoding and UTC timestamps. Payloads are synthetic, many malformed."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from eventfold.functions.text import as_text, lenient_integer
from eventfold.functions.times import (
    format_minute,
    from_epoch_seconds,
    parse_minute,
    shifted,
    utc_date,
    utc_hour,
)
from eventfold.messages.customers import store_transactions
from eventfold.messages.readings import store_readings
from eventfold.operators.decode import decode_delimited, decode_json
from eventfold.session import session_settings
from eventfold.sources.schemas import MESSAGE_SCHEMA
from eventfold.sources.topics import from_kafka, kafka_options
from tests.rows import parse_utc, make_df, collect_rows, collect_sorted_rows


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def session(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def _apply_to_values(spark, data_type: str, inputs, column_fn) -> dict:
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(collect_rows(input_df.select("x", column_fn(col("x")).alias("y"))))


def test_lenient_integer_truncates_decimals_and_returns_null_for_invalid_input(session):
    valid = {
        "12": 12,
        " +007\r\n": 7,
        "12.7": 12,
        "-0.9": 0,
        "3.": 3,
        "2147483647": 2147483647,
    }
    invalid = [
        "2147483648",
        "9" * 40,
        "1e2",
        "0x1f",
        "1 2",
        "--1",
        ".5",
        "١٢",
        "n/a",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        _apply_to_values(
            session, "string", expected, lambda x: lenient_integer(x, "int")
        )
        == expected
    )


def test_invalid_bytes_become_replacement_characters(session):
    expected = {b"s\xc3\xbcd": "süd", b"a\xffb": "a�b", b"": "", None: None}
    assert _apply_to_values(session, "binary", expected, as_text) == expected


def test_out_of_range_epoch_seconds_are_null(session):
    expected = {
        0: parse_utc("1970-01-01"),
        -1: parse_utc("1969-12-31 23:59:59"),
        253402300799: parse_utc("9999-12-31 23:59:59"),
    }
    expected |= dict.fromkeys([253402300800, -62135596801, 2**63 - 1, None])
    assert _apply_to_values(session, "bigint", expected, from_epoch_seconds) == expected


def test_parse_minute_accepts_only_valid_timestamps_in_exact_format(session):
    valid = ["2024-02-29 23:59", "2025-03-09 02:30", "1969-12-31 23:59"]
    invalid = [
        "2025-02-29 10:00",
        "2025-03-09 24:00",
        "2025-03-09T10:00",
        "2025-3-09 10:00",
        "2025-03-09 10:00\n",
        "",
        None,
    ]
    assert _apply_to_values(session, "string", valid + invalid, parse_minute) == {
        text: parse_utc(text) for text in valid
    } | dict.fromkeys(invalid)
    assert _apply_to_values(
        session, "string", valid, lambda x: format_minute(parse_minute(x))
    ) == dict(zip(valid, valid))


def test_time_functions_ignore_session_time_zone(spark):
    timestamps_df = make_df(
        spark,
        "t timestamp",
        [(parse_utc("2025-03-09 01:30"),), (parse_utc("1969-12-31 23:00"),)],
    )
    assert collect_rows(
        timestamps_df.select(
            utc_date("t"), utc_hour("t"), shifted("t", timedelta(days=1))
        )
    ) == [
        (date(2025, 3, 9), 1, parse_utc("2025-03-10 01:30")),
        (date(1969, 12, 31), 23, parse_utc("1970-01-01 23:00")),
    ]


def test_decode_delimited_supports_custom_schema_and_separator(session):
    input_df = make_df(
        session,
        "text string",
        [(text,) for text in ["a|1.5|true|more", '"b|x', "", None]],
    )
    decoded_df = decode_delimited(
        input_df,
        col("text"),
        "name string, weight double, fragile boolean",
        separator="|",
    )
    assert collect_rows(decoded_df.drop("text")) == [
        ("a", 1.5, True),
        ('"b', None, None),
        ("", None, None),
        (None, None, None),
    ]


def test_decode_json_requires_exactly_one_object(session):
    valid = [
        '{"n": 1}',
        ' {\n"n":1 }\r\n',
        '{"n": 0, "n": 1}',
        '{"N": 2, "other": {"n": 3}, "n": 1}',
    ]
    invalid = [
        '{"n": 1',
        '{"n": 1}{"n": 1}',
        '{"n": 1},{"n": 1}',
        '{"n": 1}]} x',
        '[{"n": 1}]',
        "{'n': 1}",
        '{"n": 1,}',
    ]
    invalid += [
        '{"x": {"y": tru}, "n": 1}',
        '{"x": NaN, "n": 1}',
        '{"x": "a\tb", "n": 1}',
        "1",
        '"text"',
        "null",
        "",
        None,
    ]
    decoded_df = decode_json(
        make_df(session, "text string", [(text,) for text in valid + invalid]),
        col("text"),
        "n int",
    )
    assert collect_rows(decoded_df) == [(text, True, 1) for text in valid] + [
        (text, False, None) for text in invalid
    ]


def test_type_mismatch_nulls_only_the_affected_field(session):
    payloads = [
        '{"s": 5, "n": 1}',
        '{"s": "a", "n": "1"}',
        '{"s": "\\u00fc", "n": 1.0}',
        '{"n": 2147483648, "s": "b"}',
    ]
    decoded_df = decode_json(
        make_df(session, "text string", [(text,) for text in payloads]),
        col("text"),
        "s string, n int",
    )
    assert collect_rows(decoded_df.drop("text")) == [
        (True, None, 1),
        (True, "a", None),
        (True, "ü", None),
        (True, "b", None),
    ]


def test_amounts_are_decoded_as_exact_decimals_rounded_to_cents(session):
    amounts = {
        "200.0": "200",
        "105": "105",
        "2.675": "2.68",
        "-0.005": "-0.01",
        '"14.20"': "14.2",
        "2.5e2": "250",
    }
    amounts["9999999999999999.99"] = "9999999999999999.99"
    invalid = [
        "9999999999999999.995",
        '"1,5"',
        '"NaN"',
        '"1e999999999"',
        "true",
        "null",
        "[1]",
    ]
    input_df = make_df(
        session,
        "text string",
        [(f'{{"total": {total}}}',) for total in [*amounts, *invalid]],
    )
    totals = [
        total
        for (total,) in collect_rows(
            decode_json(input_df, col("text"), "total decimal(18,2)"), "total"
        )
    ]
    assert totals == [*map(Decimal, amounts.values()), *[None] * len(invalid)]


def _make_messages(spark, *key_value_pairs: tuple):
    timestamp = parse_utc("2025-03-03")
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [
            (key, value, "t", 0, offset, timestamp, 1)
            for offset, (key, value) in enumerate(key_value_pairs)
        ],
    )


def test_incomplete_readings_are_quarantined_with_their_payload(spark, folder):
    assert (
        store_readings(
            _make_messages(spark, (None, b"a,1,2"), (None, b"a,x,2"), (None, None)),
            folder,
        ).count()
        == 3
    )
    stored_df = spark.read.parquet(f"{folder}/version=0")
    assert collect_sorted_rows(stored_df, "msg_offset", "verdict", "msg_value") == [
        (0, "accepted", None),
        (1, "quarantined", b"a,x,2"),
        (2, "quarantined", None),
    ]


def test_invalid_transactions_are_quarantined_with_a_reason(spark, folder):
    valid_payload = b'{\n  "customer_id": 1,\n  "total": 200.0\n}'
    store_transactions(
        _make_messages(
            spark,
            (b"1", valid_payload),
            (b"01", valid_payload),
            (b"1", b"{}"),
            (b"1", valid_payload[:-1]),
        ),
        folder,
    )
    assert collect_rows(
        spark.read.parquet(f"{folder}/version=0/verdict=accepted"), "total"
    ) == [(Decimal(200),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/version=0/verdict=quarantined"),
        "problem",
        "msg_value",
    ) == [
        ("bad_json", valid_payload[:-1]),
        ("bad_total", b"{}"),
        ("key_mismatch", valid_payload),
    ]


def test_from_kafka_maps_records_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    messages_df = from_kafka(
        make_df(
            spark, kafka_schema, [(b"k", b"v", "t", 0, 0, parse_utc("2025-03-03"), 1)]
        )
    )
    assert messages_df.schema == _make_messages(spark).schema
    assert collect_rows(messages_df) == collect_rows(
        _make_messages(spark, (b"k", b"v"))
    )


def test_kafka_options():
    assert kafka_options("broker:9092", "a", "b", max_messages_per_trigger=10) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    with pytest.raises(ValueError):
        kafka_options("broker:9092")
