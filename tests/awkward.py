"""Small edge-case tables with ties, nulls, duplicates, boundary timestamps and malformed values.

All data is synthetic, including the deliberately corrupted payloads and log lines.
Values are sampled from very small domains so that otherwise rare collisions occur often.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from eventfold.eventlog.kinds import (
    COMMON_KINDS,
    PLAN_UPDATE,
    SQL_END,
    SQL_METRIC_UPDATES,
    SQL_START,
    STREAM_PROGRESS,
)
from eventfold.sources.tables import table_path

# Batch numbers are non-contiguous and start below zero. North American DST begins on the second day.
BATCHES = (-1, 2, 3, 7)
START = datetime(2025, 3, 8, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STATUS_ENTRY_TYPE = pa.struct([("status", pa.string()), ("status_date", pa.string())])
_MESSAGE_COLUMNS = {
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
    "topic": pa.string(),
    "partition_no": pa.int32(),
    "msg_offset": pa.int64(),
    "broker_ts": _TIMESTAMP_TYPE,
    "timestamp_type": pa.int32(),
    "batch_no": pa.int32(),
}
_TABLE_COLUMNS = {
    "parcel_updates": {
        "code": pa.string(),
        "statuses": pa.list_(_STATUS_ENTRY_TYPE),
        "batch_no": pa.int32(),
    },
    "parcel_states": {
        "code": pa.string(),
        "status_date": pa.string(),
        "pdd": pa.bool_(),
        "currently_pdd": pa.bool_(),
        "dor": pa.bool_(),
    },
    "mpok_events": {
        "id": pa.int64(),
        "mpok_origin_timestamp": _TIMESTAMP_TYPE,
        "aggregate_id": pa.int64(),
        "batch_no": pa.int32(),
    },
    "parcel_events": {
        "id": pa.int64(),
        "was_in_mpok": pa.bool_(),
        "mpok_id": pa.int64(),
        "parcel_origin_timestamp": _TIMESTAMP_TYPE,
        "batch_no": pa.int32(),
    },
    "reading_messages": _MESSAGE_COLUMNS,
    "customer_messages": _MESSAGE_COLUMNS,
    "transaction_messages": _MESSAGE_COLUMNS,
    "eventlog_lines": {
        "log_dir": pa.string(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
    },
    "eventlog_kinds": {
        "event_kind": pa.string(),
        "known_properties": pa.list_(pa.string()),
    },
}


def write_tables(data_dir: str, tables: dict[str, list[tuple]]) -> None:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in _TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), table_path(data_dir, name)
        )


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    rng = random.Random(seed)
    write_tables(
        data_dir,
        _generate_parcels(rng)
        | _generate_events(rng)
        | _generate_messages(rng)
        | _generate_logs(rng),
    )


def _generate_parcels(rng: random.Random) -> dict[str, list[tuple]]:
    codes = [f"0{n}" for n in range(60)] + ["", " 01", "01 "]
    statuses = (
        ["PDD"] * 5
        + ["DOR"] * 3
        + ["TRN", "TRN", "RET", "LST", "pdd", "DOR ", "", "￮", "\U0001f4e6", None]
    )
    valid_dates = [
        f"2025-03-{day:02} {time}"
        for day in (1, 5, 6, 7, 9, 13)
        for time in ("00:00", "02:30", "23:59")
    ]
    invalid_dates = [
        "2025-02-30 10:00",
        "2025-03-09T10:00",
        "2025-3-9 10:00",
        "2025-03-09 24:00",
        "2025-03-09 10:00\n",
        "",
        None,
    ]

    def make_status_entry() -> dict | None:
        date = rng.choice(valid_dates * 2 + invalid_dates)
        return (
            None
            if rng.random() < 0.05
            else {"status": rng.choice(statuses), "status_date": date}
        )

    updates = [
        (
            rng.choice([*codes, None, *["00"] * 20]),
            rng.choice(
                [
                    None,
                    [],
                    *[[make_status_entry() for _ in range(n)] for n in range(1, 6)],
                ]
            ),
            rng.choice(BATCHES),
        )
        for _ in range(260)
    ]
    flags = [True, False]
    states = [
        (
            code,
            rng.choice([*valid_dates, None]),
            rng.choice(flags),
            rng.choice(flags),
            rng.choice([*flags, None]),
        )
        for code in [*codes[::2], *(f"unsent-{n}" for n in range(8))]
    ]
    return {
        "parcel_updates": updates + rng.sample(updates, 20),
        "parcel_states": states,
    }


def _generate_events(rng: random.Random) -> dict[str, list[tuple]]:
    def make_event_time(batch_no: int) -> datetime | None:
        hours = 48 * BATCHES.index(batch_no) + rng.choice(
            [-48, -24, -12, 0, 0, 12, 24, 24]
        )
        jitter = timedelta(seconds=rng.choice([0, 0, 0, 0, -1, 1, -180, -0.001]))
        return rng.choice(
            [START + timedelta(hours=hours) + jitter] * 30
            + [None, datetime(2000, 1, 1, tzinfo=UTC)]
        )

    # The third batch has no service-point events.
    point_batches = [rng.choice([-1, 2, 7]) for _ in range(110)]
    points = [
        (
            rng.randrange(40),
            make_event_time(batch),
            rng.choice([0, 1, 1, *range(2, 30)]),
            batch,
        )
        for batch in point_batches
    ]
    parcels = [
        (
            rng.randrange(25),
            rng.choice([True] * 6 + [False, None]),
            rng.choice([None, *[1] * 9, *range(18)]),
            make_event_time(batch),
            batch,
        )
        for batch in rng.choices(BATCHES, k=320)
    ]

    def with_redeliveries(rows: list[tuple], batches: list[int]) -> list[tuple]:
        return rows + [
            (*row[:-1], rng.choice([n for n in batches if n >= row[-1]]))
            for row in rng.sample(rows, 30)
        ]

    return {
        "mpok_events": with_redeliveries(points, [-1, 2, 7]),
        "parcel_events": with_redeliveries(parcels, BATCHES),
    }


def _generate_messages(rng: random.Random) -> dict[str, list[tuple]]:
    def make_messages(topic: str, count: int, key_fn, value_fn) -> list[tuple]:
        rows = []
        for offset in rng.sample(range(-70, 2 * count), count):
            batch_no = rng.choice(BATCHES)
            broker_ts = START + timedelta(
                hours=rng.randrange(0, 240, 12),
                milliseconds=rng.choice([0, 0, 0, -1, 1]),
            )
            encoded = [
                text.encode() if isinstance(text, str) else text
                for text in (key_fn(), value_fn(batch_no))
            ]
            rows.append(
                (*encoded, topic, rng.randrange(2), offset, broker_ts, 1, batch_no)
            )
        return rows

    sensors = ["hot"] * 5 + ["a", "A", " a", "", "門", '"q']
    start_second = int(START.timestamp())

    def make_epoch_second(batch_no: int) -> int:
        return (
            start_second
            + 3600 * (BATCHES.index(batch_no) - rng.choice([0, 0, 0, 1, 2]))
            + rng.choice([-71, -21, -11, -10, -1, 0, 9, 10, 21, 70])
        )

    def make_delimited_reading(batch_no: int) -> str | bytes | None:
        v = rng.choice(
            [
                1,
                2,
                2,
                3,
                4,
                -5,
                2147483647,
                2147483646,
                2147483648,
                " +07 ",
                "12.7",
                "-0.9",
                "1e2",
                "",
                "x",
                "١",
            ]
        )
        epoch_second = rng.choice(
            [make_epoch_second(batch_no)] * 25
            + [
                -3,
                0,
                5,
                253402300800,
                10**19,
                start_second * 1000,
                f"{start_second}.9\r\n",
                "",
            ]
        )
        payload = f"{rng.choice(sensors)},{v},{epoch_second}"
        return rng.choice(
            [payload] * 20
            + [
                f"{payload},more",
                "lonely",
                "a,1",
                "",
                None,
                b"b\xffd,1,2",
                "id,v,second",
            ]
        )

    def make_json_reading(batch_no: int) -> str | None:
        fields = {
            "id": rng.choice([*sensors, 5, None, ["a"]]),
            "v": rng.choice([1, 2, -3, 2147483648, 1.5, 2.0, "4", None, True]),
            "second": rng.choice(
                [make_epoch_second(batch_no)] * 4 + [2**63, "5", None]
            ),
            "extra": {"v": 9},
        }
        payload = json.dumps(
            dict(rng.sample(sorted(fields.items()), rng.choice([2, 4, 4]))),
            indent=rng.choice([None, 2]),
        )
        return rng.choice(
            [payload] * 12
            + [
                payload[:-2],
                payload + payload,
                f"{payload} x",
                f"[{payload}]",
                payload.replace('"', "'"),
                "",
                None,
            ]
        )

    customer_keys = ["1"] * 4 + ["2", "3", "4", "5", "6", "01", " 1", "", None]

    def make_transaction(batch_no: int) -> str | None:
        total = rng.choice(
            [
                "12.34",
                "80.0",
                "61",
                "-7.005",
                "0.005",
                "0.004",
                "2.5e2",
                '"14.20"',
                '"1e1"',
                '"1,5"',
                '"n/a"',
                "null",
                "true",
            ]
            + ["9999999999999999", "10000000000000000", "1e400", "[1]", '""', "0"]
        )
        customer_id = rng.choice(["1", "1", "2", "1.0", '"1"', "null", str(2**63)])
        payload = f'{{\n  "customer_id": {customer_id},\n  "total": {total}\n}}'
        return rng.choice(
            [payload] * 15
            + [
                payload[:-1],
                payload + "}",
                '{"total": 3}',
                "{}",
                "[]",
                "7",
                "null",
                "",
                None,
            ]
        )

    return {
        "reading_messages": make_messages(
            "readings",
            420,
            lambda: rng.choice([*sensors, None]),
            make_delimited_reading,
        )
        + make_messages("readings-json", 160, lambda: None, make_json_reading)
        + make_messages("heartbeats", 12, lambda: "a", make_delimited_reading),
        "customer_messages": make_messages(
            "customers",
            45,
            lambda: rng.choice(customer_keys),
            lambda _: rng.choice(["Ann", "Bo", " Żo ", "", None]),
        )
        + make_messages("other", 3, lambda: "1", lambda _: "Nobody"),
        "transaction_messages": make_messages(
            "transactions",
            220,
            lambda: rng.choice([*customer_keys, "guest"]),
            make_transaction,
        ),
    }


def _generate_logs(rng: random.Random) -> dict[str, list[tuple]]:
    def make_epoch_ms() -> int:
        return 1_741_392_000_000 + rng.choice(
            [0, 1, 500, 1000, 2000, 2**20, 2**21, 5_000_000, 86_400_000]
        )

    def sample_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() > 0.04}

    def make_stage_info(**extra_fields) -> dict:
        parent_ids = rng.sample(range(7), rng.randrange(4))
        name = rng.choice(["scan", "join"])
        return sample_fields(
            {
                "Stage ID": rng.randrange(6),
                "Stage Attempt ID": rng.choice([0, 0, 1]),
                "Stage Name": name,
                "Parent IDs": parent_ids,
            }
            | extra_fields
        )

    def make_plan(depth: int) -> dict:
        metrics = [
            {
                "name": rng.choice(["peak memory", "rows"]),
                "accumulatorId": rng.randrange(4),
            }
            for _ in range(rng.randrange(3))
        ]
        children = (
            [
                make_plan(depth - 1)
                for _ in range(rng.choice([0, 1, 1, 2, 12 if depth == 1 else 1]))
            ]
            if depth
            else []
        )
        return sample_fields(
            {
                "nodeName": rng.choice(["Sort", "HashAggregate", 'Scan "children"']),
                "children": children,
                "metrics": metrics,
            }
        )

    def make_task_end() -> dict:
        updates = [
            {
                "ID": rng.randrange(4),
                "Update": rng.choice(["1", "300000", "999999", "n/a"]),
            }
            for _ in range(2)
        ]
        task_info = {
            "Task ID": rng.choice([rng.randrange(70), -1, 2**40]),
            "Launch Time": make_epoch_ms(),
            "Finish Time": make_epoch_ms(),
            "Accumulables": updates,
        }
        metrics = {
            "Executor Run Time": rng.choice([0, 10, 11, 20, 21, 300_000, 900_000]),
            "Peak Execution Memory": rng.choice([0, 2**18, 2**30]),
            "JVM GC Time": 1,
            "Disk Bytes Spilled": 2,
            "Shuffle Read Metrics": sample_fields(
                {"Remote Bytes Read": rng.choice([0, 2**20]), "Local Bytes Read": 3}
            ),
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 4},
            "Input Metrics": {"Bytes Read": rng.choice([0, 2**22])},
        }
        reason = rng.choice(
            [{"Reason": "Success"}] * 5
            + [
                {"Reason": "Resubmitted"},
                {"Reason": "ExceptionFailure", "Class Name": "a.B"},
            ]
        )
        return {
            "Stage ID": rng.randrange(3),
            "Stage Attempt ID": rng.choice([0, 0, 1]),
            "Task End Reason": reason,
            "Task Info": sample_fields(
                task_info
                | {"Executor ID": rng.choice("123"), "Host": rng.choice(["h1", "h2"])}
            ),
            "Task Metrics": sample_fields(metrics),
        }

    def make_stream_progress() -> dict:
        operators = [
            sample_fields(
                {"numRowsTotal": rng.randrange(9), "numRowsDroppedByWatermark": 1}
            )
            for _ in range(rng.randrange(3))
        ]
        ids = {
            "id": rng.choice("pq"),
            "runId": rng.choice("xy"),
            "batchId": rng.randrange(3),
        }
        return {
            "progress": sample_fields(
                ids
                | {
                    "batchDuration": rng.randrange(99),
                    "stateOperators": operators,
                    "sources": [{"numInputRows": 5}, {}],
                }
            )
        }

    def make_job_start() -> dict:
        stages = [make_stage_info() for _ in range(rng.randrange(7))]
        properties = sample_fields(
            {
                "spark.job.description": " é\n",
                "spark.sql.execution.id": rng.choice(["0", "1", "x"]),
            }
        )
        stage_ids = [info.get("Stage ID", 0) for info in stages]
        return {
            "Job ID": rng.randrange(5),
            "Submission Time": make_epoch_ms(),
            "Stage Infos": stages,
            "Stage IDs": stage_ids,
            "Properties": properties,
        }

    event_factories = {
        "SparkListenerApplicationStart": lambda: {
            "App Name": rng.choice(["etl"] * 4 + ["ETL"]),
            "App ID": "i",
            "Timestamp": make_epoch_ms(),
            "User": "u",
        },
        "SparkListenerApplicationEnd": lambda: {"Timestamp": make_epoch_ms()},
        "SparkListenerExecutorAdded": lambda: {
            "Timestamp": make_epoch_ms(),
            "Executor ID": rng.choice("123"),
            "Executor Info": sample_fields(
                {"Host": "h1", "Total Cores": rng.randrange(3)}
            ),
        },
        "SparkListenerExecutorRemoved": lambda: {
            "Timestamp": make_epoch_ms(),
            "Executor ID": rng.choice("124"),
        },
        "SparkListenerJobStart": make_job_start,
        "SparkListenerJobEnd": lambda: {
            "Job ID": rng.randrange(6),
            "Completion Time": make_epoch_ms(),
            "Job Result": {"Result": rng.choice(["JobSucceeded", "JobFailed"])},
        },
        "SparkListenerStageCompleted": lambda: {
            "Stage Info": make_stage_info(
                **{
                    "Submission Time": make_epoch_ms(),
                    "Completion Time": make_epoch_ms(),
                }
            )
        },
        "SparkListenerTaskEnd": make_task_end,
        SQL_START.name: lambda: {
            "executionId": rng.randrange(3),
            "description": "d",
            "sparkPlanInfo": make_plan(4),
            "time": make_epoch_ms(),
        },
        SQL_END.name: lambda: {
            "executionId": rng.randrange(4),
            "time": make_epoch_ms(),
            "errorMessage": rng.choice(["", None, "oops"]),
        },
        STREAM_PROGRESS.name: make_stream_progress,
        PLAN_UPDATE.name: lambda: {
            "executionId": rng.randrange(2, 5),
            "sparkPlanInfo": make_plan(2),
        },
        SQL_METRIC_UPDATES.name: lambda: {
            "executionId": rng.randrange(4),
            "accumUpdates": [
                [rng.randrange(6), rng.randrange(99)] for _ in range(rng.randrange(4))
            ],
        },
        "SparkListenerEnvironmentUpdate": lambda: {
            "Spark Properties": sample_fields(
                {
                    name: rng.choice(["8g", "8G", "", None])
                    for name in ("a.b", "A.b", "é c")
                }
            )
        },
    }
    kinds = [
        *event_factories,
        *["SparkListenerTaskEnd"] * 7,
        "SparkListenerJobStart",
        "SparkListenerStageCompleted",
        STREAM_PROGRESS.name,
    ]

    def make_log_line(corruption_rate: float) -> str:
        kind = rng.choice(kinds)
        extra_fields = rng.choice(
            [{}] * 12 + [{"Zone": None}, {"zone": 1, "Rack": {"Event": "x"}}]
        )
        name = rng.choice([kind] * 25 + [kind.lower(), f"{kind} ", "com.example.Other"])
        text = json.dumps(
            {"Event": name} | sample_fields(event_factories[kind]()) | extra_fields,
            ensure_ascii=False,
        )
        if rng.random() < corruption_rate:
            return rng.choice(
                [
                    "",
                    text[:-1],
                    text + text,
                    f"{text} x",
                    f"[{text}]",
                    '{"Event": 5}',
                    '{"level": "WARN"}',
                    "### é",
                ]
            )
        return rng.choice(
            [text] * 20
            + [f" {text} ", text.replace('"Event": "S', '"Event": "\\u0053')]
        )

    lines = [
        ("no logs", "stdout", 1, make_log_line(0)),
        ("no logs", "EventLog.bak", 1, make_log_line(0)),
    ]
    file_names = [
        "eventlog",
        "eventlog-2025-03-08--10-00.gz",
        "eventlog-2025-03-08--09-00",
        "eventlog.1",
        "copy-of-eventlog",
    ]
    for index, log_dir in enumerate(
        ["big", "a b+c%20", "é=1", *(f"log-{n}" for n in range(11))]
    ):
        for file_name in rng.sample(file_names, rng.randrange(2, 5)):
            num_lines, corruption_rate = (
                rng.randrange(1, 120 if log_dir == "big" else 30),
                [0, 0, 0.04][index % 3],
            )
            texts = [make_log_line(corruption_rate) for _ in range(num_lines)] + (
                [make_log_line(1)] if index % 3 == 1 and file_name == "eventlog" else []
            )
            lines += [
                (log_dir, file_name, line_no, text)
                for line_no, text in enumerate(texts, 1)
            ]
    rng.shuffle(lines)
    known_kinds = [
        (kind.name, ["Event", *event_factories.get(kind.name, dict)()])
        for kind in COMMON_KINDS
    ]
    return {"eventlog_lines": lines, "eventlog_kinds": known_kinds}
