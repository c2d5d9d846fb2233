"""Tests for reading deeply nested, growing and rotated log files, using synthetic log lines."""

from __future__ import annotations

import bz2
import codecs
import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from eventfold.sources.journal import Journal
from eventfold.sources.log_files import LogRoot
from eventfold.sources.log_folders import (
    list_log_folders,
    scan_log_folders,
    write_log_folders,
)
from eventfold.sources.schemas import LOG_LINE_SCHEMA
from eventfold.streaming import logs
from eventfold.streaming.logs import LogTail
from tests.landing import crash_at
from tests.rows import make_df, collect_rows, collect_sorted_rows


def _make_log_bytes(*job_ids: int) -> bytes:
    return "".join(
        json.dumps({"Event": "SparkListenerJobStart", "Job ID": n}) + "\n"
        for n in job_ids
    ).encode()


def _append(path: Path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(data)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "logs"


@pytest.fixture
def stored_ids(spark, folder, root):
    """Return a function that drains a new LogTail job and returns the job ID of every stored line."""

    def drain() -> list[int]:
        job = LogTail(spark, folder, root=str(root))
        progress = collect_rows(job.drain(), "jobs_started")
        ids = sorted(
            json.loads(line)["Job ID"]
            for line, in collect_rows(job.lines.read(), "line")
        )
        assert progress == [(len(ids),)]
        return ids

    return drain


@pytest.mark.parametrize("line_end", [None, b"\n"])
def test_each_line_is_read_once_for_any_block_size(root, line_end, monkeypatch):
    monkeypatch.setattr("eventfold.sources.log_files._CHUNK_BYTES", 5)
    root.mkdir()
    rng = random.Random(0)
    log_root = LogRoot(root.as_uri())
    compressors = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".zstd": lambda data: pa.compress(data, "zstd", True),
    }
    for _ in range(100):
        text = b"".join(
            rng.choices(
                [b"a", b"long line", b"\n", b"\r\n", b"\r"], k=rng.randrange(12)
            )
        )
        expected = (
            text.removesuffix(b"\n").split(b"\n")
            if line_end and text
            else text.splitlines()
        )
        payload, block_size = rng.choice([b"", codecs.BOM_UTF8]) + text, rng.randint(
            1, 9
        )
        for extension, compress in compressors.items():
            name = f"log{extension}"
            (root / name).write_bytes(compress(payload))
            blocks = [
                log_root.lines(".", name, offset, offset + block_size, line_end)
                for offset in range(0, len(payload), block_size)
            ]
            assert [
                line for block in blocks for lines in block for line in lines
            ] == expected


def test_hidden_folders_are_read_at_any_depth(spark, root, folder):
    names = [
        "_c",
        "a/_b",
        "a/_b/.x/_y",
        "/".join(["_deep"] * 70),
        *(f"many/{i}" for i in range(150)),
    ]
    for name in names:
        _append(root / name / "eventlog", _make_log_bytes(1))
    for name in ("a/none/stdout", "_c/work/stdout", "_c/.eventlog.crc"):
        _append(root / name, b"no log")
    scan = scan_log_folders(spark, str(root), folder)
    assert collect_sorted_rows(scan.lines, "log_dir", "seq_no") == [
        (name, 1) for name in sorted(names)
    ]
    assert collect_rows(scan.folders_without_logs) == [("a/none",)]


def test_log_folders_are_not_listed_on_driver(spark, root, folder, monkeypatch):
    _append(root / "a/eventlog", _make_log_bytes(1))
    monkeypatch.setattr(
        "eventfold.sources.files.Storage.children",
        lambda *_: pytest.fail("The driver made a listing"),
    )
    assert collect_rows(
        list_log_folders(spark, str(root), folder), "log_dir", "size"
    ) == [("a", len(_make_log_bytes(1)))]


def test_appended_lines_are_stored_once_and_partial_lines_are_deferred(
    root, stored_ids
):
    active_log = root / "a/_b/eventlog"
    _append(active_log, _make_log_bytes(0) + _make_log_bytes(1)[:20])
    assert stored_ids() == [0]
    _append(active_log, _make_log_bytes(1)[20:] + _make_log_bytes(2)[:-1])
    assert stored_ids() == [0, 1, 2]
    _append(active_log, b"\r\n" + _make_log_bytes(3))
    assert stored_ids() == [0, 1, 2, 3]


def test_rotated_file_yields_only_unread_lines(root, stored_ids):
    active_log = root / "a/eventlog"
    rotated_log = root / "a/eventlog-1.gz"
    _append(active_log, _make_log_bytes(*range(2_000)))
    assert len(stored_ids()) == 2_000

    archive = gzip.compress(_make_log_bytes(*range(2_002)))
    rotated_log.write_bytes(archive[: len(archive) // 2])
    active_log.write_bytes(_make_log_bytes(2_002))
    assert stored_ids() == [*range(2_000), 2_002]

    # Finish writing the first archive, then copy the active log before truncating it (copytruncate).
    rotated_log.write_bytes(archive)
    _append(active_log, _make_log_bytes(2_003))
    _append(root / "a/eventlog-2", _make_log_bytes(2_002, 2_003))
    assert stored_ids() == list(range(2_004))

    active_log.write_bytes(_make_log_bytes(2_004, 2_005, 2_006))
    _append(root / "a/eventlog-2.gz", gzip.compress(_make_log_bytes(2_002, 2_003)))
    assert stored_ids() == list(range(2_007))


def test_lines_are_stored_exactly_once_despite_crashes_and_mid_trigger_rotation(
    root, stored_ids, monkeypatch
):
    active_log = root / "a/eventlog"
    original_read_ranges = logs.read_ranges
    for job_id, table in enumerate(["/lines/", "/readings/"]):
        _append(active_log, _make_log_bytes(job_id))
        with crash_at(
            Journal, "write", where=lambda journal, *_: table in journal.path_of(0)
        ):
            stored_ids()

    def rotate_then_read(*args):
        active_log.rename(root / "a/eventlog-1")
        active_log.write_bytes(_make_log_bytes(3, 4, 5, 6))
        monkeypatch.setattr(logs, "read_ranges", original_read_ranges)
        return original_read_ranges(*args)

    _append(active_log, _make_log_bytes(2))
    monkeypatch.setattr(logs, "read_ranges", rotate_then_read)
    assert stored_ids() == [0, 1]
    assert stored_ids() == list(range(7))


def test_write_log_folders_rejects_existing_root_and_path_traversal(spark, tmp_path):
    lines = make_df(
        spark,
        LOG_LINE_SCHEMA,
        [("a", "eventlog-1.gz", 2, "y"), ("a", "eventlog-1.gz", 1, "x")],
    )
    write_log_folders(lines, str(tmp_path / "new root"))
    assert (
        gzip.decompress((tmp_path / "new root/a/eventlog-1.gz").read_bytes())
        == b"x\ny\n"
    )
    path_traversal_df = make_df(
        spark, LOG_LINE_SCHEMA, [("../outside", "eventlog", 1, "x")]
    )
    with pytest.raises(FileExistsError):
        write_log_folders(path_traversal_df, str(tmp_path / "new root"))
    with pytest.raises(Exception, match="Not a path below the root"):
        write_log_folders(path_traversal_df, str(tmp_path / "other root"))
    assert [path.name for path in tmp_path.iterdir()] == ["new root"]
