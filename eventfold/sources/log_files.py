"""Executor-side log file I/O: listing files, reading lines by byte range, and writing files.

Spark's built-in file sources collect the listing on the driver, skip directories whose names start with a dot
or an underscore, and cannot start at a byte offset. Tasks therefore open files through Arrow, which supports
local and mounted directories, HDFS, S3, GCS and Azure. Offsets into compressed files count uncompressed bytes.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import posixpath
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventfold.sources.log_codecs import (
    IN_PROGRESS_SUFFIX,
    CorruptFileError,
    detect_codec,
    compress,
    decompress,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ENTRY_SCHEMA = "log_dir string, file_name string, size bigint, modified bigint, unlisted boolean, in_log boolean"
BLOCK_LINE_SCHEMA = (
    "log_dir string, file_name string, block bigint, within bigint, line binary"
)

_FOLDERS_PER_WALK = 64
_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096
_FINGERPRINT_SAMPLE_BYTES = 4096
_DIGEST_BYTES = 12


class LogRoot:
    """Executor-side handle to the root directory of the logs."""

    def __init__(self, uri: str):
        self._files, self._base = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))

    def walk(self, log_dir: str, in_log: bool, pattern: str) -> Iterator[dict]:
        """Recursively list the log files under `log_dir` as `FILE_ENTRY_SCHEMA` rows.

        Leaf directories outside any log directory yield a row with no file name. After `_FOLDERS_PER_WALK`
        directories, the rest are yielded as `unlisted` so they can be distributed to other tasks.
        """
        queue = deque([(log_dir, in_log)])
        for _ in range(_FOLDERS_PER_WALK):
            if not queue:
                break
            directory, in_log = queue.popleft()
            entries = self._files.get_file_info(
                FileSelector(self._path(directory), allow_not_found=True)
            )
            log_files = [
                entry
                for entry in entries
                if entry.is_file and _matches_pattern(entry.base_name, pattern)
            ]
            subdirs = [
                entry.base_name for entry in entries if entry.type == FileType.Directory
            ]
            for file in log_files:
                yield {
                    "log_dir": directory,
                    "file_name": file.base_name,
                    "size": file.size,
                    "modified": file.mtime_ns or 0,
                }
            if not (log_files or subdirs or in_log):
                yield {"log_dir": directory}
            subdir_in_log = in_log or (bool(log_files) and directory != ".")
            queue.extend(
                (posixpath.normpath(f"{directory}/{name}"), subdir_in_log)
                for name in subdirs
            )
        yield from (
            {"log_dir": directory, "unlisted": True, "in_log": subdir_in_log}
            for directory, subdir_in_log in queue
        )

    def lines(
        self,
        log_dir: str,
        file_name: str,
        start: int,
        end: int,
        line_end: bytes | None,
        check: dict | None = None,
    ) -> Iterator[list[bytes | None]]:
        """Yield batches of lines that start in a byte range, ending with `[None]` if the file is corrupt or missing.

        If `check` is given, an uncompressed file is treated as corrupt before any line is read unless its
        fingerprint at `check["offset"]` still equals `check["mark"]`.
        """
        separator = line_end or b"\n"
        try:
            with self._open(log_dir, file_name) as file:
                is_uncompressed = not detect_codec(file_name)
                if (
                    check
                    and is_uncompressed
                    and _read_fingerprint(file, check["offset"]) != check["mark"]
                ):
                    raise CorruptFileError
                position = max(start - 1, 0) if is_uncompressed else 0
                file.seek(position)
                for chunk in _align_chunks_to_lines(
                    _read_chunks(file, file_name), separator
                ):
                    slice_start, slice_end = (
                        _find_line_start(chunk, separator, bound - position)
                        for bound in (start, end)
                    )
                    data = (
                        chunk[slice_start:slice_end]
                        if position + slice_start
                        else chunk[:slice_end].removeprefix(codecs.BOM_UTF8)
                    )
                    if data:
                        yield (
                            data.removesuffix(line_end).split(line_end)
                            if line_end
                            else data.splitlines()
                        )
                    position += len(chunk)
                    if position >= end:
                        break
        except (CorruptFileError, FileNotFoundError):
            yield [None]

    def extent(
        self, log_dir: str, file_name: str, offsets: Iterable[int]
    ) -> tuple[int, dict[int, bytes], bool]:
        """Return the end offset of the last complete line, fingerprints by offset, and whether the file is intact.

        Fingerprints are computed at the end offset and at `offsets`. Each identifies the content before its
        offset by hashing the first line and the trailing bytes. A line is complete if it has a line
        terminator, ends a compressed file, or is a valid JSON object.
        """
        with self._open(log_dir, file_name) as file:
            if detect_codec(file_name):
                return _measure_compressed_file(_read_chunks(file, file_name), offsets)
            end = _find_complete_lines_end(file)
            return (
                end,
                {
                    offset: _read_fingerprint(file, offset)
                    for offset in {end, *offsets}
                    if offset <= file.size()
                },
                True,
            )

    def write(self, log_dir: str, file_name: str, lines: Iterable[bytes]) -> None:
        """Stream lines to a hidden temporary file and move it into place, so task retries are safe."""
        if "/" in file_name or {"", ".."} & {file_name, *log_dir.split("/")}:
            raise ValueError(f"Not a path below the root: {log_dir}/{file_name}")
        directory = self._path(log_dir)
        self._files.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            temp_path, None, buffer_size=1 << 16
        ) as file:
            for chunk in compress(
                (line + b"\n" for line in lines), detect_codec(file_name)
            ):
                file.write(chunk)
        self._files.move(temp_path, f"{directory}/{file_name}")

    def _open(self, log_dir: str, file_name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._path(log_dir)}/{file_name}")

    def _path(self, log_dir: str) -> str:
        return self._base if log_dir == "." else f"{self._base}/{log_dir}"


def flat_map_with_root(
    df: DataFrame,
    uri: str,
    schema: str,
    func: Callable[[LogRoot, dict], Iterable[dict]],
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing it a `LogRoot` opened at `uri`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = LogRoot(uri)
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(root, row)
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def read_blocks(blocks_df: DataFrame, uri: str, line_end: bytes | None) -> DataFrame:
    """Read file blocks into `BLOCK_LINE_SCHEMA` rows.

    Each input row holds the arguments for `LogRoot.lines`. `within` is a line's zero-based index in its block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = LogRoot(uri)
        for block in (row for batch in batches for row in batch.to_pylist()):
            block_key, lines_read = {
                "log_dir": block["log_dir"],
                "file_name": block["file_name"],
                "block": block["start"],
            }, 0
            for lines in root.lines(**block, line_end=line_end):
                columns = {
                    name: pa.repeat(value, len(lines))
                    for name, value in block_key.items()
                }
                line_indices = pa.array(
                    range(lines_read, lines_read + len(lines)), pa.int64()
                )
                yield pa.record_batch(
                    columns
                    | {"within": line_indices, "line": pa.array(lines, pa.binary())}
                )
                lines_read += len(lines)

    return blocks_df.mapInArrow(read_partition, BLOCK_LINE_SCHEMA)


def write_files(lines: DataFrame, uri: str) -> None:
    """Write rows of `log_dir`, `file_name` and binary `line` to files.

    Each file's lines must be contiguous within a single partition.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = LogRoot(uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for file_key, file_rows in groupby(rows, key=lambda row: row[:2]):
            root.write(*file_key, (row[2] for row in file_rows))
        yield from ()

    lines.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "overwrite"
    ).save()


def has_same_first_line(fingerprint: bytes, other_fingerprint: bytes) -> bool:
    """Return whether two fingerprints come from files with the same first line."""
    return fingerprint[:_DIGEST_BYTES] == other_fingerprint[:_DIGEST_BYTES]


def _matches_pattern(file_name: str, pattern: str) -> bool:
    # As in shell globbing, wildcards do not match hidden files such as checksum files.
    return fnmatchcase(file_name, pattern) and (
        file_name[0] not in "._" or file_name[0] == pattern[0]
    )


def _read_chunks(file: pa.NativeFile, file_name: str) -> Iterator[bytes]:
    """Read an uncompressed file from its current position, or decompress a compressed file from the start."""
    codec = detect_codec(file_name)
    if not codec:
        return iter(partial(file.read, _CHUNK_BYTES), b"")
    return (
        _read_in_progress_lines(decompress(file, codec))
        if file_name.endswith(IN_PROGRESS_SUFFIX)
        else decompress(file, codec)
    )


def _read_in_progress_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the complete lines of an in-progress compressed file. Truncation is expected and is not an error."""
    with suppress(CorruptFileError):
        yield from (
            chunk
            for chunk in _align_chunks_to_lines(chunks, b"\n")
            if chunk.endswith(b"\n")
        )


def _align_chunks_to_lines(
    chunks: Iterator[bytes], separator: bytes
) -> Iterator[bytes]:
    """Rechunk a byte stream so it is split only after a separator."""
    buffer = []
    for chunk in chunks:
        if split_index := chunk.rfind(separator) + 1:
            yield b"".join([*buffer, chunk[:split_index]])
            buffer = []
        buffer.append(chunk[split_index:])
    if remainder := b"".join(buffer):
        yield remainder


def _find_line_start(data: bytes, separator: bytes, offset: int) -> int:
    """Return the start of the first line at or after `offset`, or `len(data)` if there is none."""
    return 0 if offset <= 0 else data.find(separator, offset - 1) + 1 or len(data)


def _compute_fingerprint(head: bytes, tail: bytes) -> bytes:
    parts = (*head.splitlines()[:1], tail) if head else ()
    return b"".join(
        hashlib.blake2b(part, digest_size=_DIGEST_BYTES).digest() for part in parts
    )


def _read_fingerprint(file: pa.NativeFile, offset: int) -> bytes:
    size = min(offset, _FINGERPRINT_SAMPLE_BYTES)
    return (
        _compute_fingerprint(file.read_at(size, 0), file.read_at(size, offset - size))
        if offset <= file.size()
        else b""
    )


def _find_complete_lines_end(file: pa.NativeFile) -> int:
    start, tail = file.size(), b""
    while start and b"\n" not in tail:
        size = min(start, max(_FINGERPRINT_SAMPLE_BYTES, len(tail)))
        start -= size
        tail = file.read_at(size, start) + tail
    unterminated_line = tail[tail.rfind(b"\n") + 1 :]
    return (
        start
        + len(tail)
        - (0 if _is_json_object(unterminated_line) else len(unterminated_line))
    )


def _is_json_object(data: bytes) -> bool:
    try:
        return isinstance(json.loads(data), dict)
    except (ValueError, RecursionError):
        return False


def _measure_compressed_file(
    chunks: Iterator[bytes], offsets: Iterable[int]
) -> tuple[int, dict[int, bytes], bool]:
    end, fingerprints, head, tail, offsets = 0, {0: b""}, b"", b"", set(offsets)
    try:
        for chunk in _align_chunks_to_lines(chunks, b"\n"):
            head += chunk[: _FINGERPRINT_SAMPLE_BYTES - len(head)]
            end, tail = end + len(chunk), tail[-_FINGERPRINT_SAMPLE_BYTES:] + chunk
            for offset in {
                end,
                *(offset for offset in offsets if end - len(chunk) < offset <= end),
            }:
                stop = len(tail) - (end - offset)
                fingerprints[offset] = _compute_fingerprint(
                    head[:offset], tail[max(stop - _FINGERPRINT_SAMPLE_BYTES, 0) : stop]
                )
    except CorruptFileError:
        return end, fingerprints, False
    return end, fingerprints, True
