"""Tests for compatibility with the Spark and Hadoop compression codecs, using synthetic log lines."""

from __future__ import annotations

import json
import random
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest

from eventfold.sources.log_codecs import (
    CorruptFileError,
    detect_codec,
    compress,
    decompress,
)
from eventfold.sources.log_folders import scan_log_folders, write_log_folders
from eventfold.sources.schemas import LOG_LINE_SCHEMA
from eventfold.streaming.logs import LogTail
from tests.rows import make_df, collect_rows, collect_sorted_rows

SPARK_CODECS = ["lz4", "snappy", "lzf", "zstd"]
HADOOP_CODECS = {
    "lz4": "Lz4",
    "snappy": "Snappy",
    "deflate": "Default",
    "gz": "Gzip",
    "bz2": "BZip2",
}
CODECS = sorted({*SPARK_CODECS, *HADOOP_CODECS})


def _make_log_bytes(job_ids: range) -> bytes:
    events = (
        {"Event": "SparkListenerJobStart", "Job ID": job_id, "Note": f"{job_id**9:x}"}
        for job_id in job_ids
    )
    return "".join(json.dumps(event) + "\n" for event in events).encode()


# Several blocks each of text, incompressible random bytes, and repeats that produce overlapping back-references.
MIXED_PAYLOAD = (
    _make_log_bytes(range(9000))
    + random.Random(0).randbytes(150_000)
    + b"a" * 70_000
    + b"abc" * 30_000
)


def _create_spark_codec(spark, codec: str):
    factory = getattr(
        getattr(spark._jvm.org.apache.spark.io, "CompressionCodec$"), "MODULE$"
    )
    return factory.createCodec(spark._jsc.getConf(), codec)


def _compress_with_jvm_stream(spark, stream_factory, *chunks: bytes) -> bytes:
    sink = spark._jvm.java.io.ByteArrayOutputStream()
    stream = stream_factory(sink)
    for chunk in chunks:
        stream.write(chunk)
    stream.close()
    return bytes(sink.toByteArray())


def _decompress(data: bytes, codec: str) -> bytes:
    return b"".join(decompress(pa.BufferReader(data), codec))


@pytest.mark.parametrize("codec", SPARK_CODECS)
def test_codecs_interoperate_with_spark(spark, codec):
    spark_codec = _create_spark_codec(spark, codec)
    for payload in (b"", b"one line\n", MIXED_PAYLOAD):
        compressed = _compress_with_jvm_stream(
            spark, spark_codec.compressedOutputStream, payload
        )
        assert (
            _decompress(compressed, codec) == payload
            and _decompress(2 * compressed, codec) == 2 * payload
        )
        source = spark._jvm.java.io.ByteArrayInputStream(
            b"".join(compress(payload.splitlines(keepends=True), codec))
        )
        assert (
            bytes(spark_codec.compressedInputStream(source).readAllBytes()) == payload
        )


@pytest.mark.parametrize("codec", HADOOP_CODECS)
def test_decompresses_hadoop_output_written_in_small_and_large_chunks(spark, codec):
    factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    stream_factory = factory.getCodecByName(HADOOP_CODECS[codec]).createOutputStream
    for chunks in (
        [],
        [b"one line\n"],
        [MIXED_PAYLOAD],
        [
            MIXED_PAYLOAD[:100],
            MIXED_PAYLOAD[100:200_000],
            MIXED_PAYLOAD[200_000:],
            b"end",
        ],
    ):
        assert _decompress(
            _compress_with_jvm_stream(spark, stream_factory, *chunks), codec
        ) == b"".join(chunks)


def test_decompresses_lz4_frame_format():
    assert (
        _decompress(pa.compress(MIXED_PAYLOAD, "lz4", asbytes=True), "lz4")
        == MIXED_PAYLOAD
    )


@pytest.mark.parametrize("codec", CODECS)
def test_truncated_file_yields_prefix_then_raises_corrupt_file_error(codec):
    compressed = b"".join(compress([MIXED_PAYLOAD], codec))
    for size in (3, len(compressed) // 2, len(compressed) - 1):
        chunks = []
        with pytest.raises(CorruptFileError):
            chunks.extend(decompress(pa.BufferReader(compressed[:size]), codec))
        assert MIXED_PAYLOAD.startswith(b"".join(chunks))
    assert sum(map(len, chunks)) > len(MIXED_PAYLOAD) // 2


@pytest.mark.parametrize("codec", SPARK_CODECS)
def test_corrupted_bytes_raise_only_corrupt_file_error(spark, codec):
    rng = random.Random(1)
    payload = _make_log_bytes(range(40))
    compressed = _compress_with_jvm_stream(
        spark, _create_spark_codec(spark, codec).compressedOutputStream, payload
    )
    for offset in range(len(compressed)):
        with suppress(CorruptFileError):
            decompressed = _decompress(
                compressed[:offset] + rng.randbytes(1) + compressed[offset + 1 :], codec
            )
            assert codec != "lz4" or decompressed == payload


def test_detect_codec_reads_extension_before_status_suffix():
    names = [
        "a.lz4",
        "a.zstd.inprogress",
        "a.snappy.compact",
        "a.inprogress",
        "a.gz.old",
        "a.gz\n",
        "gz",
    ]
    assert [detect_codec(name) for name in names] == [
        "lz4",
        "zstd",
        "snappy",
        None,
        None,
        None,
        None,
    ]


def test_log_folders_round_trip_in_every_codec(spark, tmp_path, folder):
    rows = [
        (codec, f"eventlog-1.{codec}", line_no, f"é {line_no}")
        for codec in CODECS
        for line_no in range(1, 9000)
    ]
    write_log_folders(make_df(spark, LOG_LINE_SCHEMA, rows), str(tmp_path / "logs"))
    scan = scan_log_folders(spark, str(tmp_path / "logs"), folder)
    assert (
        collect_sorted_rows(scan.lines, "log_dir", "file_name", "line_no", "line")
        == rows
    )
    assert scan.unreadable.isEmpty()


def test_tails_compressed_logs_while_spark_writes_them(spark, tmp_path, folder):
    root = tmp_path / "logs"
    payload = _make_log_bytes(range(6000))
    streams = {}
    for codec in SPARK_CODECS:
        path = root / codec / f"eventlog.{codec}.inprogress"
        path.parent.mkdir(parents=True)
        sink = spark._jvm.java.io.FileOutputStream(str(path))
        streams[path] = _create_spark_codec(
            spark, codec
        ).compressedContinuousOutputStream(sink)

    def drain_job_ids() -> dict[str, list[int]]:
        job = LogTail(spark, folder, root=str(root))
        ids_by_codec = {}
        job.drain()
        for codec, line in collect_rows(job.lines.read(), "log_dir", "line"):
            ids_by_codec.setdefault(codec, []).append(json.loads(line)["Job ID"])
        return {codec: sorted(ids) for codec, ids in ids_by_codec.items()}

    for chunk, min_lines in (
        (payload[:200_001], 1500),
        (payload[200_001:400_001], 3500),
    ):
        for stream in streams.values():
            stream.write(chunk)
            stream.flush()
        ids_by_codec = drain_job_ids()
        assert all(
            ids_by_codec[codec] == list(range(max(len(ids_by_codec[codec]), min_lines)))
            for codec in SPARK_CODECS
        )
    for path, stream in streams.items():
        stream.write(payload[400_001:])
        stream.close()
        Path.rename(path, path.with_suffix(""))
    assert drain_job_ids() == dict.fromkeys(SPARK_CODECS, list(range(6000)))
