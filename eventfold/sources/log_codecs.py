"""Streaming compression and decompression for the codecs used in Spark and Hadoop logs.

The extension alone does not identify the format: Spark, Hadoop and the `lz4` tool each use different LZ4
framing, and Spark and Hadoop also differ for Snappy. The framing is detected from the file's magic bytes.
Files are written with Spark's framing so that the Spark History Server can read them.
"""

from __future__ import annotations

import bz2
import gzip
import re
import struct
import sys
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a codec extension, optionally followed by Spark's log status suffix. Works the same in Python and Java.
CODEC_EXTENSION_PATTERN = (
    r"\.(gz|bz2|zst|zstd|deflate|lz4|lzf|snappy)(?=(\.inprogress|\.compact)?(?![\s\S]))"
)
IN_PROGRESS_SUFFIX = ".inprogress"

# Magic bytes and constants for the lz4-java, snappy-java and compress-lzf block stream formats.
_LZ4_FRAME = b"\x04\x22\x4d\x18"
_LZ4_BLOCK = b"LZ4Block"
_LZ4_HEADER = "<8sBIII"
_LZ4_STORED = 0x10
_LZ4_PACKED = 0x20
_LZ4_32_KB = 5
_LZ4_SEED = 0x9747B28C
_SNAPPY_HEADER = b"\x82SNAPPY\x00" + struct.pack(">II", 1, 1)
_LZF_STORED, _LZF_PACKED = b"ZV\x00", b"ZV\x01"

_CHUNK_BYTES = 1 << 20
_WRITE_BLOCK_BYTES = 32 << 10
# No writer produces blocks near this size, so a larger length indicates corruption and is never allocated.
_MAX_BLOCK_BYTES = 256 << 20


class CorruptFileError(Exception):
    """Raised when a file cannot be decompressed any further."""


def detect_codec(file_name: str) -> str | None:
    match = re.search(CODEC_EXTENSION_PATTERN, file_name)
    return match and match[1]


def decompress(file: pa.NativeFile, codec: str) -> Iterator[bytes]:
    """Yield bounded-size decompressed chunks. On corruption, raise `CorruptFileError` after the last readable one."""
    magic = file.read_at(min(len(_LZ4_BLOCK), file.size()), 0)
    stream = file.get_stream(0, file.size())
    stream = pa.BufferedInputStream(stream, _CHUNK_BYTES)
    if codec == "gz":
        chunks = iter(
            partial(gzip.GzipFile(fileobj=stream, mode="rb").read1, _CHUNK_BYTES), b""
        )
    elif codec == "deflate":
        chunks = _read_zlib_streams(stream)
    elif codec == "lzf":
        chunks = _read_lzf_blocks(stream)
    elif codec == "snappy":
        chunks = (
            _read_snappy_blocks(stream)
            if magic == _SNAPPY_HEADER[:8]
            else _read_hadoop_blocks(stream, _decompress_snappy_block)
        )
    elif codec == "lz4" and not magic.startswith(_LZ4_FRAME):
        chunks = (
            _read_lz4_blocks(stream)
            if magic == _LZ4_BLOCK
            else _read_hadoop_blocks(stream, _decompress_lz4_block)
        )
    else:
        # A read that hits corrupt data returns nothing, so small reads minimize data loss.
        chunks = iter(
            partial(
                pa.CompressedInputStream(
                    stream, "zstd" if codec == "zst" else codec
                ).read,
                4096,
            ),
            b"",
        )
    try:
        yield from chunks
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptFileError from error
    except OSError as error:
        # Arrow also raises OSError for a lost connection, which must propagate so the task is retried.
        if "compress" not in str(error):
            raise
        raise CorruptFileError from error


def compress(chunks: Iterable[bytes], codec: str | None) -> Iterator[bytes]:
    """Compress a stream of chunks with `codec`, or yield the data uncompressed if `codec` is None."""
    if codec in ("gz", "deflate", "bz2"):
        compressor = (
            bz2.BZ2Compressor()
            if codec == "bz2"
            else zlib.compressobj(wbits=31 if codec == "gz" else 15)
        )
        yield from map(compressor.compress, _rechunk(chunks, _CHUNK_BYTES))
        yield compressor.flush()
    elif codec == "lz4":
        for block in _rechunk(chunks, _WRITE_BLOCK_BYTES):
            body = pa.compress(block, "lz4_raw", asbytes=True)
            yield struct.pack(
                _LZ4_HEADER,
                _LZ4_BLOCK,
                _LZ4_PACKED | _LZ4_32_KB,
                len(body),
                len(block),
                _lz4_checksum(block),
            )
            yield body
        yield struct.pack(_LZ4_HEADER, _LZ4_BLOCK, _LZ4_STORED | _LZ4_32_KB, 0, 0, 0)
    elif codec == "snappy":
        yield _SNAPPY_HEADER
        for block in _rechunk(chunks, _WRITE_BLOCK_BYTES):
            body = pa.compress(block, "snappy", asbytes=True)
            yield len(body).to_bytes(4) + body
    elif codec == "lzf":
        # Arrow has no LZF codec, so write uncompressed blocks, which the format allows.
        yield from (
            _LZF_STORED + len(block).to_bytes(2) + block
            for block in _rechunk(chunks, _WRITE_BLOCK_BYTES)
        )
    else:
        for block in _rechunk(chunks, _CHUNK_BYTES):
            yield pa.compress(block, "zstd", asbytes=True) if codec else block


def _rechunk(chunks: Iterable[bytes], chunk_size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= chunk_size:
            yield bytes(buffer[:chunk_size])
            del buffer[:chunk_size]
    if buffer:
        yield bytes(buffer)


def _take(stream: pa.NativeFile, size: int, may_end: bool = False) -> bytes:
    data = stream.read(size) if size <= _MAX_BLOCK_BYTES else b""
    if len(data) < size and (data or not may_end):
        raise CorruptFileError
    return data


def _read_zlib_streams(stream: pa.NativeFile) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or stream.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj()
        while not decompressor.eof:
            chunk = decompressor.decompress(buffer, _CHUNK_BYTES)
            if not (chunk or buffer):
                raise CorruptFileError
            yield chunk
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail or stream.read(_CHUNK_BYTES)
            )


def _read_hadoop_blocks(
    stream: pa.NativeFile, decompress_chunk: Callable[[bytes, int], bytes]
) -> Iterator[bytes]:
    """Decompress Hadoop blocks, each an uncompressed size followed by length-prefixed compressed chunks."""
    while header := _take(stream, 4, may_end=True):
        remaining = int.from_bytes(header)
        while remaining:
            chunk = decompress_chunk(
                _take(stream, int.from_bytes(_take(stream, 4))),
                min(remaining, _MAX_BLOCK_BYTES),
            )
            remaining -= len(chunk)
            yield chunk


def _read_lz4_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Decompress checksummed lz4-java blocks. An empty block ends a stream; streams may be concatenated."""
    uncompressed_size = None
    while header := _take(
        stream, struct.calcsize(_LZ4_HEADER), may_end=uncompressed_size == 0
    ):
        magic, method, compressed_size, uncompressed_size, checksum = struct.unpack(
            _LZ4_HEADER, header
        )
        if magic != _LZ4_BLOCK or uncompressed_size > _MAX_BLOCK_BYTES:
            raise CorruptFileError
        block = _take(stream, compressed_size)
        block = (
            pa.decompress(block, uncompressed_size, "lz4_raw", asbytes=True)
            if method & _LZ4_PACKED
            else block
        )
        if uncompressed_size and _lz4_checksum(block) != checksum:
            raise CorruptFileError
        yield block


def _lz4_checksum(block: bytes) -> int:
    return xxhash.xxh32_intdigest(block, _LZ4_SEED) & 0x0FFFFFFF


def _decompress_lz4_block(body: bytes, at_most: int) -> bytes:
    """Decompress a raw LZ4 block. Its size is not stored, so binary search for the smallest buffer it fits in."""

    def fits_in_buffer(size: int) -> bool:
        try:
            pa.decompress(body, size, "lz4_raw")
        except OSError:
            return False
        return True

    size = (
        bisect_left(range(at_most), True, key=fits_in_buffer)
        if fits_in_buffer(at_most - 1)
        else at_most
    )
    return pa.decompress(body, size, "lz4_raw", asbytes=True)


def _read_snappy_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    while prefix := _take(stream, 4, may_end=True):
        if prefix == _SNAPPY_HEADER[:4]:
            _take(stream, len(_SNAPPY_HEADER) - 4)
        else:
            yield _decompress_snappy_block(
                _take(stream, int.from_bytes(prefix)), _MAX_BLOCK_BYTES
            )


def _decompress_snappy_block(body: bytes, at_most: int) -> bytes:
    """Decompress a Snappy block, reading its uncompressed size from the leading varint."""
    varint = re.match(rb"[\x80-\xff]{0,4}[\x00-\x7f]", body)
    if (
        not varint
        or (size := sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint[0])))
        > at_most
    ):
        raise CorruptFileError
    return pa.decompress(body, size, "snappy", asbytes=True)


def _read_lzf_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    while header := _take(stream, 5, may_end=True):
        magic = header[:3]
        body_size = int.from_bytes(header[3:])
        if magic not in (_LZF_STORED, _LZF_PACKED):
            raise CorruptFileError
        uncompressed_size = (
            int.from_bytes(_take(stream, 2)) if magic == _LZF_PACKED else body_size
        )
        block = (
            _decompress_lzf_block(_take(stream, body_size))
            if magic == _LZF_PACKED
            else _take(stream, body_size)
        )
        if len(block) != uncompressed_size:
            raise CorruptFileError
        yield block


def _decompress_lzf_block(body: bytes) -> bytes:
    """Decompress an LZF block. Each control byte starts a literal run or a possibly overlapping back-reference."""
    output, position = bytearray(), 0
    while position < len(body):
        length, low_bits = divmod(body[position], 32)
        end = position + (low_bits + 2 if length == 0 else 3 if length == 7 else 2)
        if (
            end > len(body)
            or length
            and (distance := low_bits * 256 + body[end - 1] + 1) > len(output)
        ):
            raise CorruptFileError
        if length:
            length += 2 + (body[position + 1] if length == 7 else 0)
            source = output[len(output) - distance : len(output) - distance + length]
            output += (source * -(-length // distance))[:length]
        else:
            output += body[position + 1 : end]
        position = end
    return bytes(output)
