"""Read and write event log directories as DataFrames of lines.

A log directory holds one application's rotated archives, usually gzipped, and its active file. `log_dir`
is its path relative to the root, or '.' for files in the root itself. Directories may have any name and
depth. Listing and reading run on executors, so application and file names are never collected to the driver.
"""

from __future__ import annotations

import logging
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    when,
)

from eventfold.operators.skew import broadcast_if_small
from eventfold.sources.files import Storage
from eventfold.sources.log_codecs import CODEC_EXTENSION_PATTERN
from eventfold.sources.log_files import (
    FILE_ENTRY_SCHEMA,
    flat_map_with_root,
    read_blocks,
    write_files,
)
from eventfold.sources.versions import VersionedFolder, write_next_version

logger = logging.getLogger(__name__)

LOG_FILE_PATTERN = "eventlog*"
ACTIVE_FILE_NAME = "eventlog"
FILE_KEY = ["log_dir", "file_name"]
BLOCK_BYTES = 64 << 20

_EOF_OFFSET = 2**62
# Approximate compression ratio of an event log.
_COMPRESSION_RATIO = 10


def file_sort_key() -> Column:
    """Return a sort key that orders a log's files by name, with the active file last.

    Spark's own rolling logs, `events_<n>_<application>`, are ordered by their index `n`.
    """
    file_name = col("file_name")
    index = when(
        file_name.startswith("events_"),
        substring_index(substr(file_name, lit(8)), "_", 1).try_cast("int"),
    )
    rank = when(file_name == ACTIVE_FILE_NAME, 2**31 - 1).otherwise(
        coalesce(index, lit(0))
    )
    return struct(rank.alias("rank"), file_name)


@dataclass(frozen=True)
class LogScan:
    """The result of a scan: all log lines, directories without log files, and unreadable files.

    `lines` has `log_dir`, `seq_no` (1-based across the log's ordered files), `file_name`,
    `line_no` (1-based within the file) and `line`. `unreadable` has the `log_dir` and `file_name` of each
    file that could not be fully read, such as a truncated archive, and the `line_no` where reading failed.
    """

    lines: DataFrame
    folders_without_logs: DataFrame
    unreadable: DataFrame

    def file_sizes(self) -> DataFrame:
        """Return the line count and uncompressed text size in bytes of each log file."""
        return self.lines.groupBy("log_dir", "file_name").agg(
            F.max("line_no").alias("lines"),
            F.sum(octet_length("line")).alias("text_bytes"),
        )


def uncompressed_file_name() -> Column:
    """Return `file_name` with its codec extension, if any, removed."""
    return regexp_replace("file_name", CODEC_EXTENSION_PATTERN, "")


def list_log_folders(
    spark: SparkSession, root: str, listing_dir: str, pattern: str = LOG_FILE_PATTERN
) -> DataFrame:
    """List the `log_dir`, `file_name`, `size` and `modified` of files under `root` whose name matches a glob.

    A directory with no matching files or subdirectories that is outside any log directory gets a row with a
    null `file_name`. Executors list the tree in passes, each of which is persisted to `listing_dir`.
    """
    storage = Storage(spark, root)
    if not storage.exists(root) or not storage.is_folder(root):
        raise FileNotFoundError(f"No such folder: {root}")
    listings = VersionedFolder(spark, listing_dir, FILE_ENTRY_SCHEMA)
    versions = []
    unlisted_df = spark.sql("SELECT '.' AS log_dir, false AS in_log")
    while not versions or not unlisted_df.isEmpty():
        partitioned_df = (
            unlisted_df.repartition(spark.sparkContext.defaultParallelism, "log_dir")
            if versions
            else unlisted_df
        )
        entries_df = flat_map_with_root(
            partitioned_df,
            storage.uri(root),
            FILE_ENTRY_SCHEMA,
            lambda log_root, row: log_root.walk(**row, pattern=pattern),
        )
        unlisted_df = (
            listings.add(entries_df).filter("unlisted").select("log_dir", "in_log")
        )
        versions.append(listings.newest())
    return (
        listings.read_many(versions)
        .filter(col("unlisted").isNull())
        .select(*FILE_KEY, "size", "modified")
    )


def repartition_files(
    files_df: DataFrame, *extra_cols: str, tasks: int = 0
) -> DataFrame:
    """Repartition file rows across all cores.

    The rows are small but expensive to process, so Spark's size-based partitioning would use a single task.
    """
    return files_df.repartition(
        max(tasks, files_df.sparkSession.sparkContext.defaultParallelism),
        *FILE_KEY,
        *extra_cols,
    )


def read_ranges(
    ranges: DataFrame,
    root: str,
    line_end: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the lines that begin between each file's `start` and `end` offsets, indexed by `block` and `within`.

    Uncompressed files are split into blocks so large files are read in parallel. A null `line` marks where
    reading failed. A range with an unknown end requires a `weight`, its estimated size in bytes.
    """
    if line_end is not None and len(line_end.encode()) != 1:
        raise ValueError("A line end must be one byte")
    start = col("start")
    end = col("end")
    is_uncompressed = col("file_name") == uncompressed_file_name()
    block_starts = explode(
        sequence(
            start, when(is_uncompressed, end - 1).otherwise(start), lit(block_bytes)
        )
    )
    blocks_df = ranges.filter(start < end).withColumn("start", block_starts)
    blocks_df = blocks_df.withColumn(
        "end", when(is_uncompressed, least(end, start + block_bytes)).otherwise(end)
    )
    total_bytes = (
        ranges.agg(
            F.sum(col("weight") if "weight" in ranges.columns else end - start)
        ).first()[0]
        or 0
    )
    partitioned_df = repartition_files(
        blocks_df.drop("weight"),
        "start",
        tasks=math.ceil(total_bytes / (2 * max(block_bytes, BLOCK_BYTES))),
    )
    lines_df = read_blocks(
        partitioned_df,
        Storage(ranges.sparkSession, root).uri(root),
        line_end and line_end.encode(),
    )
    return lines_df.withColumn("line", make_valid_utf8(col("line").cast("string")))


def scan_log_folders(
    spark: SparkSession,
    root: str,
    snapshot_dir: str,
    pattern: str = LOG_FILE_PATTERN,
    line_end: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> LogScan:
    """Read the files under `root` whose name matches `pattern`. Raise `FileNotFoundError` if none match.

    Gzip, bzip2, Zstandard, LZ4, Snappy, LZF and Deflate are detected by extension; only complete lines are
    read from a compressed `.inprogress` file. Lines end in LF, CR or CRLF unless `line_end` is set.
    The files are read once and materialized as Parquet in `snapshot_dir`, so the result is cheap to reuse
    and does not change as active files grow. A corrupt file contributes the lines before the corruption
    and is reported as unreadable; other files are unaffected.
    """
    listing_df = list_log_folders(spark, root, f"{snapshot_dir}/listing", pattern)
    is_file = col("file_name").isNotNull()
    num_files, num_dirs_without_logs = listing_df.agg(
        count_if(is_file), count_if(~is_file)
    ).first()
    if not num_files:
        raise FileNotFoundError(f"No file named {pattern} below {root}")
    if num_dirs_without_logs:
        logger.warning(
            "%d folders below %s have no log file", num_dirs_without_logs, root
        )

    is_uncompressed = col("file_name") == uncompressed_file_name()
    size = col("size")
    ranges_df = listing_df.filter(is_file).select(
        *FILE_KEY,
        lit(0).cast("bigint").alias("start"),
        when(is_uncompressed, size).otherwise(_EOF_OFFSET).alias("end"),
        when(is_uncompressed, size)
        .otherwise(size * _COMPRESSION_RATIO)
        .alias("weight"),
    )
    # Store a flag so read failures can be found without rescanning the `line` column.
    raw_lines_df = read_ranges(ranges_df, root, line_end, block_bytes).withColumn(
        "is_line", col("line").isNotNull()
    )
    lines_df = _add_line_numbers(
        write_next_version(raw_lines_df, f"{snapshot_dir}/lines")
    )
    unreadable_df = (
        lines_df.filter("NOT is_line")
        .groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("line_no"))
    )
    if num_unreadable := unreadable_df.count():
        logger.warning(
            "%d log files below %s cannot be read to their end", num_unreadable, root
        )
    return LogScan(
        lines_df.filter("is_line").drop("is_line"),
        listing_df.filter(~is_file).select("log_dir"),
        unreadable_df,
    )


def write_log_folders(lines_df: DataFrame, root: str) -> None:
    """Write a DataFrame of lines as log directories under `root`, which must not exist yet.

    Output is staged and renamed to `root` once complete. Files are compressed according to their extension.
    """
    storage = Storage(lines_df.sparkSession, root)
    if storage.exists(root):
        raise FileExistsError(f"{root} exists already")
    staging_dir = storage.claim(f"{root.rstrip('/')}.{uuid.uuid4().hex[:8]}.pending")
    try:
        storage.make_folder(staging_dir)
        sorted_df = lines_df.repartition(*FILE_KEY).sortWithinPartitions(
            *FILE_KEY, "line_no"
        )
        write_files(
            sorted_df.select(*FILE_KEY, col("line").cast("binary")),
            storage.uri(staging_dir),
        )
        storage.rename(staging_dir, root)
    finally:
        storage.remove_own(staging_dir)


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    # `within` is the zero-based line index in each block. Adding the line count of all preceding blocks
    # numbers the lines without sorting them and, usually, without shuffling them.
    block_key = [*FILE_KEY, "block"]
    line_counts_df = lines_df.groupBy(*block_key).agg(
        count_if("is_line").alias("lines")
    )

    def get_first_line_number(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - col("lines") + 1

    offsets_df = line_counts_df.select(
        *block_key,
        get_first_line_number(
            Window.partitionBy("log_dir").orderBy(file_sort_key(), "block")
        ).alias("in_log"),
        get_first_line_number(
            Window.partitionBy("log_dir", "file_name").orderBy("block")
        ).alias("in_file"),
    )
    return lines_df.join(broadcast_if_small(offsets_df), block_key).select(
        "log_dir",
        (col("within") + col("in_log")).alias("seq_no"),
        "file_name",
        (col("within") + col("in_file")).alias("line_no"),
        "line",
        "is_line",
    )
