"""Plan incremental reads of log directories from per-file offsets.

An offset record stores a file's listed size and modification time, the `offset` up to which its lines have been
consumed, and its fingerprint (`mark`) at that offset. Any file with the same fingerprint at that offset resumes
from the record, regardless of its name. An active file that has grown therefore resumes from its offset. After
log rotation, only the unread lines are read from the archive, and the new active file gets a new record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)

from eventfold.operators.keyed import latest_per_key
from eventfold.sources.files import Storage
from eventfold.sources.log_codecs import IN_PROGRESS_SUFFIX
from eventfold.sources.log_files import LogRoot, has_same_first_line, flat_map_with_root
from eventfold.sources.log_folders import (
    FILE_KEY,
    ACTIVE_FILE_NAME,
    repartition_files,
    uncompressed_file_name,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_OFFSET_SCHEMA = (
    "log_dir string, file_name string, since bigint, size bigint, modified bigint, offset bigint, mark binary, "
    "rolled boolean"
)
FILE_OFFSET_KEY = (*FILE_KEY, "since")
_READ_STEP_SCHEMA = (
    f"log_dir string, file_name string, start bigint, origin struct<{FILE_OFFSET_SCHEMA}>, "
    f"if_read struct<{FILE_OFFSET_SCHEMA}>, if_unread struct<{FILE_OFFSET_SCHEMA}>"
)


def find_changed_files(files_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the files that have no offset record matching their current size and modification time."""
    return files_df.join(offsets_df, [*FILE_KEY, "size", "modified"], "left_anti")


def plan_read_steps(
    pending_df: DataFrame,
    files_df: DataFrame,
    offsets_df: DataFrame,
    root: str,
    trigger_id: int,
) -> DataFrame:
    """Plan a read for each changed file in `pending_df`: its `start` offset and the `origin` record it resumes from.

    `if_read` is the offset record to store after a successful read, or null if the read is deferred; `if_unread`
    is the record to store otherwise. If several files resume from the same record, only one is planned. The others
    still count as changed and are compared with the updated record on the next trigger.
    """
    offset_record = struct(*offsets_df.columns)
    is_missing = col("is_listed").isNull()
    dir_offsets_df = offsets_df.join(pending_df, "log_dir", "left_semi")
    offsets_by_stem = latest_per_key(dir_offsets_df, FILE_KEY, ["since"]).groupBy(
        "log_dir", uncompressed_file_name().alias("stem")
    )
    was_appendable = (col("file_name") == uncompressed_file_name()) | col(
        "file_name"
    ).endswith(IN_PROGRESS_SUFFIX)
    rotation_candidates_df = (
        dir_offsets_df.filter(~col("rolled") & (col("offset") > 0) & was_appendable)
        .join(
            files_df.select(*FILE_KEY, lit(True).alias("is_listed")), FILE_KEY, "left"
        )
        .filter((col("file_name") == ACTIVE_FILE_NAME) | is_missing)
    )
    files_with_offsets_df = (
        pending_df.withColumn("stem", uncompressed_file_name())
        .join(
            offsets_by_stem.agg(collect_list(offset_record).alias("named")),
            ["log_dir", "stem"],
            "left",
        )
        .join(
            rotation_candidates_df.groupBy("log_dir").agg(
                collect_list(offset_record).alias("loose")
            ),
            "log_dir",
            "left",
        )
    )
    uri = Storage(pending_df.sparkSession, root).uri(root)
    steps_df = flat_map_with_root(
        repartition_files(files_with_offsets_df),
        uri,
        _READ_STEP_SCHEMA,
        lambda log_root, file: _plan_file_step(log_root, file, trigger_id),
    )
    origin_window = Window.partitionBy(
        "log_dir", coalesce("origin.file_name", "file_name"), "origin.since"
    )
    row_number = F.row_number().over(origin_window.orderBy(_was_renamed(), "file_name"))
    return steps_df.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def get_read_ranges(steps_df: DataFrame) -> DataFrame:
    """Return the byte ranges of the new lines in the format expected by `read_ranges`."""
    fingerprint_check = struct("if_read.offset", "if_read.mark").alias("check")
    return steps_df.select(
        *FILE_KEY, "start", col("if_read.offset").alias("end"), fingerprint_check
    ).filter("start < end")


def get_updated_offsets(steps_df: DataFrame, failed_df: DataFrame) -> DataFrame:
    """Return the offset records to upsert for `steps_df`, given the files that could not be read as planned."""
    steps_df = steps_df.join(
        failed_df.select(*FILE_KEY, lit(True).alias("failed")).distinct(),
        FILE_KEY,
        "left",
    )
    was_read = col("failed").isNull() & col("if_read").isNotNull()
    file_record = when(was_read, col("if_read")).otherwise(col("if_unread"))
    rotated_record = when(
        was_read & _was_renamed(), col("origin").withField("rolled", lit(True))
    )
    return latest_per_key(
        steps_df.select(inline(array_compact(array(file_record, rotated_record)))),
        FILE_OFFSET_KEY,
        ["rolled"],
    )


def _was_renamed() -> Column:
    return col("origin.file_name") != col("file_name")


def _plan_file_step(root: LogRoot, file: dict, trigger_id: int) -> Iterator[dict]:
    file_name = file["file_name"]
    metadata = {
        field: file[field] for field in ("log_dir", "file_name", "size", "modified")
    }
    candidates = [
        *(file["named"] or ()),
        *(record for record in file["loose"] or () if record["file_name"] != file_name),
    ]
    initial_record = metadata | {
        "since": trigger_id,
        "offset": 0,
        "mark": b"",
        "rolled": False,
    }
    current_record = next(
        (record for record in candidates if record["file_name"] == file_name),
        initial_record,
    )
    step = metadata | {"if_unread": current_record | metadata}
    try:
        end, fingerprints, is_intact = root.extent(
            file["log_dir"], file_name, [record["offset"] for record in candidates]
        )
    except FileNotFoundError:
        yield step
        return
    # An archive that is still being written may not yet reach the offset where its fingerprint would match.
    if is_intact or not any(
        record["offset"] > end
        and has_same_first_line(record["mark"], fingerprints[end])
        for record in candidates
    ):
        matches = [
            record
            for record in candidates
            if fingerprints.get(record["offset"]) == record["mark"]
        ]
        origin = max(
            matches,
            key=lambda record: (record["offset"], record is current_record),
            default=None,
        )
        start = origin["offset"] if origin else 0
        end = max(start, end)
        updated_record = initial_record | {
            "since": (
                current_record["since"] if origin is current_record else trigger_id
            ),
            "offset": end,
            "mark": fingerprints[end],
        }
        step |= {"start": start, "origin": origin, "if_read": updated_record}
    yield step
