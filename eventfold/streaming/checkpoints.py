"""Resolve a job's checkpoint locations and rescale checkpoints to a different number of state partitions.

Spark fixes the partition count on a query's first run. To change it, the state is exported and a seed query
copies it unchanged into a state store with the new count. That store is combined with a copy of the old
checkpoint's offset and commit logs, so the query resumes at its next batch without reprocessing input.
"""

from __future__ import annotations

import json
import uuid
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from eventfold.session import starting_with
from eventfold.sources.files import Storage
from eventfold.sources.tables import stream_files, trigger_bytes

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.streaming.internal.stateStore.partitions",
)
# The state formats that a seed query can reproduce (Spark's defaults).
_SUPPORTED_SETTINGS = {
    "spark.sql.streaming.aggregation.stateFormatVersion": "2",
    "spark.sql.streaming.stateStore.encodingFormat": "unsaferow",
}
_AGGREGATION = "stateStoreSave"
_DEDUPLICATION = "dedupe"
# Each partition's latest version must be a single self-contained file so that it can be renumbered.
_FULL_SNAPSHOT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": False,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
    "spark.sql.streaming.stateStore.checkpointFormatVersion": 1,
}


class CheckpointManager:
    """Manage the checkpoints of a job's outputs. After a rescale, a pointer file identifies the current one."""

    def __init__(self, spark: SparkSession, job_folder: str):
        self.spark = spark
        self.path = f"{job_folder}/checkpoints"
        self._storage = Storage(spark, job_folder)

    def of(self, output: str) -> str:
        num_rescales = self._moves(output)
        return f"{self.path}/{self._storage.read_text(self._pointer(output, num_rescales - 1)) if num_rescales else output}"

    def rescale(self, num_partitions: int) -> list[str]:
        """Rescale all stateful outputs of a stopped job to `num_partitions` and return their names.

        Each output switches atomically once its new checkpoint is complete. The old checkpoint is not modified.
        """
        outputs = [name for name in self._storage.names(self.path) if "." not in name]
        stateful_outputs = [
            name
            for name in outputs
            if self._storage.exists(f"{self.path}/{name}/state")
        ]
        for output in stateful_outputs:
            new_name = f"{output}.{num_partitions}-{uuid.uuid4().hex[:8]}"
            rescale_checkpoint(
                self.spark, self.of(output), f"{self.path}/{new_name}", num_partitions
            )
            self._storage.write_text(
                self._pointer(output, self._moves(output)), new_name
            )
        return stateful_outputs

    def _moves(self, output: str) -> int:
        return next(
            index
            for index in count()
            if not self._storage.exists(self._pointer(output, index))
        )

    def _pointer(self, output: str, index: int) -> str:
        return f"{self.path}/{output}.move-{index}.txt"


def get_last_commit(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the ID of the query's last committed batch, or None if there is none."""
    return max(
        _list_triggers(Storage(spark, checkpoint), f"{checkpoint}/commits"),
        default=None,
    )


def rescale_checkpoint(
    spark: SparkSession, source: str, target: str, num_partitions: int
) -> None:
    """Copy a stopped query's checkpoint from `source` to `target` with `num_partitions` state partitions.

    Supports aggregations and `dropDuplicates` with RocksDB or on-heap state; other stateful operators
    are rejected. The query ID, watermark, source offsets and batch IDs are preserved, along with any
    uncommitted batch, so sinks keep their exactly-once guarantee. `source` is not modified. `target`
    must be on the same file system and appears only once it is complete.
    """
    storage = Storage(spark, source)
    if num_partitions < 1:
        raise ValueError("There must be at least one state partition")
    if storage.exists(target):
        raise FileExistsError(f"{target} exists already")
    if json.loads(storage.read_text(f"{source}/metadata"))["id"] in {
        query.id for query in spark.streams.active
    }:
        raise RuntimeError(f"The query of {source} is still running")
    batch_ids = _list_triggers(storage, f"{source}/offsets")
    last_commit = get_last_commit(spark, source)

    staging_dir = storage.claim(f"{target}.{uuid.uuid4().hex[:8]}.pending")
    try:
        storage.make_folder(f"{staging_dir}/moved")
        if last_commit is not None and storage.exists(f"{source}/state"):
            for operator in _read_state_operators(spark, storage, source, last_commit):
                _migrate_operator_state(
                    spark,
                    storage,
                    source,
                    staging_dir,
                    operator,
                    last_commit,
                    num_partitions,
                )
        # On startup, a query reads the log entries of its last two batches.
        _copy_progress(
            storage, source, f"{staging_dir}/moved", batch_ids[-2:], num_partitions
        )
        if (batch_ids, last_commit) != (
            _list_triggers(storage, f"{source}/offsets"),
            get_last_commit(spark, source),
        ):
            raise RuntimeError(f"The query of {source} has run during the move")
        storage.rename(f"{staging_dir}/moved", target)
    finally:
        storage.remove_own(staging_dir)


def _list_triggers(storage: Storage, log_dir: str) -> list[int]:
    return sorted(int(name) for name in storage.names(log_dir) if name.isdigit())


def _read_query_settings(
    storage: Storage, checkpoint: str, batch_id: int
) -> dict[str, str]:
    """Read the settings that Spark pinned for a query from the second line of a batch's offset log entry."""
    return json.loads(
        storage.read_text(f"{checkpoint}/offsets/{batch_id}").split("\n")[1]
    )["conf"]


def _read_state_operators(
    spark: SparkSession, storage: Storage, checkpoint: str, batch_id: int
) -> list[Row]:
    operators = spark.read.load(checkpoint, "state-metadata").collect()
    settings = _read_query_settings(storage, checkpoint, batch_id)
    unsupported = sorted(
        {operator.operatorName for operator in operators}
        - {_AGGREGATION, _DEDUPLICATION}
    )
    unsupported += [
        f"{key}={settings[key]}"
        for key, value in _SUPPORTED_SETTINGS.items()
        if settings.get(key, value) != value
    ]
    if not storage.read_text(f"{checkpoint}/commits/{batch_id}").startswith("v1\n"):
        unsupported.append("state checkpoint ids")
    if unsupported:
        raise ValueError(
            f"Cannot move the state of {checkpoint}, which uses {', '.join(unsupported)}"
        )
    return operators


def _copy_progress(
    storage: Storage,
    source: str,
    target: str,
    batch_ids: list[int],
    num_partitions: int,
) -> None:
    for name in (
        "metadata",
        "sources",
        *(f"commits/{batch_id}" for batch_id in batch_ids),
    ):
        if storage.exists(f"{source}/{name}"):
            storage.copy(f"{source}/{name}", f"{target}/{name}")
    for batch_id in batch_ids:
        version, header, *offsets = storage.read_text(
            f"{source}/offsets/{batch_id}"
        ).split("\n")
        header = json.loads(header)
        header["conf"] |= {
            key: str(num_partitions)
            for key in _PARTITION_SETTINGS
            if key in header["conf"]
        }
        storage.write_text(
            f"{target}/offsets/{batch_id}",
            "\n".join([version, json.dumps(header), *offsets]),
        )


def _migrate_operator_state(
    spark: SparkSession,
    storage: Storage,
    source: str,
    staging_dir: str,
    operator: Row,
    batch_id: int,
    num_partitions: int,
) -> None:
    """Migrate one operator's state as of `batch_id` to the checkpoint being built in `staging_dir`."""
    state_dir = f"state/{operator.operatorId}"
    seed_dir = f"{staging_dir}/seed-{operator.operatorId}"
    settings = _read_query_settings(storage, source, batch_id)
    on_heap = "RocksDB" not in settings[STATE_PROVIDER_KEY]
    state_settings = {
        key: value
        for key, value in settings.items()
        if key in _SUPPORTED_SETTINGS or ".streaming.stateStore." in key
    }
    seed_settings = (
        state_settings
        | _FULL_SNAPSHOT_SETTINGS
        | {_PARTITION_SETTINGS[0]: num_partitions}
    )
    _seed_state_store(
        spark,
        source,
        seed_dir,
        operator,
        batch_id,
        seed_settings,
        None if on_heap else trigger_bytes(spark),
    )

    # Batch n produces state version n + 1. For on-heap state, the first batch's delta is a full snapshot.
    seed_file = (
        f"{get_last_commit(spark, seed_dir) + 1}.{'delta' if on_heap else 'zip'}"
    )
    target_names = {
        seed_file: f"{batch_id + 1}.{'snapshot' if on_heap else 'zip'}",
        "SSTs": "SSTs",
        "logs": "logs",
    }
    for partition in range(num_partitions):
        src_dir = f"{seed_dir}/state/0/{partition}"
        dst_dir = f"{staging_dir}/moved/{state_dir}/{partition}"
        storage.make_folder(dst_dir)
        for name in {seed_file, *target_names.keys() & storage.names(src_dir)}:
            storage.rename(f"{src_dir}/{name}", f"{dst_dir}/{target_names[name]}")

    storage.copy(
        f"{source}/{state_dir}/0/_metadata",
        f"{staging_dir}/moved/{state_dir}/0/_metadata",
    )
    version, metadata = storage.read_text(
        f"{source}/{state_dir}/_metadata/metadata"
    ).split("\n", 1)
    metadata = json.loads(metadata)
    for store in metadata["stateStoreInfo"]:
        store["numPartitions"] = num_partitions
    storage.write_text(
        f"{staging_dir}/moved/{state_dir}/_metadata/metadata",
        f"{version}\n{json.dumps(metadata)}",
    )


def _seed_state_store(
    spark: SparkSession,
    source: str,
    seed_dir: str,
    operator: Row,
    batch_id: int,
    settings: dict,
    max_bytes: int | None,
) -> None:
    """Run a query that copies an operator's state keys and values into a new checkpoint at `seed_dir`."""
    state_df = spark.read.load(
        source, "statestore", batchId=batch_id, operatorId=operator.operatorId
    )
    is_aggregation = operator.operatorName == _AGGREGATION
    flat_df = state_df.select(
        *(
            _to_positional_struct(state_df, name)
            for name in ("key", "value")[: 1 + is_aggregation]
        )
    )
    flat_df = flat_df.select(*(f"{name}.*" for name in flat_df.columns))
    flat_df.write.parquet(f"{seed_dir}-rows")

    stream_df = stream_files(spark, f"{seed_dir}-rows", flat_df.schema, None, max_bytes)
    num_key_cols = len(state_df.schema["key"].dataType)
    # Keys are unique and the aggregation buffer of `max` is one value of its input type, so this copies any buffer.
    agg_exprs = map(F.max, stream_df.columns[num_key_cols:])
    seed_df = (
        stream_df.groupBy(*stream_df.columns[:num_key_cols]).agg(*agg_exprs)
        if is_aggregation
        else stream_df.dropDuplicates()
    )
    with starting_with(spark, settings):
        writer = seed_df.writeStream.trigger(availableNow=True)
        query = writer.start(
            format="noop", outputMode="update", checkpointLocation=seed_dir
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _to_positional_struct(state_df: DataFrame, name: str) -> Column:
    """Rename struct fields by position, since buffers may share a name and keys must not keep watermark metadata."""
    fields = [
        StructField(f"{name}{index}", field.dataType)
        for index, field in enumerate(state_df.schema[name].dataType)
    ]
    return col(name).cast(StructType(fields)).alias(name)
