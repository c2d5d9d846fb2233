"""Run NumPy code over a DataFrame's text in bounded chunks, and checkpoint intermediate results between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eventfold.llm.arrays import slice_by_budget
from eventfold.session import session_settings
from eventfold.sources.files import scratch_folder, new_work_folder

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 8192

ChunkFunction = Callable[..., Mapping[str, object]]

_STORE_SETTINGS = {
    # Shuffle files are no longer needed once the checkpoint is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task partitions its rows differently, rerun all tasks that consume its output.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_STEPS_FOLDER: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string").cast("binary"), lit(b""))


def iter_chunk_slices(
    payloads: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a binary column of at most `chunk_bytes` each. A larger value gets its own slice."""
    return slice_by_budget(
        pc.binary_length(payloads).fill_null(0).to_numpy(), chunk_bytes, CHUNK_ROWS
    )


def add_computed_columns(
    rows: DataFrame,
    fields: str,
    compute_fn: ChunkFunction,
    payload: Column,
    *extra_cols: Column,
    per_task: Callable[[], object] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared by the DDL schema `fields`, replacing existing columns with the same names.

    `compute_fn` receives a chunk of the binary `payload` as a list of bytes, followed by `extra_cols`
    as Arrow arrays, and returns a sequence for each field. If given, `per_task` is called once per task
    and its result is passed as the first argument. Other columns stay in the JVM and are pruned as usual.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bound_fn = None
        for batch in batches:
            bound_fn = bound_fn or (
                partial(compute_fn, per_task()) if per_task else compute_fn
            )
            payloads, *extra_arrays = batch.flatten()
            for chunk_slice in iter_chunk_slices(payloads, chunk_bytes):
                result = bound_fn(
                    payloads[chunk_slice].to_pylist(),
                    *(array[chunk_slice] for array in extra_arrays),
                )
                columns = [
                    _to_arrow_array(result[field.name], field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    inputs = struct(
        *(column.alias(f"input{i}") for i, column in enumerate((payload, *extra_cols)))
    )
    # Wrap the UDF in a generator expression so it runs once, even if downstream filters reference its fields.
    computed_cols = inline(F.array(arrow_udf(process_batches, schema)(inputs)))
    return rows.select(*columns_except(rows, schema.names), computed_cols)


def columns_except(rows: DataFrame, names) -> list[Column]:
    """Return all columns except those in `names`, compared case-insensitively."""
    excluded_names = {name.lower() for name in names}
    return [
        rows[f"`{name.replace('`', '``')}`"]
        for name in rows.columns
        if name.lower() not in excluded_names
    ]


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join regardless of size. Use on the narrow side of a join that grows with the corpus."""
    return rows.hint("shuffle_hash")


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and read it back, truncating lineage and surviving executor loss."""
    spark = rows.sparkSession
    temp_folder = _STEPS_FOLDER.get()
    path = folder or (
        f"{temp_folder}/{uuid.uuid4().hex}"
        if temp_folder
        else new_work_folder(spark, "corpus-step")
    )
    with session_settings(spark, _STORE_SETTINGS):
        rows.write.option("compression", "zstd").option(
            "parquet.block.size", 16 << 20
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Write the checkpoints of operators called in this context to a temporary folder that is deleted on exit.

    Operator results read from those checkpoints, so write them to a permanent location before exiting.
    """
    with scratch_folder(spark, "corpus-steps") as temp_folder:
        token = _STEPS_FOLDER.set(temp_folder)
        try:
            yield
        finally:
            _STEPS_FOLDER.reset(token)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
