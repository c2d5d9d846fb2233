"""Batch and streaming readers for stored tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from eventfold.sources.files import Storage, escape_glob, scratch_folder
from eventfold.sources.schemas import TABLE_SCHEMAS, require_schema, to_struct_type

# By default, the file source skips files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "36500d"
_TRIGGER_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`: either a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but raise an error for a missing column instead of reading it as null."""
    return require_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def table_bytes(spark: SparkSession, data_dir: str, *names: str) -> int:
    storage = Storage(spark, data_dir)
    return sum(storage.size(table_path(data_dir, name)) for name in names)


def trigger_bytes(spark: SparkSession) -> int:
    """Return the byte limit per trigger for this cluster. Any remaining backlog waits for later triggers."""
    return _TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory, oldest files first, or a single Parquet file."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    storage = Storage(spark, path)
    if storage.exists(path) and not storage.is_folder(path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit, possibly nested schema. A malformed record fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def dry_run(rows: DataFrame) -> int:
    """Fully evaluate a DataFrame using the noop sink and return its row count."""
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.format("noop").mode(
        "overwrite"
    ).save()
    return observation.get["rows"]


@contextmanager
def split_by_batch(
    rows: DataFrame, column: str = "batch_no"
) -> Iterator[dict[int, DataFrame]]:
    """Yield a mapping of batch ID to DataFrame, in ascending order, for sequential processing.

    The input is materialized once in shared scratch storage until the context exits, which avoids
    a full scan for every batch.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "batches") as scratch_dir:
        folder = f"{scratch_dir}/rows"
        rows.write.partitionBy(column).parquet(folder)
        staged_df = spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
        batch_ids = sorted(
            int(path.rsplit("=", 1)[1])
            for path in Storage(spark, folder).glob(f"{folder}/{column}=*")
        )
        yield {
            batch_id: staged_df.filter(col(column) == batch_id)
            for batch_id in batch_ids
        }
