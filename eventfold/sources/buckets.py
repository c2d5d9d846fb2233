"""Parquet folders bucketed by the same key, so they can be joined without a shuffle."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from eventfold.sources.catalog import Namespace
from eventfold.sources.files import Storage, scratch_folder

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


class BucketedWriter:
    """Writes Parquet folders that are bucketed by `key` into the same number of buckets.

    Spark tracks bucketing only for catalog tables, so each folder is registered as an external
    table in `namespace`. The files are plain Parquet and remain after the table is dropped.
    """

    def __init__(self, namespace: Namespace, scratch_path: str, key: str, buckets: int):
        self.key = key
        self.buckets = min(buckets, _MAX_BUCKETS)
        self._namespace = namespace
        self._scratch = scratch_path
        self._numbers = count()

    def save(self, writer: DataFrameWriter, path: str) -> DataFrame:
        """Save the writer's data as a bucketed table at `path` and return that table.

        Each task writes one file per bucket it holds, so each input partition should contain a single bucket.
        """
        spark = self._namespace.spark
        table = self._namespace.table(f"buckets_{next(self._numbers)}")
        writer.bucketBy(self.buckets, self.key).saveAsTable(
            table.name, format="parquet", path=Storage(spark, path).qualified(path)
        )
        return spark.table(table.name)

    def park(self, df: DataFrame, partition_by: str) -> DataFrame:
        """Repartition `df` by the bucket key and stage it as a bucketed table in the scratch folder."""
        writer = df.repartition(self.buckets, self.key).write.partitionBy(partition_by)
        return self.save(writer, f"{self._scratch}/rows-{next(self._numbers)}")


@contextmanager
def bucketed_by(
    spark: SparkSession, key: str, buckets: int
) -> Iterator[BucketedWriter]:
    """Yield a `BucketedWriter` with a temporary namespace and scratch folder, both removed on exit."""
    with scratch_folder(spark, "buckets") as scratch_path:
        namespace = Namespace(
            spark,
            posixpath.basename(scratch_path).replace("-", "_"),
            f"{scratch_path}/namespace",
        )
        try:
            yield BucketedWriter(namespace, scratch_path, key, buckets)
        finally:
            spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")
