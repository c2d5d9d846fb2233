"""Versioned Parquet directories for job output.

A job writes each result to `<folder>/version=<n>`, and a version becomes visible once it is committed.
Readers therefore never see partial results, a failed run leaves the previous version intact, and a
retried step overwrites only its own output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from eventfold.sources.files import Storage, escape_glob
from eventfold.sources.schemas import to_struct_type
from eventfold.sources.tables import empty_table

_SUCCESS_MARKER_PATTERN = re.compile(r"version=(-?[0-9]+)/_SUCCESS\Z")


class VersionedFolder:
    """A directory of numbered versions. If a schema is given, it reads as empty until a version is written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = None if schema is None else to_struct_type(schema)
        self._storage = Storage(spark, path)

    def path_of(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def new_path(self, version: int) -> str:
        """Claim and return the path of a version that is about to be written."""
        return self._storage.claim(self.path_of(version))

    def marker_of(self, version: int) -> str:
        """Return the path of the `_SUCCESS` file that marks a version as committed."""
        return f"{self.path_of(version)}/_SUCCESS"

    def has(self, version: int) -> bool:
        return self._storage.exists(self.marker_of(version))

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        markers = self._storage.glob(f"{escape_glob(self.path)}/version=*/_SUCCESS")
        return sorted(
            int(match[1])
            for match in map(_SUCCESS_MARKER_PATTERN.search, markers)
            if match
        )

    def newest(self, below: int | None = None) -> int | None:
        if below is not None and self.has(below - 1):
            return below - 1
        return max(
            (
                version
                for version in self.versions()
                if below is None or version < below
            ),
            default=None,
        )

    def write(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a version, overwriting any output from a previous attempt."""
        self.writer(rows).partitionBy(*partition_by).parquet(self.new_path(version))

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites a version's path and adds a `_SUCCESS` marker on completion."""
        self.schema = self.schema or rows.schema
        return (
            rows.select(*self.schema.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )

    def add(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write the next version and read it back."""
        latest_version = self.newest()
        version = 0 if latest_version is None else latest_version + 1
        self.write(rows, version, partition_by)
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version, the latest by default."""
        version = self.newest() if version is None else version
        if version is None:
            return self._nothing()
        if self.schema is None:
            return self.spark.read.parquet(self.path_of(version))
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path_of(version))
            .select(*self.schema.names)
        )

    def read_many(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read multiple versions, all by default, with an added `version` column."""
        paths = [
            self.path_of(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return self._nothing().withColumn("version", lit(None).cast("bigint"))
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(
                StructType([*self.schema.fields, StructField("version", LongType())])
            )
        return reader.parquet(*paths)

    def _nothing(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"No complete version in {self.path}")
        return empty_table(self.spark, self.schema)


def write_next_version(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows as the next version in `folder` and read them back."""
    return VersionedFolder(rows.sparkSession, folder).add(rows, partition_by)


def write_with_quarantine(
    rows: DataFrame, folder: str, faulty: Column, evidence: Sequence[str]
) -> DataFrame:
    """Store good rows under `verdict=accepted` and the others under `verdict=quarantined`.

    Both come from one pass and are committed together. The `evidence` columns, such as the raw
    payload, are kept for quarantined rows only.
    """
    labeled_df = rows.withColumn(
        "verdict", when(faulty, "quarantined").otherwise("accepted")
    ).withColumns(
        {name: when(col("verdict") == "quarantined", col(name)) for name in evidence}
    )
    return write_next_version(labeled_df, folder, partition_by=["verdict"])
