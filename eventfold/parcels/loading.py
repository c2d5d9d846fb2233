"""Load status histories from JSON Lines, the format provided by senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.parcels.entries import flatten
from eventfold.sources.schemas import TABLE_SCHEMAS
from eventfold.sources.tables import read_json_lines
from eventfold.sources.versions import write_next_version


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read parcel updates from a file or folder using the declared nested schema."""
    return read_json_lines(spark, path, TABLE_SCHEMAS["parcel_updates"])


def load_entries(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Flatten the histories at `path` to one row per entry and write them as the next version in `folder`."""
    return write_next_version(flatten(read_histories(spark, path)), folder)
