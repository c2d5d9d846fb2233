"""A streaming table whose update cost scales with each trigger's input rather than the table's history."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, when, xxhash64
from pyspark.sql.types import StructType

from eventfold.operators.keyed import latest_per_key, union_all
from eventfold.operators.skew import (
    broadcast_if_small,
    key_fingerprint,
    next_power_of_two,
)
from eventfold.sources.expiry import (
    LEASE_DURATION,
    VersionExpiredError,
    VersionLease,
    ExpiryTracker,
    Retention,
)
from eventfold.sources.files import Storage
from eventfold.sources.journal import Journal
from eventfold.sources.versions import VersionedFolder

MergeFunction = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 20
BUCKET_BYTES = 32 << 20

_BUCKET_COLUMN = "bucket_no"
_TARGET_FILE_BYTES = 128 << 20
# Compacting a part this large has no benefit unless the table has a merge function or a lookup key.
_MAX_COMPACTION_BYTES = 4 << 30
# Above this many directories, a single listing is cheaper than individual existence checks.
_MAX_PROBES = 32


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, for streams in update mode."""
    return lambda df: latest_per_key(df, keys, ["version"])


class Part(NamedTuple):
    """A manifest entry: one trigger's changes if `buckets` is 0, otherwise compacted data in that many buckets.

    `splits` pairs each hot key's fingerprint with its split count. Hot keys are salted across dedicated
    buckets numbered after the hash buckets. `notes` holds subclass-specific metadata.
    """

    version: int
    size: int
    buckets: int = 0
    splits: Sequence[Sequence[int]] = ()
    notes: Any = None

    def own_buckets(self) -> dict[int, range]:
        """Return the dedicated bucket range for each hot key."""
        bucket_ranges, next_bucket = {}, self.buckets
        for fingerprint, num_splits in self.splits if self.buckets > 1 else ():
            bucket_ranges[fingerprint] = range(
                next_bucket, next_bucket + min(num_splits, self.buckets)
            )
            next_bucket = bucket_ranges[fingerprint].stop
        return bucket_ranges


class LiveTable:
    """A versioned table that stores each trigger's rows in `changes` and lists each version's parts in a manifest.

    `merge` reduces rows from consecutive versions, identified by the `version` column, to the table's
    grain; without it the table is append-only. Once `compact_every` recent parts accumulate, they are
    compacted into one part in `snapshots`. An older part is included only when the newer ones reach half
    its size, which keeps write amplification logarithmic. Rows matching `obsolete`, such as tombstones,
    are dropped when a compaction includes the oldest part.

    With `lookup_key`, compacted parts are hashed into buckets of about `bucket_bytes`, and `lookup` reads
    only the buckets it needs. Alternatively, `partition_by` partitions every part by the given columns.

    After each trigger, versions outside `retention` expire unless a reader has leased them; None keeps all.
    Retrying a trigger is idempotent, even after its version has expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        compact_every: int = COMPACTION_INTERVAL,
        lookup_key: str | None = None,
        obsolete: Column | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        retention: Retention | None = Retention(),
        partition_by: Sequence[str] = (),
    ):
        if partition_by and lookup_key:
            raise ValueError(
                "A table is laid out either by its lookup key or by partitions"
            )
        self.partition_by = list(partition_by)
        self.changes = VersionedFolder(spark, f"{path}/changes", schema)
        self.snapshots = VersionedFolder(
            spark, f"{path}/snapshots", self._with_bucket(self.changes.schema)
        )
        self.horizon = ExpiryTracker(spark, path)
        self._manifests = Journal(spark, f"{path}/manifests")
        self._storage = Storage(spark, path)
        self._merge = merge
        self._compact_every = compact_every
        self._obsolete = obsolete
        self._key = lookup_key
        self._bucket_bytes = bucket_bytes
        self._retention = retention

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the table before the first trigger. Does nothing if the table already has a version."""
        if self.newest() is None:
            self.apply(initial_df, -1)

    def apply(self, changes_df: DataFrame, trigger_id: int) -> None:
        """Write and commit a trigger's rows, which must already be at the table's grain."""
        if self.has(trigger_id):
            # Force evaluation: a stateful query only commits a trigger's state if its rows are computed.
            changes_df.write.format("noop").mode("overwrite").save()
            self._announce()
        else:
            self.changes.write(changes_df, trigger_id, self.partition_by)
            self.commit(trigger_id)

    def commit(self, trigger_id: int) -> None:
        """Commit a new trigger whose rows have already been written to `changes`."""
        self._commit(
            self._compacted([*self.parts(), self._written(trigger_id)]), trigger_id
        )

    def has(self, trigger_id: int) -> bool:
        """Return whether a trigger has been committed."""
        return self._manifests.has_reached(trigger_id)

    def newest(self, below: int | None = None) -> int | None:
        """Return the ID of the latest trigger committed to the table."""
        return self._manifests.newest(below)

    def versions(self) -> list[int]:
        """Return the versions (trigger IDs) that are still readable."""
        return self.horizon.remaining(self._manifests.numbers())

    def parts(self, version: int | None = None) -> list[Part]:
        """Return a version's parts, oldest first. Defaults to the latest version."""
        if version is not None:
            self.horizon.require(version)
        return self._listed(self.newest() if version is None else version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version. Defaults to the latest committed version."""
        parts = self.parts(version)
        return self._merged(self._rows(parts), parts)

    def read_touched(self, trigger_id: int) -> DataFrame:
        """Read the current rows for the lookup keys changed by a trigger."""
        return self.lookup(self.changes.read(trigger_id))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the lookup keys in `lookup_df`."""
        parts = self.parts()
        keys_df = lookup_df.select(self._key).distinct()
        if not parts:
            return self.read()
        return self._merged(
            self._likely(self._rows(parts, keys_df), keys_df).join(
                keys_df, self._key, "left_semi"
            ),
            parts,
        )

    def hold(
        self,
        version: int | None = None,
        reader: str | None = None,
        lease: timedelta = LEASE_DURATION,
    ) -> VersionLease:
        """Lease a version, by default the latest, so it does not expire while later triggers run."""
        version = self.newest() if version is None else version
        if version not in self._manifests.numbers():
            raise VersionExpiredError(f"The table has no version {version}")
        return self.horizon.hold(version, reader, lease)

    def expire(self, retention: Retention) -> None:
        """Expire all versions that fall outside `retention` and are not leased by a reader."""
        versions = self._manifests.numbers()
        manifest_path = self._manifests.path_of
        expired = self.horizon.advance(versions, retention, manifest_path)
        if owned := [
            version
            for version in expired
            if self._storage.is_own(manifest_path(version))
        ]:
            for path in [
                *self._folders(owned) - self._folders(set(versions) - set(expired)),
                *map(manifest_path, owned),
            ]:
                self._storage.remove_own(path)

    def superseded(self) -> list[str]:
        """List leftover directories and manifests that no retained version references."""
        retained = self.versions()
        folders = (self.changes, self.snapshots)
        latest = max(retained, default=-math.inf)
        older_paths = {
            folder.path_of(version)
            for folder in folders
            for version in folder.versions()
            if version < latest
        }
        expired = [
            version
            for version in self._manifests.numbers()
            if version < latest and version not in retained
        ]
        return [
            *sorted(older_paths - self._folders(retained)),
            *map(self._manifests.path_of, expired),
        ]

    def path_of(self, part: Part) -> str:
        return (self.snapshots if part.buckets else self.changes).path_of(part.version)

    def _written(self, trigger_id: int) -> Part:
        return Part(trigger_id, self._storage.size(self.changes.path_of(trigger_id)))

    def _listed(self, version: int | None) -> list[Part]:
        return [Part(*part) for part in self._manifests.read(version) or ()]

    def _folders(self, versions: Iterable[int]) -> set[str]:
        """Return the directories these versions reference: their parts and their own triggers' changes."""
        return {
            self.path_of(part)
            for version in versions
            for part in (*self._listed(version), Part(version, 0))
        }

    def _commit(self, parts: list[Part], trigger_id: int) -> None:
        self._manifests.write(trigger_id, parts)
        self._announce()
        if self._retention:
            self.expire(self._retention)

    def _announce(self) -> None:
        """Post-commit hook, called before older versions expire and again if the trigger is retried."""

    def _compacted(
        self, parts: list[Part], retain_condition: Column | None = None
    ) -> list[Part]:
        start = len(parts) - 1
        total_bytes = parts[-1].size
        needs_buckets = self._key is not None and total_bytes > self._bucket_bytes
        size_limit = math.inf if self._merge or self._key else _MAX_COMPACTION_BYTES
        while (
            start
            and parts[start - 1].size <= 2 * total_bytes
            and max(parts[start - 1].size, parts[-1].size) < size_limit
        ):
            start -= 1
            total_bytes += parts[start].size
        if len(parts) - start < self._compact_every and not needs_buckets:
            return parts
        df = self._merged(self._rows(parts[start:]), parts[start:])
        if start == 0 and self._obsolete is not None:
            df = df.filter(~self._obsolete)
        if retain_condition is not None:
            df = df.filter(retain_condition)
        # Use power-of-two bucket counts so a key's bucket can be derived from its bucket in a larger part.
        compacted = parts[-1]._replace(
            buckets=(
                next_power_of_two(total_bytes / self._bucket_bytes) if self._key else 1
            )
        )
        df = df.withColumn(_BUCKET_COLUMN, self._bucket_in(compacted))
        partition_columns = [_BUCKET_COLUMN] if self._key else self.partition_by
        if compacted.buckets > 1 or self.partition_by:
            # Unlike a plain repartition, rebalancing splits a skewed partition across several tasks.
            df = df.hint("rebalance", *partition_columns)
        elif not self._merge:
            df = df.coalesce(math.ceil(total_bytes / _TARGET_FILE_BYTES))
        self.snapshots.write(
            self._in_file_order(df, _BUCKET_COLUMN),
            compacted.version,
            partition_columns,
        )
        return [
            *parts[:start],
            compacted._replace(size=self._storage.size(self.path_of(compacted))),
        ]

    def _in_file_order(self, df: DataFrame, bucket_column: str) -> DataFrame:
        return df

    def _rows(
        self, parts: Sequence[Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given parts. If `keys_df` is given, prune buckets that cannot contain its keys."""
        spark = self.changes.spark
        schema = self.changes.schema
        key_buckets = self._touched(parts, keys_df)
        dfs = [
            self.changes.read_many([part.version for part in parts if not part.buckets])
        ]
        for part in filter(lambda part: part.buckets, parts):
            if paths := (
                [self.path_of(part)]
                if key_buckets is None
                else self._bucket_paths(part, key_buckets)
            ):
                part_df = spark.read.schema(schema).parquet(
                    *paths, recursiveFileLookup=not self.partition_by
                )
                dfs.append(
                    part_df.withColumn("version", lit(part.version).cast("bigint"))
                )
        return union_all(*dfs)

    def _likely(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prefilter rows by key hash. Hashes are fixed-width, so their count bounds the broadcast size."""
        hashes_df = broadcast_if_small(
            keys_df.select(xxhash64(self._key).alias("_wanted")).distinct()
        )
        return df.join(hashes_df, xxhash64(self._key) == col("_wanted"), "left_semi")

    def _touched(
        self, parts: Sequence[Part], keys_df: DataFrame | None
    ) -> list[tuple[int, int | None]] | None:
        """Return each key's bucket in the largest part, along with its fingerprint if any part salts the key."""
        max_buckets = max((part.buckets for part in parts), default=0)
        if keys_df is None or max_buckets <= 1:
            return None
        fingerprint = key_fingerprint(self._key)
        hot_keys = sorted({key for part in parts for key in part.own_buckets()})
        return (
            keys_df.select(
                self._hashed(max_buckets), when(fingerprint.isin(hot_keys), fingerprint)
            )
            .distinct()
            .collect()
        )

    def _bucket_paths(
        self, part: Part, key_buckets: Sequence[tuple[int, int | None]]
    ) -> list[str]:
        folder = self.path_of(part)
        hot_buckets = part.own_buckets()
        buckets = {
            bucket_id
            for bucket, key in key_buckets
            for bucket_id in hot_buckets.get(key, [bucket % part.buckets])
        }
        dir_names = {f"{_BUCKET_COLUMN}={bucket}" for bucket in buckets}
        if len(dir_names) > _MAX_PROBES:
            return [
                f"{folder}/{name}"
                for name in self._storage.names(folder)
                if name in dir_names
            ]
        return sorted(
            filter(self._storage.exists, (f"{folder}/{name}" for name in dir_names))
        )

    def _merged(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return (self._merge(df) if self._merge and len(parts) > 1 else df).select(
            *self.changes.schema.names
        )

    def _hashed(self, num_buckets: int) -> Column:
        return pmod(F.hash(self._key), lit(num_buckets)) if num_buckets > 1 else lit(0)

    def _bucket_in(self, part: Part) -> Column:
        hot_buckets = part.own_buckets()
        if not hot_buckets:
            return self._hashed(part.buckets)
        fingerprint = key_fingerprint(self._key)
        ranges = [[buckets.start, len(buckets)] for buckets in hot_buckets.values()]
        bucket_range = map_from_arrays(
            lit(list(hot_buckets)).cast("array<bigint>"), lit(ranges)
        )[fingerprint]
        salted_bucket = bucket_range[0] + pmod(
            F.hash(*self.changes.schema.names), bucket_range[1]
        )
        return when(fingerprint.isin(list(hot_buckets)), salted_bucket).otherwise(
            self._hashed(part.buckets)
        )

    @staticmethod
    def _with_bucket(schema: StructType) -> StructType:
        return StructType(list(schema.fields)).add(_BUCKET_COLUMN, "integer")


def list_superseded_paths(spark: SparkSession, job_folder: str) -> list[str]:
    """List unreferenced paths left by earlier runs across all of a job's tables. See `LiveTable.superseded`."""
    storage = Storage(spark, job_folder)
    folders = (f"{job_folder}/{name}" for name in storage.names(job_folder))
    table_paths = [
        folder for folder in folders if storage.exists(f"{folder}/manifests")
    ]
    return [
        path
        for table_path in table_paths
        for path in LiveTable(spark, table_path, StructType()).superseded()
    ]
