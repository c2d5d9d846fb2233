"""Expire old table versions while preserving those leased by readers.

A table's horizon is the oldest version that a new reader may open. The writer advances the horizon
before checking for leases; a reader acquires its lease before checking the horizon. In any
interleaving, either the writer sees the lease or the reader is rejected.

An expired version can no longer be read. Its files are deleted only if the current process wrote them.
Expired versions from earlier runs are listed by `superseded` for external cleanup.
"""

from __future__ import annotations

import math
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventfold.sources.files import Storage
from eventfold.sources.versions import VersionedFolder

LEASE_DURATION = timedelta(days=1)
_RELEASED_SUFFIX = "+released"


class VersionExpiredError(LookupError):
    """Raised when the requested table version has expired or does not exist."""


@dataclass(frozen=True)
class Retention:
    """Retain the latest `versions` versions, and each older one for `grace` after it is superseded.

    The grace period protects readers that do not acquire a lease, such as SQL queries by table name.
    """

    versions: int = 20
    grace: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.versions < 1:
            raise ValueError("The newest version must be kept")


@dataclass(frozen=True)
class VersionLease:
    """A reader's lease on a version, valid until its `with` block exits, `release` is called or it times out."""

    horizon: ExpiryTracker
    version: int
    reader: str

    def release(self) -> None:
        self.horizon.release(self.version, self.reader)

    def __enter__(self) -> VersionLease:
        return self

    def __exit__(self, *error: object) -> None:
        self.release()


class ExpiryTracker:
    """Tracks the expired and leased versions of the table at a path. Any process may acquire a lease."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._storage = Storage(spark, path)
        self._marks = f"{path}/_horizon"
        self._holds = f"{path}/_holds"

    def remaining(self, versions: Sequence[int]) -> list[int]:
        """Filter `versions` to those that have not expired."""
        horizon = self._oldest()
        leased_versions = (
            {version for _, version, _ in self._live_holds()}
            if min(versions, default=horizon) < horizon
            else ()
        )
        return [
            version
            for version in versions
            if version >= horizon or version in leased_versions
        ]

    def require(self, *versions: int) -> None:
        if expired := set(versions).difference(self.remaining(versions)):
            raise VersionExpiredError(
                f"Version {min(expired)} of {self._path} has expired"
            )

    def advance(
        self,
        versions: Sequence[int],
        retention: Retention,
        get_marker_path: Callable[[int], str],
    ) -> list[int]:
        """Advance the horizon as far as `retention` allows, and return the expired subset of `versions`.

        `get_marker_path` returns the path of a version's commit marker file.
        """
        candidates = versions[1 : max(len(versions) - retention.versions + 1, 0)]
        if retention.grace:
            cutoff_ms = (time.time() - retention.grace.total_seconds()) * 1000
            candidates = candidates[
                : bisect_right(
                    candidates,
                    cutoff_ms,
                    key=lambda version: self._storage.modified(
                        get_marker_path(version)
                    ),
                )
            ]
        if candidates and candidates[-1] > self._oldest():
            self._touch(f"{self._marks}/{candidates[-1]}")
            # Keep the last two horizon markers so that a concurrent listing cannot miss both the old and the new one.
            for marker in sorted(map(int, self._storage.names(self._marks)))[:-2]:
                self._storage.remove_own(f"{self._marks}/{marker}")
        return sorted(set(versions).difference(self.remaining(versions)))

    def hold(
        self, version: int, reader: str | None = None, lease: timedelta = LEASE_DURATION
    ) -> VersionLease:
        """Acquire a lease that keeps a version readable. Calling again with the same `reader` renews it."""
        version_lease = VersionLease(self, version, reader or uuid.uuid4().hex)
        previous_lease_paths = self._holds_of(version, version_lease.reader)
        expires_at_ns = time.time_ns() + round(lease.total_seconds() * 1e9)
        self._touch(
            f"{self._holds}/{version}+{expires_at_ns}+{quote(version_lease.reader, safe='')}"
        )
        if not previous_lease_paths and version < self._oldest():
            version_lease.release()
            raise VersionExpiredError(f"Version {version} of {self._path} has expired")
        self._end(previous_lease_paths)
        return version_lease

    def release(self, version: int, reader: str) -> None:
        self._end(self._holds_of(version, reader))

    def _end(self, lease_paths: Sequence[str]) -> None:
        for path in lease_paths:
            if not self._storage.remove_own(path):
                self._touch(path + _RELEASED_SUFFIX)

    def _oldest(self) -> float:
        return max(map(int, self._storage.names(self._marks)), default=-math.inf)

    def _holds_of(self, version: int, reader: str) -> list[str]:
        return [
            path
            for path, *lease_key in self._live_holds()
            if lease_key == [version, quote(reader, safe="")]
        ]

    def _live_holds(self) -> list[tuple[str, int, str]]:
        names = set(self._storage.names(self._holds))
        now_ns = time.time_ns()
        unreleased_names = [
            name
            for name in names
            if not name.endswith(_RELEASED_SUFFIX)
            and name + _RELEASED_SUFFIX not in names
        ]
        leases = [
            (f"{self._holds}/{name}", *name.split("+")) for name in unreleased_names
        ]
        return [
            (path, int(version), reader)
            for path, version, expires_at_ns, reader in leases
            if int(expires_at_ns) > now_ns
        ]

    def _touch(self, path: str) -> None:
        self._storage.touch(self._storage.claim(path))


class ExpiringFolder(VersionedFolder):
    """A `VersionedFolder` of full snapshots that supports expiring old versions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema)
        self.horizon = ExpiryTracker(spark, path)

    def versions(self) -> list[int]:
        """Return the committed, unexpired versions in ascending order."""
        return self.horizon.remaining(super().versions())

    def has_expired(self, version: int) -> bool:
        return not self.horizon.remaining([version])

    def read(self, version: int | None = None) -> DataFrame:
        if version is not None:
            self.horizon.require(version)
        return super().read(version)

    def read_many(self, versions: Sequence[int] | None = None) -> DataFrame:
        self.horizon.require(*versions or ())
        return super().read_many(versions)

    def hold(
        self, version: int, reader: str | None = None, lease: timedelta = LEASE_DURATION
    ) -> VersionLease:
        if not self.has(version):
            raise VersionExpiredError(f"{self.path} has no version {version}")
        return self.horizon.hold(version, reader, lease)

    def expire(self, retention: Retention) -> None:
        """Expire all versions that fall outside `retention` and have no active lease."""
        for version in self.horizon.advance(
            super().versions(), retention, self.marker_of
        ):
            self._storage.remove_own(self.path_of(version))

    def superseded(self) -> list[str]:
        """Return the paths of expired versions that have not been deleted."""
        return [
            self.path_of(version)
            for version in sorted(set(super().versions()) - set(self.versions()))
        ]
