"""Register streaming output in the catalog so it can be queried by name in SQL."""

from __future__ import annotations

import zlib

from pyspark.sql.types import StructType

from eventfold.sources.catalog import Table, identifier, sql_literal, partition_of
from eventfold.sources.files import escape_glob
from eventfold.streaming.live_table import LiveTable, Part

_PART_COLUMN = "__part"


class NamedLiveTable(LiveTable):
    """An append-only `LiveTable` whose latest version is exposed in the catalog as `table`.

    Each part is a partition of an external table in the storage namespace, and `table` is a view over the
    current parts. Each trigger or compaction replaces the view atomically, so readers never see duplicate
    or missing rows. Only parts of retained versions stay in the catalog. The manifests are the source of
    truth: a table missing from the catalog is registered again, and a missed trigger is synced on retry.

    With `partition_by`, each directory in a part is a partition, which enables pruning on those columns.
    """

    def __init__(
        self, table: Table, path: str, schema: StructType | str, **table_options: object
    ):
        super().__init__(table.spark, path, schema, **table_options)
        self.table = table
        external_name = f"{table.short_name}__{zlib.crc32(self._storage.qualified(path).encode()):08x}"
        self.catalogued = table.namespace.storage().table(
            external_name, location=f"{path}/catalog"
        )
        self._in_catalog: dict[str, list[dict[str, str]]] = {}
        if not table.exists():
            self._announce()
        elif self.catalogued.name not in (table.view_text() or ""):
            raise ValueError(
                f"{table.name} exists and is not the table of the job in {path}"
            )

    def _announce(self) -> None:
        # After a failure or a restart, the catalog may have only some of a part's partitions.
        synced, self._in_catalog = self._in_catalog, {}
        registered = synced or self._from_catalog()
        retained = {
            _partition_name(part): part
            for version in self.versions()
            for part in self._listed(version)
        }
        to_add = {
            name: self._partitions(retained[name])
            for name in retained.keys() - synced.keys()
        }
        self.catalogued.add_partitions(
            [partition for partitions in to_add.values() for partition in partitions]
        )
        columns = ", ".join(map(identifier, self.changes.schema.names))
        current_parts = (
            ", ".join(sql_literal(_partition_name(part)) for part in self.parts())
            or "NULL"
        )
        self.table.point_to(
            f"SELECT {columns} FROM {self.catalogued.name} WHERE {_PART_COLUMN} IN ({current_parts})"
        )
        self.catalogued.drop_partitions(
            [
                spec
                for name in registered.keys() - retained.keys()
                for spec in registered.pop(name)
            ]
        )
        self._in_catalog = registered | {
            name: [spec for spec, _ in partitions]
            for name, partitions in to_add.items()
        }

    def _from_catalog(self) -> dict[str, list[dict[str, str]]]:
        """Create the external table if needed and return its registered partition specs, grouped by part."""
        schema = StructType(list(self.changes.schema)).add(_PART_COLUMN, "string")
        specs_by_part = {}
        self.catalogued.create(schema, [*self.partition_by, _PART_COLUMN], adopt=False)
        for spec in map(partition_of, self.catalogued.partition_names()):
            specs_by_part.setdefault(spec[_PART_COLUMN], []).append(spec)
        return specs_by_part

    def _partitions(self, part: Part) -> list[tuple[dict[str, str], str]]:
        """Return the spec and location of each partition in a part."""
        folder = self._storage.qualified(self.path_of(part))
        part_spec = {_PART_COLUMN: _partition_name(part)}
        if not self.partition_by:
            return [(part_spec, folder)]
        depth = len(self.partition_by)
        partition_paths = self._storage.glob(escape_glob(folder) + "/*=*" * depth)
        return [
            (partition_of("/".join(path.split("/")[-depth:])) | part_spec, path)
            for path in partition_paths
        ]


def _partition_name(part: Part) -> str:
    return f"{'merged' if part.buckets else 'trigger'}-{part.version}"
