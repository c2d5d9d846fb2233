"""Publish tables under a stable name, and replace them or evolve their schema without downtime for readers.

The name is a pointer: a view over one numbered version, which is an external Parquet table with its own
directory in the namespace's storage. Replacing a view is an atomic catalog operation, so data, schema
and location all change together. Each table supports only one writer at a time.

Every column has a field ID that is never reused within its version. The ID is stored as the Parquet field
ID and also in the physical column name, because Spark pushes filters down to Parquet by name. The view
maps IDs to logical column names, so renaming or dropping a column only changes the view.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from eventfold.sources.catalog import Table, identifier, require_appendable
from eventfold.sources.files import Storage
from eventfold.sources.schemas import SchemaError, to_struct_type

FIELD_ID = "parquet.field.id"
_POINTER_PATTERN = re.compile(r"SELECT /\* version ([0-9]+), fields ([0-9 ]+) \*/")
# Table property that records a version's logical columns at the time it was superseded.
_LAST_COLUMNS_PROPERTY = "eventfold.columns"


class _VersionPointer(NamedTuple):
    """The version a view points to, and the field ID of each logical column."""

    version: int
    ids: dict[str, int]


class PublishedTable:
    """A versioned table exposed as a view under the name of `table`, which need not exist yet.

    `keep` previous versions are retained after a swap so that in-flight queries can finish. Dropping a version
    deletes its files only if the current process wrote them; `superseded` lists the directories left behind.
    """

    def __init__(self, table: Table, keep: int = 1):
        self.spark = table.spark
        self.name = table.name
        self.keep = keep
        self._view = table
        self._versions = table.namespace.storage()
        self._staging = self._versions.table(f"{table.short_name}__staging")
        self._folder = f"{self._versions.location()}/{table.short_name.lower()}"
        self._storage = Storage(self.spark, self._folder)

    def read(self) -> DataFrame:
        """Read the current table, including rows appended by other jobs."""
        self._current().read()
        return self.spark.table(self.name)

    def schema(self) -> StructType:
        """Return the logical schema with field IDs, for readers that resolve Parquet columns by ID."""
        version, ids = self._require_pointer()
        fields = self._stored_fields(version)
        return StructType(
            [
                StructField(name, fields[fid].dataType, metadata={FIELD_ID: fid})
                for name, fid in ids.items()
            ]
        )

    def properties(self) -> dict[str, str]:
        return {
            key: value
            for key, value in self._current().properties().items()
            if key != _LAST_COLUMNS_PROPERTY
        }

    def partition_columns(self) -> list[str]:
        names_by_id = {
            field_id: name for name, field_id in self._require_pointer().ids.items()
        }
        return [
            names_by_id[_parse_field_id(physical_name)]
            for physical_name in self._current().partition_columns()
        ]

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Atomically replace the table's contents with `rows` and return the published view.

        The rows are written to a staging table, which is renamed to the next version once the write
        completes. The view is then pointed at that version, and old versions are dropped last.
        """
        self.recover()
        ids = {
            name: field_id
            for field_id, name in enumerate(_require_unique_names(rows.columns), 1)
        }
        physical_fields = {
            field.name.lower(): _to_physical_field(field, ids[field.name])
            for field in rows.schema
        }
        partition_cols = [
            physical_fields[_resolve_column(ids, name).lower()].name
            for name in partition_by
        ]
        folder = self._storage.claim(f"{self._folder}/{uuid.uuid4().hex[:12]}")
        staging = self._versions.table(self._staging.short_name, folder)
        staging.create(
            StructType(list(physical_fields.values())),
            partition_cols,
            properties,
            adopt=False,
        )
        _write(staging, rows, physical_fields)
        version = max(self._numbers(), default=0) + 1
        staging.rename_to(self._version(version))
        self._finish(version)
        return self.read()

    def rebuild(
        self,
        change: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Rewrite the table by applying `change`, preserving its properties and, by default, its partitioning."""
        self.recover()
        transformed_df = change(self.read())
        if partition_by is None:
            partition_by = [
                name
                for name in self.partition_columns()
                if name in transformed_df.columns
            ]
        return self.publish(transformed_df, partition_by, self.properties())

    def restore(self) -> DataFrame:
        """Roll back the last swap without writing any files, and return the published view.

        The previous version becomes the latest, with the rows, columns and properties it last had. The version
        it replaces is retained as usual, so restoring twice returns to the original state.
        """
        self.recover()
        versions = self._numbers()
        if len(versions) < 2:
            raise LookupError(f"{self.name} has no earlier version")
        self._version(versions[-2]).rename_to(self._version(versions[-1] + 1))
        self._finish(versions[-1] + 1)
        return self.read()

    def recover(self) -> str | None:
        """Complete or roll back an interrupted swap. Return 'finished', 'undone', or None if there was none.

        Readers do not depend on recovery: they always see either the old table or the new one.
        """
        pointer = self._pointer()
        versions = self._numbers()
        if self._staging.exists():
            self._drop(self._staging)
            return "undone"
        if versions and (pointer is None or pointer.version < versions[-1]):
            self._finish(versions[-1])
            return "finished"
        return "finished" if self._drop_old_versions() else None

    def append(self, rows: DataFrame, add_columns: bool = False) -> None:
        """Append rows, matching columns by name. Existing files are not rewritten.

        Columns missing from `rows` are filled with null. With `add_columns`, new columns are added to the schema
        and read as null in existing rows. Type conflicts are rejected before anything is modified.
        """
        if new_fields := require_appendable(
            self.name, self.schema(), rows, add_columns
        ):
            self.add_columns(StructType(new_fields))
        version, ids = self._require_pointer()
        fields = self._stored_fields(version)
        _write(
            self._version(version),
            rows,
            {name.lower(): fields[field_id] for name, field_id in ids.items()},
        )

    def add_columns(self, columns: StructType | str) -> None:
        """Add columns that are null in all existing rows, even if they reuse a dropped or renamed column's name."""
        (version, ids), columns = self._require_pointer(), to_struct_type(columns)
        _require_unique_names([*ids, *columns.names])
        new_ids = {
            name: field_id
            for field_id, name in enumerate(
                columns.names, max(self._stored_fields(version)) + 1
            )
        }
        self._version(version).add_columns(
            [_to_physical_field(field, new_ids[field.name]) for field in columns]
        )
        self._point(version, ids | new_ids)

    def rename_column(self, old: str, new: str) -> None:
        version, ids = self._require_pointer()
        old = _resolve_column(ids, old)
        self._point(
            version,
            dict(
                zip(
                    _require_unique_names(
                        [new if name == old else name for name in ids]
                    ),
                    ids.values(),
                )
            ),
        )

    def drop_column(self, name: str) -> None:
        """Permanently drop a column from the view. Its values remain in the files until the table is rebuilt."""
        version, ids = self._require_pointer()
        name, partition_cols = _resolve_column(ids, name), self.partition_columns()
        if name in partition_cols or len(ids) == len(partition_cols) + 1:
            raise SchemaError(
                f"{name} partitions {self.name} or is its last other column; rebuild the table instead"
            )
        self._point(
            version,
            {column: field_id for column, field_id in ids.items() if column != name},
        )

    def superseded(self) -> list[str]:
        """List orphaned directories that no version of the table references."""
        tables = [
            *map(self._version, self._numbers()),
            *filter(Table.exists, [self._staging]),
        ]
        in_use = {self._storage.qualified(table.folder()) for table in tables}
        folders = (
            f"{self._folder}/{name}" for name in self._storage.names(self._folder)
        )
        return [
            folder
            for folder in folders
            if self._storage.qualified(folder) not in in_use
        ]

    def _finish(self, version: int) -> None:
        if previous := self._pointer():
            # Hex-encode the value, because the catalog redacts values containing words such as "secret" or "token".
            self._version(previous.version).set_properties(
                {_LAST_COLUMNS_PROPERTY: json.dumps(previous.ids).encode().hex()}
            )
        self._point(version, self._last_columns(version))
        self._drop_old_versions()

    def _last_columns(self, version: int) -> dict[str, int]:
        if (
            encoded_ids := self._version(version)
            .properties()
            .get(_LAST_COLUMNS_PROPERTY)
        ):
            return json.loads(bytes.fromhex(encoded_ids))
        # A physical column's comment holds the logical name it was first published under.
        return {
            field.metadata["comment"]: field_id
            for field_id, field in self._stored_fields(version).items()
        }

    def _point(self, version: int, ids: Mapping[str, int]) -> None:
        fields = self._stored_fields(version)
        select_list = ", ".join(
            f"{identifier(fields[fid].name)} AS {identifier(name)}"
            for name, fid in ids.items()
        )
        pointer = f"/* version {version}, fields {' '.join(map(str, ids.values()))} */"
        self._view.point_to(
            f"SELECT {pointer} {select_list} FROM {self._version(version).name}"
        )

    def _pointer(self) -> _VersionPointer | None:
        if not self._view.exists():
            return None
        view_metadata = self._view.description()
        match = _POINTER_PATTERN.match(view_metadata.get("view_text", ""))
        if not match:
            raise ValueError(
                f"{self.name} exists and was not published as a versioned table"
            )
        names = [column["name"] for column in view_metadata["columns"]]
        return _VersionPointer(
            int(match[1]), dict(zip(names, map(int, match[2].split())))
        )

    def _require_pointer(self) -> _VersionPointer:
        pointer = self._pointer()
        if pointer is None:
            raise LookupError(f"{self.name} has not been published")
        return pointer

    def _current(self) -> Table:
        return self._version(self._require_pointer().version)

    def _version(self, number: int) -> Table:
        return self._versions.table(f"{self._view.short_name}__v{number}")

    def _numbers(self) -> list[int]:
        pattern = re.compile(
            rf"{re.escape(self._view.short_name)}__v([0-9]+)", re.IGNORECASE
        )
        return sorted(
            int(match[1])
            for match in map(pattern.fullmatch, self._versions.table_names())
            if match
        )

    def _stored_fields(self, version: int) -> dict[int, StructField]:
        return {
            _parse_field_id(field.name): field
            for field in self.spark.table(self._version(version).name).schema
        }

    def _drop_old_versions(self) -> bool:
        expired_versions = self._numbers()[: -1 - self.keep]
        for version in expired_versions:
            self._drop(self._version(version))
        return bool(expired_versions)

    def _drop(self, table: Table) -> None:
        folder = table.folder()
        table.drop()
        self._storage.remove_own(folder)


def _to_physical_field(field: StructField, field_id: int) -> StructField:
    base_name = re.sub("[^a-z0-9]+", "_", field.name.lower()).strip("_") or "column"
    return StructField(
        f"{base_name}_{field_id}", field.dataType, metadata={"comment": field.name}
    )


def _parse_field_id(physical_name: str) -> int:
    return int(physical_name.rpartition("_")[2])


def _require_unique_names(names: Sequence[str]) -> Sequence[str]:
    if len({name.lower() for name in names}) < len(names):
        raise SchemaError(f"Columns must have different names: {', '.join(names)}")
    return names


def _resolve_column(ids: Mapping[str, int], name: str) -> str:
    for column in ids:
        if column.lower() == name.lower():
            return column
    raise SchemaError(f"{name} is not a column of the table")


def _write(
    table: Table, rows: DataFrame, physical_fields: Mapping[str, StructField]
) -> None:
    """Append rows to a version. `physical_fields` is keyed by lowercase logical column name."""
    input_cols = {name.lower(): col(identifier(name)) for name in rows.columns}
    output_cols = [
        input_cols.get(name, lit(None).cast(field.dataType)).alias(
            field.name, metadata={FIELD_ID: _parse_field_id(field.name)}
        )
        for name, field in physical_fields.items()
    ]
    # Write by path, because inserting by table name would not propagate the field IDs.
    partition_cols = table.partition_columns()
    rows.select(*output_cols).write.parquet(
        table.folder(), mode="append", partitionBy=partition_cols
    )
    if partition_cols:
        table.adopt_partitions()
    table.read()
