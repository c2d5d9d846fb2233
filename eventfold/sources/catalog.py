"""Namespaces, Parquet tables and views in the session catalog.

Names containing a double underscore are reserved for the library's helper tables and namespaces.
Only one job at a time may modify a given table.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from eventfold.operators.keyed import join_null_safe
from eventfold.session import session_settings
from eventfold.sources.files import Storage
from eventfold.sources.schemas import SchemaError


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )


def _format_partition_spec(spec: Mapping[str, object]) -> str:
    literals = {
        name: "NULL" if value is None else sql_literal(str(value))
        for name, value in spec.items()
    }
    return ", ".join(
        f"{identifier(name)} = {literal}" for name, literal in literals.items()
    )


def partition_of(name: str) -> dict[str, str]:
    """Parse a partition path into a spec. Spark's null placeholder is left as is, since the catalog recognizes it."""
    return {
        unquote(column): unquote(value)
        for column, value in (segment.split("=") for segment in name.split("/"))
    }


def _format_columns(fields: Sequence[StructField]) -> str:
    def format_column_ddl(field: StructField) -> str:
        comment = (
            f" COMMENT {sql_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        return (
            StructType([StructField(field.name, field.dataType)]).toNullable().toDDL()
            + comment
        )

    return ", ".join(map(format_column_ddl, fields))


def require_appendable(
    name: str, schema: StructType, df: DataFrame, allow_new_columns: bool = False
) -> list[StructField]:
    """Validate `df` against a table's schema and return the fields missing from the table.

    Raises `SchemaError` on a type mismatch, or on new columns unless `allow_new_columns` is set.
    """
    table_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    conflicts = [
        f"{column} is {table_types[column.lower()]} in the table but {data_type} in the rows"
        for column, data_type in df.dtypes
        if table_types.get(column.lower(), data_type) != data_type
    ]
    new_fields = [field for field in df.schema if field.name.lower() not in table_types]
    if not allow_new_columns:
        conflicts += [
            f"{field.name} is not a column of the table" for field in new_fields
        ]
    if conflicts:
        raise SchemaError(f"Cannot append to {name}: {'; '.join(conflicts)}")
    return new_fields


class Namespace:
    """A namespace in the session catalog, created on instantiation if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        statement = f"CREATE NAMESPACE IF NOT EXISTS {identifier(name)}"
        if location:
            statement += f" LOCATION {sql_literal(location)}"
        if properties:
            statement += f" WITH PROPERTIES ({_format_properties(properties)})"
        spark.sql(statement)

    def table(self, name: str, location: str | None = None) -> Table:
        return Table(self, name, location)

    def location(self) -> str:
        return self.spark.catalog.getDatabase(identifier(self.name)).locationUri.rstrip(
            "/"
        )

    def storage(self) -> Namespace:
        """Return the namespace that holds the backing tables for this namespace's views."""
        return Namespace(
            self.spark,
            f"{self.name}__storage",
            f"{self.location()}/{self.name}__storage",
        )

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)


class Table:
    """A reference to a table or view, which may not exist yet.

    With a `location`, `create` defines an external table over that folder, including any existing
    data. This lets a job keep appending across runs even though the catalog is session-scoped.
    """

    def __init__(self, namespace: Namespace, name: str, location: str | None = None):
        self.spark = namespace.spark
        self.namespace = namespace
        self.short_name = name
        self.location = location
        self.name = identifier(namespace.name, name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_managed(self) -> bool:
        """Return whether this is a managed table, whose files the catalog owns."""
        return self.spark.catalog.getTable(self.name).tableType == "MANAGED"

    def read(self) -> DataFrame:
        """Refresh and read the table, so that data written by other jobs is included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def description(self) -> dict:
        """Fetch all of the table's catalog metadata in a single query."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def folder(self) -> str:
        return self.description()["location"]

    def view_text(self) -> str | None:
        return self.description().get("view_text")

    def properties(self) -> dict[str, str]:
        return {
            row.key: row.value
            for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        }

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
        )

    def partition_columns(self) -> list[str]:
        return self.description().get("partition_columns", [])

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        adopt: bool = True,
    ) -> None:
        """Create the table if it does not exist. With `adopt`, recover existing partitions from its location."""
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({_format_columns(schema.fields)}) USING parquet"
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        if self.location:
            storage = Storage(self.spark, self.location)
            storage.make_folder(self.location)
            statement += f" LOCATION {sql_literal(storage.qualified(self.location))}"
        if properties:
            statement += f" TBLPROPERTIES ({_format_properties(properties)})"
        self.spark.sql(statement)
        if self.location and partition_by and adopt:
            self.adopt_partitions()

    def create_from(self, df: DataFrame) -> None:
        """Create the table from `df` via a staging table, so it is visible only once fully written."""
        staging = self.sibling("staging")
        staging.drop()
        staging.create(df.schema)
        staging.append(df)
        staging.rename_to(self)

    def point_to(self, query: str) -> None:
        """Create or alter this view to use `query`. Unlike replacing a view, altering it never leaves it missing."""
        self.spark.sql(
            f"{'ALTER' if self.exists() else 'CREATE'} VIEW {self.name} AS {query}"
        )

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Missing columns become null; other schema mismatches are rejected."""
        schema = self.spark.table(self.name).schema
        require_appendable(self.name, schema, df)
        df.to(schema).write.insertInto(self.name)

    def add_columns(self, fields: Sequence[StructField]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({_format_columns(fields)})"
        )

    def partition_names(self) -> list[str]:
        """List the partitions as Hive-style paths, such as `topic=a/day=2025-03-03`."""
        return [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def add_partitions(
        self, partitions: Sequence[tuple[Mapping[str, object], str]]
    ) -> None:
        """Add partitions from (partition spec, location) pairs."""
        clauses = [
            f"PARTITION ({_format_partition_spec(spec)}) LOCATION {sql_literal(path)}"
            for spec, path in partitions
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in `df`, using dynamic partition overwrite."""
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            df.to(self.spark.table(self.name).schema).write.insertInto(
                self.name, overwrite=True
            )

    def drop_partitions(self, partitions: Sequence[Mapping[str, object]]) -> None:
        """Drop partitions by partition spec. An external table's files are not deleted."""
        clauses = [f"PARTITION ({_format_partition_spec(spec)})" for spec in partitions]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}"
            )

    def insert_new(self, df: DataFrame, keys: Sequence[str], day: str) -> None:
        """Append the rows of `df` whose keys are not yet in the table. Keys must be unique within `df`.

        The partition column `day` must be non-null and determined by the keys. Only partitions
        present in `df` are read, and only those with new rows are written.
        """
        days = [row[0] for row in df.select(day).distinct().collect()]
        existing_keys = self.read().filter(col(day).isin(days)).select(*keys)
        self.append(join_null_safe(df, existing_keys, keys, "left_anti"))

    def adopt_partitions(self) -> None:
        """Recover partitions that an interrupted job wrote but did not register in the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def sibling(self, suffix: str) -> Table:
        """Return the helper table `<name>__<suffix>` in the same namespace."""
        return self.namespace.table(f"{self.short_name}__{suffix}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {target.name}")
