"""A catalog database with support for replacing, swapping, dropping and restoring tables."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhouse.functions.quoting import identifier, literal
from dockhouse.storage import Folder, get_shared_folder
from dockhouse.tables.table import (
    COLUMNS,
    FOLDER,
    PARTITION_COLUMN,
    SPLIT_BY,
    Table,
    write_rows,
)

# Property key for the object type that a view represents, such as 'table' or 'external table'.
KIND_PROPERTY = "kind"

_DEFINITION = "definition"
_DROPPED_MARKER = "__dropped_"
_PROPERTY_PREFIX = "dockhouse."


def columns_to_ddl(columns: str | StructType) -> str:
    """Convert a schema to ``CREATE TABLE`` DDL with nullable columns. Strings are returned unchanged."""
    return columns if isinstance(columns, str) else columns.toNullable().toDDL()


def column_types(columns: str | StructType) -> dict[str, str]:
    """Map each column name to its SQL type string."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return {field.name: field.dataType.simpleString() for field in schema}


class Database:
    """Manages the tables of database ``name``, creating it at ``location`` if it does not exist.

    Tables are views over external tables in Spark's catalog. Drops, swaps and rewrites repoint the
    name without deleting any files, so concurrent readers are unaffected and changes can be
    rolled back. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = _normalize_name(name)
        self.folder = Folder(spark, location)
        # Files are staged here, invisible to readers, and then moved into the target table.
        self.work = self.folder / "_work"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} "
            f"LOCATION {literal(self.folder.path)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty, uniquely named database in the cluster's shared folder."""
        name = f"scratch_{uuid.uuid4().hex}"
        return cls(spark, name, (get_shared_folder(spark) / name).path)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name for use in SQL."""
        return f"{identifier(self.name)}.{identifier(_normalize_name(name))}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def names(self) -> list[str]:
        """List table and view names, excluding internal ones (those containing a double underscore)."""
        return [name for name in self._all_names() if "__" not in name]

    def internal_names(self, prefix: str) -> list[str]:
        return [
            name
            for name in self._all_names()
            if name.startswith(prefix) and "__" in name
        ]

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        return self.spark.table(self.qualified(name))

    def details(self, name: str) -> dict:
        """Return the catalog metadata for a table or view: columns, location and properties."""
        self._require(name)
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def properties(self, name: str) -> dict[str, str]:
        """Return the decoded dockhouse properties of a table or view."""
        raw_props = self.details(name).get("table_properties", {})
        keys = (key for key in raw_props if key.startswith(_PROPERTY_PREFIX))
        return {
            key.removeprefix(_PROPERTY_PREFIX): bytes.fromhex(raw_props[key]).decode()
            for key in keys
        }

    def table(self, name: str) -> Table:
        """Return a writable handle to a table created by ``create_table``."""
        if FOLDER not in self.properties(name):
            raise ValueError(
                f"{name} is a view or a linked table and cannot be changed"
            )
        return Table(self, _normalize_name(name))

    def create_table(
        self,
        name: str,
        columns: str | StructType,
        *,
        replace: bool = False,
        split_by: str = "",
        folder: Folder | None = None,
    ) -> Table:
        """Create a table if it does not exist. With ``replace``, drop any existing table first.

        A table missing from the catalog, as in a new session without a metastore, is recovered from
        ``folder``, which defaults to ``<database>/<name>/table-<n>``. ``split_by`` is a SQL partition
        expression, e.g. from ``table.partition_by_month``, and must be the same on every call.
        """
        if replace:
            self.drop(name, if_exists=True)
        if self.exists(name):
            table = self.table(name)
            if list(table.types.items()) != list(column_types(columns).items()):
                raise ValueError(f"{name} exists with other columns: {table.types}")
            table.register(table.location(), first_batch=table.last_batch())
            return table
        location = (folder or self.table_folder(name)).latest("generation")
        if location.find(
            "batch-*/*.parquet" if split_by else f"batch-*/{PARTITION_COLUMN}=*"
        ):
            raise ValueError(f"the files of {name} are split in another way")
        properties = {
            KIND_PROPERTY: "table",
            FOLDER: location.parent.path,
            COLUMNS: columns_to_ddl(columns),
            SPLIT_BY: split_by,
        }
        self.create_view(
            name,
            "SELECT raise_error('declare the table again') AS unfinished",
            properties,
        )
        table = Table(self, _normalize_name(name))
        table.register(location)
        return table

    def store(self, name: str, df: DataFrame, split_by: str = "") -> Table:
        """Create or replace a table from ``df``. An existing table is replaced only after the write succeeds."""
        staging_dir = write_rows(df, self.work.fresh(_normalize_name(name)), split_by)
        table = self.create_table(name, df.schema, replace=True, split_by=split_by)
        table.adopt(staging_dir)
        return table

    def clone(self, source: str, name: str) -> Table:
        """Deep clone a table or view into a new, independent table."""
        self._require_free(name)
        return self.store(
            name, self.read(source), self.properties(source).get(SPLIT_BY, "")
        )

    def link(self, name: str, path: str) -> None:
        """Register existing Parquet data as an external table without copying it."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION {literal(path)}"
        )

    def create_view(
        self, name: str, query: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace a view. Its tables are resolved by name, so it reflects later swaps."""
        properties_clause = (
            f"TBLPROPERTIES {_encode_properties(properties)}" if properties else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {properties_clause} AS {query}"
        )

    def drop(self, name: str, *, if_exists: bool = False) -> None:
        """Soft-delete a table or view, freeing its name. Use ``undrop`` to restore it."""
        if if_exists and not self.exists(name):
            self._release(name)
            return
        self._require(name)
        self._rename(
            name,
            f"{name}{_DROPPED_MARKER}{max(self._drop_numbers(name), default=0) + 1}",
        )

    def drop_all(self) -> None:
        """Reset the database by dropping all tables, views and stored definitions."""
        folder_names = [
            name for name in self.folder.names() if re.fullmatch(r"[a-z]\w*", name)
        ]
        for name in sorted({*self.names(), *folder_names}):
            self.drop(name, if_exists=True)
        for name in self._definitions():
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")

    def undrop(self, name: str) -> None:
        """Restore the most recently dropped table or view with this name, which must not be in use."""
        self._require_free(name)
        versions = self._drop_numbers(name)
        if not versions:
            raise LookupError(f"nothing named {name} was dropped from {self.name}")
        self._rename(f"{name}{_DROPPED_MARKER}{max(versions)}", name)

    def swap(self, first: str, second: str) -> None:
        """Swap the names of two tables or views. Retrying the call completes an interrupted swap."""
        first, second = sorted([_normalize_name(first), _normalize_name(second)])
        temp_name = _swap_temp_name(first, second)
        if not self.exists(temp_name):
            self._require(first)
            self._require(second)
            self._rename(first, temp_name)
        if self.exists(second):
            self._rename(second, first)
        self._rename(temp_name, second)

    def is_swapping(self, first: str, second: str) -> bool:
        """Return whether a swap of the two names has started but not completed."""
        return self.exists(_swap_temp_name(first, second))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each given table or view. Raise if one does not exist."""
        count_dfs = [
            self.spark.sql("SELECT '' AS table_name, 0L AS row_count WHERE false")
        ]
        for name in dict.fromkeys(map(_normalize_name, names)):
            self._require(name)
            count_dfs.append(self.read(name).select(F.lit(name), F.count("*")))
        return reduce(DataFrame.union, count_dfs)

    def inventory(self, count_views: bool = False) -> DataFrame:
        """List each table and view with its ``kind``, ``columns`` and ``row_count``.

        Counting a view or external table runs its query, so its count is null unless ``count_views`` is set.
        """
        entries = []
        for name in self.names():
            kind = self.properties(name).get(KIND_PROPERTY) or (
                "view" if self._is_view(name) else "table"
            )
            entries.append(
                (name, kind, ", ".join(map(" ".join, self.read(name).dtypes)))
            )
        tables_df = self.spark.createDataFrame(
            entries, "table_name string, kind string, columns string"
        )
        names_to_count = (
            name for name, kind, _ in entries if count_views or kind == "table"
        )
        return tables_df.join(self.row_counts(names_to_count), "table_name", "left")

    def define(self, kind: str, name: str, definition: Mapping) -> None:
        """Keep the definition of a named stage, file format, pipe or external table in the catalog."""
        query = f"VALUES ({literal(json.dumps(definition))}) AS t(definition)"
        self.create_view(f"{kind}__{name}", query, {KIND_PROPERTY: _DEFINITION})

    def definition(self, kind: str, name: str) -> dict:
        """Load a definition stored by ``define``."""
        if not self.exists(f"{kind}__{name}"):
            raise LookupError(f"{self.name} has no {kind} named {name}")
        return json.loads(self.read(f"{kind}__{name}").first().definition)

    def defined(self, kind: str) -> list[str]:
        """List the names of all stored definitions of the given kind."""
        return [
            name.removeprefix(f"{kind}__") for name in self._definitions(f"{kind}__")
        ]

    def home(self, name: str) -> Folder:
        """Return the root folder for all data written under ``name``."""
        return self.folder / _normalize_name(name)

    def table_folder(self, name: str) -> Folder:
        """Return the storage folder for a table created as ``name``. Renaming the table does not move it."""
        return self.home(name).latest("table")

    def unused_folders(self) -> list[str]:
        """List folders orphaned by rewrites and interrupted jobs. Delete them only while no job is running."""
        unused_paths = [f"{self.work.path}/{name}" for name in self.work.names()]
        for name in self._all_names():
            if FOLDER in self.properties(name):
                unused_paths += Table(self, name).unused_folders()
        return list(dict.fromkeys(unused_paths))

    def _all_names(self) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def _definitions(self, prefix: str = "") -> list[str]:
        return [
            name
            for name in self.internal_names(prefix)
            if self.properties(name).get(KIND_PROPERTY) == _DEFINITION
        ]

    def _is_view(self, name: str) -> bool:
        return self.details(name)["type"] == "VIEW"

    def _drop_numbers(self, name: str) -> list[int]:
        matches = (
            re.fullmatch(rf"{_normalize_name(name)}{_DROPPED_MARKER}(\d+)", n)
            for n in self._all_names()
        )
        return [int(match[1]) for match in matches if match]

    def _rename(self, old_name: str, new_name: str) -> None:
        self._require_free(new_name)
        self._release(old_name)
        kind = "VIEW" if self._is_view(old_name) else "TABLE"
        self.spark.sql(
            f"ALTER {kind} {self.qualified(old_name)} RENAME TO {self.qualified(new_name)}"
        )

    def _release(self, name: str) -> None:
        """Create a new table folder so that the next table with this name does not recover the old files."""
        if self.home(name).exists():
            self.home(name).next("table").create()

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise LookupError(f"{self.name} has no table or view named {name}")

    def _require_free(self, name: str) -> None:
        if self.exists(name):
            raise ValueError(f"the name {name} is in use in {self.name}")


def _normalize_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name is a letter followed by letters, digits or underscores: {name!r}"
        )
    return name.lower()


def _swap_temp_name(first: str, second: str) -> str:
    return "__swapping_".join(sorted([_normalize_name(first), _normalize_name(second)]))


def _encode_properties(properties: Mapping[str, str]) -> str:
    """Format properties as SQL, hex-encoding values because Spark redacts those containing e.g. 'url' or 'token'."""
    pairs = (
        f"'{_PROPERTY_PREFIX}{key}' = '{value.encode().hex()}'"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"
