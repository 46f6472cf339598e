"""External tables: staged CSV files queried in place, with partition columns derived from their paths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.functions.fields import typed_field, fit
from dockhouse.functions.quoting import identifier, literal
from dockhouse.sources.formats import CsvFormat
from dockhouse.sources.stages import Stage, collect_file_sizes
from dockhouse.storage import limit_listing_parallelism, materialize
from dockhouse.tables.database import KIND_PROPERTY, Database
from dockhouse.tables.partitioned import DailyTable

_EXTERNAL_TABLE_KIND = "external table"
_REGISTERED_FILE_SCHEMA = "file_path string, stored_bytes bigint"


@dataclass(frozen=True)
class ExternalColumn:
    """A schema-on-read column. Values that are invalid for its type read as null."""

    name: str
    data_type: str
    sql: str
    from_path: bool

    @classmethod
    def of_field(cls, name: str, data_type: str, position: int) -> ExternalColumn:
        """Create a column from the CSV field at the given 1-based position."""
        return cls(
            name, data_type.lower(), typed_field(position, data_type), from_path=False
        )

    @classmethod
    def of_path(cls, name: str, data_type: str, path_expr: str) -> ExternalColumn:
        """Create a partition column from a SQL expression over ``file_path``. Filters on it prune files."""
        return cls(name, data_type.lower(), fit(path_expr, data_type), from_path=True)

    @property
    def max_length(self) -> int | None:
        base_type, _, length = self.data_type.removesuffix(")").partition("(")
        return int(length) if base_type == "varchar" else None


class ExternalTable:
    """The external table ``name`` of a database.

    It shows the files that its last ``refresh`` found, so queries neither list the stage nor see
    files that are still arriving. SQL reads it under its name, where a filter on path columns opens no
    other files. Planning that SQL checks the status of every registered file, while ``read`` takes the
    filter first and touches only the files that it leaves.
    """

    def __init__(self, database: Database, name: str):
        definition = database.definition("external_table", name)
        self.database = database
        self.name = name
        self.stage = Stage(database.spark, **definition["stage"])
        self.file_format = CsvFormat(**definition["format"])
        self.columns = [ExternalColumn(**column) for column in definition["columns"]]
        self._registered = database.create_table(
            f"{name}_files", _REGISTERED_FILE_SCHEMA
        )

    @classmethod
    def create(
        cls,
        database: Database,
        name: str,
        stage: Stage,
        columns: Sequence[ExternalColumn],
        file_format: CsvFormat = CsvFormat(),
    ) -> ExternalTable:
        """Create or replace an external table. It is empty until its first refresh."""
        if (
            database.exists(name)
            and database.properties(name).get(KIND_PROPERTY) != _EXTERNAL_TABLE_KIND
        ):
            raise ValueError(f"the name {name} is in use in {database.name}")
        database.drop(f"{name}_files", if_exists=True)
        _save_definition(database, name, stage, columns, file_format)
        table = cls(database, name)
        table._publish()
        return table

    def refresh(self) -> None:
        """Register the files currently in the stage."""
        self._registered.replace(
            self.stage.list().select("file_path", "stored_bytes").hint("rebalance")
        )
        self._publish()

    def add_column(self, *columns: ExternalColumn) -> None:
        """Add columns to the table definition. This is a metadata-only change."""
        _save_definition(
            self.database,
            self.name,
            self.stage,
            [*self.columns, *columns],
            self.file_format,
        )
        self.columns += columns
        self._publish()

    def files(self) -> DataFrame:
        """Return the registered files with their partition columns."""
        partition_columns = [column for column in self.columns if column.from_path]
        return _select_typed_columns(
            self._registered.read(), partition_columns, "file_path", "stored_bytes"
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the declared columns and ``file_path`` from files whose partition columns match ``where``."""
        return self.records(where).drop("field_count")

    def records(
        self, where: Column | str = "true", files_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but include ``field_count`` and optionally scan only a subset of ``files()``."""
        matching_files_df = (self.files() if files_df is None else files_df).filter(
            where
        )
        records_df = self.file_format.split(self.stage.read_listed(matching_files_df))
        with_field_count_df = records_df.withColumn(
            "field_count", F.expr("coalesce(array_size(fields), 0)")
        )
        return _select_typed_columns(
            with_field_count_df, self.columns, "file_path", "field_count"
        ).filter(where)

    def describe(self) -> DataFrame:
        """Return one row per declared column, with its metadata and null count."""
        struct_exprs = [
            f"""named_struct(
                'column_no', {position}L,
                'column_name', {literal(column.name.lower())},
                'data_type', {literal("string" if column.max_length else column.data_type)},
                'max_length', CAST({column.max_length or "NULL"} AS BIGINT),
                'from_path', {column.from_path},
                'null_count', count(*) - count({identifier(column.name)}))"""
            for position, column in enumerate(self.columns, start=1)
        ]
        column_stats_df = self.read().selectExpr(
            f"array({', '.join(struct_exprs)}) AS described"
        )
        return column_stats_df.selectExpr("inline(described)")

    def _publish(self) -> None:
        """Create the SQL view over the registered files."""
        lines_query = self.stage.lines_query(
            collect_file_sizes(self._registered.read())
        )
        select_list = ", ".join(
            f"{column.sql} AS {identifier(column.name)}" for column in self.columns
        )
        query = f"SELECT {select_list}, file_path FROM ({self.file_format.split_query(lines_query)})"
        with limit_listing_parallelism(self.database.spark):
            self.database.create_view(
                self.name, query, {KIND_PROPERTY: _EXTERNAL_TABLE_KIND}
            )


class DailyMaterialization:
    """A stored, typed copy of an external table, partitioned by a date from the path.

    ``table`` is the copy. ``sources`` lists the files that it has seen; those with a null date are
    set aside there and never copied.
    """

    def __init__(self, external_table: ExternalTable, name: str, day_column: str):
        self.external = external_table
        self.day_column = day_column
        schema = external_table.read("false").schema
        self.table = DailyTable(external_table.database, name, schema, day_column)
        self.sources = external_table.database.create_table(
            f"{name}_sources", f"file_path string, {identifier(day_column)} date"
        )

    def update(self) -> list[date]:
        """Overwrite the partitions with new records since the last update, and return their dates.

        Files are marked as processed last, so retrying an interrupted update rewrites the same partitions.
        """
        day = F.col(self.day_column)
        processed_files_df = self.sources.read().select("file_path")
        new_files_df = materialize(
            self.external.files().join(processed_files_df, "file_path", "left_anti")
        )
        new_records_df = self.external.records(day.isNotNull(), new_files_df)
        # Safe to collect: the set is bounded by the number of dates, regardless of the record count.
        affected_days = sorted(new_records_df.agg(F.collect_set(day)).first()[0])
        if affected_days:
            self.table.replace_days(self.external.read(day.isin(affected_days)))
        self.sources.append(new_files_df.select("file_path", day))
        return affected_days

    def undated_files(self) -> DataFrame:
        return (
            self.sources.read()
            .filter(F.col(self.day_column).isNull())
            .select("file_path")
        )


def _select_typed_columns(
    df: DataFrame, columns: Sequence[ExternalColumn], *passthrough_columns: str
) -> DataFrame:
    return df.selectExpr(
        *(f"{column.sql} AS {identifier(column.name)}" for column in columns),
        *passthrough_columns,
    )


def _save_definition(
    database: Database,
    name: str,
    stage: Stage,
    columns: Sequence[ExternalColumn],
    file_format: CsvFormat,
) -> None:
    column_names = [column.name.lower() for column in columns] + [
        "file_path",
        "field_count",
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError(f"{name} would have a column name twice: {column_names}")
    definition = {
        "stage": stage.definition(),
        "format": asdict(file_format),
        "columns": [asdict(column) for column in columns],
    }
    database.define("external_table", name, definition)
