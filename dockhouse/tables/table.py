"""Append, rewrite and truncate operations on a single table."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from dockhouse.functions.quoting import identifier, literal
from dockhouse.storage import Folder, limit_listing_parallelism

if TYPE_CHECKING:
    from dockhouse.tables.database import Database

# Table property keys: storage location, declared columns and SQL partition expression.
FOLDER = "folder"
COLUMNS = "columns"
SPLIT_BY = "split_by"

# The column passed to partitionBy when writing a partitioned table.
PARTITION_COLUMN = "stored_part"

TARGET_FILE_BYTES = 128 << 20

_REPLACES_PREFIX = "_replaces-"
_BATCH_PATTERN = re.compile(r"batch-(\d+)(?:\.(\d+))?")


def partition_by_month(time_column: str) -> str:
    """Return a monthly partition expression, so that changes to one month do not rewrite the others."""
    return f"coalesce(100 * year({identifier(time_column)}) + month({identifier(time_column)}), 0)"


def partition_by_day(time_column: str) -> str:
    return f"coalesce(100 * {partition_by_month(time_column)} + day({identifier(time_column)}), 0)"


def partition_by_hash(column: str, buckets: int = 64) -> str:
    return f"pmod(xxhash64({identifier(column)}), {buckets:d})"


class Table:
    """A Parquet table stored as one numbered folder per append and queryable by name in SQL.

    Rows are partitioned by the integer expression ``split_by``, or by append batch if it is not set.
    Deletes, merges and compactions rewrite only the affected partitions.

    Every change is staged and then committed with a single rename: an append as ``batch-<n>``, a
    partial rewrite as ``batch-<n>.<m>`` with markers for the partitions it replaces, and a full rewrite
    as a new generation. An interrupted job therefore leaves either the old rows or the new ones, and
    batch IDs let retries skip committed work. The table name is a view over a backing catalog table whose
    partitions point to the current folders. After a swap or replace, get a new handle from the database.
    """

    def __init__(self, database: Database, name: str):
        self.database = database
        self.spark = database.spark
        self.name = name
        self.qualified = database.qualified(name)

    @cached_property
    def schema(self) -> StructType:
        """The read schema, with varchar columns mapped to string."""
        return StructType(
            [
                (
                    StructField(field.name, StringType())
                    if isinstance(field.dataType, VarcharType)
                    else field
                )
                for field in self._declared_schema
            ]
        )

    @cached_property
    def types(self) -> dict[str, str]:
        """The declared type of each column. Unlike ``schema``, this preserves varchar lengths."""
        return {
            field.name: field.dataType.simpleString() for field in self._declared_schema
        }

    @property
    def split_by(self) -> str:
        return self._declared.get(SPLIT_BY, "")

    def companion(self, role: str, columns: str, owner: str | None = None) -> Table:
        """Get or create this table's metadata table, named ``<name>_<role>`` or ``<owner>_<role>``.

        It is stored in this table's folder, so after a replace, swap or undrop, this call repoints the
        companion name to the metadata of whichever table now has this table's name.
        """
        name = f"{owner or self.name}_{role}"
        folder = self.folder / role
        if self.database.exists(name):
            existing_path = self.database.properties(name).get(FOLDER, "")
            if not existing_path.endswith(f"/{role}"):
                raise ValueError(f"the name {name} is in use in {self.database.name}")
            if existing_path != folder.path:
                self.spark.sql(f"DROP VIEW {self.database.qualified(name)}")
        return self.database.create_table(name, columns, folder=folder)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self._declared[FOLDER])

    def location(self) -> Folder:
        return self.folder.latest("generation")

    def batches(self) -> list[int]:
        """Return the IDs of the active batches in ascending order."""
        return sorted(
            {_parse_batch_name(name)[0] for name in self._current(self.location())}
        )

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or 0. Rewrites and truncation preserve it."""
        return _get_latest_batch_version(self.location())[0]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        location = self.location()
        folders = self._current(location)
        return self._read(
            location,
            [
                name
                for name in folders
                if partitions is None or folders[name] in partitions
            ],
        )

    def read_after(self, batch: int) -> DataFrame:
        """Read the batches with IDs greater than ``batch``. A rewrite counts as part of the preceding batch."""
        location = self.location()
        return self._read(location, self._current(location, first_batch=batch + 1))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to, pruning all others. Requires ``split_by``."""
        partitions = df.agg(
            F.collect_set(F.expr(self.split_by).cast("string"))
        ).first()[0]
        return self.read(set(partitions))

    def read_with_partitions(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but add each row's partition value as ``PARTITION_COLUMN``."""
        df = self.read(partitions)
        if self.split_by or not df.inputFiles():
            return df.withColumn(
                PARTITION_COLUMN, F.expr(self.split_by or "NULL").cast("string")
            )
        return df.withColumn(
            PARTITION_COLUMN,
            F.regexp_extract("_metadata.file_path", r"/batch-([\d.]+)/[^/]*$", 1),
        )

    def file_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes of each partition."""
        location = self.location()
        return _get_partition_file_stats(location, self._current(location))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Atomically append ``df``, matching columns by position.

        Pass ``batch`` to make retries idempotent: an ID at or below the last committed one is a no-op.
        """
        if batch is None or batch > self.last_batch():
            self.adopt(self._written(df), batch)

    def adopt(self, staging_dir: Folder, batch: int | None = None) -> None:
        """Commit a folder staged by ``write_rows`` by moving it into the table as a new batch."""
        location = self.location()
        last_batch_id, _ = _get_latest_batch_version(location)
        staging_dir.move_to(location / f"batch-{batch or last_batch_id + 1}")
        self.register(location, first_batch=last_batch_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        staging_dir = self.database.work.fresh(self.name)
        self._written(df).move_to(staging_dir / f"batch-{self.last_batch()}")
        self.relocate(staging_dir)

    def replace_partitions(self, partitions: Iterable[str], df: DataFrame) -> None:
        """Atomically remove the rows in ``partitions`` and add ``df``. Other files are left in place."""
        self._commit_rewrite(
            partitions, self._written(df), _get_latest_batch_version(self.location())
        )

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        staging_dir = self.database.work.fresh(self.name)
        (staging_dir / f"batch-{self.last_batch()}").create()
        self.relocate(staging_dir)

    def delete_where(self, condition: Column | str) -> int:
        """Delete rows matching ``condition`` and return their count. Rows where it is null are kept."""
        condition = F.expr(condition) if isinstance(condition, str) else condition
        delete_counts = dict(
            self.read_with_partitions()
            .filter(condition)
            .groupBy(PARTITION_COLUMN)
            .count()
            .collect()
        )
        if delete_counts:
            self.replace_partitions(
                delete_counts,
                self.read(delete_counts).filter(~condition.eqNullSafe(True)),
            )
        return sum(delete_counts.values())

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact small files into files of about ``file_bytes`` and return the number of files compacted.

        A partition is rewritten if its average file size is below a quarter of the target. The data is
        unchanged, and a pipe may append concurrently.
        """
        location = self.location()
        base_version = _get_latest_batch_version(location)
        folders = {
            name: partition
            for name, partition in self._current(location).items()
            if _parse_batch_name(name) <= base_version
        }
        stats = _get_partition_file_stats(location, folders)
        min_files = 2 if self.split_by else 1
        candidates = {
            name
            for name, (count, size) in stats.items()
            if count >= min_files and 4 * size < count * file_bytes
        }
        num_files = sum(stats[name][0] for name in candidates)
        total_bytes = sum(stats[name][1] for name in candidates)
        if num_files < 2:
            return 0
        df = self._read(
            location, [name for name in folders if folders[name] in candidates]
        )
        num_tasks = max(1, total_bytes // file_bytes)
        if self.split_by:
            df = df.repartitionByRange(
                num_tasks, F.expr(self.split_by), F.col("_metadata.file_path")
            )
        self._commit_rewrite(
            candidates, self._written(df.coalesce(num_tasks)), base_version
        )
        return num_files

    def relocate(self, staging_dir: Folder) -> None:
        """Commit a staged folder of batches as the table's next generation."""
        self.register(staging_dir.move_to(self.folder.next("generation")))

    def register(self, location: Folder, first_batch: int = 0) -> None:
        """Register the active folders in the catalog. Batches below ``first_batch`` may be assumed registered.

        Appends only add partitions. A rewrite creates a new backing table and atomically switches the
        view to it. The previous backing table is retained for queries that are still being planned.
        """
        rewrites = [name for name in _list_batch_names(location) if "." in name]
        backing_prefix = f"parts__{_digest(location.parent.path)}_"
        backing_name = backing_prefix + _digest(f"{location.path} {rewrites[-1:]}")
        backing_table = self.database.qualified(backing_name)
        view_text = self.database.details(self.name)["view_text"]
        if "parts__" in view_text and backing_prefix not in view_text:
            raise LookupError(
                f"the table that was changed no longer bears the name {self.name}"
            )
        if backing_name not in view_text:
            self.spark.sql(
                f"""
                CREATE TABLE IF NOT EXISTS {backing_table} ({self._declared[COLUMNS]}, stored_folder string)
                USING parquet PARTITIONED BY (stored_folder) LOCATION {literal(location.path)}"""
            )
        add_clauses = [
            f"PARTITION (stored_folder = {literal(folder)}) LOCATION {literal(f'{location.path}/{folder}')}"
            for folder in self._current(
                location, first_batch if backing_name in view_text else 0
            )
        ]
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        if backing_name not in view_text:
            # Spark only computes file size statistics for a partitioned table when there is a partition filter.
            query = f"SELECT * EXCEPT (stored_folder) FROM {backing_table} WHERE stored_folder <> ''"
            self.spark.sql(f"ALTER VIEW {self.qualified} AS {query}")
            for table_name in self.database.internal_names(backing_prefix):
                if table_name != backing_name and table_name not in view_text:
                    # The table is external, so dropping it does not delete any files.
                    self.spark.sql(f"DROP TABLE {self.database.qualified(table_name)}")

    def unused_folders(self) -> list[str]:
        """List the paths of old generations and of folders superseded by rewrites.

        A superseded rewrite must be retained while any folder that it replaced still exists.
        """
        location = self.location()
        old_generations = [
            f"{location.parent.path}/generation-{n}"
            for n in location.parent.numbers("generation")[:-1]
        ]
        folders = self._folders(location, _list_batch_names(location))
        markers = (
            marker.split(f"/{_REPLACES_PREFIX}")
            for marker in location.find(f"batch-*/{_REPLACES_PREFIX}*")
        )
        retained = {
            rewrite for rewrite, partition in markers if f"batch-{partition}" in folders
        }
        retained.update(self._current(location))
        return old_generations + [
            f"{location.path}/{name}" for name in folders if name not in retained
        ]

    @cached_property
    def _declared(self) -> dict[str, str]:
        return self.database.properties(self.name)

    @cached_property
    def _declared_schema(self) -> StructType:
        return StructType.fromDDL(self._declared[COLUMNS])

    def _folders(self, location: Folder, batches: list[str]) -> dict[str, str]:
        """Map each data folder in the given batches to its partition value."""
        if not self.split_by:
            return {name: name.removeprefix("batch-") for name in batches}
        return {
            name: name.rpartition("=")[2]
            for name in _glob_batches(location, batches, f"{PARTITION_COLUMN}=*")
        }

    def _current(self, location: Folder, first_batch: int = 0) -> dict[str, str]:
        """Like ``_folders``, but start at ``first_batch`` and exclude folders superseded by a later rewrite."""
        batches = [
            name
            for name in _list_batch_names(location)
            if _parse_batch_name(name)[0] >= first_batch
        ]
        latest_rewrite = defaultdict(tuple)
        for marker in sorted(
            _glob_batches(
                location,
                [name for name in batches if "." in name],
                f"{_REPLACES_PREFIX}*",
            ),
            key=_parse_batch_name,
        ):
            latest_rewrite[marker.partition(_REPLACES_PREFIX)[2]] = _parse_batch_name(
                marker
            )
        folders = self._folders(location, batches).items()
        return {
            name: partition
            for name, partition in folders
            if _parse_batch_name(name) >= latest_rewrite[partition]
        }

    def _read(self, location: Folder, folders: Collection[str]) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = (f"{location.pattern}/{name}" for name in folders)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _written(self, df: DataFrame) -> Folder:
        if len(df.columns) != len(self.schema):
            raise ValueError(
                f"{self.name} has the columns {self.schema.names}, got {df.columns}"
            )
        typed_df = df.toDF(*self.schema.names).to(self.schema)
        return write_rows(typed_df, self.database.work.fresh(self.name), self.split_by)

    def _commit_rewrite(
        self,
        partitions: Iterable[str],
        staging_dir: Folder,
        base_version: tuple[int, int],
    ) -> None:
        for partition in partitions:
            (staging_dir / f"{_REPLACES_PREFIX}{partition}").create()
        location, (batch_id, rewrite_id) = self.location(), base_version
        staging_dir.move_to(location / f"batch-{batch_id}.{rewrite_id + 1}")
        self.register(location)


def write_rows(df: DataFrame, folder: Folder, split_by: str = "") -> Folder:
    """Write ``df`` to a new folder as Parquet, partitioned by the ``split_by`` expression if given."""
    if split_by:
        df.withColumn(PARTITION_COLUMN, F.expr(split_by)).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(folder.path)
    else:
        df.write.parquet(folder.path)
    return folder


def _get_partition_file_stats(
    location: Folder, folders: dict[str, str]
) -> dict[str, tuple[int, int]]:
    sizes_by_partition = defaultdict(list)
    for name, partition in folders.items():
        sizes_by_partition[partition] += (location / name).sizes("*.parquet")
    return {
        partition: (len(sizes), sum(sizes))
        for partition, sizes in sizes_by_partition.items()
    }


def _list_batch_names(location: Folder) -> list[str]:
    return sorted(
        filter(_BATCH_PATTERN.fullmatch, location.names()), key=_parse_batch_name
    )


def _parse_batch_name(name: str) -> tuple[int, int]:
    """Parse a batch folder name into ``(batch_id, rewrite_id)``. The rewrite ID defaults to 0."""
    batch_id, rewrite_id = _BATCH_PATTERN.match(name).groups(default=0)
    return int(batch_id), int(rewrite_id)


def _get_latest_batch_version(location: Folder) -> tuple[int, int]:
    return max(map(_parse_batch_name, _list_batch_names(location)), default=(0, 0))


def _glob_batches(location: Folder, batches: list[str], pattern: str) -> list[str]:
    return location.find(f"{{{','.join(batches)}}}/{pattern}") if batches else []


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
