"""Versioned tables that support time travel and restoring earlier snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhouse.functions.clock import timestamp_literal
from dockhouse.functions.quoting import identifier
from dockhouse.operators.history import (
    DATABASE_SCOPE,
    HORIZON_SCHEMA,
    ChangeHistory,
    StatementLog,
)
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.schemas import LOAD_AUDIT_SCHEMAS, STATEMENT_SCHEMA
from dockhouse.storage import Folder
from dockhouse.tables.database import KIND_PROPERTY, Database, columns_to_ddl
from dockhouse.tables.table import TARGET_FILE_BYTES, PARTITION_COLUMN, Table

Clock = Callable[[], datetime]

_HISTORY_NAME = "history"
_VERSIONS_PER_COMPACTION = 32
_ROW_ID_FIELDS = ["inserted_version", "inserted_position"]
_ROW_ID_SCHEMA = "inserted_version bigint, inserted_position bigint"


def utc_clock() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def is_history_enabled(database: Database, name: str) -> bool:
    return database.exists(name) and _HISTORY_NAME in database.properties(name)


def get_mutable_table(database: Database, name: str) -> Table | TrackedTable:
    """Return a ``TrackedTable`` if history is enabled for ``name``, otherwise a plain ``Table``."""
    return (
        Journal(database).table(name)
        if is_history_enabled(database, name)
        else database.table(name)
    )


class Journal:
    """The transaction log shared by all tracked tables in a database."""

    def __init__(self, database: Database, clock: Clock = utc_clock):
        self.database = database
        self.clock = clock
        self.statements = database.create_table("table_statements", STATEMENT_SCHEMA)
        self.horizons = database.create_table("purge_horizons", HORIZON_SCHEMA)

    def create_table(
        self,
        name: str,
        schema: str | StructType,
        split_by: str = "",
        after_version: int = 0,
    ) -> TrackedTable:
        """Create an empty tracked table and expose its current snapshot as the SQL view ``name``."""
        if self.database.exists(name):
            raise ValueError(f"the name {name} is in use in {self.database.name}")
        version = max(self.statements.last_batch(), after_version) + 1
        # History stays attached to its data across swaps and drops, so history names are never reused.
        history_exists = self.database.home(f"{name}__rows").exists()
        history_name = f"{name}_{version}".lower() if history_exists else name.lower()
        rows_table = self.database.create_table(
            f"{history_name}__rows",
            f"{columns_to_ddl(schema)}, {_ROW_ID_SCHEMA}",
            split_by=split_by,
        )
        deletes_table = self.database.create_table(
            f"{history_name}__deletes", f"{_ROW_ID_SCHEMA}, deleted_version bigint"
        )
        self.commit(history_name, "create", version)
        snapshot_sql = _snapshot_query(history_name).format(
            rows=rows_table.qualified,
            deletes=deletes_table.qualified,
            statements=self.statements.qualified,
        )
        self.database.create_view(
            name,
            f"SELECT * EXCEPT ({', '.join(_ROW_ID_FIELDS)}) FROM ({snapshot_sql})",
            {KIND_PROPERTY: "table", _HISTORY_NAME: history_name},
        )
        return TrackedTable(self, name.lower(), history_name)

    def store(self, name: str, df: DataFrame, split_by: str = "") -> TrackedTable:
        """Create a tracked table and insert ``df`` into it."""
        table = self.create_table(name, df.schema, split_by)
        table.insert(df)
        return table

    def track(self, name: str) -> TrackedTable:
        """Replace a plain table with a tracked copy. Views and load audit records remain valid."""
        staging_name = f"{name}_tracked"
        if not self.database.is_swapping(name, staging_name):
            source = self.database.table(name)
            self.database.drop(staging_name, if_exists=True)
            # Tracked tables use versions as load IDs, so versions must continue from the last batch number.
            target = self.create_table(
                staging_name,
                _types_to_ddl(source.types),
                source.split_by,
                source.last_batch(),
            )
            target.insert(source.read())
            target.take_load_records(source)
        self.database.swap(name, staging_name)
        self.database.drop(staging_name)
        return self.table(name).with_named_load_records()

    def table(self, name: str) -> TrackedTable:
        """Return the tracked table currently registered as ``name``."""
        history_name = self.database.properties(name).get(_HISTORY_NAME)
        if history_name is None:
            raise ValueError(f"{name} keeps no history")
        return TrackedTable(self, name.lower(), history_name)

    def set_retention(self, days: int | None) -> str:
        """Set the default history retention, in days, for tables that do not override it."""
        return self.commit(DATABASE_SCOPE, "retention", retention_days=days)

    def log(self) -> StatementLog:
        horizons_df = self.horizons.read() if self.horizons.last_batch() else None
        return StatementLog(self.statements.read(), horizons_df)

    def commit(
        self,
        table_name: str,
        operation: str,
        version: int | None = None,
        retention_days: int | None = None,
        statement_id: str | None = None,
    ) -> str:
        """Commit a statement to the log, making its version's changes visible, and return its ID."""
        if retention_days is not None and retention_days < 0:
            raise ValueError(f"a retention cannot be negative: {retention_days}")
        latest_version = self.statements.last_batch()
        version = version or latest_version + 1
        if version <= latest_version:
            raise RuntimeError(
                f"another writer has committed version {latest_version} in the meantime"
            )
        statement_id = statement_id or str(uuid.uuid4())
        entry_df = self.database.spark.range(1, numPartitions=1).select(
            F.lit(version),
            F.lit(statement_id),
            F.expr(timestamp_literal(self.clock())),
            F.lit(table_name),
            F.lit(operation),
            F.lit(retention_days).cast("bigint"),
        )
        if version % _VERSIONS_PER_COMPACTION == 0:
            self.statements.compact()
        self.statements.append(entry_df, version)
        return statement_id


class TrackedTable:
    """A versioned table backed by two append-only tables: inserted rows and tombstones.

    A statement writes its rows or tombstones first and its log entry last. The changes are
    uncommitted until that entry is written, so an interrupted statement has no effect.
    """

    def __init__(self, journal: Journal, name: str, history_name: str):
        self.journal = journal
        self.database = journal.database
        self.name = name
        self.history_name = history_name
        self._rows = Table(journal.database, f"{history_name}__rows")
        self._deletes = Table(journal.database, f"{history_name}__deletes")

    @property
    def types(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self._rows.types.items()
            if name not in _ROW_ID_FIELDS
        }

    @property
    def split_by(self) -> str:
        return self._rows.split_by

    def companion(self, role: str, schema: str) -> Table:
        """Return the plain table ``<name>_<role>``, which holds metadata about this table."""
        return self._rows.companion(role, schema, owner=self.name)

    def last_batch(self) -> int:
        """Return the highest version in use. A load that claims the next version is logged under that version."""
        return self._next_version() - 1

    def row_ids(self, version: int) -> dict[str, Column]:
        """Return the hidden row ID columns required to insert rows at ``version``."""
        return dict(
            zip(
                _ROW_ID_FIELDS,
                [F.lit(version).cast("bigint"), F.monotonically_increasing_id()],
                strict=True,
            )
        )

    def commit_load(self, staging_dir: Folder, version: int) -> None:
        """Commit staged files that carry the ``row_ids`` for ``version``. A retry completes the load or is a no-op.

        Files are moved without a rewrite, unless another statement claimed the version after the load was interrupted.
        """
        statement_id = f"{self._load_prefix}{version}"
        if (
            version > self.journal.statements.last_batch()
            and version > self._deletes.last_batch()
        ):
            if staging_dir.exists() and version > self._rows.last_batch():
                self._rows.adopt(staging_dir, version)
            if not staging_dir.exists():
                self.journal.commit(
                    self.history_name, "insert", version, statement_id=statement_id
                )
                return
        if (
            self.journal.statements.read()
            .filter(F.col("statement_id") == statement_id)
            .isEmpty()
        ):
            reader = self.database.spark.read.schema(self._rows.schema).option(
                "recursiveFileLookup", True
            )
            df = (
                reader.parquet(staging_dir.pattern)
                if staging_dir.exists()
                else self._rows.read_after(version - 1)
            )
            self.insert(
                df.filter(F.col(_ROW_ID_FIELDS[0]) == version).drop(*_ROW_ID_FIELDS),
                statement_id,
            )

    def insert(self, df: DataFrame, statement_id: str | None = None) -> str:
        """Insert rows, matching columns by position, and return the statement ID."""
        version = self._next_version()
        self._rows.append(df.select("*", *self.row_ids(version).values()), version)
        return self.journal.commit(
            self.history_name, "insert", version, statement_id=statement_id
        )

    def delete_where(self, condition: Column | str) -> str:
        """Delete the rows matching ``condition`` and return the statement ID."""
        return self._remove(self._state().filter(condition), "delete")

    def truncate(self) -> str:
        """Delete all rows and return the statement ID."""
        return self._remove(self._state(), "truncate")

    def set_retention(self, days: int | None) -> str:
        """Set how many days of history ``purge`` retains; ``None`` uses the database default."""
        return self.journal.commit(
            self.history_name, "retention", self._next_version(), days
        )

    def read(self) -> DataFrame:
        return self._state().drop(*_ROW_ID_FIELDS)

    def at_offset(self, seconds: float) -> DataFrame:
        """Return the snapshot as of ``seconds`` ago, according to the journal's clock."""
        return self._past(self.journal.log().version_at(seconds, self.journal.clock()))

    def before(self, statement_id: str) -> DataFrame:
        """Return the snapshot immediately before the given statement."""
        return self._past(self.journal.log().version_of(statement_id) - 1)

    def clone(self, name: str, before: str | None = None) -> TrackedTable:
        """Deep clone the current snapshot, or the snapshot preceding the statement ``before``.

        The clone starts a new history and inherits the table's retention setting. It also inherits the
        load history up to that snapshot, so files that were already loaded cannot be loaded again.
        """
        snapshot_df = self.before(before) if before else self.read()
        target = self.journal.create_table(
            name, _types_to_ddl(self.types), self.split_by
        )
        target.insert(snapshot_df)
        log = self.journal.log()
        later_statements_df = log.statements.filter(
            F.col("version") >= (log.version_of(before) if before else None)
        )
        load_id = (
            F.replace("statement_id", F.lit(self._load_prefix))
            .try_cast("bigint")
            .alias("load_id")
        )
        target.take_load_records(
            self._rows, later_loads=later_statements_df.select(load_id)
        )
        retention_df = self.journal.log().retention_settings()
        if table_setting := retention_df.filter(
            F.col("table_name") == self.history_name
        ).first():
            target.set_retention(table_setting.retention_days)
        return target

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact small files with ``Table.compact``, leaving every snapshot unchanged."""
        return self._rows.compact(file_bytes) + self._deletes.compact(file_bytes)

    def take_load_records(
        self, source: Table, later_loads: DataFrame | None = None
    ) -> None:
        """Copy the quarantine and load history records from ``source``, excluding ``later_loads``."""
        for role, schema in LOAD_AUDIT_SCHEMAS.items():
            if (source.folder / role).exists():
                audit_df = source.companion(role, schema).read()
                retained_df = (
                    audit_df
                    if later_loads is None
                    else audit_df.join(later_loads, "load_id", "left_anti")
                )
                self._rows.companion(role, schema).append(
                    retained_df.select(audit_df.columns)
                )

    def with_named_load_records(self) -> TrackedTable:
        """Rebind the quarantine and load history names to this table's audit tables after a swap."""
        for role, schema in LOAD_AUDIT_SCHEMAS.items():
            if (self._rows.folder / role).exists():
                self.companion(role, schema)
        return self

    def history(self) -> ChangeHistory:
        """Return the change history, used for timelines, net changes and reverting statements."""
        row_id = F.struct(*_ROW_ID_FIELDS).alias("row_id")
        inserts_df = self._rows.read().select(
            row_id,
            F.col(_ROW_ID_FIELDS[0]).alias("version"),
            F.lit("insert").alias("change_type"),
            "*",
        )
        deletes_df = self._deletes.read().select(
            row_id,
            F.col("deleted_version").alias("version"),
            F.lit("delete").alias("change_type"),
        )
        changes_df = inserts_df.drop(*_ROW_ID_FIELDS).unionByName(
            deletes_df, allowMissingColumns=True
        )
        return ChangeHistory(self.journal.log().of_table(self.history_name), changes_df)

    def purge(self) -> None:
        """Physically remove rows deleted before the retention window, rewriting only the affected partitions."""
        horizons_df = (
            self.journal.log()
            .of_table(self.history_name)
            .due_horizons(self.journal.clock())
        )
        horizon = horizons_df.first()
        if horizon is None:
            return
        # This write order ensures that a crash cannot lose a retained snapshot or expose an incomplete one.
        self.journal.horizons.append(horizons_df)
        log_df = self.journal.log().of_table(self.history_name).table_statements()
        is_expired = F.col("deleted_version") <= horizon.base_version
        tombstones_df = (
            self._deletes.read()
            .filter(is_expired)
            .join(log_df, F.expr("version = deleted_version"), "left_semi")
        )
        if not tombstones_df.isEmpty():
            tombstones_df = broadcast_if_small(tombstones_df.select(*_ROW_ID_FIELDS))
            expired_df = self._rows.read_with_partitions().join(
                tombstones_df, _ROW_ID_FIELDS, "left_semi"
            )
            if partitions := set(
                expired_df.agg(F.collect_set(PARTITION_COLUMN)).first()[0]
            ):
                retained_df = self._rows.read(partitions).join(
                    tombstones_df, _ROW_ID_FIELDS, "left_anti"
                )
                self._rows.replace_partitions(
                    partitions,
                    retained_df.select(*map(identifier, self._rows.schema.names)),
                )
        self._deletes.delete_where(is_expired)

    @property
    def _load_prefix(self) -> str:
        """The prefix that precedes the load ID in a load's statement ID."""
        return f"load-{self.history_name}-"

    def _next_version(self) -> int:
        """Return the next unused version, skipping any with uncommitted files from interrupted statements."""
        tables = [self.journal.statements, self._rows, self._deletes]
        return max(table.last_batch() for table in tables) + 1

    def _remove(self, df: DataFrame, operation: str) -> str:
        version = self._next_version()
        self._deletes.append(df.select(*_ROW_ID_FIELDS, F.lit(version)), version)
        return self.journal.commit(self.history_name, operation, version)

    def _state(self, version: int | None = None) -> DataFrame:
        return self.journal.database.spark.sql(
            _snapshot_query(self.history_name, version),
            rows=self._rows.read(),
            deletes=self._deletes.read(),
            statements=self.journal.statements.read(),
        )

    def _past(self, version: int | None) -> DataFrame:
        log = self.journal.log().of_table(self.history_name)
        if (
            version is None
            or log.table_statements().filter(F.col("version") <= version).isEmpty()
        ):
            raise LookupError(f"{self.history_name} did not exist yet")
        log.require_retained(version)
        return self._state(version).drop(*_ROW_ID_FIELDS)


def _types_to_ddl(types: dict[str, str]) -> str:
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in types.items()
    )


def _snapshot_query(history_name: str, version: int | None = None) -> str:
    """Build the snapshot SQL for ``version`` (default: latest). Rows are shuffled only if there are many tombstones."""
    version_filter = "" if version is None else f"AND version <= {version}"
    committed_sql = f"SELECT version FROM {{statements}} WHERE table_name = '{history_name}' {version_filter}"
    return f"""
        SELECT * FROM (SELECT * FROM {{rows}} WHERE inserted_version IN ({committed_sql})) r
        ANTI JOIN (SELECT * FROM {{deletes}} WHERE deleted_version IN ({committed_sql})) d
        ON r.inserted_version = d.inserted_version AND r.inserted_position = d.inserted_position"""
