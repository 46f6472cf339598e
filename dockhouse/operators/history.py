"""Point-in-time queries over a statement log and its row-level changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.functions.clock import timestamp_literal
from dockhouse.operators.ordered import latest_per_key, with_running_aggregate

# Sentinel table name for database-level statements.
DATABASE_SCOPE = "*"

# Retention horizons: a table's history below its base version has been purged.
HORIZON_SCHEMA = "table_name string, base_version bigint"

_ROW_KEY = ["table_name", "row_id"]
_DAYS_IN_CALENDAR = 10_000 * 366


class RetentionExceededError(LookupError):
    """Raised when the requested snapshot has been purged."""


@dataclass(frozen=True)
class StatementLog:
    """Committed statements (``schemas.STATEMENT_SCHEMA``) and the retention horizons of past purges.

    Versions define commit order. Where a method takes ``now``, it defaults to the timestamp of the
    latest commit.
    """

    statements: DataFrame
    horizons: DataFrame | None = None

    def of_table(self, table_name: str) -> StatementLog:
        """Filter the log to one table, including database-level entries."""
        in_scope = F.col("table_name").isin(table_name, DATABASE_SCOPE)
        horizons = None if self.horizons is None else self.horizons.filter(in_scope)
        return StatementLog(self.statements.filter(in_scope), horizons)

    def table_statements(self) -> DataFrame:
        return self.statements.filter(F.col("table_name") != DATABASE_SCOPE)

    def latest(self, operation: str) -> DataFrame:
        """Return ``statement_id`` and ``version`` of each table's latest statement with this operation."""
        matches = self.table_statements().filter(F.col("operation") == operation)
        return latest_per_key(matches, ["table_name"], ["version"]).select(
            "statement_id", "version"
        )

    def version_at(
        self, seconds_ago: float, now: datetime | str | None = None
    ) -> int | None:
        """Return the highest version committed at least ``seconds_ago`` seconds before ``now``, if any."""
        cutoff = self._now(now) - F.expr(
            f"INTERVAL {round(seconds_ago * 1e6)} MICROSECOND"
        )
        return (
            self.statements.filter(F.col("committed_at") <= cutoff)
            .agg(F.max("version"))
            .first()[0]
        )

    def version_of(self, statement_id: str) -> int:
        """Return a statement's version, raising ``LookupError`` unless exactly one statement has this ID."""
        matches = self.statements.filter(F.col("statement_id") == statement_id).take(2)
        if len(matches) != 1:
            raise LookupError(
                f"{len(matches)} statements found with the id {statement_id}"
            )
        return matches[0].version

    def find(self, statement_ids: str | DataFrame) -> DataFrame:
        """Look up statements by a single ID or by the ``statement_id`` column of a DataFrame.

        Additional log columns may be included to disambiguate duplicate IDs. Unknown IDs raise ``LookupError``.
        """
        if isinstance(statement_ids, str):
            return self.statements.filter(
                F.col("version") == self.version_of(statement_ids)
            )
        if unmatched := statement_ids.join(
            self.statements, statement_ids.columns, "left_anti"
        ).first():
            raise LookupError(f"no statement has the id {unmatched.statement_id}")
        return self.statements.join(statement_ids, statement_ids.columns, "left_semi")

    def retention_settings(self) -> DataFrame:
        """Return the latest ``retention_days`` for each ``table_name``, including the database scope."""
        settings = self.statements.filter("operation = 'retention'").groupBy(
            "table_name"
        )
        return settings.agg(
            F.max_by("retention_days", "version").alias("retention_days")
        )

    def retention(self, settings: DataFrame | None = None) -> DataFrame:
        """Return each table's ``created_at`` and effective retention, falling back to the database default."""
        settings = self.retention_settings() if settings is None else settings
        database_retention = settings.filter(F.col("table_name") == DATABASE_SCOPE).agg(
            F.max("retention_days")
        )
        tables = self.table_statements().groupBy("table_name")
        return (
            tables.agg(F.min("committed_at").alias("created_at"))
            .join(
                settings.withColumnRenamed("retention_days", "own"),
                "table_name",
                "left",
            )
            .withColumn("shared", database_retention.scalar())
            .selectExpr(
                "table_name",
                "created_at",
                "coalesce(own, shared) AS retention_days",
                """CASE WHEN own IS NOT NULL THEN 'table' WHEN shared IS NOT NULL THEN 'database'
                    ELSE 'none' END AS retention_from""",
            )
        )

    def due_horizons(self, now: datetime | str | None = None) -> DataFrame:
        """Return the ``base_version`` at the start of each table's retention period, where one exists."""
        days = F.least("retention_days", F.lit(_DAYS_IN_CALENDAR)).cast("int")
        cutoffs = (
            self.retention()
            .filter("retention_days IS NOT NULL")
            .select(
                "table_name",
                (self._now(now) - F.make_dt_interval(days)).alias("moment"),
            )
        )
        commits = self.statements.selectExpr(
            "committed_at AS moment", "version AS base_version"
        )
        timeline = with_running_aggregate(
            commits.unionByName(cutoffs, allowMissingColumns=True),
            F.max,
            "base_version",
            order=["moment", F.asc_nulls_first("table_name")],
            span=F.to_date("moment"),
        )
        return timeline.select("table_name", "base_version").dropna()

    def require_retained(self, version: int | DataFrame | None) -> None:
        """Raise ``RetentionExceededError`` if the requested version has been purged.

        Accepts a single version, ``None`` (before the first version), or a DataFrame with a ``version``
        per ``table_name``.
        """
        if self.horizons is None:
            return
        violations = self.horizons
        if isinstance(version, DataFrame):
            violations = violations.join(version, "table_name").filter(
                "version < base_version"
            )
        elif version is not None:
            violations = violations.filter(F.col("base_version") > version)
        if horizon := violations.first():
            raise RetentionExceededError(
                f"{horizon.table_name} keeps no history below version {horizon.base_version}"
            )

    def _now(self, now: datetime | str | None) -> Column:
        if now is None:
            return self.statements.agg(F.max("committed_at")).scalar()
        return F.expr(timestamp_literal(now))


@dataclass(frozen=True)
class ChangeHistory:
    """Row-level changes to tracked tables: ``row_id``, ``version``, ``change_type`` and the value columns.

    A change is committed if its version is in the log, and belongs to that statement's table. A row is
    live at a version if its latest change up to that version is an insert. Changes may be
    duplicated and in any order.

    Each query is a single aggregation by row key, so a row's changes are partially aggregated before
    the shuffle, and value columns that the caller does not select are pruned.
    """

    log: StatementLog
    changes: DataFrame

    @property
    def value_columns(self) -> list[str]:
        return [
            name
            for name in self.changes.columns
            if name not in ("row_id", "version", "change_type")
        ]

    def committed(self) -> DataFrame:
        """Return the committed changes with their ``table_name``."""
        table_versions = self.log.table_statements().select("version", "table_name")
        return self.changes.join(table_versions, "version").select(
            "table_name", *self.changes.columns
        )

    def current(self) -> DataFrame:
        """Return the current snapshot of live rows."""
        return self._live(self.committed())

    def at_version(self, version: int | None) -> DataFrame:
        """Return the snapshot as of ``version``; ``None`` means before the first version."""
        self.log.require_retained(version)
        return self._live(self.committed().filter(F.col("version") <= version))

    def at_offset(
        self, seconds_ago: float, now: datetime | str | None = None
    ) -> DataFrame:
        """Return the snapshot as of ``seconds_ago`` seconds before ``now``."""
        return self.at_version(self.log.version_at(seconds_ago, now))

    def before(self, statement_ids: str | DataFrame) -> DataFrame:
        """Return the table snapshot just before each given statement, tagged with its ``statement_id``."""
        statements = self.log.find(statement_ids)
        self.log.require_retained(
            statements.selectExpr("table_name", "version - 1 AS version")
        )
        cutoffs = statements.selectExpr(
            "table_name", "statement_id", "version AS chosen_version"
        )
        prior_changes = (
            self.committed()
            .join(cutoffs, "table_name")
            .filter("version < chosen_version")
        )
        return self._live(
            prior_changes, [*_ROW_KEY, "statement_id", "chosen_version"]
        ).drop("chosen_version")

    def net_changes(
        self, seconds_ago: float, now: datetime | str | None = None
    ) -> DataFrame:
        """Return the net inserts and deletes since ``seconds_ago`` seconds before ``now``.

        ``net_change`` is 'insert' or 'delete'. Values come from the snapshot in which the row is live.
        """
        old_version = self.log.version_at(seconds_ago, now)
        self.log.require_retained(old_version)
        row_states = self._beside_current(
            self.committed(), F.col("version") <= old_version
        )
        return row_states.filter("is_live <> other_is_live").select(
            *_ROW_KEY,
            F.expr("IF(is_live, 'insert', 'delete') AS net_change"),
            *(
                F.when(F.col("is_live"), F.col(name))
                .otherwise(F.col(f"other_{name}"))
                .alias(name)
                for name in self.value_columns
            ),
        )

    def without(self, statement_ids: str | DataFrame) -> DataFrame:
        """Return the rows that would be live if the given statements had never run.

        ``recovered`` flags rows that are not in the current snapshot.
        """
        statements = self.log.find(statement_ids)
        self.log.require_retained(
            statements.selectExpr("table_name", "version - 1 AS version")
        )
        flagged_changes = self.committed().join(
            statements.selectExpr("version", "true AS undone"), "version", "left"
        )
        row_states = self._beside_current(flagged_changes, F.col("undone").isNull())
        return row_states.filter("other_is_live").select(
            *_ROW_KEY,
            *(F.col(f"other_{name}").alias(name) for name in self.value_columns),
            (~F.col("is_live")).alias("recovered"),
        )

    def retained(self, horizons: DataFrame) -> DataFrame:
        """Return the deduplicated changes needed for every snapshot from each table's ``base_version`` onward."""
        is_expired = F.coalesce(F.col("version") <= F.col("base_version"), F.lit(False))
        # Group a row's expired changes together so that only the latest is retained.
        grouped_changes = (
            self.committed()
            .join(horizons, "table_name", "left")
            .groupBy(
                *_ROW_KEY, F.when(~is_expired, F.col("version")).alias("kept_version")
            )
        )
        compacted_changes = grouped_changes.agg(
            F.max("version").alias("version"),
            *(
                F.max_by(name, "version").alias(name)
                for name in ["change_type", *self.value_columns]
            ),
        )
        return compacted_changes.filter(
            "kept_version IS NOT NULL OR change_type = 'insert'"
        ).drop("kept_version")

    def timeline(self) -> DataFrame:
        """Return the number of rows each statement added and removed, and its table's resulting row count."""
        # After deduplication a row has at most one change per statement, which bounds the window size.
        row_states = (
            self.committed()
            .select(*_ROW_KEY, "version", _is_insert().alias("is_live"))
            .distinct()
        )
        was_live = F.lag("is_live", default=False).over(
            Window.partitionBy(*_ROW_KEY).orderBy("version")
        )
        change_counts = (
            row_states.withColumn("was_live", was_live)
            .groupBy("version")
            .agg(
                F.expr("count_if(is_live AND NOT was_live) AS rows_added"),
                F.expr("count_if(was_live AND NOT is_live) AS rows_removed"),
            )
        )
        statements = self.log.table_statements().select(
            "version", "table_name", "operation"
        )
        row_count_deltas = (
            statements.join(change_counts, "version", "left")
            .fillna(0, ["rows_added", "rows_removed"])
            .withColumn("row_count", F.col("rows_added") - F.col("rows_removed"))
        )
        # This window holds one row per statement, regardless of how many rows the statements changed.
        table_window = Window.partitionBy("table_name").orderBy("version")
        return row_count_deltas.withColumn(
            "row_count", F.sum("row_count").over(table_window)
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table with live rows."""
        return self.current().groupBy("table_name").agg(F.count("*").alias("row_count"))

    def _live(self, changes: DataFrame, keys: list[str] = _ROW_KEY) -> DataFrame:
        return (
            changes.groupBy(*keys)
            .agg(*self._deciding())
            .filter("is_live")
            .drop("is_live")
        )

    def _beside_current(self, changes: DataFrame, predicate: Column) -> DataFrame:
        """Return each row's current state and an ``other_`` state built only from changes matching ``predicate``."""
        return changes.groupBy(*_ROW_KEY).agg(
            *self._deciding(), *self._deciding(predicate, "other_")
        )

    def _deciding(
        self, predicate: Column | None = None, prefix: str = ""
    ) -> list[Column]:
        version = (
            F.col("version")
            if predicate is None
            else F.when(predicate, F.col("version"))
        )
        is_live = F.coalesce(F.max_by(_is_insert(), version), F.lit(False))
        latest_values = [
            F.max_by(name, version).alias(prefix + name) for name in self.value_columns
        ]
        return [is_live.alias(f"{prefix}is_live"), *latest_values]


def _is_insert() -> Column:
    return F.col("change_type") == "insert"
