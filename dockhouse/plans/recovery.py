"""Restore tracked tables to an earlier version and purge expired history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.operators.history import HORIZON_SCHEMA, ChangeHistory, StatementLog
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.tables.table import PARTITION_COLUMN, Table
from dockhouse.tables.tracked import Journal

_CHANGE_KEY = ["row_id", "version"]


def restore_before(journal: Journal, name: str, statement_id: str) -> None:
    """Restore a tracked table to its state just before a statement.

    The earlier version is cloned and swapped in. The replaced table is dropped, but can be recovered with
    ``undrop`` of ``<name>_restored``. Views on ``name`` stay valid, and loads resume from the restored
    version's load history. An interrupted restore can be completed by running it again.
    """
    database = journal.database
    temp_name = f"{name}_restored"
    if database.is_swapping(name, temp_name):
        database.swap(name, temp_name)
    affected_history_name = journal.log().find(statement_id).first().table_name
    if journal.table(name).history_name == affected_history_name:
        database.drop(temp_name, if_exists=True)
        journal.table(name).clone(temp_name, before=statement_id)
        database.swap(name, temp_name)
    if (
        not database.exists(temp_name)
        or journal.table(temp_name).history_name != affected_history_name
    ):
        raise LookupError(
            f"statement {statement_id} did not change the table now named {name}"
        )
    journal.table(name).with_named_load_records()
    database.drop(temp_name)


def purge_history(
    history: ChangeHistory, target: Table, now: datetime | str | None = None
) -> ChangeHistory:
    """Write the changes required by each table's retention period and return the purged history.

    ``target`` is matched by column name and may be the table that ``history`` reads. The new retention
    horizons are written first, to ``<target>_horizons``, so an interrupted purge never exposes an incomplete
    snapshot. An in-place purge rewrites only partitions with expired changes; duplicate changes in other
    partitions remain.
    """
    horizons = target.companion("horizons", HORIZON_SCHEMA)
    last_purge_batch = horizons.last_batch()
    horizons.append(history.log.due_horizons(now))
    retained_df = history.retained(horizons.read_after(last_purge_batch))
    is_in_place = (
        set(history.changes.inputFiles()) == set(target.read().inputFiles()) != set()
    )
    if is_in_place:
        _delete_expired_changes(target, retained_df)
    else:
        target.replace(retained_df.select(*target.schema.names))
    return read_history(history.log.statements, target)


def read_history(statements_df: DataFrame, changes: Table) -> ChangeHistory:
    """Return the history stored in a change table. Reads of purged versions are rejected."""
    log = StatementLog(
        statements_df, changes.companion("horizons", HORIZON_SCHEMA).read()
    )
    return ChangeHistory(log, changes.read().drop("table_name"))


def _delete_expired_changes(changes: Table, retained_df: DataFrame) -> None:
    """Delete expired changes, finding them by key so that full rows are read only for rewritten partitions."""
    keys_df = (
        changes.read_with_partitions().select(*_CHANGE_KEY, PARTITION_COLUMN).distinct()
    )
    expired_df = broadcast_if_small(
        keys_df.join(retained_df.select(*_CHANGE_KEY), _CHANGE_KEY, "left_anti")
    )
    affected_partitions = set(
        expired_df.agg(F.collect_set(PARTITION_COLUMN)).first()[0]
    )
    if affected_partitions:
        remaining_df = changes.read(affected_partitions).join(
            expired_df, _CHANGE_KEY, "left_anti"
        )
        changes.replace_partitions(
            affected_partitions, remaining_df.select(*changes.schema.names)
        )
