"""Queries on the commit log and the row changes of tracked trip tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dockhouse.operators.history import ChangeHistory, StatementLog
from dockhouse.plans.recovery import purge_history
from dockhouse.queries.inputs import read_table
from dockhouse.tables.database import Database

_TRIP_SUMMARY_COLUMNS = ["bikeid", "starttime", "tripduration"]


def history_at_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables as of three minutes before the latest commit."""
    return _load_history(spark, data_dir).at_offset(180)


def history_before_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each table as it was just before its last delete."""
    history = _load_history(spark, data_dir)
    return history.before(history.log.latest("delete"))


def history_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row inserts and deletes over the last 30 days."""
    net_changes_df = _load_history(spark, data_dir).net_changes(
        timedelta(days=30).total_seconds()
    )
    return net_changes_df.select(
        "table_name", "row_id", "net_change", *_TRIP_SUMMARY_COLUMNS
    )


def history_row_count_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each statement changed its table's row count, to help choose a restore point."""
    return _load_history(spark, data_dir).timeline()


def history_undo_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table's rows with its last delete reverted, preserving all later changes.

    A restore would also discard changes committed after the delete. ``recovered`` flags the undeleted
    rows.
    """
    history = _load_history(spark, data_dir)
    repaired_table = Database.scratch(spark).store(
        "repaired_trips", history.without(history.log.latest("delete"))
    )
    return repaired_table.read().select(
        "table_name", "row_id", *_TRIP_SUMMARY_COLUMNS, "recovered"
    )


def history_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the history purged according to each table's retention period.

    The result contains the snapshot at the start of the retention period and all later changes.
    """
    history = _load_history(spark, data_dir)
    target = Database.scratch(spark).create_table(
        "trip_changes", history.committed().schema
    )
    purge_history(history, target)
    return target.read().select("table_name", "row_id", "version", "change_type")


def table_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each table's row count and effective retention period.

    A table-level setting overrides the database-level setting, even if the latter is newer.
    """
    history = _load_history(spark, data_dir)
    settings = Database.scratch(spark).store(
        "retention_settings", history.log.retention_settings()
    )
    report_df = history.log.retention(settings.read()).join(
        history.row_counts(), "table_name", "left"
    )
    return report_df.fillna(0, "row_count").select(
        "table_name", "created_at", "row_count", "retention_days", "retention_from"
    )


def _load_history(spark: SparkSession, data_dir: str) -> ChangeHistory:
    log = StatementLog(read_table(spark, data_dir, "table_statements"))
    return ChangeHistory(log, read_table(spark, data_dir, "trip_changes"))
