from datetime import datetime, timedelta

import pytest

from dockhouse import Database, Journal, Table
from dockhouse.operators.history import (
    RetentionExceededError,
    ChangeHistory,
    StatementLog,
)
from dockhouse.plans.recovery import purge_history, restore_before, read_history
from dockhouse.queries.inputs import read_table
from dockhouse.storage import materialize
from dockhouse.tables.table import PARTITION_COLUMN
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df, stopping

NUMBERS = [(1,), (2,), (2,), (None,)]
DAY = 86_400


class FakeClock:
    now = datetime(2014, 3, 9, 1, 55)

    def __call__(self) -> datetime:
        return self.now

    def wait(self, seconds: float) -> None:
        self.now += timedelta(seconds=seconds)


@pytest.fixture
def journal(database) -> Journal:
    return Journal(database, FakeClock())


@pytest.fixture
def table(spark, journal):
    return journal.store("numbers", create_df(spark, "n bigint", NUMBERS))


def test_time_travel_by_offset_and_statement(journal, table):
    journal.clock.wait(600)
    delete_id = table.delete_where("n = 2")
    journal.clock.wait(60)
    truncate_id = table.truncate()
    assert journal.database.read("numbers").isEmpty()
    assert_same_rows(table.at_offset(60), [(1,), (None,)])
    assert_same_rows(table.at_offset(60.000001), NUMBERS)
    assert_same_rows(table.before(delete_id), NUMBERS)
    assert_same_rows(table.history().without(truncate_id).select("n"), [(1,), (None,)])
    assert [
        row.row_count for row in table.history().timeline().orderBy("version").collect()
    ] == [0, 4, 2, 0]
    with pytest.raises(LookupError, match="did not exist"):
        table.at_offset(661)
    with pytest.raises(LookupError, match="unknown"):
        table.before("unknown")


def test_uncommitted_statements_have_no_effect(spark, journal, table):
    with stopping(Journal, "commit"):
        table.insert(spark.range(5, 6))
    journal.set_retention(3)
    with stopping(Journal, "commit"):
        table.delete_where("n = 1")
    table.set_retention(3)
    table.insert(spark.range(7, 8))
    assert_same_rows(table.read(), [*NUMBERS, (7,)])


def test_purge_preserves_retained_versions_and_rejects_expired_reads(journal, table):
    journal.set_retention(1)
    table.set_retention(30)
    expired_delete_id = table.delete_where("n = 1")
    journal.clock.wait(20 * DAY)
    recent_delete_id = table.delete_where("n = 2")
    journal.clock.wait(20 * DAY)
    with stopping(Table, "replace_partitions", after=1):
        table.purge()
    assert_same_rows(table.before(recent_delete_id), NUMBERS[1:])
    table.purge()
    assert_same_rows(table.at_offset(30 * DAY), NUMBERS[1:])
    assert rows(table.read()) == [(None,)]
    assert table.history().changes.filter("n = 1").isEmpty()
    with pytest.raises(RetentionExceededError):
        table.before(expired_delete_id)


def test_purge_rewrites_only_partitions_with_expired_rows(spark, journal):
    table = journal.store("numbers", spark.range(0, 30, 1, 1), split_by="id DIV 10")
    table.set_retention(1)
    backing_table = Table(journal.database, "numbers__rows")
    original_files = set(backing_table.read().inputFiles())
    journal.clock.wait(2 * DAY)
    table.delete_where("id = 25")
    table.purge()
    assert set(backing_table.read().inputFiles()) == original_files
    journal.clock.wait(2 * DAY)
    table.purge()
    assert (
        backing_table.read().count() == 29
        and len(original_files & set(backing_table.read().inputFiles())) == 2
    )


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [
        (Journal, "commit", 1),
        (Database, "_rename", 1),
        (Database, "_rename", 2),
        (Database, "_rename", 3),
    ],
)
def test_interrupted_restore_completes_on_retry(
    spark, journal, table, owner, method, after
):
    delete_id = table.delete_where("n = 2")
    with stopping(owner, method, after):
        restore_before(journal, "numbers", delete_id)
    restore_before(journal, "numbers", delete_id)
    journal.table("numbers").insert(spark.range(1))
    assert_same_rows(journal.database.read("numbers"), [*NUMBERS, (0,)])
    assert not journal.database.exists("numbers_restored")


def test_restore_preserves_table_retention(journal, table):
    journal.set_retention(1)
    table.set_retention(30)
    restore_before(journal, "numbers", table.truncate())
    retention_df = journal.table("numbers").history().log.retention()
    assert rows(retention_df.select("retention_days", "retention_from")) == [
        (30, "table")
    ]


def test_restore_rejects_statement_from_another_table(spark, journal, table):
    other_insert_id = journal.create_table("others", "n bigint").insert(spark.range(1))
    with pytest.raises(LookupError, match="did not change"):
        restore_before(journal, "numbers", other_insert_id)


@pytest.fixture
def history(spark, odd_dir) -> ChangeHistory:
    log = StatementLog(
        read_table(spark, odd_dir, "table_statements").filter("version < 9000")
    )
    return ChangeHistory(log, read_table(spark, odd_dir, "trip_changes"))


def test_rejects_unknown_statements(spark, history):
    for statement in [
        "unknown",
        create_df(spark, "statement_id string", [("unknown",)]),
    ]:
        with pytest.raises(LookupError, match="unknown"):
            history.before(statement)


def test_snapshot_is_empty_before_first_commit(history):
    assert history.at_offset(1, now="2000-01-01").isEmpty()


def test_purge_preserves_snapshots_from_base_version_onward(database, history):
    changes_table = database.create_table("changes", history.committed().schema)
    purged = purge_history(history, changes_table)
    base_version = max(row.base_version for row in purged.log.horizons.collect())
    assert purged.changes.count() < history.committed().distinct().count()
    assert_same_rows(purged.at_version(base_version), history.at_version(base_version))
    assert_same_rows(purged.current(), history.current())
    with pytest.raises(RetentionExceededError):
        purged.at_version(base_version - 1)
    rows_after_first_purge = rows(purged.changes)
    assert_same_rows(
        purge_history(purged, changes_table).changes, rows_after_first_purge
    )
    assert changes_table.read().inputFiles() == purged.changes.inputFiles()


@pytest.mark.parametrize("split_by", ["", "version DIV 100"])
def test_in_place_purge_rewrites_only_partitions_with_expired_changes(
    database, history, split_by
):
    changes = history.committed().distinct()
    retained_df = materialize(
        history.retained(history.log.due_horizons()).select(*changes.columns)
    )
    changes_table = database.create_table("changes", changes.schema, split_by=split_by)
    changes_table.append(retained_df)
    changes_table.append(changes.subtract(retained_df))
    partitioned_df = changes_table.read_with_partitions()
    affected_partitions = {
        partition
        for (partition,) in rows(
            partitioned_df.join(retained_df, ["row_id", "version"], "left_anti").select(
                PARTITION_COLUMN
            )
        )
    }
    unaffected_files = set(
        changes_table.read(
            changes_table.file_sizes().keys() - affected_partitions
        ).inputFiles()
    )
    assert affected_partitions and unaffected_files

    purge_history(read_history(history.log.statements, changes_table), changes_table)
    assert unaffected_files <= set(changes_table.read().inputFiles())
    assert_same_rows(changes_table.read(), retained_df)
