from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from dockhouse import Database, Journal, Stage, Table
from dockhouse.plans.guarded_insert import GuardedInsert
from dockhouse.storage import CHECKPOINT_SETTING, get_shared_folder
from dockhouse.tables.table import partition_by_month
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df, stopping

NUMBERS = [(1,), (2,), (2,), (None,)]


@pytest.fixture
def numbers(spark, database) -> Table:
    return database.store("numbers", create_df(spark, "n bigint", NUMBERS))


def test_append_resolves_columns_by_position(spark, database):
    table = database.create_table("pairs", "a bigint, b decimal(4,1)")
    table.append(spark.sql("VALUES (1, 2.25) AS t(b, a)"))
    assert rows(table.read()) == [(1, Decimal("2.3"))]
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1))


def test_failed_append_commits_no_rows(spark, numbers):
    with pytest.raises(Exception, match="broken"):
        numbers.append(
            spark.range(0, 8, 1, 8).selectExpr("IF(id = 7, raise_error('broken'), id)")
        )
    spark.catalog.refreshTable(numbers.qualified)
    assert_same_rows(numbers.read(), NUMBERS)


def test_append_with_batch_id_is_idempotent_even_after_truncate(spark, numbers):
    numbers.append(spark.range(1), batch=5)
    numbers.append(spark.range(1), batch=5)
    assert numbers.read().count() == 5
    numbers.truncate()
    numbers.append(spark.range(1), batch=5)
    assert numbers.read().isEmpty() and numbers.read().columns == ["n"]


def test_delete_keeps_rows_where_predicate_is_null(numbers):
    assert numbers.delete_where("n > 1") == 2
    assert numbers.delete_where("n > 1") == 0
    assert_same_rows(numbers.read(), [(1,), (None,)])


def test_interrupted_delete_preserves_existing_rows(numbers):
    with stopping(Table, "_commit_rewrite"):
        numbers.delete_where("n = 1")
    assert_same_rows(numbers.read(), NUMBERS)


def test_compaction_preserves_rows_and_reports_unused_folders(spark, database, numbers):
    numbers.append(spark.range(1))
    original_path = numbers.location().path
    numbers.compact()
    assert numbers.batches() == [2]
    assert_same_rows(numbers.read(), [*NUMBERS, (0,)])
    assert database.unused_folders() == [
        f"{original_path}/batch-1",
        f"{original_path}/batch-2",
    ]


@pytest.mark.parametrize("split_by", ["", "int(id < 0)"])
def test_compaction_rewrites_only_small_files_and_is_idempotent(
    spark, database, split_by
):
    table = database.store("numbers", spark.range(0, 50_000, 1, 1), split_by)
    large_files = table.read().inputFiles()
    for number in (-1, -2, -3):
        table.append(spark.range(number, number + 1, 1, 1))
    with stopping(Table, "_commit_rewrite"):
        table.compact(file_bytes=100_000)
    assert (table.compact(file_bytes=100_000), table.compact(file_bytes=100_000)) == (
        3,
        0,
    )
    assert (
        len(set(table.read().inputFiles()) - set(large_files)) == len(large_files) == 1
    )
    assert_same_rows(database.read("numbers"), spark.range(-3, 50_000))


@pytest.mark.parametrize("split_by", ["", "id % 2"])
def test_compaction_preserves_concurrent_appends(
    spark, database, monkeypatch, split_by
):
    table = database.store("numbers", spark.range(0, 8, 1, 2), split_by)
    original_commit = Table._commit_rewrite

    def append_then_commit(*args):
        table.append(spark.range(8, 10))
        original_commit(*args)

    monkeypatch.setattr(Table, "_commit_rewrite", append_then_commit)
    assert table.compact()
    assert_same_rows(database.read("numbers"), spark.range(10))


def test_rewrite_stays_in_use_while_replaced_folder_exists(database, numbers):
    numbers.delete_where("n = 1")
    numbers.delete_where("n = 2")
    assert database.unused_folders() == [f"{numbers.location().path}/batch-1"]


def test_delete_does_not_rewrite_unaffected_partitions(spark, database):
    table = database.store("numbers", spark.range(30), split_by="id DIV 10")
    table.append(spark.range(25, 30))
    unaffected_files = table.read(["0"]).inputFiles()
    assert table.delete_where("id > 12") == 22
    table.append(spark.range(29, 30))
    assert table.delete_where("id = 12") == 1
    assert unaffected_files and table.read(["0"]).inputFiles() == unaffected_files

    reopened_database = Database(spark, f"{database.name}_again", database.folder.path)
    reopened_database.create_table("numbers", "id bigint", split_by="id DIV 10")
    for actual_df in (
        table.read(),
        database.read("numbers"),
        reopened_database.read("numbers"),
    ):
        assert_same_rows(actual_df, [(number,) for number in [*range(12), 29]])


def test_create_table_refreshes_stale_catalog_entry(database, numbers):
    with stopping(Table, "register"):
        numbers.delete_where("n = 2")
    assert_same_rows(database.read("numbers"), NUMBERS)
    database.create_table("numbers", "n bigint")
    assert_same_rows(database.read("numbers"), [(1,), (None,)])


def test_drop_and_undrop(spark, database, numbers):
    database.drop("numbers")
    with pytest.raises(AnalysisException):
        database.read("numbers")
    assert database.create_table("numbers", "n bigint").read().isEmpty()
    with pytest.raises(ValueError, match="in use"):
        database.undrop("numbers")
    spark.sql(f"DROP VIEW {numbers.qualified}")
    database.undrop("NUMBERS")
    assert_same_rows(database.read("numbers"), NUMBERS)
    with pytest.raises(LookupError):
        database.undrop("never_there")


def test_dropped_table_folders_are_not_reported_as_unused(database, numbers):
    database.drop("numbers")
    assert database.unused_folders() == []


@pytest.mark.parametrize("renames", range(3))
def test_interrupted_swap_completes_on_retry(spark, database, numbers, renames):
    database.store("others", create_df(spark, "n bigint", [(9,)]))
    database.create_view("seen", f"SELECT * FROM {numbers.qualified}")
    with stopping(Database, "_rename", after=renames):
        database.swap("numbers", "others")
    database.swap("others", "numbers")
    assert database.names() == ["numbers", "others", "seen"]
    assert rows(database.read("seen")) == [(9,)]
    assert_same_rows(database.read("others"), NUMBERS)


def test_clone_is_unaffected_by_source_truncate_and_drop(database, numbers):
    clone = database.clone("numbers", "copy")
    numbers.truncate()
    database.drop("numbers")
    assert_same_rows(clone.read(), NUMBERS)


def test_drop_all_resets_database_without_metastore(spark, database, numbers):
    reopened_database = Database(spark, f"{database.name}_again", database.folder.path)
    reopened_database.drop_all()
    assert reopened_database.create_table("numbers", "n bigint").read().isEmpty()


def test_row_counts_and_inventory(database, numbers):
    database.create_view("twos", f"SELECT * FROM {numbers.qualified} WHERE n = 2")
    assert rows(database.row_counts(["NUMBERS", "numbers"])) == [("numbers", 4)]
    expected = [("numbers", "table", "n bigint", 4), ("twos", "view", "n bigint", 2)]
    assert_same_rows(database.inventory(count_views=True), expected)
    with pytest.raises(LookupError):
        database.row_counts(["missing"])
    with pytest.raises(ValueError):
        database.row_counts(["numbers; DROP TABLE numbers"])


def test_linked_data_is_read_only(database, data_root):
    database.link("trips", str(data_root / "sf0.001" / "trips.parquet"))
    with pytest.raises(ValueError, match="cannot be changed"):
        database.table("trips")
    with pytest.raises(ValueError, match="cannot be changed"):
        database.create_table("trips", "n bigint")


def test_create_table_rejects_schema_mismatch(database, numbers):
    with pytest.raises(ValueError, match="other columns"):
        database.create_table("numbers", "n string")


def test_guarded_insert_of_single_values(database):
    inserter = GuardedInsert(database)
    statuses = [inserter.insert_value(value) for value in (3.14, 6.234, 1e7, None)]
    assert statuses == ["Too Small", "Succeeded.", "Failed", None]
    assert rows(inserter.table.read()) == [(Decimal("6.234"),)]


def test_scratch_database_uses_shared_folder(spark, database):
    assert database.folder.path.startswith(
        f"file:{spark.conf.get(CHECKPOINT_SETTING)}/"
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr("dockhouse.storage.CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)


def test_names_matching_spark_redaction_pattern_are_preserved(
    spark, database, tmp_path
):
    """Spark redacts table properties containing substrings such as 'url', which also matches 'hourly'."""
    Stage.create(database, "hourly", str(tmp_path / "tokens"))
    assert Stage.named(database, "hourly").folder.path.endswith("/tokens")
    Journal(database).store("hourly_counts", spark.range(2))
    assert Journal(database).table("hourly_counts").read().count() == 2
    table = database.create_table(
        "readings", "hourly_at timestamp_ntz", split_by=partition_by_month("hourly_at")
    )
    table.append(spark.sql("SELECT localtimestamp()"))
    assert table.read().count() == 1


def test_failed_store_preserves_existing_table(spark, database, numbers):
    with pytest.raises(Exception, match="broken"):
        database.store(
            "numbers",
            spark.range(1).selectExpr("IF(id = 0, raise_error('broken'), id) AS n"),
        )
    assert_same_rows(database.read("numbers"), NUMBERS)


def test_snapshots_before_and_after_append_stay_isolated_in_union(spark, numbers):
    snapshot_df = numbers.read()
    numbers.append(spark.range(3))
    assert_same_rows(
        snapshot_df.selectExpr("count(*)").union(numbers.read().selectExpr("count(*)")),
        [(4,), (7,)],
    )
