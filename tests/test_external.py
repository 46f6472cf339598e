from datetime import date

import pytest

from dockhouse import Database, ExternalColumn, ExternalTable, Table
from dockhouse.sources.external import DailyMaterialization
from tests.compare import assert_same_rows
from tests.helpers import corrupt_gzip_file, stopping, write_files

COLUMNS = [
    ExternalColumn.of_field("amount", "bigint", 2),
    ExternalColumn.of_path("day", "date", "left(file_path, 10)"),
]
FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)


@pytest.fixture
def sales(database, stage, tmp_path) -> ExternalTable:
    files = {
        "2020-01-01/1.csv.gz": ["a,1", "b"],
        "2020-01-01/2.csv.gz": ["a,2"],
        "2020-01-02/1.csv.gz": ["a,3"],
        "stray.csv.gz": ["a,4"],
    }
    write_files(tmp_path, files)
    table = ExternalTable.create(database, "sales", stage, COLUMNS)
    table.refresh()
    return table


def test_path_column_filters_prune_files(database, sales, tmp_path):
    sales.add_column(
        ExternalColumn.of_path("shop", "bigint", "substr(file_path, 12, 1)")
    )
    for name in ["2020-01-01/2.csv.gz", "2020-01-02/1.csv.gz", "stray.csv.gz"]:
        corrupt_gzip_file(tmp_path / name)
    table = ExternalTable(database, "sales")
    predicate = "day = DATE '2020-01-01' AND shop = 1"
    assert_same_rows(table.read(predicate).select("amount"), [(1,), (None,)])
    assert_same_rows(table.read().filter(predicate).select("amount"), [(1,), (None,)])
    sql_df = database.spark.sql(
        f"SELECT amount FROM {database.name}.sales WHERE {predicate}"
    )
    assert_same_rows(sql_df, [(1,), (None,)])


def test_new_files_are_visible_to_sql_only_after_refresh(database, sales, tmp_path):
    database.create_view(
        "total", f"SELECT sum(amount) AS amount FROM {database.name}.sales"
    )
    write_files(tmp_path, {"2020-01-01/3.csv": ["a,90"]})
    assert database.read("total").first().amount == 10
    sales.refresh()
    assert database.read("total").first().amount == 100


def test_unregistered_files_are_not_opened(sales, tmp_path):
    corrupt_gzip_file(tmp_path / "2020-01-01" / "3.csv.gz")
    assert sales.read().count() == sales.database.read("sales").count() == 5


def test_rejects_duplicate_column_name(sales):
    with pytest.raises(ValueError, match="twice"):
        sales.add_column(ExternalColumn.of_field("DAY", "date", 3))


def test_only_days_with_new_records_are_rewritten(
    spark, database, stage, sales, tmp_path
):
    materialization = DailyMaterialization(sales, "sales_by_day", "day")
    assert materialization.update() == [FIRST, SECOND]

    def get_partition_files(day: date) -> set:
        return set(
            materialization.table.read()
            .filter(f"day = '{day}'")
            .select("_metadata.file_path")
            .collect()
        )

    original_files = get_partition_files(FIRST)
    write_files(tmp_path, {"2020-01-02/2.csv": ["a,5"], "2020-01-01/blank.csv": [""]})
    sales.refresh()
    with stopping(Table, "append"):
        materialization.update()
    assert materialization.update() == [SECOND]
    assert materialization.update() == []
    assert get_partition_files(FIRST) == original_files
    assert_same_rows(materialization.undated_files(), [("stray.csv.gz",)])

    reopened_db = Database(spark, f"{database.name}_again", database.folder.path)
    reloaded = DailyMaterialization(
        ExternalTable.create(reopened_db, "sales", stage, COLUMNS),
        "sales_by_day",
        "day",
    )
    for table in (materialization.table, reloaded.table):
        stored = table.read().select("day", "amount")
        assert_same_rows(
            stored, [(FIRST, 1), (FIRST, None), (FIRST, 2), (SECOND, 3), (SECOND, 5)]
        )
