"""Test the warehouse lifecycle: loading, querying, and recovering from accidental drops and deletes."""

from dockhouse import ExternalColumn, ExternalTable, Journal
from dockhouse.analytics.trips import starts_after
from dockhouse.plans import warehouse
from dockhouse.plans.feed_upserts import merge_trips
from dockhouse.plans.inventory import inventory
from dockhouse.plans.recovery import restore_before
from dockhouse.queries.inputs import TABLE_SCHEMAS
from dockhouse.schemas import TRIP_SCHEMA
from dockhouse.tables.table import Table
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df, stopping, write_files
from tests.odd_rows import at, make_observation, make_trip, make_trip_line


def test_view_reflects_table_after_undrop_delete_restore_and_reload(
    database, stage, tmp_path
):
    trips = [
        make_trip_line(),
        make_trip_line(tripduration=60, starttime="2014-07-26 00:00:01"),
    ]
    write_files(
        tmp_path,
        {
            "trips/a.csv": trips,
            "weather/a.json": [make_observation("2014-01-20T13:05:00Z")],
        },
    )
    warehouse.load_all(database, stage)
    warehouse.define_views(database)
    expected = [(600, "light snow"), (60, None)]

    def read_view():
        return database.read("trip_weather").select("tripduration", "weather_desc")

    database.drop("trips")
    database.undrop("trips")
    warehouse.load_all(database, stage)
    assert_same_rows(read_view(), expected)

    journal = Journal(database)
    accidental_delete = journal.track("trips").delete_where(
        starts_after("2014-07-25 24:00:00.000")
    )
    assert_same_rows(read_view(), expected[:1])
    restore_before(journal, "trips", accidental_delete)
    assert_same_rows(read_view(), expected)

    new_files = {
        "trips/b.csv": [make_trip_line(tripduration=5)],
        "weather/b.json": [make_observation("2014-07-26T04:30:00Z")],
    }
    write_files(tmp_path, new_files)
    warehouse.load_all(database, stage)
    assert_same_rows(read_view(), [(seconds, "light snow") for seconds in (600, 60, 5)])


def test_merge_does_not_rewrite_unaffected_month_partitions(spark, database):
    existing_trips = [make_trip(), make_trip(starttime=at("2014-03-01"))]
    target = database.store(
        "trips", create_df(spark, TRIP_SCHEMA, existing_trips), warehouse.TRIP_MONTH
    )
    march_files = target.read(["201403"]).inputFiles()
    merge_trips(
        target,
        create_df(
            spark,
            TABLE_SCHEMAS["trip_lines"],
            [("f", 1, make_trip_line(tripduration=1), at("2014-02-01"))],
        ),
    )
    assert_same_rows(database.read("trips").select("tripduration"), [(1,), (600,)])
    assert march_files and target.read(["201403"]).inputFiles() == march_files


def test_inventory_lists_all_objects_without_evaluating_views(spark, database, stage):
    Journal(database).store("kept", spark.range(3)).set_retention(7)
    ExternalTable.create(
        database, "raw", stage, [ExternalColumn.of_field("n", "bigint", 1)]
    )
    warehouse.trip_pipe(database, stage)
    database.create_view(
        "broken",
        f"SELECT * FROM {database.name}.kept WHERE assert_true(id < 0) IS NULL",
    )
    inventory_rows = rows(
        inventory(database).select("table_name", "kind", "row_count", "retention_days")
    )
    expected = {
        ("kept", "table", 3, 7),
        ("raw", "external table", None, None),
        ("trip_pipe", "pipe", 0, None),
    }
    assert expected | {("broken", "view", None, None)} < set(inventory_rows)


def test_merge_is_atomic_and_idempotent(spark, database):
    target = database.store(
        "trips", create_df(spark, TRIP_SCHEMA, [make_trip(), make_trip()])
    )
    changes = [
        {"tripduration": 1},
        {"tripduration": 2},
        {"bikeid": 8},
        {"bikeid": None},
    ]
    lines = [
        ("f", line_no, make_trip_line(**change), at("2014-02-01"))
        for line_no, change in enumerate(changes)
    ]
    feed_df = create_df(spark, TABLE_SCHEMAS["trip_lines"], lines)
    with stopping(Table, "_commit_rewrite"):
        merge_trips(target, feed_df)
    assert_same_rows(target.read().select("bikeid", "tripduration"), [(7, 600)] * 2)
    for _ in range(2):
        merge_trips(target, feed_df)
        assert_same_rows(
            target.read().select("bikeid", "tripduration"), [(7, 2), (7, 2), (8, 600)]
        )
    rejects_df = database.read("trips_feed_rejects")
    assert_same_rows(
        rejects_df.select("line_no", "reject_reason"), [(3, "missing_key")]
    )
