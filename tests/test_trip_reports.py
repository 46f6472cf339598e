"""Test trip reports for edge-case correctness and shuffle volume. All trip data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.analytics import stations, trips
from dockhouse.operators import ordered
from dockhouse.schemas import TRIP_SCHEMA
from dockhouse.storage import materialize
from tests.compare import assert_same_rows, rows
from tests.helpers import final_plan, create_df, get_shuffle_metrics
from tests.odd_rows import at, make_trip


def create_trips_for_bikes(spark, bike_ids: list[int]) -> DataFrame:
    """Return a materialized DataFrame of trips that differ only by bike ID."""
    return materialize(
        create_df(
            spark, TRIP_SCHEMA, [make_trip(bikeid=bike_id) for bike_id in bike_ids]
        ).coalesce(1)
    )


def create_trips_for_rides(spark, rides: list[tuple]) -> DataFrame:
    """Return a materialized DataFrame of trips from (bike ID, day offset, start station, end station) tuples."""
    records = [
        make_trip(
            bikeid=bike_id,
            starttime=(
                None
                if day_offset is None
                else at("2014-01-01") + timedelta(days=day_offset)
            ),
            start_station_id=start_station_id,
            end_station_id=end_station_id,
        )
        for bike_id, day_offset, start_station_id, end_station_id in rides
    ]
    return materialize(create_df(spark, TRIP_SCHEMA, records).coalesce(1))


def failed_counts(report_df: DataFrame) -> dict[str, int]:
    return dict(rows(report_df.select("check_name", "failed_count")))


def test_quality_checks_shuffle_full_rows_only_for_duplicates(spark):
    report_df = trips.quality_checks(
        create_trips_for_bikes(spark, [*range(1000), 1, 2, *[3] * 250])
    )
    assert [
        shuffle.rows
        for shuffle in get_shuffle_metrics(report_df)
        if shuffle.columns >= 16
    ] == [3]
    assert failed_counts(report_df)["repeated_row"] == 252


@pytest.mark.parametrize(
    ("repeated", "limit", "broadcast"),
    [(10, 10, True), (11, 10, False), (90, 1000, False)],
)
def test_large_duplicate_hash_sets_are_not_broadcast(
    spark, monkeypatch, repeated, limit, broadcast
):
    monkeypatch.setattr(trips, "_MAX_REPEATED_HASHES", limit)
    report_df = trips.quality_checks(
        create_trips_for_bikes(spark, [*range(100), *range(repeated)])
    )
    assert sum(
        shuffle.rows
        for shuffle in get_shuffle_metrics(report_df)
        if shuffle.columns >= 16
    ) == (10 if broadcast else 100)
    assert ("Broadcast" in final_plan(report_df)) == broadcast
    assert failed_counts(report_df)["repeated_row"] == repeated


def test_quality_checks_compare_values_not_hashes(spark):
    null_trip = dict.fromkeys(make_trip())
    duplicates = [
        *[null_trip] * 3,
        *[make_trip(tripduration=0, birth_year=1930, stoptime=at("2014-01-01"))] * 2,
        *[
            make_trip(end_station_latitude=float("nan")),
            make_trip(end_station_latitude=-float("nan")),
        ],
        *[make_trip(end_station_latitude=0.0), make_trip(end_station_latitude=-0.0)],
    ]
    # Spark skips nulls when hashing, so these two rows have the same hash.
    hash_collisions = [
        make_trip(name=None, usertype="x"),
        make_trip(name="x", usertype=None),
    ]
    assert (
        create_df(spark, TRIP_SCHEMA, hash_collisions)
        .select(F.xxhash64("*"))
        .distinct()
        .count()
        == 1
    )
    near_duplicates = [
        make_trip(name=name)
        for name in (None, "", " ", "annual", "Annual ", "\u00e9", "e\u0301")
    ]
    records = [
        *duplicates,
        *hash_collisions,
        *near_duplicates,
        make_trip(end_station_id=None),
        *(make_trip(bikeid=bike_id) for bike_id in range(50)),
    ]
    report_df = trips.quality_checks(
        materialize(create_df(spark, TRIP_SCHEMA, records))
    )
    assert rows(report_df.select("row_count").distinct()) == [(len(records),)]
    assert failed_counts(report_df) == {
        "missing_time": 3,
        "missing_station": 4,
        "duration_not_positive": 2,
        "stop_before_start": 2,
        "early_birth_year": 2,
        "repeated_row": 5,
    }


@pytest.mark.parametrize("bikes", [[], [1, 2]])
def test_quality_checks_report_every_check_when_none_fail(spark, bikes):
    report_df = trips.quality_checks(create_trips_for_bikes(spark, bikes))
    assert rows(report_df.drop("check_name")) == [(0, len(bikes))] * 6


def test_relocations_shuffle_trips_once(spark):
    rides = [
        (bike_id, day, day, day + 1)
        for bike_id in range(20)
        for day in range(100)
        if day != 50
    ]
    report_df = stations.count_relocations(create_trips_for_rides(spark, rides))
    assert sum(shuffle.rows for shuffle in get_shuffle_metrics(report_df)) < 1.1 * len(
        rides
    )
    assert rows(report_df) == [(50, 51, 20, 20)]


@pytest.mark.parametrize("all_busy", [False, True])
@pytest.mark.parametrize("copies", [1, 3])
def test_relocations_handle_nulls_ties_and_duplicates(
    spark, monkeypatch, copies, all_busy
):
    if all_busy:
        monkeypatch.setattr(ordered, "_BUSY_KEY_ROWS", 0)
    relocated = [
        (1, 0, 1, 2),
        (1, 0.5, 3, 2),
        (1, 400, 3, 4),
        (2, 0, 1, 2),
        (2, 1, 3, 3),
    ]
    null_stations = [(3, 0, 1, None), (3, 1, 5, 6), (3, 2, None, 7), (3, 3, 8, 9)]
    tied_starts = [(4, 0, None, 5), (4, 0, 2, None), (4, 0, 2, 1), (4, 1, 6, 6)]
    null_keys = [(None, 0, 1, 2), (None, 1, 3, 4), (1, None, 8, 9)]
    report_df = stations.count_relocations(
        create_trips_for_rides(
            spark, [*relocated, *null_stations, *tied_starts, *null_keys] * copies
        )
    )
    assert_same_rows(
        report_df, [(2, 3, 3, 2), (7, 8, 1, 1), (1, 2, 1, 1), (5, 6, 1, 1)]
    )
