"""Test queries with no exact SQL equivalent using brute-force references and holdout accuracy."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockhouse.analytics import models
from dockhouse.analytics.weather import observations
from dockhouse.plans import warehouse
from dockhouse.queries import loading, maintenance, plain_sql, ridership, trips, uploads
from dockhouse.queries.inputs import (
    read_table,
    create_database_with_stage,
    table_path,
    read_trips_and_weather,
)
from dockhouse.schemas import TRIP_SCHEMA
from tests.by_hand import (
    reference_json_reject_reason,
    reference_pagerank,
    iter_typed_paths,
)
from tests.compare import assert_same_rows, rows, run_sql
from tests.helpers import create_df
from tests.odd_rows import at, make_observation, make_trip


def records(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(table_path(str(data_dir), table_name)).to_pylist()


def stored_bytes(line: str | bytes) -> int:
    return len(line if isinstance(line, bytes) else line.encode()) + 1


def canonicalize_json(document: str) -> str:
    return json.dumps(json.loads(document, parse_int=float), sort_keys=True)


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_stage_list(spark, odd_dir):
    lines_by_file = defaultdict(list)
    for dataset, table_name in [("trips", "trip_lines"), ("weather", "weather_lines")]:
        for line in records(odd_dir, table_name):
            lines_by_file[dataset, line["file_path"]].append(line)
    expected = []
    for (dataset, path), lines in lines_by_file.items():
        size = (
            None
            if path.endswith(".gz")
            else sum(stored_bytes(line["line"]) for line in lines)
        )
        expected.append(
            (
                dataset,
                path,
                size is None,
                min(line["staged_at"] for line in lines),
                size,
            )
        )
    listing_df = loading.stage_list(spark, odd_dir)
    assert_same_rows(listing_df.drop("stored_bytes"), expected)
    assert listing_df.filter(
        "stored_bytes <= 0 OR stored_bytes <> plain_bytes"
    ).isEmpty()


def test_stage_put_gzip(spark, odd_dir):
    line_sizes = defaultdict(list)
    for line in records(odd_dir, "upload_lines") + records(odd_dir, "category_lines"):
        line_sizes[line["file_path"].removesuffix(".gz") + ".gz"].append(
            stored_bytes(line["line"])
        )
    actual_df = uploads.stage_put_gzip(spark, odd_dir).withColumn(
        "stored_bytes", F.col("stored_bytes") > 0
    )
    assert_same_rows(
        actual_df,
        [(path, len(sizes), sum(sizes), True) for path, sizes in line_sizes.items()],
    )


def test_weather_load_local_time(spark, odd_dir):
    loaded_df = loading.weather_load_local_time(spark, odd_dir)
    lines = [record["line"] for record in records(odd_dir, "weather_lines")]
    documents = [
        canonicalize_json(line)
        for line in lines
        if reference_json_reject_reason(line) is None
    ]
    assert Counter(
        canonicalize_json(row.v) for row in loaded_df.select("v").collect()
    ) == Counter(documents)
    expected = run_sql(plain_sql.text("weather_flatten_table"), odd_dir)
    assert_same_rows(
        loaded_df.select("t", "city_id"),
        expected.select(["observation_time", "city_id"]),
    )
    assert set(rows(loaded_df.selectExpr("extract(HOUR FROM utc_time - t)"))) == {
        (4,),
        (5,),
        (None,),
    }


def test_observations_view_matches_flattened_source_lines(spark, odd_dir):
    database, stage = create_database_with_stage(
        read_table(spark, odd_dir, "weather_lines")
    )
    warehouse.load_all(database, stage)
    warehouse.define_views(database)
    expected = run_sql(plain_sql.text("weather_flatten_table"), odd_dir)
    assert_same_rows(database.read("observations"), expected)


def test_copy_json_strict(spark, odd_dir):
    expected = []
    for record in records(odd_dir, "category_lines"):
        line = record["line"].decode(errors="replace")
        if line.encode() != record["line"] or reference_json_reject_reason(line):
            continue
        value = json.loads(line, parse_float=Decimal)
        raw_id = value.get("id") if isinstance(value, dict) else None
        is_number = type(raw_id) in (int, Decimal) or (
            isinstance(raw_id, str) and raw_id.isdigit()
        )
        int_id = int(Decimal(raw_id).quantize(1, ROUND_HALF_UP)) if is_number else None
        size = len(value) if isinstance(value, dict | list) else None
        expected.append(
            (
                record["file_path"],
                canonicalize_json(line),
                next(iter_typed_paths(value))[1],
                size,
                int_id,
            )
        )
    actual = rows(uploads.copy_json_strict(spark, odd_dir))
    assert_same_rows(
        [(path, canonicalize_json(text), *rest) for path, text, *rest in actual],
        expected,
    )


def test_warehouse_inventory(spark, odd_dir):
    inventory = {
        row.table_name: row
        for row in loading.warehouse_inventory(spark, odd_dir).collect()
    }
    for name, file_count, loaded_count, rejected_count in rows(
        run_sql(plain_sql.text("setup_load_all"), odd_dir)
    ):
        counts = [
            inventory[table].row_count
            for table in (f"{name}_loads", name, f"{name}_rejects")
        ]
        assert counts == [file_count, loaded_count, rejected_count]
    assert {name for name, row in inventory.items() if row.kind == "view"} == {
        "observations",
        "trip_weather",
    }
    assert (
        inventory["weather"].columns
        == "v variant, t timestamp_ntz, source_text string, load_id bigint"
    )
    assert (inventory["trips"].retention_days, inventory["trip_weather"].row_count) == (
        30,
        None,
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_guarded_insert(spark, request, data):
    def get_expected_outcome(value: float | None) -> tuple:
        if value is None or not value > 4:
            return None if value is None else "Too Small", None, False
        rounded = Decimal(repr(min(value, 1e8))).quantize(
            Decimal("1e-7"), ROUND_HALF_UP
        )
        return (
            ("Succeeded.", rounded, False)
            if rounded < 10**7
            else ("Failed", None, True)
        )

    data_dir = request.getfixturevalue(data)
    actual_df = maintenance.guarded_insert(spark, data_dir).withColumn(
        "error_text", F.isnotnull("error_text")
    )
    calls = records(data_dir, "proc_calls")
    assert_same_rows(
        actual_df,
        [
            (call["call_id"], *get_expected_outcome(call["float_param"]))
            for call in calls
        ],
    )


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = """SELECT 2019 - birth_year, list(tripduration ORDER BY tripduration) FROM trips
        WHERE birth_year > 1930 AND tripduration IS NOT NULL GROUP BY ALL"""
    durations = dict(rows(run_sql(sql, data_dir)))
    actual = rows(trips.approx_duration_quantiles(spark, data_dir))
    assert {age: count for age, count, *_ in actual} == {
        age: len(values) for age, values in durations.items()
    }
    for age, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations[age], estimate)
            max_rank = bisect_right(durations[age], estimate)
            assert (
                min_rank < max_rank
                and min_rank / count <= quantile + 0.005
                and max_rank / count >= quantile - 0.005
            )


def test_approx_distinct_bike_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = """SELECT start_station_id, date_trunc('month', starttime)::DATE AS month,
            count(*), count(DISTINCT bikeid)
        FROM trips WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL AND bikeid IS NOT NULL
        GROUP BY start_station_id, ROLLUP (month)"""
    exact_counts = {row[:3]: row[3] for row in rows(run_sql(sql, data_dir))}
    estimates = {
        row[:3]: row[3] for row in rows(trips.approx_distinct_bikes(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def route_counts(data_dir) -> Counter:
    routes = (
        (trip["start_station_id"], trip["end_station_id"])
        for trip in records(data_dir, "trips")
    )
    return Counter(route for route in routes if None not in route)


def test_frequent_routes(spark, data_root):
    exact_counts = route_counts(data_root / "sf0.1")
    routes_df = trips.approx_frequent_routes(spark, str(data_root / "sf0.1"))
    estimates = {(start, end): count for start, end, count in rows(routes_df)}
    tolerance = exact_counts.total() / 2000
    assert {
        route for route, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[route] >= tolerance >= abs(count - exact_counts[route])
        for route, count in estimates.items()
    )


def test_station_flow_rank(spark, odd_dir):
    edges = [(*route, count) for route, count in route_counts(odd_dir).items()]
    scores = dict(rows(trips.station_flow_rank(spark, odd_dir)))
    assert scores == pytest.approx(reference_pagerank(edges, 20), rel=1e-11)


def test_usage_clusters_explain_at_least_a_quarter_of_variance(spark, medium_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in records(medium_dir, "trips"):
        if trip["start_station_id"] is not None and trip["starttime"]:
            hourly_counts[trip["start_station_id"]][trip["starttime"].hour] += 1
    actual = rows(trips.station_usage_clusters(spark, medium_dir))
    assert {s: count for s, count, _ in actual} == {
        s: h.sum() for s, h in hourly_counts.items() if h.sum() >= 20
    }
    profiles = np.array(
        [hourly_counts[station] / count for station, count, _ in actual]
    )
    labels = np.array([cluster for *_, cluster in actual])

    def sum_squared_errors(points) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert sum(
        sum_squared_errors(profiles[labels == cluster]) for cluster in range(4)
    ) <= 0.75 * sum_squared_errors(profiles)


def test_duration_model_beats_median_baseline_without_label_leakage(spark, medium_dir):
    trips_df, weather_df = read_trips_and_weather(spark, medium_dir)
    forecast = models.predict_trip_durations(trips_df, weather_df, "2014-07-01")
    assert forecast.error <= 0.7 * forecast.baseline_error
    is_holdout = "starttime >= '2014-07-01' AND tripduration BETWEEN 60 AND 7200"
    masked_df = trips_df.withColumn(
        "tripduration", F.expr(f"IF({is_holdout}, 60, tripduration)")
    ).drop("stoptime")
    masked_forecast = models.predict_trip_durations(masked_df, weather_df, "2014-07-01")
    assert_same_rows(
        masked_forecast.predictions.drop("tripduration"),
        forecast.predictions.drop("tripduration"),
    )


def test_demand_model_beats_mean_baseline_without_label_leakage(spark, medium_dir):
    trips_df, weather_df = read_trips_and_weather(spark, medium_dir)
    is_holdout = F.dayofmonth("hour_start") % 5 == 0
    forecast = models.predict_hourly_demand(trips_df, weather_df, is_holdout)
    assert forecast.error <= 0.8 * forecast.baseline_error
    masked_forecast = models.predict_hourly_demand(
        trips_df.filter("day(starttime) % 5 > 0"), weather_df, is_holdout
    )
    expected = dict(rows(forecast.predictions.drop("trip_count")))
    assert dict(rows(masked_forecast.predictions.drop("trip_count"))) == pytest.approx(
        expected
    )


def test_models_predict_all_eligible_edge_case_rows(spark, odd_dir):
    def is_eligible(trip: dict) -> bool:
        coordinates = [value for name, value in trip.items() if name.endswith("itude")]
        has_valid_coordinates = all(
            value and math.isfinite(value) for value in coordinates
        )
        is_holdout = (trip["starttime"] or datetime.min) >= at("2014-07-01")
        return (
            has_valid_coordinates
            and is_holdout
            and 60 <= (trip["tripduration"] or 0) <= 7200
        )

    durations = rows(ridership.trip_duration_model(spark, odd_dir))
    eligible_trips = filter(is_eligible, records(odd_dir, "trips"))
    expected = [
        (trip["bikeid"], trip["starttime"], trip["tripduration"])
        for trip in eligible_trips
    ]
    assert_same_rows([row[:3] for row in durations], expected)
    assert all(0 < seconds < math.inf for *_, seconds in durations)
    demand = rows(ridership.hourly_demand_model(spark, odd_dir))
    assert demand and all(
        hour.day % 5 == 0 and 0 <= count < math.inf for hour, _, count in demand
    )


@pytest.mark.parametrize(
    ("training_trips", "prediction"), [(0, None), (1, 600), (25, 600)]
)
def test_models_handle_little_or_no_training_data(
    spark, empty_dir, training_trips, prediction
):
    trips_df = create_df(
        spark,
        TRIP_SCHEMA,
        [make_trip()] * training_trips + [make_trip(starttime=at("2014-08-01"))],
    )
    forecast = models.predict_trip_durations(
        trips_df, read_trips_and_weather(spark, empty_dir)[1], "2014-07-01"
    )
    assert forecast.predictions.first().predicted_seconds == pytest.approx(prediction)
    assert models.cluster_stations_by_usage(trips_df).count() == (training_trips >= 20)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    hour_by_station = {1: 8, 2: 8, 3: 17}
    trip_rows = [
        make_trip(start_station_id=s, starttime=datetime(2014, 1, 1, hour))
        for s, hour in hour_by_station.items()
    ]
    labels = dict(
        rows(
            models.cluster_stations_by_usage(
                create_df(spark, TRIP_SCHEMA, trip_rows), min_trips=1
            ).drop("trip_count")
        )
    )
    assert labels[1] == labels[2] != labels[3]


def test_demand_prediction_is_finite_with_three_training_hours(spark):
    documents = [
        ("f", day, make_observation(f"2014-01-{day}T13:00:00Z"))
        for day in (18, 19, 20, 21)
    ]
    weather_df = observations(
        create_df(spark, "file_path string, line_no bigint, line string", documents)
    )
    trips_df = create_df(
        spark, TRIP_SCHEMA, [make_trip(starttime=at("2014-01-19 08:10"))] * 1000
    )
    forecast = models.predict_hourly_demand(
        trips_df, weather_df, F.dayofmonth("hour_start") == 20
    )
    assert 0 <= forecast.predictions.first().predicted_trips < math.inf
