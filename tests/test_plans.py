"""Test physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from dockhouse.analytics import ridership as reports
from dockhouse.operators.graph import page_rank
from dockhouse.operators.joins import BROADCAST_SETTING
from dockhouse.plans import warehouse
from dockhouse.queries import history, loading, ridership, trips, weather
from dockhouse.storage import materialize
from tests.helpers import final_plan, has_cartesian_join


def test_filter_is_pushed_down_to_parquet_scan(spark, odd_dir):
    assert "GreaterThan(tripduration,1000)" in final_plan(
        trips.long_trips_scan(spark, odd_dir)
    )


def test_age_report_prunes_columns_and_hash_partitions_once(spark, odd_dir):
    plan = final_plan(ridership.trip_minutes_by_age(spark, odd_dir))
    assert (
        "struct<tripduration:bigint,starttime:timestamp_ntz,birth_year:bigint>" in plan
    )
    assert "BroadcastHashJoin" in plan and plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [ridership.trip_weather_view, ridership.trip_weather_as_of]
)
def test_trips_join_small_weather_table_without_shuffle(spark, odd_dir, query):
    assert "partitioning" not in final_plan(query(spark, odd_dir))


def test_large_weather_table_uses_skew_join_instead_of_broadcast(spark, configure):
    configure(
        {
            BROADCAST_SETTING: 100,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    hour_expr_prefix = "TIMESTAMP_NTZ '2014-01-01' + INTERVAL 1 HOUR *"
    trips_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{hour_expr_prefix} IF(id % 3 = 0, 0, id % 500) AS starttime",
        "id AS tripduration",
        "1980 + id % 2 AS birth_year",
    )
    weather_df = spark.range(500).selectExpr(
        f"{hour_expr_prefix} id AS observation_time"
    )
    plan = final_plan(reports.minutes_by_age(trips_df, weather_df))
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_view_join_strategy_depends_on_data_size_after_city_filter(
    spark, database, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )

    def insert_weather_and_get_plan(count: int, city: str | int) -> str:
        document = f"named_struct('time', 3600 * id, 'city', named_struct('id', {city}, 'name', md5(string(id))))"
        warehouse.insert_weather(
            database, spark.range(count).selectExpr(f"to_json({document}) AS line")
        )
        return final_plan(database.read("trip_weather").selectExpr("max(hash(*))"))

    start_expr = "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 HOUR * IF(id % 3 = 0, 0, id % 500) AS starttime"
    database.store(
        "trips",
        spark.range(0, 90_000, 1, 8).selectExpr(
            start_expr, "id AS tripduration", "id AS bikeid"
        ),
    )
    warehouse.define_views(database, city_id=7)
    assert "hashpartitioning" not in insert_weather_and_get_plan(5000, city="id")
    large_city_plan = insert_weather_and_get_plan(5000, city=7)
    assert (
        "SortMergeJoin(skew=true)" in large_city_plan
        and "Broadcast" not in large_city_plan
    )


def test_page_rank_shuffles_edges_once(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "dockhouse.operators.graph.materialize", record_plan_and_materialize
    )
    page_rank(
        spark.range(50).selectExpr(
            "id AS source", "id * id % 50 AS target", "1 AS weight"
        ),
        iterations=2,
    )
    plan_above_edge_scan = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")[0]
    )
    assert plan_above_edge_scan and "Exchange" not in plan_above_edge_scan


def test_top_routes_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = final_plan(ridership.top_routes_by_weather(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_records_are_parsed_once_and_in_the_jvm(spark, odd_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    json_plan = final_plan(weather.weather_spells(spark, odd_dir))
    csv_plan = final_plan(loading.trips_load_validate(spark, odd_dir))
    assert (
        json_plan.count("parseJson") == 1 and csv_plan.count("regexp_extract_all") == 1
    )
    assert "Python" not in json_plan + csv_plan


def test_history_query_prunes_unused_columns(spark, odd_dir):
    assert "station" not in final_plan(history.history_net_changes(spark, odd_dir))


@pytest.mark.parametrize("query", [trips.station_flow_rank, trips.station_networks])
def test_graph_iterations_have_no_cartesian_joins(spark, odd_dir, monkeypatch, query):
    def check_plan_and_materialize(df):
        assert not has_cartesian_join(df)
        return materialize(df)

    monkeypatch.setattr(
        "dockhouse.operators.graph.materialize", check_plan_and_materialize
    )
    query(spark, odd_dir)
