"""Test the built-in queries against their DuckDB reference SQL, on edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from dockhouse.queries import plain_sql, ridership
from dockhouse.queries.index import get_queries_by_name
from tests.compare import assert_same_table, run_sql
from tests.helpers import has_cartesian_join

QUERIES = get_queries_by_name()


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
    data_dir_by_test = {
        "test_matches_plain_sql": odd_dir,
        "test_empty_tables": empty_dir,
    }
    selected_tests = [
        item for item in request.session.items if item.originalname in data_dir_by_test
    ]
    runs = [
        (item.callspec.params["name"], data_dir_by_test[item.originalname])
        for item in selected_tests
    ]

    def run_query(name: str, data_dir: str) -> pa.Table:
        result_df = QUERIES[name](spark, data_dir)
        assert not has_cartesian_join(result_df)
        return result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {run: pool.submit(run_query, *run) for run in runs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", plain_sql.names())
def test_matches_plain_sql(results, odd_dir, name):
    assert_same_table(
        results[name, odd_dir].result(), run_sql(plain_sql.text(name), odd_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(results, empty_dir, name):
    result = results[name, empty_dir].result()
    if name in plain_sql.names():
        assert_same_table(result, run_sql(plain_sql.text(name), empty_dir))
    elif name == "warehouse_inventory":
        assert {
            row["table_name"] for row in result.to_pylist() if row["row_count"]
        } == {"table_statements"}
    elif name == "pipe_target_compaction":
        assert (
            result["row_count"].to_pylist()
            == result["data_files"].to_pylist()
            == [0, 0, 0]
        )
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("city_weather_report", "temp_avg"),
        ("city_weather_type_counts", "weather_count"),
        ("trip_minutes_by_age", "total"),
        ("task_repeated_append", "age"),
    ],
)
def test_results_are_sorted_descending(spark, odd_dir, name, column):
    values = [
        row[column]
        for row in QUERIES[name](spark, odd_dir).collect()
        if row[column] is not None
    ]
    assert values and values == sorted(values, reverse=True)


def test_durations_are_sorted_descending_per_weather_condition(spark, odd_dir):
    actual = ridership.trip_durations_by_sky(spark, odd_dir).dropna().collect()
    for condition in ridership.COMPARED_WEATHER_CONDITIONS:
        durations = [
            row.tripduration for row in actual if row.weather_desc == condition
        ]
        assert durations == sorted(durations, reverse=True)
