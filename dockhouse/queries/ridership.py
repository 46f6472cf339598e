"""Queries that join trips with their city's weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.analytics import models, ridership
from dockhouse.plans import warehouse
from dockhouse.queries.inputs import (
    read_trip_city_weather_lines,
    table_path,
    read_trips_and_weather,
)
from dockhouse.tables.database import Database

COMPARED_WEATHER_CONDITIONS = ["sky is clear", "light snow", "heavy snow"]
FIRST_PREDICTED_DAY = "2014-07-01"


def trip_weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and read the view that joins each trip to the weather observations in its start hour.

    Two observations in an hour duplicate its trips, and an unmatched trip appears once. This is the
    warehouse's own view, so it also reflects weather that is loaded later.
    """
    database = Database.scratch(spark)
    database.link("trips", table_path(data_dir, "trips"))
    warehouse.insert_weather(database, read_trip_city_weather_lines(spark, data_dir))
    warehouse.define_views(database)
    return database.read("trip_weather")


def trip_durations_by_sky(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trip durations under clear sky, light snow and heavy snow, longest first."""
    return ridership.durations_by_weather(
        *read_trips_and_weather(spark, data_dir), COMPARED_WEATHER_CONDITIONS
    )


def trip_minutes_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration in minutes and the row count of the trip-weather join per rider age.

    Birth years of 1930 or earlier are excluded as implausible.
    """
    return ridership.minutes_by_age(*read_trips_and_weather(spark, data_dir))


def trip_weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which the trip-weather join has no matching weather or duplicates trips."""
    return ridership.audit_weather_join(*read_trips_and_weather(spark, data_dir))


def ridership_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips per hour and trip duration across weather types.

    Unlike in the view, each trip is counted once, and observed hours without trips are included.
    """
    return ridership.summarize_by_weather(*read_trips_and_weather(spark, data_dir))


def trip_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the latest weather observation as of its start time.

    Unlike the view, the as-of join never duplicates a trip, and it forward-fills hours without an observation.
    """
    trips_df, observations_df = read_trips_and_weather(spark, data_dir)
    projected_df = trips_df.select("bikeid", "starttime", "tripduration")
    return ridership.with_latest_weather(
        projected_df, observations_df, "weather_desc", "temp_avg"
    )


def daily_ridership_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and cumulative trip counts with each day's temperatures."""
    return ridership.summarize_by_day(*read_trips_and_weather(spark, data_dir))


def top_routes_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest routes for each weather type."""
    return ridership.top_routes(*read_trips_and_weather(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on trips before July 2014 and predict the durations of the remaining trips.

    The mean absolute error is logged alongside that of a median baseline.
    """
    return models.predict_trip_durations(
        *read_trips_and_weather(spark, data_dir), FIRST_PREDICTED_DAY
    ).predictions


def hourly_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an hourly demand model and predict on a holdout of every fifth day of the month.

    The mean absolute error is logged alongside that of a mean baseline.
    """
    is_holdout = F.dayofmonth("hour_start") % 5 == 0
    return models.predict_hourly_demand(
        *read_trips_and_weather(spark, data_dir), is_holdout
    ).predictions
