"""Queries on the weather documents."""

from pyspark.sql import DataFrame, SparkSession

from dockhouse.analytics import weather
from dockhouse.operators.json_shape import profile_json_paths
from dockhouse.queries.inputs import read_table
from dockhouse.sources.formats import JsonFormat
from dockhouse.tables.database import Database

# City and temperature offset for the city reports. The offset does not convert to Celsius.
REPORT_CITY = "Rochester"
REPORT_TEMPERATURE_OFFSET = 214.84


def city_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city's observations as typed columns, sorted by temperature descending."""
    lines_df = read_table(spark, data_dir, "weather_lines")
    return weather.sort_by_temperature_desc(
        weather.observations(lines_df, REPORT_CITY, REPORT_TEMPERATURE_OFFSET)
    )


def city_weather_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each weather type was observed in one city."""
    lines_df = read_table(spark, data_dir, "weather_lines")
    return weather.count_weather_types(weather.observations(lines_df, REPORT_CITY))


def weather_flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the observations of all cities and store them as a typed table."""
    observations_df = weather.observations(read_table(spark, data_dir, "weather_lines"))
    flattened_df = observations_df.select(*weather.OBSERVATION_COLUMNS)
    return Database.scratch(spark).store("observations", flattened_df).read()


def weather_condition_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each observation into one row per reported weather condition."""
    return weather.explode_conditions(
        weather.observations(read_table(spark, data_dir, "weather_lines"))
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive hours with the same weather type.

    Each hour uses its latest observation, and an hour without an observation ends the streak.
    """
    return weather.longest_weather_streaks(
        weather.observations(read_table(spark, data_dir, "weather_lines"))
    )


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and types in the weather documents to help select fields and detect schema drift."""
    return profile_json_paths(
        JsonFormat().documents(read_table(spark, data_dir, "weather_lines"))
    )
