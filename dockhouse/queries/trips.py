"""Queries on the trips table: scans, data quality, stations and routes."""

from pyspark.sql import DataFrame, SparkSession

from dockhouse.analytics import models, stations, trips
from dockhouse.operators.reuse import ResultCache
from dockhouse.queries.inputs import read_table


def long_trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the table for trips longer than 1000 seconds."""
    return read_table(spark, data_dir, "trips").filter(trips.longer_than(1000))


def long_trips_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query trips longer than 1200 seconds twice; the second query hits the result cache.

    Call ``unpersist`` on the returned DataFrame to release the cached result.
    """
    cache = ResultCache()

    def run_query() -> DataFrame:
        return cache.answer(
            read_table(spark, data_dir, "trips").filter(trips.longer_than(1200))
        )

    run_query()
    return run_query()


def trips_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips with missing, implausible or duplicate data."""
    return trips.quality_checks(read_table(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip duration per rider age.

    Unlike the mean, these are robust to the few outlier trips that last for days.
    """
    return trips.duration_quantiles(read_table(spark, data_dir, "trips"))


def approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bikes departing each station, per month and overall."""
    return stations.estimate_distinct_bikes(read_table(spark, data_dir, "trips"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips."""
    return stations.frequent_routes(read_table(spark, data_dir, "trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often bikes were relocated to another station between consecutive trips.

    A bike whose start station differs from its previous end station was relocated, usually by the operator.
    """
    return stations.count_relocations(read_table(spark, data_dir, "trips"))


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and the cumulative net inflow of bikes per station and hour."""
    return stations.hourly_flow(read_table(spark, data_dir, "trips"))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by where bikes accumulate in a random walk over the observed trips."""
    return stations.rank_stations_by_flow(read_table(spark, data_dir, "trips"))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph, with trips as edges."""
    return stations.find_station_networks(read_table(spark, data_dir, "trips"))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their time-of-day departure profile."""
    return models.cluster_stations_by_usage(read_table(spark, data_dir, "trips"))
