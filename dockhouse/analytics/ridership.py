"""Reports that join trips with weather. ``weather_df`` must contain only observations for the trips' city.

The hourly join matches a trip with every observation in its start hour, so two observations
double that hour's rows. Reports that only aggregate the joined rows avoid this fan-out by weighting
each trip by the number of observations in its hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.analytics.stations import HAS_ROUTE
from dockhouse.analytics.trips import PLAUSIBLE_BIRTH_YEAR, REPORT_YEAR, age
from dockhouse.analytics.weather import FILE_ORDER, latest_per_hour
from dockhouse.functions.clock import hour_number, start_of_hour
from dockhouse.operators.joins import as_of_join, broadcast_if_small
from dockhouse.operators.ordered import with_running_aggregate, sort_with_salt


def trip_weather_query(trips_table: str, weather_table: str) -> str:
    """Return SQL for the hourly join of two tables or views. A trip without matching weather appears once.

    To avoid skew, trips with a null start time get salted join keys below the range of valid hours.
    """
    salted_null_key = "-100000000 - pmod(hash(trip.tripduration, trip.bikeid), 100000)"
    return f"""
        SELECT * FROM {trips_table} AS trip LEFT JOIN {weather_table} AS observed
        ON coalesce({hour_number("trip.starttime")}, {salted_null_key}) = {hour_number("observed.observation_time")}"""


def minutes_by_age(
    trips: DataFrame, weather_df: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the mean trip minutes and row count of the hourly join per rider age, largest group first."""
    valid_trips = _with_hour(trips.filter(PLAUSIBLE_BIRTH_YEAR), "starttime")
    weighted_trips = valid_trips.join(
        broadcast_if_small(_hourly_counts(weather_df)), "hour_no", "left"
    )
    weight = F.coalesce("observation_count", F.lit(1))
    seconds = F.col("tripduration").cast("double")
    mean_seconds = F.sum(seconds * weight) / F.sum(F.when(seconds.isNotNull(), weight))
    report = weighted_trips.groupBy(age(year)).agg(
        (mean_seconds / 60).alias("avg_trip_duration_mins"),
        F.sum(weight).alias("total"),
    )
    return report.select("avg_trip_duration_mins", "age", "total").orderBy(
        F.desc("total")
    )


def durations_by_weather(
    trips: DataFrame, weather_df: DataFrame, descriptions: Sequence[str]
) -> DataFrame:
    """Return trip durations from the hourly join for the given weather descriptions, longest first within each."""
    filtered_weather = weather_df.filter(F.col("weather_desc").isin(*descriptions))
    conditions = _with_hour(filtered_weather, "observation_time").select(
        "hour_no", "weather_desc"
    )
    joined = _with_hour(trips, "starttime").join(
        broadcast_if_small(conditions), "hour_no"
    )
    return sort_with_salt(
        joined.select("tripduration", "weather_desc"),
        "weather_desc",
        F.desc("tripduration"),
    )


def audit_weather_join(trips: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Count trips, observations and hourly join output rows for each hour that has trips."""
    hourly_trips = (
        _with_hour(trips, "starttime")
        .groupBy("hour_no")
        .agg(F.count("*").alias("trip_count"))
    )
    return hourly_trips.join(_hourly_counts(weather_df), "hour_no", "left").selectExpr(
        f"{start_of_hour('hour_no')} AS hour_start",
        "trip_count",
        "coalesce(observation_count, 0) AS observation_count",
        "trip_count * coalesce(observation_count, 1) AS view_rows",
    )


def summarize_by_weather(trips: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return trips per hour and mean trip minutes by each hour's latest weather type, counting each trip once."""
    hourly_trips = (
        _with_hour(trips, "starttime")
        .groupBy("hour_no")
        .agg(
            F.count("*").alias("trips"),
            F.count("tripduration").alias("timed_trips"),
            F.sum(F.col("tripduration").cast("double")).alias("seconds"),
        )
    )
    joined = latest_per_hour(weather_df, "weather").join(
        hourly_trips, "hour_no", "left"
    )
    return joined.groupBy("weather").agg(
        F.expr("count(*) AS hour_count"),
        F.expr("coalesce(sum(trips), 0) AS trip_count"),
        F.expr("coalesce(sum(trips), 0) / count(*) AS trips_per_hour"),
        F.expr("sum(seconds) / sum(timed_trips) / 60 AS avg_trip_duration_mins"),
    )


def with_latest_weather(
    trips: DataFrame, weather_df: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per trip, with the time and given columns of the latest observation as of its start."""
    readings = weather_df.select("observation_time", *columns, *FILE_ORDER)
    return as_of_join(trips, "starttime", readings, "observation_time", FILE_ORDER)


def summarize_by_day(trips: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and cumulative trip counts with each day's temperature range."""
    daily_counts = (
        trips.filter("starttime IS NOT NULL")
        .groupBy(F.to_date("starttime").alias("day"))
        .count()
    )
    exploded = daily_counts.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
    totals = exploded.groupBy(F.date_add("day", "days_later").alias("trip_date")).agg(
        F.expr("sum(count) FILTER (WHERE days_later = 0) AS trip_count"),
        F.expr("sum(count) AS week_trips"),
    )
    totals = totals.filter("trip_count IS NOT NULL").withColumn(
        "running_trips", F.col("trip_count")
    )
    totals = with_running_aggregate(
        totals, F.sum, "running_trips", order=["trip_date"], span=F.year("trip_date")
    )
    temperatures = weather_df.groupBy(
        F.to_date("observation_time").alias("trip_date")
    ).agg(F.min("temp_avg").alias("temp_low"), F.max("temp_avg").alias("temp_high"))
    return totals.join(temperatures, "trip_date", "left")


def top_routes(trips: DataFrame, weather_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per weather type, ranked by row count in the hourly join."""
    route_cols = ["start_station_id", "end_station_id"]
    weights = broadcast_if_small(
        _hourly_counts(weather_df.filter("weather IS NOT NULL"), "weather")
    )
    weighted_trips = _with_hour(trips.filter(HAS_ROUTE), "starttime").join(
        weights, "hour_no"
    )
    totals = weighted_trips.groupBy("weather", *route_cols).agg(
        F.sum("observation_count").alias("total")
    )
    # The rank filter lets each task keep only its local top routes before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("weather").orderBy(F.desc("total"), *route_cols)
    )
    top_ranked = totals.withColumn("route_rank", rank).filter(
        F.col("route_rank") <= top_n
    )
    return top_ranked.select(
        "weather", F.col("route_rank").cast("bigint"), *route_cols, "total"
    )


def _with_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("hour_no", F.expr(hour_number(time_col)))


def _hourly_counts(weather_df: DataFrame, *keys: str) -> DataFrame:
    by_hour = _with_hour(weather_df, "observation_time").groupBy("hour_no", *keys)
    return by_hour.agg(F.count("*").alias("observation_count"))
