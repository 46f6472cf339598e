"""Models of trip duration, hourly demand and station usage, fitted with Spark ML."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.analytics.trips import REPORT_YEAR
from dockhouse.analytics.weather import latest_per_hour
from dockhouse.functions.clock import hour_number, start_of_hour, timestamp_literal
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import materialize

log = logging.getLogger(__name__)

# Shorter trips are false starts and longer ones are bikes that were not returned.
SHORTEST_TRIP, LONGEST_TRIP = 60, 7200

# K-means can converge to a poor local optimum, so use the best of several initializations.
_K_MEANS_STARTS = 3

_KM_PER_DEGREE = 111.2
_COORDINATES = [
    f"{endpoint}_station_{axis}"
    for endpoint in ("start", "end")
    for axis in ("latitude", "longitude")
]


@dataclass(frozen=True)
class Forecast:
    """Predictions for held-out rows, with the mean absolute error of the model and of a constant baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def predict_trip_durations(
    trips: DataFrame, weather_df: DataFrame, split_time: str | datetime
) -> Forecast:
    """Train on trips that start before ``split_time`` and predict the durations of the remaining trips.

    The model is linear in log duration, so it targets the median and effects such as rider speed
    are multiplicative. It is fitted in a single pass regardless of the number of trips. The
    baseline always predicts the median training duration.
    """
    has_coordinates = " AND ".join(
        f"abs({name}) > 0 AND abs({name}) < double('inf')" for name in _COORDINATES
    )
    valid_trips = trips.filter(
        f"tripduration BETWEEN {SHORTEST_TRIP} AND {LONGEST_TRIP} AND {has_coordinates}"
    )
    hourly_weather = broadcast_if_small(
        latest_per_hour(weather_df, "weather", "temp_avg", "wind_speed")
    )
    examples = (
        valid_trips.withColumns(
            {"hour_no": F.expr(hour_number("starttime")), "km": _distance_km()}
        )
        .join(hourly_weather, "hour_no", "left")
        .withColumn(
            "features",
            _to_feature_vector(
                [*_route_features(), *_rider_features(), *_weather_features()]
            ),
        )
    )
    train_df = examples.filter(f"starttime < {timestamp_literal(split_time)}")
    test_df = examples.filter(f"starttime >= {timestamp_literal(split_time)}")

    duration_counts = (
        valid_trips.filter(f"starttime < {timestamp_literal(split_time)}")
        .groupBy("tripduration")
        .count()
    )
    median = duration_counts.agg(
        F.percentile("tripduration", 0.5, F.col("count"))
    ).first()[0]
    if median is None:
        predictions = test_df.withColumn(
            "predicted_seconds", F.lit(None).cast("double")
        )
    else:
        regression = GeneralizedLinearRegression(family="gaussian", regParam=1e-4)
        model = regression.fit(
            train_df.select("features", F.log("tripduration").alias("label"))
        )
        seconds_expr = _clamp("exp(prediction)", SHORTEST_TRIP, LONGEST_TRIP, median)
        predictions = model.transform(test_df).withColumn(
            "predicted_seconds", F.expr(seconds_expr)
        )
    predictions = predictions.select(
        "bikeid", "starttime", "tripduration", "predicted_seconds"
    )
    return _evaluate_forecast(predictions, "tripduration", "predicted_seconds", median)


def predict_hourly_demand(
    trips: DataFrame, weather_df: DataFrame, is_held_out: Column
) -> Forecast:
    """Train on trip counts for hours with weather observations and predict the held-out hours.

    ``is_held_out`` is a predicate on ``hour_start``. The model is a Poisson regression on
    calendar and weather features. The baseline always predicts the mean training count.
    """
    trips_by_hour = trips.groupBy(F.expr(hour_number("starttime")).alias("hour_no"))
    features = _to_feature_vector([*_calendar_features(), *_weather_features()]).alias(
        "features"
    )
    examples = materialize(
        latest_per_hour(weather_df, "weather", "temp_avg", "wind_speed")
        .join(trips_by_hour.agg(F.count("*").alias("trip_count")), "hour_no", "left")
        .fillna(0, "trip_count")
        .select(
            F.expr(start_of_hour("hour_no")).alias("hour_start"), "trip_count", features
        )
    )
    train_df = examples.filter(~is_held_out)
    test_df = examples.filter(is_held_out)

    mean_count, min_count, max_count = train_df.agg(
        *(f("trip_count") for f in (F.avg, F.min, F.max))
    ).first()
    if min_count == max_count:
        predictions = test_df.withColumn(
            "predicted_trips", F.lit(mean_count).cast("double")
        )
    else:
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="trip_count", regParam=1e-3, tol=1e-2
        )
        count_expr = _clamp("prediction", 0, 10 * max_count, mean_count)
        predictions = regression.fit(train_df).transform(test_df)
        predictions = predictions.withColumn("predicted_trips", F.expr(count_expr))
    predictions = predictions.select("hour_start", "trip_count", "predicted_trips")
    return _evaluate_forecast(predictions, "trip_count", "predicted_trips", mean_count)


def cluster_stations_by_usage(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster stations with at least ``min_trips`` departures by their hour-of-day departure distribution."""
    valid_trips = trips.filter("start_station_id IS NOT NULL AND starttime IS NOT NULL")
    by_hour = valid_trips.groupBy(
        F.col("start_station_id").alias("station_id"), F.hour("starttime").alias("hour")
    )
    stations = (
        by_hour.count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("trip_count"),
            _to_feature_vector(
                [f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)]
            ).alias("features"),
        )
    )
    profiles = materialize(stations.filter(F.col("trip_count") >= min_trips))
    # Spark's k-means fails unless initialization finds as many distinct points as clusters.
    num_clusters = len(profiles.select("features").distinct().take(num_clusters))
    if num_clusters < 2:
        return profiles.selectExpr("station_id", "trip_count", "0L AS cluster_id")
    estimators = (
        KMeans(k=num_clusters, initSteps=num_clusters, seed=seed)
        for seed in range(_K_MEANS_STARTS)
    )
    model = min(
        (estimator.fit(profiles) for estimator in estimators),
        key=lambda m: m.summary.trainingCost,
    )
    return model.transform(profiles).selectExpr(
        "station_id", "trip_count", "CAST(prediction AS BIGINT) AS cluster_id"
    )


def _evaluate_forecast(
    df: DataFrame, label_col: str, prediction_col: str, baseline: float | None
) -> Forecast:
    df = materialize(df)
    error, baseline_error = df.agg(
        F.avg(F.abs(F.col(label_col) - F.col(prediction_col))),
        F.avg(F.abs(F.col(label_col) - baseline)),
    ).first()
    log.info(
        "mean absolute error of %s: %s, baseline: %s",
        prediction_col,
        error,
        baseline_error,
    )
    return Forecast(df, error, baseline_error)


def _distance_km() -> Column:
    north_offset = "(end_station_latitude - start_station_latitude)"
    east_offset = "(end_station_longitude - start_station_longitude) * cos(radians(start_station_latitude))"
    return F.expr(
        _clamp(f"{_KM_PER_DEGREE} * hypot({north_offset}, {east_offset})", 0, 50, 0)
    )


def _route_features() -> list[str]:
    """Return a linear spline basis on log distance, plus flags for round trips, where distance is uninformative."""
    spline_terms = [
        f"greatest(ln(km + 0.05) - {math.log(km)}D, 0)"
        for km in (0.05, 0.25, 0.5, 1, 2, 4, 16)
    ]
    return [*spline_terms, "km = 0", "start_station_id = end_station_id"]


def _rider_features() -> list[str]:
    return [
        "lower(trim(usertype)) = 'customer'",
        "birth_year IS NULL",
        _clamp(f"{REPORT_YEAR}D - birth_year", 15, 85, 40),
        "gender = 1",
        "gender = 2",
        "weekday(starttime) >= 5",
        "hour(starttime) BETWEEN 7 AND 9",
        "hour(starttime) BETWEEN 16 AND 19",
    ]


def _calendar_features() -> list[str]:
    is_weekend = "weekday(hour_start) >= 5"
    hour_flags = [f"hour(hour_start) = {hour}" for hour in range(24)]
    seasonal_terms = [
        f"{trig_fn}(2 * pi() * dayofyear(hour_start) / 365.25)"
        for trig_fn in ("sin", "cos")
    ]
    return [
        *hour_flags,
        *(f"{hour} AND {is_weekend}" for hour in hour_flags),
        *seasonal_terms,
    ]


def _weather_features() -> list[str]:
    scaled_temp = f"{_clamp('temp_avg', -30, 45, 10)} / 10"
    return [
        scaled_temp,
        f"pow({scaled_temp}, 2)",
        "temp_avg IS NULL",
        f"{_clamp('wind_speed', 0, 30, 3)} / 10",
        "lower(trim(weather)) IN ('rain', 'drizzle', 'thunderstorm')",
        "lower(trim(weather)) = 'snow'",
    ]


def _clamp(value: str, low: float, high: float, default: float) -> str:
    """Return SQL that clamps a value to a finite range. Spark sorts NaN above all numbers, so it becomes ``high``."""
    return f"greatest(least(coalesce({value}, {default}D), {high}D), {low}D)"


def _to_feature_vector(features: list[str]) -> Column:
    """Assemble numeric and boolean expressions into an ML vector, replacing nulls with 0."""
    elements_sql = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0)" for feature in features
    )
    return array_to_vector(F.expr(f"array({elements_sql})"))
