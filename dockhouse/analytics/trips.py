"""Filters, summaries and data quality checks for trips."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.functions.clock import timestamp_literal
from dockhouse.schemas import TRIP_COLUMNS
from dockhouse.storage import materialize

# Ages are relative to a fixed year so that reports do not depend on the run date.
REPORT_YEAR = 2019
PLAUSIBLE_BIRTH_YEAR = "birth_year > 1930"

# Predicates for invalid trips that still pass type validation at load time.
QUALITY_CHECKS = {
    "missing_time": "starttime IS NULL OR stoptime IS NULL",
    "missing_station": "start_station_id IS NULL OR end_station_id IS NULL",
    "duration_not_positive": "tripduration <= 0",
    "stop_before_start": "stoptime < starttime",
    "early_birth_year": f"NOT ({PLAUSIBLE_BIRTH_YEAR})",
}

# Broadcast duplicate hashes only if the set is small and selective enough to justify the memory cost.
_MAX_REPEATED_HASHES = 1_000_000
_MAX_DUPLICATE_RATIO = 0.1


def age(year: int = REPORT_YEAR) -> Column:
    return (year - F.col("birth_year")).alias("age")


def starts_after(timestamp: str | datetime) -> Column:
    return F.expr(f"starttime > {timestamp_literal(timestamp)}")


def starts_between(first: str | datetime, last: str | datetime) -> Column:
    """Return a predicate for trips that start between ``first`` and ``last``, inclusive."""
    return F.expr(
        f"starttime BETWEEN {timestamp_literal(first)} AND {timestamp_literal(last)}"
    )


def longer_than(seconds: int) -> Column:
    return F.col("tripduration") > seconds


def durations_with_age(trips: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the duration and rider age of each trip with a non-null birth year."""
    return trips.filter("birth_year IS NOT NULL").select("tripduration", age(year))


def quality_checks(trips: DataFrame) -> DataFrame:
    """Count the trips that fail each check. 'repeated_row' counts duplicates beyond the first occurrence.

    Full rows are shuffled only for trips with a duplicate hash. They are then compared by value,
    so hash collisions never affect the counts.
    """
    failure_aggs = (
        F.count_if(F.expr(predicate)).alias(name)
        for name, predicate in QUALITY_CHECKS.items()
    )
    counts = trips.agg(F.count("*").alias("row_count"), *failure_aggs).first()
    candidates = _find_duplicate_candidates(
        trips.select(*TRIP_COLUMNS), counts.row_count
    )
    occurrence_counts = candidates.groupBy(*TRIP_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    totals = occurrence_counts.selectExpr(
        *(f"{count}L AS {name}" for name, count in counts.asDict().items()),
        "coalesce(sum(copies - 1), 0) AS repeated_row",
    )
    report = totals.unpivot(
        "row_count", [*QUALITY_CHECKS, "repeated_row"], "check_name", "failed_count"
    )
    return report.select("check_name", "failed_count", "row_count")


def duration_quantiles(
    trips: DataFrame, year: int = REPORT_YEAR, rank_error: float = 0.001
) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of trip duration per rider age.

    Each estimate is an actual duration from the data, with a relative rank error of at most ``rank_error``.
    """
    valid_trips = trips.filter(f"{PLAUSIBLE_BIRTH_YEAR} AND tripduration IS NOT NULL")
    quantiles = F.percentile_approx(
        "tripduration", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    by_age = valid_trips.groupBy(age(year)).agg(
        F.count("*").alias("trip_count"), quantiles.alias("q")
    )
    return by_age.selectExpr(
        "age", "trip_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def _find_duplicate_candidates(rows: DataFrame, row_count: int) -> DataFrame:
    """Return the rows with a duplicate hash, or all rows if there are too many such hashes to broadcast."""
    row_hash = F.xxhash64(*rows.columns)
    hash_counts = rows.groupBy(row_hash.alias("row_hash")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("row_hash"))
    if duplicate_hashes.count() > min(
        _MAX_REPEATED_HASHES, _MAX_DUPLICATE_RATIO * row_count
    ):
        return rows
    return rows.join(
        F.broadcast(duplicate_hashes),
        row_hash == duplicate_hashes.row_hash,
        "left_semi",
    )
