"""Streaming jobs that maintain tables from trip CSV lines. Results are independent of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.functions.clock import hour_start, whole_seconds_between
from dockhouse.schemas import TRIP_SCHEMA, TRIP_COLUMNS, TRIP_TYPES
from dockhouse.streaming.intake import LINE_KEY, BatchValidator
from dockhouse.streaming.job import StreamJob
from dockhouse.streaming.sinks import UpsertTable, DeduplicatedTable
from dockhouse.tables.database import Database
from dockhouse.tables.table import partition_by_day, partition_by_hash


class DistinctTrips(StreamJob):
    """Deduplicates trips across all files, no matter how late a duplicate arrives."""

    def __init__(self, database: Database, name: str = "distinct_trips"):
        super().__init__(database, name)
        self.intake = BatchValidator(database, f"{name}_rejects")
        self.trips = DeduplicatedTable(
            database, name, TRIP_SCHEMA, TRIP_COLUMNS, partition_by_day("starttime")
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        with self.intake.trips(batch_df, batch, *TRIP_COLUMNS) as trips_df:
            self.trips.add_new(trips_df, batch)


class HourlyDepartures(StreamJob):
    """Maintains the trip count and total duration per start station and hour."""

    def __init__(self, database: Database, name: str = "hourly_departures"):
        super().__init__(database, name)
        self.lines = _LineDeduplicator(
            database, name, ["start_station_id", "starttime", "tripduration"]
        )
        self.hours = UpsertTable(
            database,
            name,
            "start_station_id bigint, hour_start timestamp_ntz, departures bigint, duration_sum bigint",
            """SELECT start_station_id, hour_start,
                   sum(departures) AS departures, sum(duration_sum) AS duration_sum
               FROM {rows} GROUP BY start_station_id, hour_start""",
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        trips_df = self.lines.take(batch_df, batch).dropna(
            subset=["start_station_id", "starttime"]
        )
        departures_df = trips_df.selectExpr(
            "start_station_id",
            f"{hour_start('starttime')} AS hour_start",
            "1L AS departures",
            "tripduration AS duration_sum",
        )
        self.hours.upsert(departures_df, batch)


class ArrivalDelays(StreamJob):
    """Maintains statistics on the delay between trip end and staging time, per staging date."""

    def __init__(
        self,
        database: Database,
        name: str = "arrival_delays",
        late_after_seconds: int = 86_400,
    ):
        super().__init__(database, name)
        self.late_after_seconds = late_after_seconds
        self.lines = _LineDeduplicator(database, name, ["stoptime"])
        self.days = UpsertTable(
            database,
            name,
            "staged_date date, trip_count bigint, late_count bigint, max_delay_seconds bigint",
            """SELECT staged_date, sum(trip_count) AS trip_count, sum(late_count) AS late_count,
                   max(max_delay_seconds) AS max_delay_seconds
               FROM {rows} GROUP BY staged_date""",
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        delay_expr = whole_seconds_between("stoptime", "staged_at")
        trips_df = self.lines.take(batch_df, batch).filter("stoptime IS NOT NULL")
        delays_df = trips_df.selectExpr(
            "CAST(staged_at AS DATE) AS staged_date",
            "1L AS trip_count",
            f"IF({delay_expr} > {self.late_after_seconds}, 1L, 0L) AS late_count",
            f"{delay_expr} AS max_delay_seconds",
        )
        self.days.upsert(delays_df, batch)


class BikeSessions(StreamJob):
    """Maintains sessions per bike: sequences of distinct trip starts at most ``gap_minutes`` apart.

    Each new start becomes a single-trip session, and sessions that overlap or fall within the gap are
    merged. A late-arriving trip can therefore extend a session or merge two.
    """

    def __init__(
        self, database: Database, name: str = "bike_sessions", gap_minutes: int = 30
    ):
        super().__init__(database, name)
        self.intake = BatchValidator(database, f"{name}_rejects")
        self.starts = DeduplicatedTable(
            database,
            f"{name}_starts",
            "bikeid bigint, starttime timestamp_ntz",
            ["bikeid", "starttime"],
            partition_by_day("starttime"),
        )
        self.sessions = UpsertTable(
            database,
            name,
            "bikeid bigint, first_start timestamp_ntz, last_start timestamp_ntz, trip_count bigint",
            _merge_sessions_sql(gap_minutes),
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        with self.intake.trips(batch_df, batch, "bikeid", "starttime") as trips_df:
            new_starts_df = self.starts.add_new(
                trips_df.dropna(subset=["bikeid", "starttime"]), batch
            )
        single_trip_sessions_df = new_starts_df.selectExpr(
            "bikeid",
            "starttime AS first_start",
            "starttime AS last_start",
            "1L AS trip_count",
        )
        self.sessions.upsert(single_trip_sessions_df, batch)


class _LineDeduplicator:
    """Returns a batch's valid trips, excluding lines already delivered in an earlier batch."""

    def __init__(self, database: Database, name: str, columns: list[str]):
        self.columns = columns
        self.intake = BatchValidator(database, f"{name}_rejects")
        columns_ddl = ", ".join(f"{column} {TRIP_TYPES[column]}" for column in columns)
        schema = (
            f"file_path string, line_no bigint, staged_at timestamp_ntz, {columns_ddl}"
        )
        self.seen = DeduplicatedTable(
            database, f"{name}_lines", schema, LINE_KEY, partition_by_hash("file_path")
        )

    def take(self, lines_df: DataFrame, batch: int) -> DataFrame:
        with self.intake.trips(lines_df, batch, *self.columns) as trips_df:
            earliest_df = trips_df.groupBy(*LINE_KEY, *self.columns).agg(
                F.min("staged_at").alias("staged_at")
            )
            return self.seen.add_new(earliest_df, batch)


def _merge_sessions_sql(gap_minutes: int) -> str:
    """Build the session merge query. Sessions that start in the same gap-sized time bucket always merge,
    so they are pre-aggregated. Each bike's window then has at most one row per bucket, even for skewed keys.
    """
    return f"""
        WITH slots AS (
            SELECT bikeid, min(first_start) AS first_start, max(last_start) AS last_start,
                sum(trip_count) AS trip_count
            FROM {{rows}}
            GROUP BY bikeid, CAST(first_start AS DATE),
                (60 * hour(first_start) + minute(first_start)) DIV {gap_minutes}
        ), marked AS (
            SELECT *, first_start > INTERVAL {gap_minutes} MINUTE + max(last_start) OVER (
                PARTITION BY bikeid ORDER BY first_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
            FROM slots
        ), numbered AS (
            SELECT *, count_if(after_gap) OVER (PARTITION BY bikeid ORDER BY first_start) AS gaps
            FROM marked
        )
        SELECT bikeid, min(first_start) AS first_start, max(last_start) AS last_start,
            sum(trip_count) AS trip_count
        FROM numbered GROUP BY bikeid, gaps"""
