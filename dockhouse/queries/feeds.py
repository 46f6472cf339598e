"""Queries that run pipes and streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.functions.clock import timestamp_literal
from dockhouse.operators.history import StatementLog
from dockhouse.plans.rider_ages import feed_task
from dockhouse.plans.warehouse import piped_trips, trip_pipe
from dockhouse.queries.inputs import (
    read_deduplicated_feed_lines,
    read_table,
    split_by_staging_time,
    create_database_with_stage,
    stream_table,
)
from dockhouse.schemas import TRIP_SCHEMA, TRIP_COLUMNS
from dockhouse.sources.loader import Loader
from dockhouse.sources.stages import Stage
from dockhouse.streaming.intake import LINE_KEY
from dockhouse.streaming.job import StreamJob
from dockhouse.streaming.pipes import Pipe, list_pipes
from dockhouse.streaming.replica import Replica
from dockhouse.streaming.trip_feed import (
    ArrivalDelays,
    BikeSessions,
    DistinctTrips,
    HourlyDepartures,
)
from dockhouse.streaming.weather_feed import LatestCityWeather, TripWeatherJoin
from dockhouse.tables.database import Database

# Cutoff time at which a pipe is paused or inspected.
PAUSE_AT = "2014-06-01 00:00:00"


def pipe_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each trip file to a typed table when its notification arrives.

    Files with no notification stay in the stage, and files with duplicate notifications are loaded once.
    """
    pipe = trip_pipe(
        *create_database_with_stage(read_deduplicated_feed_lines(spark, data_dir))
    )
    return _catch_up_and_read(pipe, _read_notifications(spark, data_dir)).select(
        "file_path", *TRIP_COLUMNS
    )


def pipe_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill files whose notification was lost, and show how each file was loaded.

    The second refresh is a no-op.
    """
    pipe = trip_pipe(
        *create_database_with_stage(read_deduplicated_feed_lines(spark, data_dir))
    )
    pipe.catch_up(_read_notifications(spark, data_dir))
    pipe.refresh()
    pipe.refresh()
    row_counts_df = pipe.read().groupBy("file_path").count()
    return (
        pipe.loader.history.read()
        .join(row_counts_df, "file_path", "left")
        .selectExpr(
            "file_path",
            "loaded_by",
            "coalesce(count, 0) AS row_count",
            "rejected_count",
        )
    )


def pipe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each file staged by ``PAUSE_AT`` is loaded or pending."""
    staged_df, _ = split_by_staging_time(
        read_deduplicated_feed_lines(spark, data_dir), PAUSE_AT
    )
    pipe = trip_pipe(*create_database_with_stage(staged_df))
    pipe.catch_up(
        _read_notifications(spark, data_dir).filter(
            F.col("notified_at") <= F.expr(timestamp_literal(PAUSE_AT))
        )
    )
    return pipe.status()


def pipe_truncate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a pipe's target table and resume the pipe without reloading earlier files.

    The result contains only trips from files staged after ``PAUSE_AT``.
    """
    early_df, late_df = split_by_staging_time(
        read_deduplicated_feed_lines(spark, data_dir), PAUSE_AT
    )
    database, stage = create_database_with_stage(early_df)
    trip_pipe(database, stage).catch_up(stage.upload_notices())
    database.table("piped_trips").truncate()
    stage.put(late_df)
    return _catch_up_and_read(
        trip_pipe(database, stage), stage.upload_notices()
    ).select("file_path", *TRIP_COLUMNS)


def pipe_target_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files staged by ``PAUSE_AT`` in a few batches, compact the target table, and resume the pipe.

    Return row and data file statistics for each phase. Compaction leaves the rows unchanged.
    """
    early_df, late_df = split_by_staging_time(
        read_deduplicated_feed_lines(spark, data_dir), PAUSE_AT
    )
    database, stage = create_database_with_stage(early_df)
    pipe = trip_pipe(database, stage)
    table = piped_trips(database)

    def get_table_stats(phase: str) -> DataFrame:
        file_stats = table.file_sizes().values()
        return table.read().agg(
            F.lit(phase).alias("phase"),
            F.count("*").alias("row_count"),
            F.sum("tripduration").alias("duration_sum"),
            F.lit(sum(file_count for file_count, _ in file_stats))
            .cast("bigint")
            .alias("data_files"),
            F.lit(sum(size_bytes for _, size_bytes in file_stats))
            .cast("bigint")
            .alias("stored_bytes"),
        )

    pipe.catch_up(stage.arrivals(files_per_batch=stage.list().count() // 3 + 1))
    loaded_stats_df = get_table_stats("loaded")
    table.compact()
    compacted_stats_df = get_table_stats("compacted")
    stage.put(late_df)
    pipe.catch_up(stage.arrivals())
    return loaded_stats_df.union(compacted_stats_df).union(get_table_stats("resumed"))


def pipe_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List two persisted pipes that share a target table, after streaming one and again after refreshing the other.

    The refresh simulates a restart by reopening the database and looking up the pipe by name.
    """
    database = Database.scratch(spark)
    sources = {
        "feed": read_deduplicated_feed_lines(spark, data_dir),
        "backfill": read_table(spark, data_dir, "trip_lines"),
    }
    for name, lines_df in sources.items():
        stage = Stage.create(database, f"{name}_stage")
        stage.put(lines_df)
        Pipe.create(f"{name}_pipe", Loader(piped_trips(database), stage))
    Pipe.named(database, "feed_pipe").catch_up(_read_notifications(spark, data_dir))
    streamed_df = list_pipes(database).selectExpr("'streamed' AS phase", "*")

    reopened_database = Database(spark, database.name, database.folder.path)
    Pipe.named(reopened_database, "backfill_pipe").refresh()
    return streamed_df.union(
        list_pipes(reopened_database).selectExpr("'refreshed'", "*")
    )


def task_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain a pipe and a task, so that each run transforms only the newly loaded trips."""
    early_df, late_df = split_by_staging_time(
        read_deduplicated_feed_lines(spark, data_dir), PAUSE_AT
    )
    database, stage = create_database_with_stage(early_df)
    pipe = trip_pipe(database, stage)
    task = feed_task(database)
    pipe.catch_up(stage.upload_notices())
    task.run()
    stage.put(late_df)
    pipe.catch_up(stage.upload_notices())
    task.run()
    task.run()
    return task.target.read()


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip feed and store the result.

    Trips are compared on all typed columns, so a corrected trip is kept alongside the original
    version.
    """
    job = DistinctTrips(Database.scratch(spark))
    return _catch_up_and_read(job, stream_table(spark, data_dir, "feed_lines"))


def stream_station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain departure counts per station and hour."""
    job = HourlyDepartures(Database.scratch(spark))
    return _catch_up_and_read(job, stream_table(spark, data_dir, "feed_lines"))


def stream_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the delay between trip end time and staging time, per arrival date.

    A trip is late if the delay exceeds one day.
    """
    job = ArrivalDelays(Database.scratch(spark))
    return _catch_up_and_read(job, stream_table(spark, data_dir, "feed_lines"))


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming trips by bike.

    A trip that starts at most 30 minutes after the previous trip's start belongs to the same session.
    """
    job = BikeSessions(Database.scratch(spark))
    return _catch_up_and_read(job, stream_table(spark, data_dir, "feed_lines"))


def stream_latest_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest weather observation for each city."""
    job = LatestCityWeather(Database.scratch(spark))
    return _catch_up_and_read(job, stream_table(spark, data_dir, "weather_lines")).drop(
        *LINE_KEY
    )


def stream_trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and weather streams by hour, regardless of arrival order."""
    lines_df = TripWeatherJoin.combined(
        stream_table(spark, data_dir, "feed_lines"),
        stream_table(spark, data_dir, "weather_lines"),
    )
    return _catch_up_and_read(TripWeatherJoin(Database.scratch(spark)), lines_df)


def stream_history_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the tracked tables from their change data capture (CDC) stream."""
    log = StatementLog(read_table(spark, data_dir, "table_statements"))
    replica = Replica(Database.scratch(spark), "trip_replica", log, TRIP_SCHEMA)
    return _catch_up_and_read(replica, stream_table(spark, data_dir, "trip_changes"))


def _read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    notified_df = stream_table(spark, data_dir, "feed_lines").filter(
        "notified_at IS NOT NULL"
    )
    return notified_df.select("file_path", "notified_at")


def _catch_up_and_read(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    job.catch_up(stream_df)
    return job.read()
