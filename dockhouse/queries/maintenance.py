"""Table maintenance queries: inserts, deletes, merges, clones, and recovery from accidental changes."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.analytics import stations
from dockhouse.analytics.trips import longer_than, starts_after
from dockhouse.operators.ordered import sort_with_salt
from dockhouse.plans import rider_ages
from dockhouse.plans.feed_upserts import merge_trips, upsert_station_directory
from dockhouse.plans.guarded_insert import GuardedInsert
from dockhouse.plans.recovery import restore_before
from dockhouse.plans.warehouse import TRIP_MONTH, define_views, insert_weather
from dockhouse.queries.inputs import (
    read_deduplicated_feed_lines,
    read_trip_city_weather_lines,
    read_table,
    split_by_staging_time,
    table_path,
)
from dockhouse.schemas import TRIP_SCHEMA
from dockhouse.sources.loader import Loader
from dockhouse.sources.stages import Stage
from dockhouse.storage import materialize
from dockhouse.streaming.pipes import Pipe
from dockhouse.tables.database import Database
from dockhouse.tables.tracked import Journal

# The accidental delete removes trips that start after this timestamp. Hour 24 means the end of the day.
DELETE_AFTER = "2014-07-25 24:00:00.000"
SUBSET_PERIOD = ("2014-07-28 24:00:00.000", "2014-07-29 24:00:00.000")
RELOAD_AT = "2014-06-01 00:00:00"
COUNTED_TABLES = ["trips", "TRIP_CHANGES", "weather_lines", "proc_calls"]


def trips_subset_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one day of trips into a separate table."""
    trips_df = read_table(spark, data_dir, "trips")
    return rider_ages.write_subset(
        Database.scratch(spark), trips_df, *SUBSET_PERIOD
    ).read()


def task_repeated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the task on the one-day subset three times and return its target sorted by age descending.

    The task is not incremental, so every trip with a birth year is appended three times.
    """
    database = Database.scratch(spark)
    rider_ages.write_subset(
        database, read_table(spark, data_dir, "trips"), *SUBSET_PERIOD
    )
    task = rider_ages.subset_task(database)
    for _ in range(3):
        task.run()
    return sort_with_salt(task.target.read(), F.desc("age"))


def guarded_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert values greater than 4 into a table of decimals and return the status of each call."""
    inserter = GuardedInsert(Database.scratch(spark))
    results_df = inserter.insert(
        read_table(spark, data_dir, "proc_calls"), "float_param"
    )
    return results_df.select("call_id", "status", "num_col1", "error_text")


def row_count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of tables resolved at run time by case-insensitive name."""
    database = Database.scratch(spark)
    for name in COUNTED_TABLES:
        database.link(name, table_path(data_dir, name.lower()))
    return database.row_counts(COUNTED_TABLES).withColumn(
        "row_count", F.col("row_count").cast("double")
    )


def trips_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete recent trips from a stored table and return the remaining rows.

    Trips that start exactly at the cutoff or have a null start time are retained.
    """
    table = Database.scratch(spark).store(
        "trips", read_table(spark, data_dir, "trips"), TRIP_MONTH
    )
    table.delete_where(starts_after(DELETE_AFTER))
    return table.read()


def trips_drop_undrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and undrop the trips table, reporting its readability and totals in each phase."""
    database = Database.scratch(spark)

    def summarize_phase(phase: str) -> DataFrame:
        try:
            trips_df = database.read("trips")
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            return spark.sql(
                "SELECT :phase AS phase, false AS readable", {"phase": phase}
            )
        return trips_df.agg(
            F.lit(phase).alias("phase"),
            F.lit(True).alias("readable"),
            F.count("*").alias("row_count"),
            F.sum("tripduration").alias("duration_sum"),
        )

    database.store("trips", read_table(spark, data_dir, "trips"))
    before_drop_df = materialize(summarize_phase("before_drop"))
    database.drop("trips")
    after_drop_df = summarize_phase("after_drop")
    database.undrop("trips")
    return before_drop_df.unionByName(after_drop_df, allowMissingColumns=True).union(
        summarize_phase("after_undrop")
    )


def trips_clone_diverge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the trips table, delete different trips from the source and the clone, and summarize each."""
    database = Database.scratch(spark)
    source = database.store("source", read_table(spark, data_dir, "trips"), TRIP_MONTH)
    clone = database.clone("source", "clone")
    source.delete_where(starts_after(DELETE_AFTER))
    clone.delete_where(longer_than(1200))
    summaries = (
        table.read().agg(
            F.lit(table.name).alias("table_role"),
            F.count("*").alias("row_count"),
            F.sum("tripduration").alias("duration_sum"),
            F.max("starttime").alias("last_start"),
        )
        for table in (source, clone)
    )
    return reduce(DataFrame.union, summaries)


def trips_delete_look_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete recent trips, then a minute later count rows now and, via time travel, three minutes ago."""
    now = datetime(2014, 8, 15, 12)
    journal = Journal(Database.scratch(spark), clock=lambda: now)
    table = journal.store("trips", read_table(spark, data_dir, "trips"))
    now += timedelta(minutes=10)
    table.delete_where(starts_after(DELETE_AFTER))
    now += timedelta(minutes=1)
    current_count = table.read().agg(F.count("*")).scalar()
    return (
        table.at_offset(180)
        .agg(F.count("*").alias("before_delete"))
        .withColumn("after_delete", current_count)
    )


def trips_retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that the table's 30-day retention overrides the database's 1-day retention during purges.

    Once retention expires, deleted trips are purged from the table. Their old files remain in ``unused_folders``.
    """
    deleted_at = now = datetime(2014, 8, 15, 12)
    journal = Journal(Database.scratch(spark), clock=lambda: now)
    table = journal.store("trips", read_table(spark, data_dir, "trips"), TRIP_MONTH)
    journal.set_retention(1)
    table.set_retention(30)
    table.delete_where(starts_after(DELETE_AFTER))
    summaries = []
    for days in (29, 30):
        now = deleted_at + timedelta(days=days)
        table.purge()
        counts_df = (
            table.history()
            .changes.filter("change_type = 'insert'")
            .agg(
                F.lit(days).cast("bigint").alias("days_after_delete"),
                F.count("*").alias("stored_rows"),
            )
        )
        summaries.append(
            materialize(
                counts_df.withColumn(
                    "live_rows", table.read().agg(F.count("*")).scalar()
                )
            )
        )
    return reduce(DataFrame.union, summaries)


def trips_restore_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an accidental delete, then restore the table to its state just before that statement."""
    journal = Journal(Database.scratch(spark))
    table = journal.store("trips", read_table(spark, data_dir, "trips"))
    delete_statement = table.delete_where(starts_after(DELETE_AFTER))
    restore_before(journal, "trips", delete_statement)
    return journal.database.read("trips")


def trips_load_recover_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a table in each phase: load, delete, time travel, restore, reload and pipe ingestion.

    The restored table retains its load history, so the second load adds only the feed files staged by
    ``RELOAD_AT``, and the pipe ingests only the remaining files.
    """
    now = datetime(2014, 8, 15, 12)
    journal = Journal(Database.scratch(spark), clock=lambda: now)
    stage = Stage.create(journal.database, "landing")
    stage.put(read_table(spark, data_dir, "trip_lines"), "bulk")
    table = journal.create_table("trips", TRIP_SCHEMA, TRIP_MONTH)
    Loader(table, stage).load()
    snapshots = {"loaded": table.read()}

    now += timedelta(minutes=10)
    delete_statement = table.delete_where(starts_after(DELETE_AFTER))
    now += timedelta(minutes=1)
    snapshots |= {"deleted": table.read(), "look_back": table.at_offset(180)}
    restore_before(journal, "trips", delete_statement)
    loader = Loader(journal.table("trips"), stage)
    snapshots["restored"] = loader.target.read()

    early_df, late_df = split_by_staging_time(
        read_deduplicated_feed_lines(spark, data_dir), RELOAD_AT
    )
    stage.put(early_df, "feed")
    loader.load()
    snapshots["reloaded"] = loader.target.read()
    stage.put(late_df, "feed")
    Pipe("trip_pipe", loader).catch_up(stage.upload_notices())
    snapshots["piped"] = loader.target.read()

    agg_exprs = [
        "count(*) AS row_count",
        "sum(tripduration) AS duration_sum",
        "max(starttime) AS last_start",
    ]
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{phase}' AS phase", *agg_exprs)
            for phase, df in snapshots.items()
        ),
    )


def view_after_delete_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the trip-weather view after a load, a delete and a restore of its trips table."""
    database = Database.scratch(spark)
    journal = Journal(database)
    table = journal.store("trips", read_table(spark, data_dir, "trips"))
    insert_weather(database, read_trip_city_weather_lines(spark, data_dir))
    define_views(database)

    def summarize_phase(phase: str) -> DataFrame:
        return database.read("trip_weather").agg(
            F.lit(phase).alias("phase"),
            F.count("*").alias("view_rows"),
            F.count("observation_time").alias("matched_rows"),
        )

    after_load_df = materialize(summarize_phase("loaded"))
    delete_statement = table.delete_where(starts_after(DELETE_AFTER))
    after_delete_df = materialize(summarize_phase("deleted"))
    restore_before(journal, "trips", delete_statement)
    return after_load_df.union(after_delete_df).union(summarize_phase("restored"))


def trips_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new and corrected trips into the trips table.

    The merge key is the bike ID and start time. ``merge_action`` is 'updated', 'inserted' or 'kept'.
    """
    trips_df = read_table(spark, data_dir, "trips").withColumn(
        "merge_action", F.lit("kept")
    )
    target = Database.scratch(spark).store("trips", trips_df, TRIP_MONTH)
    merge_trips(target, read_table(spark, data_dir, "feed_lines"))
    return target.read()


def station_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station directory table from the trips, then upsert stations from the feed."""
    stations_df = stations.build_station_directory(read_table(spark, data_dir, "trips"))
    directory = Database.scratch(spark).store("stations", stations_df)
    upsert_station_directory(directory, read_table(spark, data_dir, "feed_lines"))
    return directory.read()
