"""Build the bike-share warehouse from staged files: tables, views and the rider age report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.analytics import ridership
from dockhouse.analytics.weather import HOME_CITY_ID, local_time, observation_fields
from dockhouse.schemas import TRIP_SCHEMA, TRIP_WITH_LINEAGE_SCHEMA, WEATHER_SCHEMA
from dockhouse.sources.formats import JsonFormat
from dockhouse.sources.loader import Loader
from dockhouse.sources.stages import Stage
from dockhouse.streaming.pipes import Pipe
from dockhouse.streaming.tasks import IncrementalTask
from dockhouse.tables.database import Database
from dockhouse.tables.table import Table, partition_by_month
from dockhouse.tables.tracked import Journal, TrackedTable, is_history_enabled

# Partition trips by month, since deletes, corrections and purges target a date range.
TRIP_MONTH = partition_by_month("starttime")

_WEATHER_FROM_DOCUMENT = {
    "v": "document",
    "t": local_time("document"),
    "source_text": "source_text",
}
_OBSERVATION_EXPRS = ["t AS observation_time", *observation_fields("v")]


def trip_table(database: Database) -> Table | TrackedTable:
    """Get or create the ``trips`` table, returning a tracked table if history is enabled."""
    if is_history_enabled(database, "trips"):
        return Journal(database).table("trips")
    return database.create_table("trips", TRIP_SCHEMA, split_by=TRIP_MONTH)


def trip_loader(database: Database, stage: Stage) -> Loader:
    """Return a loader that maps CSV fields to the columns of ``trips`` by position."""
    return Loader(trip_table(database), stage)


def weather_loader(database: Database, stage: Stage) -> Loader:
    """Create ``weather`` if needed and return a loader that stores full JSON documents with their local time."""
    table = database.create_table("weather", WEATHER_SCHEMA)
    return Loader(
        table,
        stage,
        JsonFormat(),
        _WEATHER_FROM_DOCUMENT,
        then=lambda: update_observations(database),
    )


def insert_weather(database: Database, lines_df: DataFrame) -> None:
    """Append documents to ``weather`` from a DataFrame of JSON lines instead of from staged files."""
    table = database.create_table("weather", WEATHER_SCHEMA)
    documents_df = (
        JsonFormat().documents(lines_df).selectExpr(*_WEATHER_FROM_DOCUMENT.values())
    )
    table.append(documents_df.withColumn("load_id", F.lit(table.last_batch() + 1)))
    update_observations(database)


def piped_trips(database: Database) -> Table:
    """Get or create the trip pipe's target table."""
    return database.create_table("piped_trips", TRIP_WITH_LINEAGE_SCHEMA)


def trip_pipe(database: Database, stage: Stage) -> Pipe:
    """Return the pipe that appends incoming CSV files to ``piped_trips``."""
    return Pipe.create("trip_pipe", Loader(piped_trips(database), stage))


def load_all(
    database: Database,
    stage: Stage,
    *,
    replace: bool = False,
    trip_folder: str = "trips",
    weather_folder: str = "weather",
) -> DataFrame:
    """Create the trip and weather tables, load new staged files, and return a summary per table.

    Rerun to resume an interrupted load or pick up new files. ``replace`` drops everything in the database first.
    """
    if replace:
        database.drop_all()
    trips = trip_loader(database, stage)
    weather = weather_loader(database, stage)
    trips.load(trip_folder)
    weather.load(weather_folder)
    return _summarize_load(trips).union(_summarize_load(weather))


def define_views(database: Database, city_id: int = HOME_CITY_ID) -> None:
    """Define ``observations`` (all documents as typed columns) and ``trip_weather`` (trips with one city's weather).

    The join reads a typed table containing only that city, updated on every weather load. This gives Spark an
    accurate size estimate regardless of other cities: the table is broadcast while it is small, and beyond that
    adaptive query execution splits skewed hours. The view resolves ``trips`` by name at query time.
    """
    weather = database.create_table("weather", WEATHER_SCHEMA)
    database.create_view(
        "observations",
        f"SELECT {', '.join(_OBSERVATION_EXPRS)} FROM {weather.qualified}",
    )
    database.define("view_city", _city_table_name(city_id), {"city_id": city_id})
    update_observations(database)
    relations = database.qualified("trips"), database.qualified(
        _city_table_name(city_id)
    )
    database.create_view("trip_weather", ridership.trip_weather_query(*relations))


def update_observations(database: Database) -> None:
    """Append newly loaded weather to the typed table of each city registered by ``define_views``."""
    for name in database.defined("view_city"):
        _observation_task(
            database, name, **database.definition("view_city", name)
        ).run()


def age_report(
    database: Database, stage: Stage, city_id: int = HOME_CITY_ID
) -> DataFrame:
    """Load new files, define the views, and summarize ``trip_weather`` by rider age."""
    load_all(database, stage)
    define_views(database, city_id)
    return ridership.minutes_by_age(
        database.read("trips"), database.read(_city_table_name(city_id))
    )


def reject_summary(database: Database) -> DataFrame:
    """Count quarantined records and their source files by table, reject reason and column."""
    trip_rejects_df, weather_rejects_df = (
        database.read(f"{name}_rejects").withColumn("table_name", F.lit(name))
        for name in ("trips", "weather")
    )
    grouped_rejects = trip_rejects_df.union(weather_rejects_df).groupBy(
        "table_name", "reject_reason", "reject_column"
    )
    return grouped_rejects.agg(
        F.count("*").alias("record_count"),
        F.count_distinct("file_path").alias("file_count"),
    )


def _city_table_name(city_id: int) -> str:
    return f"city_{city_id:d}_observations"


def _observation_task(database: Database, name: str, city_id: int) -> IncrementalTask:
    def to_observations(documents_df: DataFrame) -> DataFrame:
        return (
            documents_df.selectExpr(*_OBSERVATION_EXPRS)
            .filter(F.col("city_id") == city_id)
            .hint("rebalance")
        )

    weather = database.table("weather")
    return IncrementalTask(
        weather,
        database.create_table(name, to_observations(weather.read(())).schema),
        to_observations,
    )


def _summarize_load(loader: Loader) -> DataFrame:
    return loader.spark.sql(f"""
        SELECT '{loader.target.name}' AS table_name,
            (SELECT count(DISTINCT file_path) FROM {loader.history.qualified}) AS file_count,
            (SELECT count(*) FROM {loader.target.database.qualified(loader.target.name)}) AS row_count,
            (SELECT count(*) FROM {loader.rejects.qualified}) AS rejected_count""")
