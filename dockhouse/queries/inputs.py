"""Parquet input tables for the predefined queries, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.analytics.weather import HOME_CITY_ID, observations
from dockhouse.functions.clock import timestamp_literal
from dockhouse.functions.documents import may_contain
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.schemas import STATEMENT_SCHEMA, TRIP_SCHEMA
from dockhouse.sources.stages import Stage
from dockhouse.storage import escape_glob
from dockhouse.tables.database import Database

# Line tables represent raw files: one row per line, with its file path, line number and staging time.
_LINE_SCHEMA = "file_path string, line_no bigint, line string, staged_at timestamp_ntz"

TABLE_SCHEMAS = {
    # Loaded trips. There is no primary key, and all columns are nullable.
    "trips": TRIP_SCHEMA,
    # Trip CSV files for the bulk load.
    "trip_lines": _LINE_SCHEMA,
    # Streaming trip CSV files, including duplicate deliveries. ``notified_at`` is the time of the storage
    # event notification, or null if the notification was lost.
    "feed_lines": f"{_LINE_SCHEMA}, notified_at timestamp_ntz",
    # JSON files with weather observations for multiple cities.
    "weather_lines": _LINE_SCHEMA,
    # CSV files of order lines, partitioned into directories by day.
    "ext_order_lines": _LINE_SCHEMA,
    # Manually uploaded CSV files with seven text fields.
    "upload_lines": _LINE_SCHEMA,
    # Manually uploaded JSON files, stored as binary because not all of them are UTF-8.
    "category_lines": "file_path string, line_no bigint, line binary, staged_at timestamp_ntz",
    # The commit log of some tracked trip tables, and the rows that its statements inserted and deleted.
    "table_statements": STATEMENT_SCHEMA,
    "trip_changes": f"row_id bigint, version bigint, change_type string, {TRIP_SCHEMA}",
    # Input values for ``GuardedInsert``.
    "proc_calls": "call_id bigint, called_at timestamp_ntz, float_param double",
}

_MICRO_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with the micro-batch size scaled to the cluster's parallelism."""
    batch_bytes = _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a single-file table unless its path is a glob pattern.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}}}.parquet")


def read_deduplicated_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed lines, dropping duplicates from redelivered files."""
    return read_table(spark, data_dir, "feed_lines").drop("notified_at").distinct()


def read_trip_city_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather lines that may match the trips' city, prefiltering without parsing the JSON."""
    return read_table(spark, data_dir, "weather_lines").filter(
        may_contain("line", HOME_CITY_ID)
    )


def read_trips_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the trips and the weather observations for their city."""
    weather_lines_df = read_table(spark, data_dir, "weather_lines")
    return read_table(spark, data_dir, "trips"), observations(
        weather_lines_df, HOME_CITY_ID
    )


def create_database_with_stage(lines_df: DataFrame) -> tuple[Database, Stage]:
    """Create a scratch database with a stage containing the files in ``lines_df``."""
    database = Database.scratch(lines_df.sparkSession)
    stage = Stage.create(database, "landing")
    stage.put(lines_df)
    return database, stage


def split_by_staging_time(
    lines_df: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those from files first staged at or before ``cutoff`` and those from all other files."""
    early_df = lines_df.filter(F.col("staged_at") <= F.expr(timestamp_literal(cutoff)))
    files_df = broadcast_if_small(early_df.select("file_path").distinct())
    return lines_df.join(files_df, "file_path", "left_semi"), lines_df.join(
        files_df, "file_path", "left_anti"
    )
