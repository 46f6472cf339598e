"""Bulk loads of staged trip and weather files, and exports back to a stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.analytics.weather import OBSERVATION_FIELDS, observations, utc_time
from dockhouse.functions.documents import object_members, value_at
from dockhouse.operators.duplicate_files import find_duplicate_files
from dockhouse.plans import warehouse
from dockhouse.plans.inventory import inventory
from dockhouse.queries.inputs import (
    read_table,
    split_by_staging_time,
    create_database_with_stage,
)
from dockhouse.schemas import TRIP_SCHEMA, TRIP_COLUMNS, TRIP_WITH_LINEAGE_SCHEMA
from dockhouse.sources.formats import CsvFormat, JsonFormat
from dockhouse.sources.loader import Loader, OnError
from dockhouse.sources.stages import Stage
from dockhouse.sources.unload import read_unloaded_csv, unload_csv, unload_json
from dockhouse.tables.database import Database
from dockhouse.tables.tracked import Journal

FIRST_LOAD_AT = "2014-06-01 00:00:00"
TOLERANT_CSV = CsvFormat(null_words=("n/a", "unknown"), trailing_delimiter=True)


def setup_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the warehouse, rerun the idempotent loads, and count files, rows and rejects.

    The second run simulates a restart. Blank lines are excluded from all counts.
    """
    database, stage = _stage_trips_and_weather(spark, data_dir)
    warehouse.load_all(database, stage, replace=True)
    return warehouse.load_all(database, stage)


def files_to_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from staged files to mean trip minutes per rider age."""
    return warehouse.age_report(*_stage_trips_and_weather(spark, data_dir))


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables, views and pipes of a loaded warehouse, with each table's row count and retention.

    ``trips`` retains 30 days of history. Views are not evaluated, so they have no row count.
    """
    database, stage = _stage_trips_and_weather(spark, data_dir)
    Journal(database).create_table(
        "trips", TRIP_SCHEMA, warehouse.TRIP_MONTH
    ).set_retention(30)
    warehouse.trip_pipe(database, Stage.create(database, "incoming"))
    warehouse.load_all(database, stage)
    warehouse.define_views(database)
    return inventory(database)


def load_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips and weather, and count quarantined records by reason and column."""
    database, stage = _stage_trips_and_weather(spark, data_dir)
    warehouse.load_all(database, stage)
    return warehouse.reject_summary(database)


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged trip and weather files with their sizes and staging times.

    Files are not opened, so the uncompressed size is null for compressed files.
    """
    _, stage = _stage_trips_and_weather(spark, data_dir)
    files_df = stage.list_with_staging_times().withColumn(
        "compressed", F.col("file_path").endswith(".gz")
    )
    return files_df.selectExpr(
        "substring_index(file_path, '/', 1) AS dataset",
        "substr(file_path, instr(file_path, '/') + 1) AS file_path",
        "compressed",
        "staged_at",
        "IF(compressed, NULL, stored_bytes) AS plain_bytes",
        "stored_bytes",
    )


def stage_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip files that duplicate an earlier file under a new name and would load the same data twice."""
    return find_duplicate_files(read_table(spark, data_dir, "trip_lines"))


def trips_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips from all staged CSV files, uncompressed or gzip, into the typed table.

    A valid record has exactly 16 fields, each empty or castable to its column type. Implausible values and
    duplicates are still loaded; invalid records are quarantined in full.
    """
    loader = warehouse.trip_loader(
        *create_database_with_stage(read_table(spark, data_dir, "trip_lines"))
    )
    loader.load()
    return loader.target.read()


def trips_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the trip load and list every record that would be rejected.

    ``reason`` is 'field_count' or 'bad_value', and ``bad_column`` is the first column with an invalid value.
    """
    loader = warehouse.trip_loader(
        *create_database_with_stage(read_table(spark, data_dir, "trip_lines"))
    )
    return loader.validate().toDF("file_path", "record_text", "reason", "bad_column")


def trips_load_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files, skipping any file with an invalid record, and report each file's status.

    Failed files are not marked as loaded, so the next load retries them.
    """
    database, stage = create_database_with_stage(
        read_table(spark, data_dir, "trip_lines")
    )
    loader = Loader(
        database.create_table("trips", TRIP_WITH_LINEAGE_SCHEMA),
        stage,
        on_error=OnError.SKIP_FILE,
    )
    loader.load()
    return _load_history_with_target_stats(loader).selectExpr(
        "file_path",
        "status",
        "record_count",
        "rejected_count AS bad_count",
        "row_count",
    )


def trips_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads as files are staged, and show which run loaded each file.

    Run 1 loads the files staged by ``FIRST_LOAD_AT``, run 2 loads the rest, and run 3 is a no-op.
    """
    early_df, late_df = split_by_staging_time(
        read_table(spark, data_dir, "trip_lines"), FIRST_LOAD_AT
    )
    database, stage = create_database_with_stage(early_df)
    loader = Loader(database.create_table("trips", TRIP_WITH_LINEAGE_SCHEMA), stage)
    loader.load(loaded_by="1")
    stage.put(late_df)
    loader.load(loaded_by="2")
    loader.load(loaded_by="3")
    return _load_history_with_target_stats(loader).selectExpr(
        "file_path",
        "CAST(loaded_by AS BIGINT) AS load_run",
        "row_count",
        "duration_sum",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files, replay quarantined records with ``TOLERANT_CSV``, and show each record's status.

    'recovered' records include the loaded trip columns; 'rejected' records remain in quarantine. The
    second replay recovers no additional records.
    """
    database, stage = create_database_with_stage(
        read_table(spark, data_dir, "trip_lines")
    )
    loader = Loader(
        database.create_table(
            "trips", f"{TRIP_SCHEMA}, file_path string, record_text string"
        ),
        stage,
    )
    loader.load()
    loader.replay(TOLERANT_CSV)
    loader.replay(TOLERANT_CSV)
    replayed_df = loader.target.read().filter("record_text IS NOT NULL")
    recovered_df = replayed_df.selectExpr(
        "file_path", "record_text", "'recovered' AS status", *TRIP_COLUMNS
    )
    rejected_df = loader.rejects.read().selectExpr(
        "file_path", "record_text", "'rejected' AS status"
    )
    return recovered_df.unionByName(rejected_df, allowMissingColumns=True)


def weather_load_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full weather documents, each with its US/Eastern timestamp.

    Documents with a missing or unparseable time are kept with a null timestamp.
    """
    loader = warehouse.weather_loader(
        *create_database_with_stage(read_table(spark, data_dir, "weather_lines"))
    )
    loader.load()
    return loader.target.read().selectExpr(
        "coalesce(source_text, to_json(v)) AS v",
        "t",
        f"{value_at('v', *OBSERVATION_FIELDS['city_id'])} AS city_id",
        f"{utc_time('v')} AS utc_time",
    )


def trips_unload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trips as gzip CSV and read them back."""
    stage = Stage.create(Database.scratch(spark), "exports")
    unload_csv(read_table(spark, data_dir, "trips"), stage, "trips")
    return read_unloaded_csv(stage, "trips", TRIP_SCHEMA)


def weather_unload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five fields of each observation as gzip JSON lines and read them back.

    ``key_count`` shows that null fields were written rather than omitted.
    """
    observations_df = observations(read_table(spark, data_dir, "weather_lines"))
    export_df = observations_df.select(
        "city_id", "observation_time", "temp_avg", "weather_desc", "wind_dir"
    )
    stage = Stage.create(Database.scratch(spark), "exports")
    unload_json(export_df, stage, "weather")
    return (
        JsonFormat()
        .documents(stage.read("weather"))
        .select(
            *(
                F.variant_get(
                    "document", f"$.{field.name}", field.dataType.simpleString()
                ).alias(field.name)
                for field in export_df.schema
            ),
            F.expr(f"CAST(size({object_members('document')}) AS BIGINT) AS key_count"),
        )
    )


def _stage_trips_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[Database, Stage]:
    database = Database.scratch(spark)
    stage = Stage.create(database, "landing")
    stage.put(read_table(spark, data_dir, "trip_lines"), "trips")
    stage.put(read_table(spark, data_dir, "weather_lines"), "weather")
    return database, stage


def _load_history_with_target_stats(loader: Loader) -> DataFrame:
    """Join the load history to the target table's actual row count and total trip duration per file."""
    target_stats_df = (
        loader.target.read()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("row_count"), F.sum("tripduration").alias("duration_sum")
        )
    )
    load_history_df = loader.history.read().drop("row_count")
    return load_history_df.join(target_stats_df, "file_path", "left").fillna(
        0, "row_count"
    )
