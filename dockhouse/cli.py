"""Command-line entry points for a scheduler or an operator. Each can be run again after a stop."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dockhouse.plans import rider_ages, warehouse
from dockhouse.plans.inventory import inventory as list_all
from dockhouse.queries.index import get_queries_by_name
from dockhouse.sources.stages import Stage
from dockhouse.streaming.pipes import read_notifications
from dockhouse.tables.database import Database
from dockhouse.tables.table import TARGET_FILE_BYTES
from dockhouse.tables.tracked import get_mutable_table

_MAX_DISPLAY_ROWS = 200


def setup(database: Database, options: argparse.Namespace) -> None:
    """Create the trip and weather tables and load the staged files that they lack."""
    stage = Stage(database.spark, options.stage)
    warehouse.load_all(database, stage, replace=options.replace).show()


def age_report(database: Database, options: argparse.Namespace) -> None:
    """Load what is new, then store and show the mean trip minutes per rider age."""
    report = warehouse.age_report(database, Stage(database.spark, options.stage))
    table = database.create_table("minutes_by_age", report.schema)
    table.replace(report)
    table.read().orderBy("total", ascending=False).show(_MAX_DISPLAY_ROWS)


def pipe(database: Database, options: argparse.Namespace) -> None:
    """Append the trip files of a stage to piped_trips as they arrive, or as their notices do."""
    stage = Stage(database.spark, options.stage)
    notices = (
        read_notifications(database.spark, options.notices)
        if options.notices
        else stage.arrivals()
    )
    warehouse.trip_pipe(database, stage).start(
        notices, options.every
    ).awaitTermination()


def pipe_refresh(database: Database, options: argparse.Namespace) -> None:
    """Load the staged files whose notice the pipe never got."""
    print(
        warehouse.trip_pipe(database, Stage(database.spark, options.stage)).refresh(),
        "files loaded",
    )


def compact(database: Database, options: argparse.Namespace) -> None:
    """Merge the small files of a table, by default the pipe's."""
    table = (
        get_mutable_table(database, options.table)
        if options.table
        else warehouse.piped_trips(database)
    )
    print(table.compact(options.file_bytes), "files merged")


def inventory(database: Database, options: argparse.Namespace) -> None:
    """List the tables, views, external tables and pipes."""
    list_all(database, options.count_views).orderBy("table_name").show(
        _MAX_DISPLAY_ROWS
    )


def pipe_status(database: Database, options: argparse.Namespace) -> None:
    """Count the staged files that the pipe has loaded and those that are pending."""
    files = warehouse.trip_pipe(database, Stage(database.spark, options.stage)).status()
    files.groupBy("status").agg(
        F.count("*").alias("files"),
        F.sum("row_count").alias("rows"),
        F.min("staged_at").alias("oldest"),
    ).show()


def subset(database: Database, options: argparse.Namespace) -> None:
    """Copy the trips of a period into trip_subset."""
    if not database.exists("trips"):
        # Without a metastore, declaring the table finds it again.
        warehouse.trip_table(database)
    rider_ages.write_subset(
        database, database.read("trips"), options.first, options.last
    )


def subset_task(database: Database, options: argparse.Namespace) -> None:
    """Append duration and rider age of every trip in trip_subset, once."""
    rider_ages.subset_task(database).run(options.run_no)


def feed_task(database: Database, options: argparse.Namespace) -> None:
    """Append duration and rider age of the trips that the pipe has loaded since the last run."""
    rider_ages.feed_task(database).run()


def query(database: Database, options: argparse.Namespace) -> None:
    """Run a ready-made query, store its result as a table of the same name and show the first rows."""
    result = get_queries_by_name()[options.name](database.spark, options.data_dir)
    database.store(options.name, result).read().show()


def unused_folders(database: Database, options: argparse.Namespace) -> None:
    """List the folders that rewrites and stopped jobs have left. Run it while no other job does."""
    for folder in database.unused_folders():
        print(folder)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dockhouse").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("dockhouse")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    options.job(Database(spark, options.database, options.location), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, with_stage: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        added.set_defaults(job=job)
        added.add_argument(
            "--database", required=True, help="name of the database in the catalog"
        )
        added.add_argument("--location", required=True, help="folder of the database")
        if with_stage:
            added.add_argument(
                "--stage", required=True, help="folder of the staged files"
            )
        return added

    command(setup, with_stage=True).add_argument(
        "--replace", action="store_true", help="start afresh"
    )
    command(age_report, with_stage=True)
    piping = command(pipe, with_stage=True)
    piping.add_argument("--every", help="keep running, for example '1 minute'")
    piping.add_argument(
        "--notices", help="folder of JSON lines that each name a new file_path"
    )
    command(pipe_refresh, with_stage=True)
    merging = command(compact)
    merging.add_argument("--table", help="name of the table")
    merging.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of the merged files",
    )
    command(inventory).add_argument(
        "--count-views", action="store_true", help="run views to count their rows"
    )
    command(pipe_status, with_stage=True)
    period = command(subset)
    period.add_argument("--first", required=True, help="earliest start time")
    period.add_argument("--last", required=True, help="latest start time")
    command(subset_task).add_argument(
        "--run-no", type=int, help="makes a retry of this run harmless"
    )
    command(feed_task)
    ready_made = command(query)
    ready_made.add_argument(
        "name",
        choices=get_queries_by_name(),
        metavar="name",
        help="one of: %(choices)s",
    )
    ready_made.add_argument("data_dir", help="folder of the input tables")
    command(unused_folders)
    return parser
