"""Pipes: continuous loads that append staged files to a table as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.sources.formats import deserialize_format, serialize_format
from dockhouse.sources.loader import Loader
from dockhouse.sources.stages import Stage
from dockhouse.storage import Folder
from dockhouse.streaming.job import StreamJob
from dockhouse.tables.database import Database
from dockhouse.tables.tracked import get_mutable_table

_NOTIFICATION_FILES_PER_BATCH = 1000
_PIPE_SUMMARY_SCHEMA = """pipe_name string, stage_name string, target_table string, file_format string,
    loaded_files bigint, pending_files bigint, row_count bigint"""


class Pipe(StreamJob):
    """Runs a loader on a stream of file notifications, each containing a ``file_path``.

    Notifications come from the storage event queue, or from ``Stage.arrivals`` if there is no queue.
    They may be late, duplicated or lost. Files are deduplicated against the load history, so each is
    loaded once across notifications, refreshes, restarts, compactions and truncations of the target.
    Pipes on different stages can write to the same table.
    """

    def __init__(self, name: str, loader: Loader):
        super().__init__(loader.target.database, name)
        self.loader = loader

    @classmethod
    def create(cls, name: str, loader: Loader) -> Pipe:
        """Create or replace a pipe definition in the database. The loader's ``then`` is not persisted."""
        definition = {
            "target": loader.target.name,
            "stage": loader.stage.definition(),
            "format": serialize_format(loader.file_format),
            "options": {
                name: getattr(loader, name)
                for name in ("select", "on_error", "files_per_commit")
            },
        }
        loader.target.database.define("pipe", name, definition)
        return cls(name, loader)

    @classmethod
    def named(cls, database: Database, name: str) -> Pipe:
        definition = database.definition("pipe", name)
        target = get_mutable_table(database, definition["target"])
        stage = Stage(database.spark, **definition["stage"])
        return cls(
            name,
            Loader(
                target,
                stage,
                deserialize_format(**definition["format"]),
                **definition["options"],
            ),
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        self.loader.load_files(batch_df, loaded_by="notice")

    def refresh(self) -> int:
        """Load any staged files that notifications missed and return the number of files loaded."""
        return self.loader.load(loaded_by="refresh")

    def read(self) -> DataFrame:
        return self.loader.target.read()

    def status(self) -> DataFrame:
        """Return each staged file's staging time, status ('loaded' or 'pending') and loaded row count."""
        staged_df = self.loader.stage.list_with_staging_times()
        return staged_df.join(self._loaded(), "file_path", "left").selectExpr(
            "file_path",
            "staged_at",
            "IF(rows IS NULL, 'pending', 'loaded') AS status",
            "coalesce(rows, 0) AS row_count",
        )

    def summary(self) -> DataFrame:
        """Return the pipe's definition and progress as one row. Includes loaded files no longer in the stage."""
        stage = self.loader.stage
        return (
            stage.list()
            .join(self._loaded(), "file_path", "full")
            .agg(
                F.lit(self.name).alias("pipe_name"),
                F.lit(stage.name or stage.folder.path).alias("stage_name"),
                F.lit(self.loader.target.name).alias("target_table"),
                F.lit(
                    type(self.loader.file_format)
                    .__name__.removesuffix("Format")
                    .upper()
                ).alias("file_format"),
                F.expr("count(rows) AS loaded_files"),
                F.expr("count_if(rows IS NULL) AS pending_files"),
                F.expr("coalesce(sum(rows), 0) AS row_count"),
            )
        )

    def _loaded(self) -> DataFrame:
        return (
            self.loader.loaded_files()
            .groupBy("file_path")
            .agg(F.sum("row_count").alias("rows"))
        )


def list_pipes(database: Database) -> DataFrame:
    """Return the ``summary`` of every pipe defined in the database."""
    summaries = [
        Pipe.named(database, name).summary() for name in database.defined("pipe")
    ]
    return (
        reduce(DataFrame.union, summaries)
        if summaries
        else database.spark.createDataFrame([], _PIPE_SUMMARY_SCHEMA)
    )


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Stream storage notifications from a directory of JSON lines, each containing a ``file_path``.

    The stage itself is never listed. Old notifications can be deleted, and a refresh loads any missed files.
    """
    reader = spark.readStream.schema("file_path string").option(
        "maxFilesPerTrigger", _NOTIFICATION_FILES_PER_BATCH
    )
    return reader.json(Folder(spark, path).pattern)
