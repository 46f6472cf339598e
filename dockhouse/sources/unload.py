"""Export DataFrames to a stage as gzipped CSV or JSON Lines that can be read back losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockhouse.sources.formats import EXPORT_OPTIONS
from dockhouse.sources.stages import Stage


def unload_csv(df: DataFrame, stage: Stage, folder: str) -> None:
    """Write headerless gzipped CSV to a new folder in the stage. Empty strings become null.

    Use a ``Loader`` with ``ExportFormat`` to load the output.
    """
    writer = df.write.options(**EXPORT_OPTIONS, compression="gzip")
    writer.csv((stage.folder / folder).path)


def read_unloaded_csv(stage: Stage, folder: str, schema: str | StructType) -> DataFrame:
    """Read the output of ``unload_csv``, including multiline values."""
    reader = stage.spark.read.schema(schema).options(
        **EXPORT_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv((stage.folder / folder).pattern)


def unload_json(df: DataFrame, stage: Stage, folder: str) -> None:
    """Write one JSON object per row to a new folder in the stage, including null fields."""
    writer = df.write.options(
        compression="gzip",
        ignoreNullFields=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.json((stage.folder / folder).path)
