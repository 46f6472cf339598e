"""Data warehousing on plain Spark: staged file loading, JSON queries, time travel and incremental feeds."""

from dockhouse.sources.external import ExternalColumn, ExternalTable
from dockhouse.sources.formats import CsvFormat, ExportFormat, JsonFormat
from dockhouse.sources.loader import Loader, OnError
from dockhouse.sources.stages import Stage
from dockhouse.streaming.pipes import Pipe
from dockhouse.streaming.tasks import IncrementalTask, Task
from dockhouse.tables.database import Database
from dockhouse.tables.table import Table
from dockhouse.tables.tracked import Journal

__all__ = [
    "CsvFormat",
    "Database",
    "ExportFormat",
    "ExternalColumn",
    "ExternalTable",
    "IncrementalTask",
    "Journal",
    "JsonFormat",
    "Loader",
    "OnError",
    "Pipe",
    "Stage",
    "Table",
    "Task",
]
