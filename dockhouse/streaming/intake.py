"""Parse micro-batches of raw lines and quarantine invalid records.

Input streams have the columns ``file_path``, ``line_no``, ``line`` and ``staged_at``. A line may be
redelivered any number of times, with any ``staged_at``; the first batch that contains it takes precedence.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame

from dockhouse.analytics.weather import flatten
from dockhouse.schemas import REJECT_SCHEMA, TRIP_TYPES
from dockhouse.sources.formats import ACCEPTED_FILTER, CsvFormat, JsonFormat
from dockhouse.streaming.sinks import DeduplicatedTable
from dockhouse.tables.database import Database
from dockhouse.tables.table import partition_by_hash

LINE_KEY = ["file_path", "line_no"]


class BatchValidator:
    """Yields a batch's valid records and writes deduplicated rejects to the table ``name``."""

    def __init__(self, database: Database, name: str):
        schema = f"{REJECT_SCHEMA}, line_no bigint, staged_at timestamp_ntz"
        self.rejects = DeduplicatedTable(
            database, name, schema, LINE_KEY, partition_by_hash("file_path")
        )

    def trips(
        self, lines_df: DataFrame, batch: int, *columns: str
    ) -> AbstractContextManager[DataFrame]:
        """Parse CSV lines and yield the valid trips, with source metadata and the given columns."""
        return self._accepted(CsvFormat().parse(lines_df, TRIP_TYPES), batch, columns)

    def observations(
        self, lines_df: DataFrame, batch: int, *columns: str
    ) -> AbstractContextManager[DataFrame]:
        """Parse JSON lines and yield the valid observations, with source metadata and the given columns."""
        return self._accepted(flatten(JsonFormat().examine(lines_df)), batch, columns)

    @contextmanager
    def _accepted(
        self, parsed_df: DataFrame, batch: int, columns: tuple[str, ...]
    ) -> Iterator[DataFrame]:
        records_df = parsed_df.selectExpr(
            *LINE_KEY,
            "staged_at",
            *columns,
            f"IF({ACCEPTED_FILTER}, NULL, make_valid_utf8(line)) AS record_text",
            "reject_reason",
            "reject_column",
        ).persist()
        try:
            self.rejects.add_new(records_df.filter(f"NOT ({ACCEPTED_FILTER})"), batch)
            yield records_df.filter(ACCEPTED_FILTER).select(
                *LINE_KEY, "staged_at", *columns
            )
        finally:
            records_df.unpersist()
