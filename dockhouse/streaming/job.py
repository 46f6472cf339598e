"""Base class for streaming jobs: checkpointing, triggers and micro-batch numbering."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockhouse.tables.database import Database


class StreamJob(ABC):
    """A Structured Streaming query that maintains the table or view ``name``.

    The checkpoint is stored alongside the job's tables, so a job recreated with the same name resumes
    where the last one stopped. Spark then replays the unfinished micro-batch, so ``process`` must be idempotent.
    """

    def __init__(self, database: Database, name: str):
        self.database = database
        self.name = name

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. Batches are numbered from 1."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.queryName(f"{self.database.name}_{self.name}")
            .option(
                "checkpointLocation",
                (self.database.table_folder(self.name) / "checkpoint").path,
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, batch_id + 1)
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def read(self) -> DataFrame:
        return self.database.read(self.name)
