"""Periodic tasks that append a query's result to a table. Any scheduler can call ``run``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.tables.table import Table


@dataclass(frozen=True)
class Task:
    """Transforms the full source table on every run, so n runs append n copies of the result."""

    source: Table
    target: Table
    transform: Callable[[DataFrame], DataFrame]

    def run(self, run_no: int | None = None) -> None:
        """Append the result atomically. Retries with the same ``run_no`` are idempotent."""
        self.target.append(self.transform(self.source.read()), run_no)


@dataclass(frozen=True)
class IncrementalTask:
    """Transforms only the rows loaded since the last run. The source must have a ``load_id`` column.

    Each result uses the last load ID it covers as its batch number. The rows and the task's
    high-water mark are therefore committed atomically, and retries create no duplicates.
    """

    source: Table
    target: Table
    transform: Callable[[DataFrame], DataFrame]

    def run(self) -> bool:
        """Process new loads from the source and return whether there were any."""
        high_water_mark = self.target.last_batch()
        latest_batch = self.source.last_batch()
        if latest_batch <= high_water_mark:
            return False
        # Compactions and deletes move old rows into a later batch, so also filter on load_id.
        new_df = self.source.read_after(high_water_mark).filter(
            F.col("load_id").between(high_water_mark + 1, latest_batch)
        )
        self.target.append(self.transform(new_df), latest_batch)
        return True
