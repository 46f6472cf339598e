"""Exactly-once micro-batch sinks that never drop late data.

A watermark would drop late rows, and without one Spark's state store grows unbounded on the
executors. Job state is therefore stored in Parquet tables. Each micro-batch only appends to them, under
its batch number, which keeps its cost proportional to its size and makes replays idempotent.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhouse.operators.joins import broadcast_if_small
from dockhouse.tables.database import Database
from dockhouse.tables.table import PARTITION_COLUMN, Table

_BATCHES_PER_COMPACTION = 16


class DeduplicatedTable:
    """An append-only table that deduplicates by key, no matter how late a duplicate arrives.

    ``split_by`` must map rows with equal keys to the same partition, such as a day or a hash bucket.
    The duplicate check then scans only the partitions that a batch touches.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        columns: str | StructType,
        keys: Sequence[str],
        split_by: str,
    ):
        self.table = database.create_table(name, columns, split_by=split_by)
        self.keys = list(keys)

    def add_new(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append and return the rows with new keys, using null-safe key comparison."""
        if prepare_for_batch(self.table, batch):
            new_df = rows.select(*self.table.schema.names).dropDuplicates(self.keys)
            new_df = (new_df if batch == 1 else self._not_stored(new_df)).withColumn(
                PARTITION_COLUMN, F.expr(self.table.split_by)
            )
            # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
            self.table.append(
                new_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN), batch
            )
        return self.table.read_after(batch - 1)

    def _not_stored(self, rows: DataFrame) -> DataFrame:
        # An anti join cannot broadcast its left side, so prefilter the stored rows by the batch's key
        # hashes. Only the few remaining candidates are shuffled and compared on the full key.
        key_hash = F.xxhash64(*self.keys).alias("key_hash")
        batch_hashes_df = broadcast_if_small(rows.select(key_hash))
        stored_keys_df = self.table.read_around(rows).select(key_hash, *self.keys)
        candidates_df = stored_keys_df.join(batch_hashes_df, "key_hash", "left_semi")
        join_conditions = (
            F.col(f"new.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in self.keys
        )
        return rows.alias("new").join(
            candidates_df.alias("stored"), reduce(and_, join_conditions), "left_anti"
        )


class UpsertTable:
    """A keyed merge-on-read table that avoids a rewrite on every upsert.

    ``merge_sql`` must reduce ``{rows}`` to one row per key and be safe to reapply to its own output.
    Each batch is merged and appended to ``<name>_updates``. The view ``name`` merges those updates
    and filters on the ``visible`` predicate, so deleted keys can remain as tombstones. Once the
    updates have doubled the table's size, they are replaced with the merged rows.

    After the first batch and after ``compact``, the stored keys are unique. The view then skips the
    merge until the next batch, which avoids a full-table shuffle on every read.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        columns: str | StructType,
        merge_sql: str,
        visible: str = "true",
    ):
        self.merge = merge_sql
        self.visible = visible
        self.view = database.qualified(name)
        self.updates = database.create_table(f"{name}_updates", columns)
        database.create_view(name, self._view_query(merging=True))

    def upsert(self, rows: DataFrame, batch: int) -> None:
        if not prepare_for_batch(self.updates, batch):
            return
        existing_batches = self.updates.batches()
        if len(existing_batches) == 1:
            self._resume_merging()
        elif self._has_doubled():
            self._store_merged()
        self.updates.append(self._merged(rows), batch)
        if not existing_batches:
            self._alter_view(merging=False)

    def compact(self) -> None:
        """Replace the accumulated updates with the merged rows."""
        self._store_merged()
        self._alter_view(merging=False)

    def _store_merged(self) -> None:
        self.updates.replace(self._merged(self.updates.read()))

    def _resume_merging(self) -> None:
        """Re-enable merge-on-read before a second batch, which queries planned without the merge must not see.

        A rewrite, even an empty one, leaves those queries pinned to the catalog table they already resolved.
        """
        self._alter_view(merging=True)
        self.updates.replace_partitions([], self.updates.read([]))

    def _alter_view(self, merging: bool) -> None:
        self.updates.spark.sql(f"ALTER VIEW {self.view} AS {self._view_query(merging)}")

    def _view_query(self, merging: bool) -> str:
        table_name = self.updates.qualified
        source_sql = (
            f"({self.merge.format(rows=table_name)})" if merging else table_name
        )
        return f"SELECT * FROM {source_sql} WHERE {self.visible}"

    def _has_doubled(self) -> bool:
        """Return whether the table has doubled in size. Merging only then bounds read and write amplification."""
        location = self.updates.location()
        batch_numbers = location.numbers("batch")
        return (
            len(batch_numbers) > 1
            and location.size() >= 2 * (location / f"batch-{batch_numbers[0]}").size()
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self.merge, rows=rows)


def prepare_for_batch(table: Table, batch: int) -> bool:
    """Return whether the batch still needs to be written. If so, first compact the table when due."""
    last_batch = table.last_batch()
    if batch < last_batch:
        raise RuntimeError(
            f"{table.name} is at batch {last_batch}, but its checkpoint went back to {batch}"
        )
    if batch > last_batch > 0 and last_batch % _BATCHES_PER_COMPACTION == 0:
        table.compact()
    return batch > last_batch
