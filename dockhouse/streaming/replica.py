"""Replicate tracked tables from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockhouse.functions.quoting import identifier
from dockhouse.operators.history import ChangeHistory, StatementLog
from dockhouse.streaming.job import StreamJob
from dockhouse.streaming.sinks import UpsertTable
from dockhouse.tables.database import Database, columns_to_ddl

# Spark also applies the rank filter before the shuffle, so each task shuffles only one change per row.
_LATEST_CHANGES_SQL = """
    SELECT * EXCEPT (_change_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY version DESC) AS _change_rank
        FROM {rows})
    WHERE _change_rank = 1"""


class Replica(StreamJob):
    """Applies the changes committed in ``log``, regardless of arrival order.

    A change must not arrive before its statement is logged. The highest version of each row is kept.
    Deleted rows remain as hidden tombstones, so a late-arriving older insert cannot restore them.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        log: StatementLog,
        columns: str | StructType,
    ):
        super().__init__(database, name)
        self.log = log
        self.rows = UpsertTable(
            database,
            name,
            f"table_name string, row_id bigint, version bigint, change_type string, {columns_to_ddl(columns)}",
            _LATEST_CHANGES_SQL,
            visible="change_type = 'insert'",
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        committed_df = ChangeHistory(self.log, batch_df).committed()
        self.rows.upsert(
            committed_df.select(*map(identifier, self.rows.updates.schema.names)), batch
        )

    def read(self) -> DataFrame:
        return super().read().drop("change_type")
