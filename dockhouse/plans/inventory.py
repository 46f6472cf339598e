"""List all objects in a database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.streaming.pipes import list_pipes
from dockhouse.tables.database import Database
from dockhouse.tables.tracked import Journal, is_history_enabled


def inventory(database: Database, count_views: bool = False) -> DataFrame:
    """Each table, view, external table and pipe with ``kind``, ``columns``, ``row_count`` and ``retention_days``.

    A pipe's count is the rows that it has loaded. Views and external tables are run only if asked.
    The retention is null for whatever keeps no history or keeps it for ever.
    """
    inventory_df = database.inventory(count_views)
    if database.defined("pipe"):
        pipes_df = list_pipes(database).selectExpr(
            "pipe_name AS table_name", "'pipe' AS kind", "row_count"
        )
        inventory_df = inventory_df.unionByName(pipes_df, allowMissingColumns=True)
    tracked_names = [
        name for name in database.names() if is_history_enabled(database, name)
    ]
    if not tracked_names:
        return inventory_df.withColumn("retention_days", F.lit(None).cast("bigint"))
    journal = Journal(database)
    name_pairs = [(name, journal.table(name).history_name) for name in tracked_names]
    names_df = database.spark.createDataFrame(
        name_pairs, "name string, table_name string"
    )
    retention_df = names_df.join(journal.log().retention(), "table_name").selectExpr(
        "name AS table_name", "retention_days"
    )
    return inventory_df.join(retention_df, "table_name", "left")
