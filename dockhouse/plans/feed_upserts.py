"""Upsert records from the trip feed into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.analytics import stations
from dockhouse.operators.joins import broadcast_if_small, merge_rows
from dockhouse.operators.ordered import latest_per_key
from dockhouse.schemas import REJECT_SCHEMA, TRIP_TYPES
from dockhouse.sources.formats import ACCEPTED_FILTER, CsvFormat
from dockhouse.storage import materialize
from dockhouse.tables.table import PARTITION_COLUMN, Table

_TRIP_KEY = ["bikeid", "starttime"]
_LINE_KEY = ["file_path", "line_no"]


def merge_trips(target: Table, lines: DataFrame) -> None:
    """Upsert trips by bike ID and start time, using the latest staged record for each key.

    Invalid records and those with null keys go to ``<target>_feed_rejects``. If the target has a
    ``merge_action`` column, it is set to 'updated' or 'inserted' in the affected rows. Only affected
    partitions are rewritten. The merge is atomic, so an interruption leaves either the old table or the
    merged one, and replaying the same lines changes no trip data.
    """
    missing_key_reason = F.when(
        F.col("bikeid").isNull() | F.col("starttime").isNull(), "missing_key"
    )
    records = materialize(
        CsvFormat()
        .parse(lines, TRIP_TYPES)
        .withColumn("reject_reason", F.coalesce("reject_reason", missing_key_reason))
        .withColumn("record_text", F.expr(f"IF({ACCEPTED_FILTER}, NULL, line)"))
        .drop("line")
    )
    rejects_table = target.companion("feed_rejects", f"{REJECT_SCHEMA}, line_no bigint")
    new_rejects = records.filter(f"NOT ({ACCEPTED_FILTER})").join(
        rejects_table.read(), _LINE_KEY, "left_anti"
    )
    rejects_table.append(new_rejects.select(*rejects_table.schema.names).distinct())

    updates = materialize(
        latest_per_key(
            records.filter(ACCEPTED_FILTER), _TRIP_KEY, ["staged_at", *_LINE_KEY]
        )
    )
    matched = target.read_with_partitions().join(
        broadcast_if_small(updates.select(*_TRIP_KEY)), _TRIP_KEY, "left_semi"
    )
    affected_partitions = set(matched.agg(F.collect_set(PARTITION_COLUMN)).first()[0])

    existing_trips = target.read(affected_partitions).withColumnRenamed(
        "merge_action", "earlier_action"
    )
    merged = merge_rows(
        existing_trips, updates.withColumn("earlier_action", F.lit("")), _TRIP_KEY
    )
    if "merge_action" in target.schema.names:
        merged = merged.withColumn(
            "merge_action",
            F.expr("IF(merge_action = 'kept', earlier_action, merge_action)"),
        )
    target.replace_partitions(affected_partitions, merged.select(*target.schema.names))


def upsert_station_directory(directory: Table, lines: DataFrame) -> None:
    """Upsert the stations referenced by the feed's valid trips into the station directory table."""
    trips = CsvFormat().parse(lines, TRIP_TYPES).filter(ACCEPTED_FILTER)
    directory.replace(stations.build_station_directory(trips, known=directory.read()))
