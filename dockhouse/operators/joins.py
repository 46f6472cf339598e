"""Size-aware broadcasts, as-of joins and upserts for large tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    VariantType,
)

from dockhouse.functions.clock import EPOCH, hour_number
from dockhouse.functions.quoting import identifier
from dockhouse.operators.ordered import latest_per_key, with_running_aggregate
from dockhouse.storage import materialize

BROADCAST_SETTING = "spark.dockhouse.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 << 20

# Keep buckets small: the as-of join compares each fact with every reading in its bucket.
_MAX_READINGS_PER_BUCKET = 60
_BUCKETS_PER_SPAN = 4096


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is within the size limit.

    Spark cannot estimate the selectivity of a filter on parsed JSON, and by the time adaptive query
    execution (AQE) has statistics, the large side is already being shuffled. Measuring first avoids that
    shuffle. Above the limit, a sort-merge join is used, where AQE handles skewed keys.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )
    materialized = materialize(df)
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), F.lit(16).cast("bigint")
    )
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized)
        if total_bytes <= max_bytes
        else materialized.hint("merge")
    )


def as_of_join(
    facts: DataFrame,
    fact_time: str,
    readings: DataFrame,
    reading_time: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Left join each fact to the latest reading at or before its timestamp, with unlimited lookback.

    Among readings with the same timestamp, the greatest by ``tiebreakers`` is used; those columns are
    dropped. The timeline is split at every reading and at the start of every bucket that has facts.
    Each interval then lies within one bucket, which turns the lookup into an equi-join that neither
    sorts nor duplicates the facts. Buckets are hourly, or finer if readings are dense.
    """
    value_columns = [
        name for name in readings.columns if name not in (reading_time, *tiebreakers)
    ]
    deduped_readings = latest_per_key(readings, [reading_time], tiebreakers).select(
        F.col(reading_time).alias("_from"),
        F.struct(reading_time, *value_columns).alias("_reading"),
    )
    valid_readings = materialize(deduped_readings).filter("_from IS NOT NULL")
    unit = next(
        (unit for unit in ("HOUR", "MINUTE") if _is_sparse(valid_readings, unit)),
        "SECOND",
    )

    fact_bucket = _time_bucket(identifier(fact_time), unit)
    bucket_starts = facts.select(fact_bucket).distinct().dropna()
    bucket_starts = bucket_starts.selectExpr(
        f"{EPOCH} + INTERVAL 1 {unit} * _bucket AS _from"
    )
    boundaries = valid_readings.unionByName(bucket_starts, allowMissingColumns=True)
    boundaries = boundaries.groupBy("_from", _time_bucket("_from", unit)).agg(
        F.max("_reading").alias("_reading")
    )
    span = F.expr(f"_bucket DIV {_BUCKETS_PER_SPAN}")
    interval_end = F.lead("_from").over(Window.partitionBy("_bucket").orderBy("_from"))
    intervals = with_running_aggregate(
        boundaries, F.max, "_reading", order=["_from"], span=span
    ).select("_bucket", "_from", interval_end.alias("_until"), "_reading.*")

    timestamp = F.col(fact_time)
    in_interval = (timestamp >= F.col("_from")) & (
        F.col("_until").isNull() | (timestamp < F.col("_until"))
    )
    joined = facts.join(
        broadcast_if_small(intervals),
        (fact_bucket == F.col("_bucket")) & in_interval,
        "left",
    )
    return joined.drop("_bucket", "_from", "_until")


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` after upserting ``updates``, which must have the same columns and one row per key.

    Every matched target row takes all values from its update, unmatched updates are inserted, and
    null keys never match. ``merge_action`` is 'updated', 'inserted' or 'kept'.

    Each action uses a separate join. Unchanged rows, the majority, are joined only to the update keys
    and avoid a shuffle when those can be broadcast. Spark can also handle skewed keys in these joins,
    which it cannot do for a single full outer join.
    """
    keys = list(keys)
    updates = materialize(updates.select(*target.columns))
    update_keys = broadcast_if_small(updates.select(*keys))
    matched_keys = materialize(
        target.select(*keys).join(update_keys, keys, "left_semi")
    )
    rows_by_action = {
        "kept": target.join(update_keys, keys, "left_anti"),
        "updated": matched_keys.join(updates, keys),
        "inserted": updates.join(matched_keys.distinct(), keys, "left_anti"),
    }
    tagged_dfs = (
        df.withColumn("merge_action", F.lit(action))
        for action, df in rows_by_action.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs).select(
        *target.columns, "merge_action"
    )


def _time_bucket(time_expr: str, unit: str) -> Column:
    """Return a timestamp's bucket as whole hours, minutes or seconds since the epoch."""
    hours = hour_number(time_expr)
    minutes = f"(60 * {hours} + minute({time_expr}))"
    bucket_exprs = {
        "HOUR": hours,
        "MINUTE": minutes,
        "SECOND": f"60 * {minutes} + second({time_expr})",
    }
    return F.expr(bucket_exprs[unit]).alias("_bucket")


def _is_sparse(readings: DataFrame, unit: str) -> bool:
    bucket_counts = readings.groupBy(_time_bucket("_from", unit)).count()
    return bucket_counts.filter(F.col("count") > _MAX_READINGS_PER_BUCKET).isEmpty()


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(identifier(field.name))
    if isinstance(field.dataType, VariantType) or not isinstance(
        field.dataType, AtomicType
    ):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(8)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 8
