"""Order-dependent operators that stay parallel under key skew.

A plain window sends all rows for a key to one task. These operators split each key into *spans*, range
buckets such as days, which must be non-decreasing in the sort order. Spans are processed independently,
and only one or two rows from each are combined to carry values across span boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# The largest keys above the row threshold are treated as hot keys. Any other key is therefore
# small or holds less than 1/10,000 of all rows, and the list of hot keys stays short.
_BUSY_KEY_ROWS = 50_000
_MAX_BUSY_KEYS = 10_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    This uses an aggregation, so each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def sort_with_salt(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort all rows by ``order``, with ties in arbitrary order.

    A plain sort sends all rows with equal values to one task. Salting with the input partition ID,
    which is stable across task retries, spreads a frequent value over many tasks.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def with_running_aggregate(
    rows: DataFrame,
    aggregate: Callable[[str], Column],
    column: str,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
    span: Column,
) -> DataFrame:
    """Replace ``column`` with its running aggregate per key, including the current row.

    The aggregate must accept its own results as input, as ``sum`` and ``max`` do. Without keys,
    Spark warns about a single-partition window; that window holds only one row per span.
    """
    rows_with_span = rows.withColumns({"_span": span, "_is_row": F.lit(True)})
    cross_span_window = Window.partitionBy(*keys).orderBy("_span")
    prefix_aggregates = (
        rows_with_span.groupBy(*keys, "_span")
        .agg(aggregate(column).alias(column))
        .withColumn(
            column,
            aggregate(column).over(_cumulative_frame(cross_span_window, until=-1)),
        )
    )
    span_window = Window.partitionBy(*keys, "_span").orderBy(
        F.asc_nulls_first("_is_row"), *order
    )
    return (
        rows_with_span.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            column, aggregate(column).over(_cumulative_frame(span_window, until=0))
        )
        .filter("_is_row")
        .drop("_span", "_is_row")
    )


def with_lag(
    rows: DataFrame,
    column: str,
    alias: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    span: Column,
    distinct: bool = False,
) -> DataFrame:
    """Add ``alias``, the value of ``column`` in the previous row for the same key.

    ``order`` must have no ties, except that with ``distinct`` duplicate rows are allowed and dropped.
    Only hot keys, found by an initial scan, are split into spans. Other keys use a plain window with one
    shuffle: they have so few rows per span that handling span boundaries would shuffle most rows again.
    """
    key_hash = F.xxhash64(F.struct(*keys))
    key_counts = (
        rows.groupBy(key_hash.alias("_busy_key"))
        .count()
        .filter(F.col("count") > _BUSY_KEY_ROWS)
    )
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("count"), "_busy_key")
        .limit(_MAX_BUSY_KEYS)
        .select("_busy_key")
    )
    skewed_rows = rows.join(hot_keys, key_hash == F.col("_busy_key"), "left_semi")
    regular_rows = rows.join(hot_keys, key_hash == F.col("_busy_key"), "left_anti")

    key_window = Window.partitionBy(*keys).orderBy(*order)
    regular_rows = regular_rows.withColumn(alias, F.lag(column).over(key_window))
    if distinct:
        # Duplicates are already adjacent in the window. Hot keys may have too many for one task, so use distinct().
        regular_rows = regular_rows.withColumn(
            "_is_copy", F.row_number().over(key_window) > F.rank().over(key_window)
        )
        regular_rows = regular_rows.filter("NOT _is_copy").drop("_is_copy")
        skewed_rows = skewed_rows.distinct()
    return regular_rows.unionByName(
        _lag_by_spans(skewed_rows, column, alias, keys, order, span)
    )


def _lag_by_spans(
    rows: DataFrame,
    column: str,
    alias: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    span: Column,
) -> DataFrame:
    span_window = Window.partitionBy(*keys, span).orderBy(*order)
    lagged_rows = rows.withColumns(
        {
            alias: F.lag(column).over(span_window),
            "_is_first": F.lag(F.lit(False), default=True).over(span_window),
            "_is_last": F.lead(F.lit(False), default=True).over(span_window),
        }
    )
    cross_span_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = lagged_rows.filter("_is_first OR _is_last").withColumn(
        alias, F.lag(column).over(cross_span_window)
    )
    result = lagged_rows.filter("NOT _is_first").unionByName(
        boundary_rows.filter("_is_first")
    )
    return result.drop("_is_first", "_is_last")


def _cumulative_frame(window: WindowSpec, until: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, until)
