"""Shared helpers for corpus operators: keying documents, materializing results and joining them back."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import materialize

# Composite key that handles null or duplicate ids. Rows that match on both columns are the same document.
DOCUMENT_KEY = ("doc_id", "text_key")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(docs: DataFrame) -> None:
    """Limit the session's Arrow batches to a few MiB, unless the user has configured a size.

    Each batch of texts is held in both JVM and Python memory, and intermediate results are many times larger.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_key(), text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` to ``docs`` on ``DOCUMENT_KEY`` as a single struct column.

    Returns the joined DataFrame and the name of that column. The texts are shuffled only if the
    measured size of ``results`` is too large to broadcast.
    """
    result_col = unique_column_name(docs, "found")
    result_structs = broadcast_if_small(results).select(
        F.struct(*results.columns).alias(result_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(result_col).doc_id) & (
        text_key() == F.col(result_col).text_key
    )
    return docs.join(result_structs, join_condition, how), result_col


def join_skewed_aggregate(
    df: DataFrame, aggregates: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its own aggregates without sending all rows of a hot key to one task.

    A direct join would reuse the aggregation's partitioning, which Spark cannot split. Materializing the
    aggregates lets adaptive query execution split skewed partitions across as many tasks as needed.
    """
    return df.join(materialize(aggregates), keys, how)


def most_frequent(counts: DataFrame, column: str, limit: int) -> pa.Array:
    """Return up to ``limit`` values with the highest ``count``. Near-ties are broken arbitrarily.

    A sort with a limit would send ``limit`` rows from every partition to one task. Instead, the cutoff
    comes from a log-scale histogram of at most 512 buckets.
    """
    bucketed = materialize(
        counts.select(column, F.floor(8 * F.log2("count")).alias("level"))
    )
    cutoff, remaining = -1, limit
    for bucket, bucket_size in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        if bucket_size > remaining:
            cutoff = bucket
            break
        remaining -= bucket_size
    selected = bucketed.filter(F.col("level") > cutoff).union(
        bucketed.filter(F.col("level") == cutoff).limit(remaining)
    )
    return selected.toArrow()[column].combine_chunks()


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if many array elements reference it."""
    return F.transform(F.array(value), func)[0]


def choose_partition_count(
    df: DataFrame, total_size: float, partition_size: float
) -> int:
    """Return a partition count large enough to respect ``partition_size`` and use every core."""
    return max(
        int(-(-total_size // partition_size)),
        df.sparkSession.sparkContext.defaultParallelism,
    )
