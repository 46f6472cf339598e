"""Deduplication of repeated runs of lines, using only Spark's built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    join_skewed_aggregate,
    select_keyed_text,
    text_or_empty,
)
from dockhouse.llm.spans import between, total_span_length, merge_spans, spans_or_empty
from dockhouse.storage import materialize


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines covered by duplicate windows from each text, keeping every row of ``docs``.

    Lines are split on line feeds and compared exactly. A window is ``window_size`` consecutive lines, not
    all blank. Its first occurrence, by ``doc_id`` and then position, is not a duplicate. Duplicates are
    detected on the original input. ``text`` is replaced, and ``n_lines``, ``n_removed`` and
    ``removed_spans`` (maximal ranges of zero-based line numbers) are added, overwriting existing columns
    of the same name. Other columns pass through.

    Null text stays null, and both null and empty texts have zero lines. A text with every line removed
    becomes empty. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same
    id and text are treated as one document and get the same result. Processing time is linear in text
    length. Empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    joined, result_column = join_document_results(
        docs, merge_spans(_find_duplicate_windows(docs, window_size))
    )
    spans = F.col(result_column).spans
    deduplicated_text = F.array_join(F.flatten(between(_lines(), spans)), "\n")
    return joined.withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(_lines()))
            .cast("long"),
            "n_removed": total_span_length(spans_or_empty(spans)),
            "removed_spans": spans_or_empty(spans),
        }
    ).drop(result_column)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``start`` and ``end`` line of every window that duplicates an earlier one.

    First occurrences are found by aggregation, so each task shuffles one row per distinct window. They
    are then joined back, where adaptive query execution handles skew from very common windows.
    """
    windows = materialize(_hash_line_windows(docs, window_size))
    sort_key = F.struct(F.isnull("doc_id"), *DOCUMENT_KEY, "start")
    stats = windows.groupBy("high", "low").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    duplicates = join_skewed_aggregate(
        windows, stats.filter("n > 1"), ["high", "low"]
    ).filter(sort_key > F.col("first"))
    return duplicates.withColumn("end", F.col("start") + window_size)


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's ``start`` and 128-bit hash, split into ``high`` and ``low`` halves."""

    def hash_line(line: Column) -> Column:
        high, low = (
            F.xxhash64(F.lit(half), line).alias(half) for half in ("high", "low")
        )
        return F.struct(high, low, line.rlike(r"\S").alias("is_filled"))

    lines = select_keyed_text(docs).select(
        *DOCUMENT_KEY, F.transform(_lines(), hash_line).alias("lines")
    )
    windows = F.transform(
        "lines", lambda _, start: F.slice("lines", start + 1, window_size)
    )
    return (
        lines.select(*DOCUMENT_KEY, F.posexplode(windows).alias("start", "run"))
        .filter(
            (F.size("run") == window_size) & F.array_contains("run.is_filled", True)
        )
        .select(
            *DOCUMENT_KEY,
            "start",
            F.xxhash64("run.high").alias("high"),
            F.xxhash64("run.low").alias("low")
        )
    )
