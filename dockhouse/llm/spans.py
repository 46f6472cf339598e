"""Half-open ranges of positions in a document, merged and cut out with built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.llm.corpus import DOCUMENT_KEY, evaluate_once

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Per document, its rows of ``start`` and ``end`` as ``spans``: maximal runs, in order."""
    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        ranges.select(*DOCUMENT_KEY, "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > reached)
        .withColumn("run", F.count_if("opens").over(in_order))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """How many positions some disjoint spans cover."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def between(items: Column, spans: Column) -> Column:
    """The slices of an array before, between and after disjoint spans that are in order."""

    def slices(array: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(array))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return evaluate_once(items, slices)
