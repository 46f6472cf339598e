"""Find frequent values (heavy hitters) using mergeable, fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def frequent_values(values: DataFrame, min_support: float) -> DataFrame:
    """Return each frequent ``value`` and its count ``estimate`` for a single-column DataFrame without nulls.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half
    of that. The estimation error is less than ``min_support / 4`` times the row count.

    Each task emits one sketch, regardless of cardinality. Sketches are merged in two stages, so no
    single task receives them all.
    """
    # The sketch's maximum error is 3.5 / sketch_size times the row count.
    sketch_size = round(16 / min_support)
    partial_sketches = (
        values.toDF("value")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {sketch_size}) AS summary"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty partitions emit no rows; Spark fails when combining zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {sketch_size}) AS summary"),
        F.sum("rows").alias("rows"),
    )
    estimates_expr = (
        f"inline(approx_top_k_estimate(summary, {sketch_size})) AS (value, estimate)"
    )
    candidates = merged_sketch.selectExpr("rows", estimates_expr)
    return candidates.filter(
        F.col("estimate") >= 0.75 * min_support * F.col("rows")
    ).drop("rows")
