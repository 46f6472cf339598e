"""PageRank and connected components over an edge list with ``source`` and ``target`` columns."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import materialize


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after ``iterations`` steps, weighting edges by ``weight``.

    Scores start uniform. The random walk teleports with probability ``1 - damping``, and always from
    dangling nodes. Mass that does not flow along edges is thus redistributed evenly, which needs one
    scalar and no join. Edges are partitioned by source once, so each iteration shuffles only the scores.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions = (
        _transition_probabilities(materialize(edges), damping)
        .repartition(num_partitions, "source")
        .persist()
    )
    try:
        inflows = materialize(
            transitions.selectExpr("source AS node", "0D AS flow").distinct()
        )
        for _ in range(iterations):
            scored_edges = transitions.join(
                _add_teleport_mass(inflows), F.col("source") == F.col("node")
            )
            inflows = materialize(
                scored_edges.groupBy("target")
                .agg(F.expr("sum(score * chance)"))
                .toDF("node", "flow")
            )
        return _add_teleport_mass(inflows)
    finally:
        transitions.unpersist()


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``chance``.

    Zero-probability self-loops keep every node in the result.
    """
    node_weights = edges.select("source", "weight").union(
        edges.selectExpr("target", "0")
    )
    out_weights = node_weights.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("chance")
    )
    return transitions.union(out_weights.selectExpr("source", "source", "0D"))


def _add_teleport_mass(inflows: DataFrame) -> DataFrame:
    teleport_mass = inflows.agg(F.expr("(1 - sum(flow)) / count(*)")).first()[0]
    return inflows.select("node", (F.col("flow") + F.lit(teleport_mass)).alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    An edge with a null endpoint connects nothing.

    Each iteration contracts every node into the neighbour with the smallest hash. The graph shrinks by a
    constant factor in expectation, so even a long chain takes only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    symmetric_edges = materialize(symmetrize_edges(edges))
    labels = (
        symmetric_edges.filter("source IS NOT NULL")
        .selectExpr("source AS node", "source AS label")
        .distinct()
    )
    symmetric_edges = symmetric_edges.filter("source <> target")
    for seed in itertools.count():
        if symmetric_edges.isEmpty():
            break
        node_mapping, symmetric_edges = contract_graph(symmetric_edges, seed)
        labels = remap_column_values(labels, "label", node_mapping)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(broadcast_if_small(components), "label").drop("label")


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract symmetric edges once, returning the ``old`` to ``new`` node mapping and the remaining edges."""
    min_hash_node = F.least(
        *(
            F.expr(f"(xxhash64({column}, {seed}), {column} AS node)")
            for column in edges.columns
        )
    )
    node_mapping = materialize(
        edges.groupBy("source").agg(F.min(min_hash_node).node).toDF("old", "new")
    )
    remapped_edges = remap_column_values(
        remap_column_values(edges, "source", node_mapping), "target", node_mapping
    )
    return node_mapping, materialize(
        remapped_edges.filter("source <> target").distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    ).distinct()


def remap_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using an ``old`` to ``new`` mapping, leaving unmapped values unchanged."""
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
