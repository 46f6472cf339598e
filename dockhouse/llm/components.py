"""Connected components of the document similarity graph."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockhouse.operators.graph import (
    symmetrize_edges,
    contract_graph,
    remap_column_values,
)
from dockhouse.storage import materialize


def merge_labels(
    labels: DataFrame, edges: DataFrame, max_edges_per_task: int = 1 << 20
) -> DataFrame:
    """Assign one ``label`` to each connected component formed by the ``source`` and ``target`` of ``edges``.

    Distributed iterations contract the graph until at most ``max_edges_per_task`` edges remain. A single
    task then runs union-find on those, avoiding a long tail of iterations over very little data
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    for seed in itertools.count():
        if edges.count() <= max_edges_per_task:
            break
        label_mapping, edges = contract_graph(
            edges if seed else materialize(symmetrize_edges(edges)), seed
        )
        labels = remap_column_values(labels, "label", label_mapping)
    final_mapping = (
        edges.select("source", "target")
        .coalesce(1)
        .mapInArrow(_union_find, "old long, new long")
    )
    return remap_column_values(labels, "label", materialize(final_mapping))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each root to its smallest adjacent root and compress paths until no edge connects two trees."""
    edges = np.concatenate(
        [
            np.zeros((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique_inverse(edges)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"old": nodes, "new": nodes[roots]})
