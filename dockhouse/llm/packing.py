"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark aggregates the pieces into a length histogram, ``packing_plan`` decides which lengths share a
sequence, and Spark assigns the pieces to the slots in that plan. Only the histogram and the plan pass
through the driver, and their sizes depend on the capacity.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.llm.corpus import evaluate_once
from dockhouse.llm.packing_plan import Configuration, plan_sequences
from dockhouse.llm.vocabulary import ID_TYPE
from dockhouse.storage import materialize

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
]


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Split each row's packed ``ids`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended first, so null or empty ids produce one piece of length 1. Only documents longer
    than ``capacity`` are split, into full pieces and a remainder. Null ``doc_id`` values and duplicate
    rows get no special handling, and other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(ids), F.lit(capacity * bytes_per_id))
        return F.transform(
            starts, lambda start: F.substring(ids, start, capacity * bytes_per_id)
        )

    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(np.array(end_id, ID_TYPE).tobytes())
    )
    return encoded.select(
        "doc_id",
        F.posexplode_outer(evaluate_once(terminated_ids, split_ids)).alias(
            "piece", "ids"
        ),
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"length(ids) DIV {bytes_per_id}").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` within that sequence to every row of ``pieces``.

    Sequences are numbered from 0, filled without gaps, and have a total ``length`` of at most
    ``capacity``. Every row gets its own slot, including duplicates. The order of equal-length pieces is
    unspecified. A length that is null, below 1 or above the capacity raises ``ValueError``. Empty input
    returns no rows. The two new columns overwrite existing columns of the same name.
    """
    group_keys = [F.col("length").cast("long"), F.spark_partition_id().alias("lot")]
    keyed_pieces = materialize(pieces.select(*group_keys, F.struct("*").alias("piece")))
    counts = materialize(keyed_pieces.groupBy("length", "lot").count())
    slots = keyed_pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(_build_length_histogram(counts, capacity)))
    )

    # Rank pieces of each length within their source partition to avoid skew: a very common length
    # would otherwise be shuffled to a single task.
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("lot")) - 1
    )
    ranked = keyed_pieces.join(
        counts.withColumn("earlier", partition_offset), ["length", "lot"]
    )
    ranked = ranked.withColumn("rank", F.col("earlier") + local_rank)

    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _build_length_histogram(counts: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy(length_or_zero).sum("count").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Map each length in each configuration to the range of piece ranks assigned to it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for config, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in config:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_sequences * copies,
                    sequence_id,
                    copies,
                    offset,
                )
            )
            next_rank[length] += n_sequences * copies
            offset += length * copies
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
