"""Exact maximum inner product search.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile: one
task multiplies the two matrices and keeps each query's top k. A tree aggregation then merges the partial
results. Nothing is broadcast, so both inputs can be arbitrarily large.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dockhouse.llm.arrays import to_list_array, run_bounds
from dockhouse.llm.corpus import choose_partition_count
from dockhouse.storage import materialize

_SCORES_PER_BATCH = 1 << 20
_MAX_LONG = 2**63 - 1
_MAX_EXACT_DOUBLE = 2**53


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 8192,
    shard_rows: int = 16384,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and an ``embedding`` array; other columns are ignored. Ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns them all. If both inputs hold
    integers, scores are exact longs, clamped to the long range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded, and identical rows are deduplicated. Different vectors with the same id are separate
    candidates; as queries they share one result list. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = (
        df.schema["embedding"].dataType.elementType
        for df in (queries_df, candidates_df)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries_df, candidates_df = (
        materialize(_select_valid_vectors(df, numeric_type))
        for df in (queries_df, candidates_df)
    )
    n_blocks = max(1, ceil(queries_df.count() / block_rows))
    n_shards = choose_partition_count(candidates_df, candidates_df.count(), shard_rows)

    def process_tile(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        results = _search_tile(block, shard, k, skip_own_id)
        return results.append_column("branch", pa.repeat(tile_key[1], len(results)))

    blocks_df = queries_df.select(
        "*",
        _hash_bucket(n_blocks).alias("block"),
        _explode_buckets(n_shards).alias("shard"),
    )
    shards_df = candidates_df.select(
        "*",
        _explode_buckets(n_blocks).alias("block"),
        _hash_bucket(n_shards).alias("shard"),
    )
    tiles = blocks_df.groupBy("block", "shard").cogroup(
        shards_df.groupBy("block", "shard")
    )
    partial_df = tiles.applyInArrow(
        process_tile,
        f"query_id long, top array<struct<loss:{numeric_type},vec_id:long>>, branch long",
    )

    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias(
        "top"
    )
    while n_shards > fan_in:
        partial_df = partial_df.groupBy(
            "query_id", F.floor(F.col("branch") / fan_in).alias("branch")
        ).agg(merged_top_k)
        n_shards = ceil(n_shards / fan_in)
    hits_df = (
        partial_df.groupBy("query_id")
        .agg(merged_top_k)
        .select("query_id", F.posexplode("top").alias("place", "hit"))
    )
    return hits_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
    )


def is_finite(vector: Column) -> Column:
    """Return true if the vector is not null and all its components are finite."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    ).distinct()


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1).cast("long")))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's ``top`` list for one shard. Loss is the negated score, so the best hits sort first."""
    shard = shard.sort_by("vec_id")
    n_dims = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (block, shard)
    )
    queries, candidates = _to_embedding_matrix(block, n_dims), _to_embedding_matrix(
        shard, n_dims
    )
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    is_integer = queries.dtype.kind == "i"
    score_dtype = queries.dtype
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, candidates)
    ]
    needs_python_ints = (
        is_integer
        and max_magnitudes[0] * max_magnitudes[1] * n_dims >= _MAX_EXACT_DOUBLE
    )
    queries, candidates = (
        matrix.astype(object if needs_python_ints else float)
        for matrix in (queries, candidates)
    )

    batch_results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, score_dtype))]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidates), 1))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        losses = -queries[start : start + batch_size] @ candidates.T
        if needs_python_ints:
            losses = losses.clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)
        is_excluded = (
            query_ids[start : start + batch_size, None] == vec_ids
        ) & skip_own_id
        rows, columns = _smallest_k_indices(losses, is_excluded, k)
        batch_results.append(
            (start + rows, columns, losses[rows, columns].astype(score_dtype))
        )
    rows, columns, losses = map(np.concatenate, zip(*batch_results))
    hits = pa.StructArray.from_arrays([losses, vec_ids[columns]], ["loss", "vec_id"])
    bounds = run_bounds(rows)
    return pa.table(
        {"query_id": query_ids[rows[bounds[:-1]]], "top": to_list_array(hits, bounds)}
    )


def _smallest_k_indices(
    losses: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's k smallest values without a full sort. Ties go to the lowest column."""
    losses[is_excluded] = losses.max()
    kth = min(k, losses.shape[1]) - 1
    thresholds = np.partition(losses, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((losses <= thresholds) & ~is_excluded)
    columns = columns[np.lexsort((columns, losses[rows, columns], rows))]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[is_top_k], columns[is_top_k]


def _to_embedding_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), values.dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
