"""A cheap prefilter that finds which of a text's hashes may also occur in another text.

Most shingles and anchors in a corpus are unique and cannot be part of a match. Filtering them out with
one row per hash would cost more than the downstream search. Instead, hashes are shuffled in packed
blocks: the low 32 bits are the *fingerprint* and the high 32 bits select the bucket. Buckets have a
fixed size, so the false positive rate stays below 0.1% as the corpus grows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.arrays import (
    iter_text_bytes,
    to_binary_array,
    to_list_array,
    is_run_start,
    split_batches,
    run_bounds,
    from_binary_array,
)
from dockhouse.llm.corpus import (
    select_keyed_text,
    most_frequent,
    choose_partition_count,
    use_small_batches,
)

HashFunction = Callable[[bytes], np.ndarray]

_BLOCK_SCHEMA = "bucket long, keys binary, marks binary"
_HASHES_PER_BUCKET = 1 << 20
_TEXT_BATCH_BYTES = 6 << 20
# A hash frequent enough to skew a bucket appears hundreds of times at this sampling rate.
_SAMPLE_FRACTION = 1 / 256
_MIN_SAMPLED_COUNT = 4
_MAX_COMMON_HASHES = 1 << 18


def to_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32)


def shared_fingerprints(
    docs_df: DataFrame, hash_fn: HashFunction, expected_hashes: float
) -> DataFrame:
    """Return one row of ``text_key`` and ``fingerprints`` per distinct text that has a shared hash.

    The list has an entry for every 64-bit hash from ``hash_fn`` that also occurs in a different text or
    repeats within this one, plus a few false positives. Exact duplicates count as a single text.

    Hashes that repeat within a text, or that sampling shows to be common, are *resolved* immediately and
    partitioned by text key. Common hashes bypass their hash bucket entirely to avoid skew.
    """
    use_small_batches(docs_df)
    texts_df = select_keyed_text(docs_df).drop("doc_id")
    n_buckets = choose_partition_count(docs_df, expected_hashes, _HASHES_PER_BUCKET)
    common_hashes = docs_df.sparkSession.sparkContext.broadcast(
        _find_common_hashes(texts_df, hash_fn)
    )

    def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            if len(
                batch := batch.filter(
                    _register_new_keys(batch["text_key"].to_pylist(), seen_keys)
                )
            ):
                hash_counts = [
                    np.unique(hash_fn(text), return_counts=True)
                    for text in iter_text_bytes(batch["text"])
                ]
                keys = np.repeat(
                    batch["text_key"].to_numpy(),
                    [len(hashes) for hashes, _ in hash_counts],
                )
                hashes, counts = map(np.concatenate, zip(*hash_counts))
                is_common = pc.is_in(hashes, pa.array(common_hashes.value)).to_numpy(
                    zero_copy_only=False
                )
                rare_hashes = hashes[~is_common]
                is_resolved = is_common | (counts > 1)
                yield _pack_blocks(
                    (rare_hashes.view(np.int64) >> 32) % n_buckets,
                    keys[~is_common],
                    to_fingerprints(rare_hashes),
                )
                yield _pack_blocks(
                    n_buckets + keys[is_resolved] % n_buckets,
                    keys[is_resolved],
                    to_fingerprints(hashes[is_resolved]),
                )

    def filter_shared(
        group_key: tuple, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if group_key[0].as_py() < n_buckets:
            keys, fingerprints = _unpack_blocks(pa.Table.from_batches(blocks))
            shared_indices = _find_shared_hash_indices(fingerprints, keys)
            keys = keys[shared_indices]
            fingerprints = fingerprints[shared_indices]
        else:
            keys, fingerprints = _deduplicate_resolved_hashes(blocks)
        yield _pack_blocks(keys % n_buckets, keys, fingerprints)

    def group_by_text_key(blocks: pa.Table) -> pa.Table:
        keys, fingerprints = _unpack_blocks(blocks)
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        return pa.table(
            {
                "text_key": keys[order[bounds[:-1]]],
                "fingerprints": to_list_array(fingerprints[order], bounds),
            }
        )

    shared_df = (
        texts_df.mapInArrow(bucket_hashes, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared, _BLOCK_SCHEMA)
    )
    return shared_df.groupBy("bucket").applyInArrow(
        group_by_text_key, "text_key long, fingerprints array<int>"
    )


def _pack_blocks(
    bucket_ids: np.ndarray, keys: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one block per bucket, preserving their order within each block."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket_ids[order])
    packed_columns = {
        "keys": to_binary_array(keys[order], bounds),
        "marks": to_binary_array(fingerprints[order], bounds),
    }
    return pa.record_batch({"bucket": bucket_ids[order[bounds[:-1]]], **packed_columns})


def _unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary_array(blocks["keys"], "i8")[0],
        from_binary_array(blocks["marks"], "i4")[0],
    )


def _register_new_keys(keys: list[int], seen_keys: set[int]) -> np.ndarray:
    """Add the keys to ``seen_keys`` and return a mask of those seen for the first time."""
    is_new = np.zeros(len(keys), bool)
    for index, key in enumerate(keys):
        is_new[index] = key not in seen_keys
        seen_keys.add(key)
    return is_new


def _deduplicate_resolved_hashes(
    blocks: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one set of resolved hashes per text, since every task that reads a duplicate emits the same set."""
    seen_keys, deduplicated = set(), []
    for batch in blocks:
        keys, fingerprints = _unpack_blocks(batch)
        bounds = np.union1d(run_bounds(keys), from_binary_array(batch["keys"], "i8")[1])
        is_new = np.repeat(
            _register_new_keys(keys[bounds[:-1]].tolist(), seen_keys), np.diff(bounds)
        )
        deduplicated.append((keys[is_new], fingerprints[is_new]))
    return tuple(map(np.concatenate, zip(*deduplicated)))


def _find_shared_hash_indices(fingerprints: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of fingerprints that occur with more than one distinct key."""
    entries = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    bounds = run_bounds(entries >> 32)
    indices = entries.astype(np.uint32)
    entry_keys = keys[indices]
    is_shared = np.minimum.reduceat(entry_keys, bounds[:-1]) != np.maximum.reduceat(
        entry_keys, bounds[:-1]
    )
    return indices[np.repeat(is_shared, np.diff(bounds))]


def _find_common_hashes(texts_df: DataFrame, hash_fn: HashFunction) -> np.ndarray:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            hashes_per_text = (
                np.sort(hash_fn(text)) for text in iter_text_bytes(batch["text"])
            )
            yield pa.record_batch(
                {
                    "hash": np.concatenate(
                        [hashes[is_run_start(hashes)] for hashes in hashes_per_text]
                    ).view(np.int64)
                }
            )

    sampled_df = (
        texts_df.select("text")
        .sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(hash_texts, "hash long")
    )
    counts_df = (
        sampled_df.groupBy("hash").count().filter(F.col("count") >= _MIN_SAMPLED_COUNT)
    )
    return (
        most_frequent(counts_df, "hash", _MAX_COMMON_HASHES).to_numpy().view(np.uint64)
    )
