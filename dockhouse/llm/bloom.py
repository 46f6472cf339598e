"""A sharded Bloom filter for finding candidate duplicate hashes in a table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.arrays import to_binary_array, run_bounds, from_binary_array
from dockhouse.llm.corpus import choose_partition_count

# Each hash sets five bits in one 64-bit word. At four hashes per word, the false positive rate is about 0.5%.
_BITS_PER_HASH = 5
_HASHES_PER_WORD = 4


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int, shard_rows: int = 2 << 20
) -> Callable[[Column], Column]:
    """Build a predicate that matches every duplicate in a column of 64-bit hashes, with few false positives.

    The filter of *seen* hashes grows with the table, so it is split into independent shards. Tasks send
    each shard packed blocks containing at most two copies of each hash. A hash whose bits are already
    set is added to the shard's *duplicate* filter. Only the duplicate filters are collected and broadcast.
    Their total size is capped at ``max_bytes``, with a minimum of one word per shard. A lower cap raises
    the false positive rate but never causes false negatives.
    """
    num_rows = hashes.count()
    num_shards = choose_partition_count(hashes, num_rows, shard_rows)
    max_words = max_bytes // 8 // num_shards

    def partition_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(
                batch[0].to_numpy().view(np.uint64), return_counts=True
            )
            values = np.repeat(values, np.minimum(counts, 2))
            shard = _locate_bits(values, num_shards)[0]
            order = np.argsort(shard)
            offsets = run_bounds(shard[order])
            yield pa.record_batch(
                {
                    "shard": shard[order[offsets[:-1]]],
                    "block": to_binary_array(values[order], offsets),
                }
            )

    def build_shard_filter(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_filter = np.zeros(
            num_rows // num_shards // _HASHES_PER_WORD + 1, np.uint64
        )
        candidates = []
        for batch in batches:
            values, counts = np.unique(
                from_binary_array(batch["block"], "u8")[0], return_counts=True
            )
            _, word_index, mask = _locate_bits(values, num_shards)
            candidates.append(
                values[
                    (counts > 1)
                    | (seen_filter[word_index % len(seen_filter)] & mask == mask)
                ]
            )
            np.bitwise_or.at(seen_filter, word_index % len(seen_filter), mask)
        _, word_index, mask = _locate_bits(
            np.unique(np.concatenate(candidates)), num_shards
        )
        duplicate_filter = np.zeros(
            max(1, min(len(word_index) // _HASHES_PER_WORD + 1, max_words)), np.uint64
        )
        np.bitwise_or.at(duplicate_filter, word_index % len(duplicate_filter), mask)
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "words": [duplicate_filter.tobytes()]}
        )

    blocks = hashes.mapInArrow(partition_by_shard, "shard long, block binary")
    shard_filters = dict(
        blocks.groupBy("shard")
        .applyInArrow(build_shard_filter, "shard long, words binary")
        .collect()
    )
    filters = pa.array(
        [shard_filters.get(shard, bytes(8)) for shard in range(num_shards)], pa.binary()
    )
    broadcast_filters = hashes.sparkSession.sparkContext.broadcast(
        from_binary_array(filters, "u8")
    )

    @F.arrow_udf("boolean")
    def may_be_duplicate(values: pa.Array) -> pa.Array:
        words, offsets = broadcast_filters.value
        shard, word_index, mask = _locate_bits(
            values.to_numpy().view(np.uint64), num_shards
        )
        return pa.array(
            words[offsets[shard] + word_index % np.diff(offsets)[shard]] & mask == mask
        )

    return may_be_duplicate


def _locate_bits(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hash's shard, word index (to be taken modulo the shard size) and bit mask."""
    mask = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_HASH):
        mask |= np.uint64(1) << (hashes & np.uint64(63))
        hashes = hashes >> np.uint64(6)
    word_index, shard = np.divmod(hashes.astype(np.int64), num_shards)
    return shard, word_index, mask
