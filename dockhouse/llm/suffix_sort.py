"""Multikey quicksort for the byte strings in one bucket."""

import numpy as np


def sort_strings(
    padded: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted string's longest common prefix (LCP) length with its predecessor.

    The strings are the rows of a byte matrix, zero-padded to a multiple of eight bytes.
    """
    sort_keys = np.column_stack(
        [padded.view(">u8").astype(np.uint64), lengths.astype(np.uint64)]
    )
    order = multikey_quicksort(sort_keys)
    is_mismatch = padded[order[1:]] != padded[order[:-1]]
    padded_lcp = np.where(
        is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), padded.shape[1]
    )
    min_lengths = np.minimum(lengths[order[1:]], lengths[order[:-1]])
    return order, np.append(0, np.minimum(padded_lcp, min_lengths))


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot in one column, and only rows equal to the pivot
    advance to the next column. All active segments are partitioned together, so the loop runs once per level.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (is_active := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        columns = columns[is_active]
        segment_ids = np.repeat(np.arange(len(starts)), sizes)
        indices = (
            np.arange(len(segment_ids))
            + (starts - np.cumsum(sizes) + sizes)[segment_ids]
        )
        values = keys[order[indices], columns[segment_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], columns][segment_ids]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[indices] = order[indices[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        columns = (columns[:, None] + (0, 1, 0)).ravel()
    return order
