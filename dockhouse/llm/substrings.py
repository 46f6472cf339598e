"""Exact substring deduplication using a distributed suffix array.

A *window* is a byte string of the minimum match length. Sorting the suffix at every window would shuffle
hundreds of times the corpus size, so the suffix array is sparse. Each window selects an *anchor*
(minimizer) based only on its content, so identical windows select the same anchor and adjacent windows
usually share one. Only suffixes at anchors are sorted, each with the preceding bytes its windows cover.
Two windows are equal if and only if they match both before and after their anchors, so no repeat is missed.

1. Screening drops anchors whose prefix occurs only once.
2. The remaining suffixes are range-partitioned on sampled boundaries; equal suffixes may span buckets.
3. Each bucket is sorted by multikey quicksort, and longest common prefixes (LCP) identify its repeats.
4. Windows in the first or last run of a bucket are compared across bucket boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_text_bytes,
    to_binary_array,
    combine_hashes,
    split_batches,
    run_bounds,
    from_binary_array,
)
from dockhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_text,
    choose_partition_count,
    text_or_empty,
)
from dockhouse.llm.screening import to_fingerprints, shared_fingerprints
from dockhouse.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    spans_or_empty,
)
from dockhouse.llm.suffix_sort import sort_strings
from dockhouse.storage import materialize

_WORD_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16
_TEXT_BATCH_BYTES = 2 << 20

# Each row represents the windows within ``before`` + ``suffix``, beginning at ``start``. If the same bytes
# repeat immediately, as in periodic text, the row also covers those repeats, up to ``echo_end``.
_SUFFIX_SCHEMA = "doc_id long, text_key long, start long, echo_end long, before binary, suffix binary"
# A range with a null ``window`` is a confirmed repeat; otherwise it still needs a match in another bucket.
_RANGE_SCHEMA = "doc_id long, text_key long, start long, end long, window binary"


def remove_repeated_substrings(
    docs_df: DataFrame, min_length: int = 200, bucket_rows: int = 50_000
) -> DataFrame:
    """Remove every UTF-8 byte that belongs to a repeated substring of at least ``min_length`` bytes.

    All occurrences are removed. They are matched against the original input and may overlap or fall within
    the same text, but never span two texts. Each output row has ``doc_id``, ``n_bytes``, ``n_removed``,
    ``spans`` (maximal removed ranges) and ``kept`` (the remaining bytes, which may end mid-character).

    Null and empty texts have zero bytes. Long texts are searched in full, in overlapping chunks. Rows with
    a null or duplicate id are processed normally, so duplicate rows count as repeats of each other. Other
    columns are ignored, regardless of name. Empty input produces an empty result.
    """
    joined_df, result_col = join_document_results(
        docs_df.select("doc_id", "text"),
        find_repeated_spans(docs_df, min_length, bucket_rows),
    )
    spans = spans_or_empty(F.col(result_col).spans)
    annotated_df = joined_df.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        spans.alias("spans"),
        text_or_empty(),
    )
    return annotated_df.mapInArrow(
        _remove_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary",
    )


def find_repeated_spans(
    docs_df: DataFrame, min_length: int = 200, bucket_rows: int = 50_000
) -> DataFrame:
    """Return the byte ``spans`` that ``remove_repeated_substrings`` removes, for each document that has any."""
    if min_length < _WORD_BYTES:
        raise ValueError(f"min_length must be at least {_WORD_BYTES}")
    metadata_cols = F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length(
        "text"
    ).alias("n_bytes")
    metadata_df = materialize(
        select_keyed_text(docs_df)
        .select(*DOCUMENT_KEY, *metadata_cols)
        .filter(F.col("n_bytes") >= min_length)
    )
    distinct_texts = metadata_df.groupBy("digest", "text_key", "n_bytes")
    distinct_texts = materialize(
        distinct_texts.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    # Exact duplicates are removed in full, and only one copy of each is added to the suffix array.
    duplicates_df = metadata_df.join(
        distinct_texts.filter("copies > 1").select("digest"), "digest"
    )

    suffixes_df, n_suffixes = _find_candidate_suffixes(
        docs_df, distinct_texts, min_length
    )
    partitioned_df = suffixes_df.repartitionByRange(
        choose_partition_count(docs_df, n_suffixes, bucket_rows),
        "suffix",
        "text_key",
        "start",
    )
    ranges_df = materialize(
        partitioned_df.mapInArrow(
            lambda batches: _search_bucket(batches, min_length), _RANGE_SCHEMA
        )
    )
    boundary_df = ranges_df.filter("window IS NOT NULL")
    confirmed_df = boundary_df.groupBy("window").count().filter("count > 1")
    repeated_df = ranges_df.filter("window IS NULL").unionByName(
        boundary_df.join(confirmed_df, "window", "left_semi")
    )
    return merge_spans(
        repeated_df.drop("window").union(
            duplicates_df.select(*DOCUMENT_KEY, F.lit(0), "n_bytes")
        )
    )


def _find_candidate_suffixes(
    docs_df: DataFrame, texts_df: DataFrame, min_length: int
) -> tuple[DataFrame, int]:
    """Return the suffixes that pass screening and their estimated count."""

    def hash_anchors(text: bytes) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(hashes for hashes, _ in _find_anchors(text, min_length)),
            ]
        )

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            suffix_records = [
                (row_index, *suffix)
                for row_index, (text, fingerprints) in enumerate(
                    zip(iter_text_bytes(batch["text"]), batch["wanted"])
                )
                for suffix in _extract_suffixes(
                    text, fingerprints.values.to_numpy(), min_length
                )
            ]
            if suffix_records:
                row_indices, *columns = map(pa.array, zip(*suffix_records))
                column_names = [*DOCUMENT_KEY, "start", "echo_end", "before", "suffix"]
                yield pa.record_batch(
                    [*batch.select(DOCUMENT_KEY).take(row_indices).columns, *columns],
                    column_names,
                )

    total_bytes = texts_df.agg(F.sum("n_bytes")).first()[0] or 0
    shared_df = shared_fingerprints(
        docs_df,
        hash_anchors,
        2 * total_bytes / (min_length - _anchor_prefix_length(min_length) + 2),
    )
    candidates_df = materialize(
        texts_df.select(*DOCUMENT_KEY).join(
            shared_df.toDF("text_key", "wanted"), "text_key"
        )
    )
    joined_df, result_col = join_document_results(
        docs_df.select("doc_id", "text"), candidates_df, "inner"
    )
    estimated_count = candidates_df.agg(F.sum(F.size("wanted"))).first()[0] or 0
    return (
        joined_df.select(f"{result_col}.*", "text").mapInArrow(
            emit_suffixes, _SUFFIX_SCHEMA
        ),
        estimated_count,
    )


def _anchor_prefix_length(min_length: int) -> int:
    """Return the number of bytes every window is guaranteed to contain from its anchor onward."""
    return _WORD_BYTES * max(1, min_length // (5 * _WORD_BYTES))


def _find_anchors(
    text: bytes, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the anchors' prefix hashes and (start, position, end) rows for each chunk of a text.

    A window's anchor is its leftmost eight-byte word with the smallest hash. Start and end delimit the
    windows that selected the anchor.
    """
    prefix_length = _anchor_prefix_length(min_length)
    n_candidates = min_length - prefix_length + 1
    for chunk_start in range(0, len(text) - min_length + 1, _WINDOWS_PER_BATCH):
        chunk = text[chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_length - 1]
        words = np.ndarray(len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=1)
        minimizers = (
            words[: len(chunk) - prefix_length + 1] * GOLDEN_RATIO_64 >> 32 << 32
        )
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        n_compared = 1
        while n_compared < n_candidates:
            step = min(n_compared, n_candidates - n_compared)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_compared = n_compared + step
        bounds = run_bounds(minimizers)
        positions = minimizers[bounds[:-1]].astype(np.uint32)
        hashes = combine_hashes(
            words[positions + offset] for offset in range(0, prefix_length, _WORD_BYTES)
        )
        yield hashes, chunk_start + np.column_stack(
            [bounds[:-1], positions, bounds[1:] + min_length - 1]
        )


def _extract_suffixes(
    text: bytes, candidate_fingerprints: np.ndarray, min_length: int
) -> list[list]:
    suffixes, previous_end = [], -1
    for hashes, offsets in _find_anchors(text, min_length):
        for start, anchor, end in offsets[
            np.isin(to_fingerprints(hashes), candidate_fingerprints)
        ].tolist():
            context = [text[start:anchor], text[anchor:end]]
            if start <= previous_end and context == suffixes[-1][2:]:
                suffixes[-1][1] = end
            else:
                suffixes.append([start, 0, *context])
            previous_end = end
    return suffixes


def _search_bucket(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges and boundary candidates of one bucket.

    For each offset of the anchor within a window, the sorted suffixes form runs that match from the anchor
    to the window's end, and the sorted, reversed preceding bytes form runs that match back to its start.
    Windows that share both runs are equal.
    """
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    bytes_after, n_after = _to_padded_matrix(bucket["suffix"], min_length)
    order, lcp_after = sort_strings(bytes_after, n_after)
    bucket, bytes_after, n_after = (
        bucket.take(order),
        bytes_after[order],
        n_after[order],
    )
    bytes_before, n_before = _to_padded_matrix(
        bucket["before"], min_length, backwards=True
    )
    order, lcp_before = sort_strings(bytes_before, n_before)
    rank_before = np.argsort(order)

    def build_range_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, windows: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            *bucket.select(DOCUMENT_KEY).take(rows).columns,
            starts,
            ends,
            windows,
        ]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "end", "window"])

    anchors = bucket["start"].to_numpy() + n_before
    ends = bucket["echo_end"].to_numpy().copy()
    starts = np.where(ends > 0, anchors - n_before, anchors)
    for offset in range(min_length - _anchor_prefix_length(min_length) + 1):
        suffix_run_ids = np.cumsum(lcp_after < min_length - offset)
        rows = np.flatnonzero((n_before >= offset) & (n_after >= min_length - offset))
        group_keys = (
            suffix_run_ids[rows] << 32
            | np.cumsum(lcp_before < offset)[rank_before[rows]]
        )
        _, first_indices, group_ids, counts = np.unique_all(group_keys)
        repeated_rows = rows[counts[group_ids] > 1]
        starts[repeated_rows] = np.minimum(
            starts[repeated_rows], anchors[repeated_rows] - offset
        )
        ends[repeated_rows] = np.maximum(
            ends[repeated_rows], anchors[repeated_rows] - offset + min_length
        )

        boundary_rows = rows[first_indices][
            np.isin(suffix_run_ids[rows[first_indices]], suffix_run_ids[[0, -1]])
        ]
        if len(boundary_rows):
            windows = np.hstack(
                [
                    bytes_before[boundary_rows, :offset][:, ::-1],
                    bytes_after[boundary_rows, : min_length - offset],
                ]
            ).ravel()
            window_starts = anchors[boundary_rows] - offset
            yield build_range_batch(
                boundary_rows,
                window_starts,
                window_starts + min_length,
                to_binary_array(
                    windows, np.arange(len(boundary_rows) + 1) * min_length
                ),
            )
    rows = np.flatnonzero(ends)
    yield build_range_batch(
        rows, starts[rows], ends[rows], pa.nulls(len(rows), pa.binary())
    )


def _to_padded_matrix(
    strings: pa.Array, max_length: int, backwards: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    byte_values, bounds = from_binary_array(strings, "u1")
    matrix = np.zeros((len(strings), max_length + -max_length % _WORD_BYTES), np.uint8)
    direction = np.s_[:, ::-1] if backwards else np.s_[:, :]
    matrix[direction][
        (np.arange(matrix.shape[1]) < np.diff(bounds)[:, None])[direction]
    ] = byte_values
    return matrix, np.diff(bounds)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
        cleaned_texts = []
        for text, spans in zip(
            iter_text_bytes(batch["text"]), batch["spans"].to_pylist()
        ):
            bounds = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(cleaned_texts, pa.binary())
        )
