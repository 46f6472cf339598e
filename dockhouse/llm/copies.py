"""Two-pass exact deduplication that shuffles only candidate duplicates in the second pass.

The first pass builds a Bloom filter of potentially duplicated text hashes. In the second, rows that
do not match the filter are guaranteed unique and pass straight through. The rest are grouped by their
full SHA-256, so false positives cost time but never change the result.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated as
empty, and texts are hashed in full regardless of length. ``max_filter_bytes`` caps the broadcast size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.bloom import build_duplicate_filter
from dockhouse.llm.corpus import join_skewed_aggregate, text_or_empty
from dockhouse.storage import materialize

MAX_FILTER_BYTES = 128 << 20


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the hex ``text_sha256`` for each row.

    ``keep_id`` is the smallest id in a group of equal texts, and is null only if all their ids are null.
    Duplicate rows all count towards ``group_size``, and ``kept`` is true for every row whose id equals
    ``keep_id``. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    hashed = materialize(
        docs.select("doc_id", _normalized_text_digest().alias("digest"))
    )
    is_candidate = build_duplicate_filter(
        hashed.select(F.xxhash64("digest")), max_filter_bytes
    )(F.xxhash64("digest"))
    unique_docs = hashed.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    candidates = hashed.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return unique_docs.unionByName(
        join_skewed_aggregate(candidates, groups, "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last).

    Ties are broken arbitrarily. All columns are preserved, and empty input returns no rows.
    """
    hashes = F.xxhash64(_normalized_text_digest())
    is_candidate = build_duplicate_filter(
        docs.select(hashes.alias("hash")), max_filter_bytes
    )(hashes)
    first_row = F.min_by(F.struct("*"), F.struct(F.isnull("doc_id"), "doc_id")).alias(
        "first"
    )
    return docs.filter(~is_candidate).union(
        docs.filter(is_candidate)
        .groupBy(_normalized_text_digest())
        .agg(first_row)
        .select("first.*")
    )


def _normalized_text_digest() -> Column:
    # The pattern skips single spaces, which make up most whitespace and need no replacement.
    return F.unhex(
        F.sha2(
            F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "),
            256,
        )
    )
