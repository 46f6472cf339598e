"""Exact near-duplicate detection using Jaccard similarity of word n-grams and vertical partitioning.

Shingles are sorted into a global order, rarest first, which is range-partitioned into equally weighted
fragments. Each document's shingle set is split into one segment per fragment. The overlap of two sets is
computed per fragment and summed per pair, so no task needs either full set (Rong et al., "Fast and
scalable distributed set similarity joins for big data analytics", 2017).

Candidate pairs are pruned, without false negatives, to those that can still change a group:

- Sets with too many unique shingles to reach the threshold are dropped. Identical sets are deduplicated.
- Prefix filtering: two similar sets must share one of their first few shingles in the global order.
- The sets in a prefix shingle's posting list are first compared with a single leader. This merges a large
  group of near duplicates in linear time and leaves only cross-group pairs to verify.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhouse.llm.arrays import (
    iter_text_bytes,
    lengths_to_bounds,
    combine_hashes,
    to_list_array,
    is_run_start,
    split_batches,
)
from dockhouse.llm.components import merge_labels
from dockhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    join_skewed_aggregate,
    select_keyed_text,
)
from dockhouse.llm.screening import shared_fingerprints
from dockhouse.operators.joins import broadcast_if_small
from dockhouse.storage import materialize

_BYTES_PER_WORD = 6
_POSTINGS_PER_TASK = 1024
_PAIRS_PER_POSTING = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard index (``threshold``) for two sets to match."""

    words: int = 5
    threshold: Fraction | float = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as 64-bit hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.words, len(word_hashes)))
        hashes = np.sort(
            combine_hashes(
                word_hashes[i : len(word_hashes) - width + i + 1] for i in range(width)
            )
        )
        return hashes[is_run_start(hashes)]

    def is_reached(self, count: Column | int, total: Column | int) -> Column | bool:
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def links(self, overlap: Column, size_sum: Column) -> Column:
        return self.is_reached(overlap, size_sum - overlap)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fragments: int = 8,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the smallest id in the component,
    including the row's own) and ``component_size`` (its row count).

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle length
    produces one shingle. Null, empty and blank texts have no shingles and never match. Texts are never
    truncated.

    Each row is matched on its own text, even if its id is null or duplicated. Duplicate rows count as
    exact copies. A component has a null id only if all its rows do. Other columns are ignored regardless
    of name. Empty input returns no rows.
    """
    rows = materialize(_shingle_documents(docs, similarity))
    labelled = materialize(
        _label_components(_distinct_sets(rows), similarity, fragments)
    )
    components = labelled.groupBy("label").agg(
        F.min("first").alias("smallest"), F.sum("n").alias("rows")
    )
    members = materialize(
        join_skewed_aggregate(labelled, components, "label").select(
            "digest", "smallest", "rows"
        )
    )
    doc_columns = [*DOCUMENT_KEY, F.col("size").alias("n_shingles")]
    assigned = rows.join(members, "digest").select(*doc_columns, "smallest", "rows")
    singletons = rows.filter("digest IS NULL").select(*doc_columns, "doc_id", F.lit(1))
    return assigned.union(singletons).toDF(
        *DOCUMENT_KEY, "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each group, with all columns. Duplicate rows are kept once."""
    grouped = near_duplicate_groups(docs, similarity).filter("component_size > 1")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("stays")
    duplicate_keys = materialize(
        grouped.groupBy(*DOCUMENT_KEY, is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
    )
    unaffected, _ = join_document_results(
        docs, duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )
    canonical_copies, result_column = join_document_results(
        docs, duplicate_keys.filter("stays"), "inner"
    )
    return unaffected.union(
        canonical_copies.dropDuplicates([result_column]).drop(result_column)
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    fragments: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join and return all matching pairs of distinct sets and each row's set.

    The first DataFrame has ``left_id``, ``right_id`` and ``jaccard``, with each set identified by its
    smallest document id. The second has, per input row, ``doc_id``, that ``set_id`` and ``n_links``: the
    number of other rows it matches, including exact copies. Edge cases are handled as in
    ``near_duplicate_groups``. Prefer that function for deduplication, since n near duplicates produce
    O(n * n) pairs.
    """
    rows = materialize(_shingle_documents(docs, similarity))
    sets = _distinct_sets(rows)
    ordered = materialize(_apply_global_order(sets, similarity))
    holders = _build_prefix_index(ordered, similarity)
    pairs = _pairs_across_groups(
        holders.join(_find_cross_group_shingles(holders), "shingle"), similarity
    )
    edges = materialize(
        _verify_candidate_pairs(
            pairs, _split_into_segments(ordered, fragments), similarity
        )
    )

    edges = edges.union(edges.select("target", "source", "jaccard"))
    for side in ("source", "target"):
        edges = edges.join(
            sets.select("set", "first", "n").toDF(side, f"{side}_id", f"{side}_rows"),
            side,
        )
    neighbours = edges.groupBy(F.col("source").alias("set")).agg(
        F.sum("target_rows").alias("partners")
    )
    counts = sets.join(neighbours, "set", "left").selectExpr(
        "digest", "first", "n - 1 + coalesce(partners, 0) AS n"
    )
    members = rows.join(materialize(counts), "digest").select("doc_id", "first", "n")
    members = members.union(
        rows.filter("digest IS NULL").select("doc_id", "doc_id", F.lit(0))
    )
    unique_pairs = edges.filter(
        F.struct("source_id", "source") < F.struct("target_id", "target")
    )
    unique_pairs = unique_pairs.selectExpr(
        "source_id AS left_id", "target_id AS right_id", "jaccard"
    )
    return unique_pairs, members.toDF("doc_id", "set_id", "n_links")


def _shingle_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set ``size``, plus its ``shingles`` and their ``digest`` if it passes screening."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 << 20):
            sets = [
                similarity.shingles(text) for text in iter_text_bytes(batch["text"])
            ]
            sizes = np.array([len(shingles) for shingles in sets])
            is_candidate = similarity.is_reached(
                batch["shared"].fill_null(0).to_numpy(), sizes
            )
            sets = [
                shingles if keep else shingles[:0]
                for shingles, keep in zip(sets, is_candidate)
            ]
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                pa.binary(),
            )
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_bounds(sizes * is_candidate),
            )
            columns = [*batch.select(DOCUMENT_KEY).columns, sizes, digests, shingles]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY, "size", "digest", "shingles"]
            )

    n_bytes = F.sum(F.octet_length("text")).alias("n_bytes")
    texts = materialize(
        select_keyed_text(docs)
        .groupBy("text_key")
        .agg(n_bytes, F.count("*").alias("copies"))
    )
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    matches = shared_fingerprints(
        docs, similarity.shingles, total_bytes / _BYTES_PER_WORD
    )
    # A text with an exact duplicate shares all its shingles, so use its byte count as an upper bound.
    bounds = matches.select("text_key", F.size("fingerprints").alias("n")).union(
        texts.filter("copies > 1").drop("copies")
    )
    shared_counts = broadcast_if_small(
        bounds.groupBy("text_key").agg(F.sum("n").alias("shared"))
    )
    schema = (
        "doc_id long, text_key long, size long, digest binary, shingles array<long>"
    )
    return (
        select_keyed_text(docs)
        .join(shared_counts, "text_key", "left")
        .mapInArrow(shingle_batches, schema)
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate sets that passed screening, adding a ``set`` id, minimum doc id ``first`` and row count ``n``."""
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "size")
    sets = grouped.agg(
        F.first("shingles").alias("shingles"),
        F.min("doc_id").alias("first"),
        F.count("*").alias("n"),
    )
    return materialize(sets.withColumn("set", F.monotonically_increasing_id()))


def _label_components(
    sets: DataFrame, similarity: SimilarityConfig, fragments: int
) -> DataFrame:
    """Add a connected-component ``label`` to each set and drop its shingles.

    Each round compares a leader with the rest of its posting list and removes it from the list. Rounds
    continue while many pairs remain and each round at least halves them. All remaining pairs are then
    compared exhaustively.
    """
    ordered = materialize(_apply_global_order(sets, similarity))
    segments = _split_into_segments(ordered, fragments)
    labels = sets.drop("shingles").withColumn("label", F.col("set"))

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        return merge_labels(
            labels, materialize(_verify_candidate_pairs(pairs, segments, similarity))
        )

    holders = _build_prefix_index(ordered, similarity)
    pending_pairs = float("inf")
    while True:
        leader_pairs = materialize(_pair_with_leaders(holders, similarity))
        labels = materialize(verify_and_merge(leader_pairs))
        holders = leader_pairs.drop("label", "other").join(
            broadcast_if_small(labels.select("set", "label")), "set"
        )
        cross_group = materialize(_find_cross_group_shingles(holders))
        previous_pending = pending_pairs
        n_postings, pending_pairs = cross_group.agg(
            F.sum("holders"), F.sum(F.expr("1D * holders * outsiders"))
        ).first()
        if not pending_pairs:
            return labels
        if (
            pending_pairs <= _PAIRS_PER_POSTING * n_postings
            or pending_pairs > previous_pending / 2
        ):
            return verify_and_merge(
                _pairs_across_groups(holders.join(cross_group, "shingle"), similarity)
            )
        holders = holders.join(cross_group, "shingle", "left_semi")


def _apply_global_order(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that can still match, with only their shared ``shingles``, encoded as global sort keys."""
    exploded = sets.select("set", "size", F.explode("shingles").alias("shingle"))
    shared = exploded.groupBy("shingle").count().filter("count > 1")
    sort_key = F.expr(
        "shiftleft(bigint(log2(count - 1)), 57) | shiftrightunsigned(shingle, 7)"
    )
    sort_keys = F.sort_array(F.collect_list(sort_key)).alias("shingles")
    ordered = (
        join_skewed_aggregate(exploded, shared, "shingle")
        .groupBy("set", "size")
        .agg(sort_keys)
    )
    return ordered.filter(
        similarity.is_reached(F.size("shingles").cast("long"), F.col("size"))
    )


def _split_into_segments(ordered: DataFrame, fragments: int) -> DataFrame:
    """Split each set into one ``segment`` per ``fragment``, at quantiles of the global order."""
    sort_keys = ordered.select(F.explode("shingles").alias("place"))
    quantiles = F.percentile_approx(
        "place", [i / fragments for i in range(fragments)], 100
    )
    boundaries = sorted(set((sort_keys.agg(quantiles).first()[0] or [])[1:]))

    def filter_range(low: int, high: int) -> Column:
        return F.filter(
            "shingles", lambda sort_key: (sort_key > low) & (sort_key <= high)
        )

    segments = F.array(*map(filter_range, [-1, *boundaries], [*boundaries, 2**63 - 1]))
    return ordered.select(
        "set", F.posexplode_outer(segments).alias("fragment", "segment")
    ).filter("size(segment) > 0")


def _build_prefix_index(ordered: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one posting per set and prefix ``shingle``.

    The prefix contains every shingle that could be the first one shared with a matching set. ``rest`` is
    the length of the suffix starting at that shingle.
    """
    threshold = similarity.threshold
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )
    prefix = F.slice("shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int"))
    exploded = ordered.select(
        "set",
        "size",
        F.size("shingles").alias("n"),
        F.posexplode(prefix).alias("place", "shingle"),
    )
    return exploded.select(
        "shingle",
        "set",
        "size",
        F.expr("bigint(n - place) AS rest"),
        F.col("set").alias("label"),
    )


def _pair_with_leaders(holders: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each posting with its shingle's leader (``other``), the set with the highest ``rest / size``.

    A posting is dropped if its suffix is too short to match even the smallest set in the posting list.
    """
    leader = F.min(
        F.struct(-F.col("rest") / F.col("size"), "set", "label", "size", "rest")
    ).alias("other")
    pairs = join_skewed_aggregate(
        holders,
        holders.groupBy("shingle").agg(leader, F.min("size").alias("smallest")),
        "shingle",
    )
    is_candidate = similarity.links(F.col("rest"), F.col("size") + F.col("smallest"))
    return pairs.filter("set <> other.set").filter(is_candidate).drop("smallest")


def _find_cross_group_shingles(holders: DataFrame) -> DataFrame:
    """Find shingles that span multiple groups.

    Returns each shingle's ``largest`` group, its posting count (``holders``) and the number of postings
    outside the largest group (``outsiders``).
    """
    groups = holders.groupBy("shingle", "label").count().groupBy("shingle")
    return groups.agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"),
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    ).filter("outsiders > 0")


def _pairs_across_groups(holders: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each posting outside a shingle's largest group with that shingle's postings in other groups.

    Long posting lists are salted. In any match, the smaller set's suffix is long enough to match a set of
    its own size. Two postings that both fail this check, such as pages that only share a template, are
    never paired.
    """
    n_salts = F.ceil(F.col("holders") / _POSTINGS_PER_TASK)
    has_short_suffix = ~similarity.links(F.col("rest"), 2 * F.col("size"))
    left = holders.filter("label <> largest").withColumn("lacks", has_short_suffix)
    left = left.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    right = holders.select(
        "shingle",
        F.pmod(F.xxhash64("set"), n_salts).alias("salt"),
        F.explode(F.array_distinct(F.array(F.lit(False), ~has_short_suffix))).alias(
            "lacks"
        ),
        F.struct("set", "label", "size", "rest").alias("other"),
    )
    return left.join(right, ["shingle", "salt", "lacks"]).filter(
        "other.label = largest OR other.label < label"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum per-fragment overlaps and return the ``source`` and ``target`` labels of the matching pairs."""
    size_sum = F.col("size") + F.col("other.size")
    candidates = pairs.filter("label <> other.label").filter(
        similarity.links(F.least("rest", "other.rest"), size_sum)
    )
    pair_key = ["set", "partner", "source", "target", "both_sizes"]
    endpoints = F.struct("set", "label"), F.struct("other.set", "other.label")
    low = F.least(*endpoints)
    high = F.greatest(*endpoints)
    candidates = (
        candidates.select(low.set, high.set, low.label, high.label, size_sum)
        .toDF(*pair_key)
        .distinct()
    )
    partner_segments = segments.toDF("partner", "fragment", "partner_segment")
    segment_pairs = candidates.join(segments, "set").join(
        partner_segments, ["partner", "fragment"]
    )
    overlap = F.sum(F.size(F.array_intersect("segment", "partner_segment"))).alias(
        "overlap"
    )
    matches = (
        segment_pairs.groupBy(*pair_key)
        .agg(overlap)
        .filter(similarity.links(F.col("overlap"), F.col("both_sizes")))
    )
    return matches.selectExpr(
        "source", "target", "overlap / (both_sizes - overlap) AS jaccard"
    )
