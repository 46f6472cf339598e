"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed letter n-grams. Each language's
examples are clustered with spherical k-means, so different scripts or registers get separate centroids.
A text is assigned the language of the centroid with the highest cosine similarity. It is rejected if it
is much farther from that centroid than training examples of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.llm.corpus import unique_column_name, use_small_batches, text_or_empty
from dockhouse.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_CHUNK = 1 << 18
_CLUSTERING_PASSES = 8
_MIN_EXAMPLES_PER_CENTROID = 8
# 2**32 divided by the golden ratio, the usual multiplier for hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature IDF values, plus a language, weight column and spread for each centroid.

    Given a spread (a, b), a text with n distinct n-grams has an expected cosine of 1 / sqrt(a + b / n).
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    spreads: np.ndarray


def fit_language_model(
    labelled: DataFrame, examples_per_language: int = 1000, max_centroids: int = 4
) -> LanguageModel:
    """Fit a model on a bounded sample, reading only the ``text`` and ``lang`` columns.

    Each language contributes at most ``examples_per_language`` distinct, untruncated texts, sampled by
    hash, and is clustered in a single task. Rows with no language or no letters are not clustered. At
    most ``MAX_LANGUAGES`` languages are allowed, which bounds the model size (256 KiB per centroid).
    """
    examples = materialize(_sample_examples(labelled, examples_per_language))
    idf = _compute_idf(examples)

    def cluster_language(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vectors = [
            _tfidf_vector(text.as_py(), idf)
            for batch in batches
            for text in batch["text"]
        ]
        for weights, spread, share in _spherical_kmeans(
            [vector for vector in vectors if len(vector[0])], max_centroids
        ):
            row = {
                "lang": key[0].as_py(),
                "weights": weights.tobytes(),
                "spread": spread,
                "share": share,
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "lang string, weights binary, spread array<double>, share double"
    clusters = sorted(
        examples.groupBy("lang").applyInArrow(cluster_language, schema).collect()
    )
    weights = np.array(
        [np.frombuffer(row.weights, np.float32) for row in clusters]
    ).reshape(-1, _NUM_FEATURES)
    valid_indices = _prune_mislabelled_clusters(
        weights,
        np.array([row.lang for row in clusters]),
        np.array([row.share for row in clusters]),
    )
    spreads = np.array([clusters[i].spread for i in valid_indices])
    return LanguageModel(
        idf,
        [clusters[i].lang for i in valid_indices],
        weights[valid_indices].T.copy(),
        spreads,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` to every row of ``docs``.

    Only ``text`` is read, without truncation, so null ids and duplicate rows have no effect. A text is
    rejected if its score is below ``min_score_ratio`` times the expected score for its length. It still
    gets the nearest language, with ties broken by name. Texts that are null or have no letters, and all
    texts if the model is empty, are rejected as 'und' with score 0. The three new columns overwrite
    existing columns of the same name. Empty input returns no rows.
    """
    use_small_batches(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [
                _predict_language(text.as_py(), local_model, min_score_ratio)
                for text in texts
            ],
            _PREDICTION_TYPE,
        )

    temp_column = unique_column_name(docs, "guess")
    predictions = docs.withColumn(temp_column, predict(text_or_empty()))
    return predictions.withColumns(
        {field: F.col(temp_column)[field] for field in _PREDICTION_TYPE.names}
    ).drop(temp_column)


def _predict_language(
    text: str, model: LanguageModel, min_score_ratio: float
) -> tuple[str, float, bool]:
    features, weights = _tfidf_vector(text, model.idf)
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = weights @ model.centroids.take(features, axis=0)
    best = cosines.argmax()
    score = min(float(cosines[best]), 1.0)
    expected = (model.spreads[best] @ (1, 1 / len(features))) ** -0.5
    return model.languages[best], score, bool(score < min_score_ratio * expected)


def _sample_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language.

    Each language is first downsampled map-side to about twice the limit, to avoid shuffling all its rows.
    Duplicate texts have the same hash, so the sampling fraction is based on the distinct text count.
    """
    rows = labelled.select(F.col("lang").cast("string"), "text").dropna()
    counts = materialize(
        rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("count"))
    )
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    is_sampled = sample_key * F.col("count") <= 2 * limit
    sampled = (
        rows.join(F.broadcast(counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return (
        sampled.withColumn("place", rank).filter(F.col("place") <= limit).drop("place")
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    totals = (
        examples.mapInArrow(count_doc_frequencies, "feature long, holders long")
        .groupBy("feature")
        .sum("holders")
    )
    features, counts = (column.to_numpy() for column in totals.toArrow().columns)
    doc_frequencies = np.bincount(features, counts, _NUM_FEATURES)
    return (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _ngram_counts(text: str) -> SparseVector:
    """Count hashed n-grams after lowercasing and collapsing each run of non-letters into one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codes.view("U1"))
    codes = np.where(is_letter, codes, np.uint32(ord(" ")))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    chunk_counts = []
    for start in range(0, len(codes), _CHARS_PER_CHUNK):
        chunk = codes[start : start + _CHARS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
        hashes, ngrams = chunk * _HASH_MULTIPLIER, []
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ chunk[offset:]) * _HASH_MULTIPLIER
            ngrams.append(hashes[:_CHARS_PER_CHUNK])
        chunk_counts.append(
            np.unique(
                np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True
            )
        )
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = sum(
        np.bincount(features, counts, _NUM_FEATURES)
        for features, counts in chunk_counts
    )
    return np.flatnonzero(totals), totals[totals > 0]


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / (np.linalg.norm(weights) or 1)


def _spherical_kmeans(
    vectors: list[SparseVector], max_clusters: int
) -> Iterator[tuple[np.ndarray, list[float], float]]:
    """Run spherical k-means and yield each cluster's unit centroid, spread and share of the examples."""
    vectors = sorted(vectors, key=lambda vector: vector[1].tobytes())
    n_clusters = max(1, min(max_clusters, len(vectors) // _MIN_EXAMPLES_PER_CENTROID))
    labels = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_PASSES if vectors else 0):
        sums = [
            _sum_vectors(vectors, labels == cluster) for cluster in np.unique(labels)
        ]
        centroids = np.stack([total / np.linalg.norm(total) for total in sums], axis=1)
        labels = np.array(
            [
                (weights @ centroids.take(features, axis=0)).argmax()
                for features, weights in vectors
            ]
        )
    for cluster in np.unique(labels):
        total = _sum_vectors(vectors, labels == cluster)
        members = [vectors[i] for i in np.flatnonzero(labels == cluster)]
        yield total / np.linalg.norm(total), _fit_spread(members, total), len(
            members
        ) / len(vectors)


def _sum_vectors(vectors: list[SparseVector], mask: np.ndarray) -> np.ndarray:
    total = np.zeros(_NUM_FEATURES, np.float32)
    for i in np.flatnonzero(mask):
        features, weights = vectors[i]
        total[features] += weights
    return total


def _fit_spread(members: list[SparseVector], total: np.ndarray) -> list[float]:
    """Fit 1 / cosine**2 = a + b / n through the medians of the shorter and longer halves of a cluster.

    Each member is compared with the leave-one-out centroid, so it is scored like an unseen text.
    """
    members = sorted(members, key=lambda vector: -len(vector[0]))
    products = np.array(
        [weights @ total[features] for features, weights in members], float
    )
    inv_cosine_sq = (
        np.maximum(float(total @ total) - 2 * products + 1, 1)
        / np.maximum(products - 1, 1e-3) ** 2
    )
    points = np.column_stack(
        [[1 / len(features) for features, _ in members], inv_cosine_sq]
    )
    half = (len(points) + 1) // 2
    long = np.median(points[:half], axis=0)
    short = np.median(points[-half:], axis=0)
    slope = (
        max(0.0, (short[1] - long[1]) / (short[0] - long[0]))
        if short[0] > long[0]
        else 0.0
    )
    return [max(1.0, long[1] - slope * long[0]), slope]


def _prune_mislabelled_clusters(
    centroids: np.ndarray, languages: np.ndarray, shares: np.ndarray
) -> list[int]:
    """Return the indices of the clusters to keep, excluding those formed by mislabelled examples.

    A cluster is excluded if it is small and close to its nearest neighbour, and that neighbour is a much
    larger cluster of another language.
    """
    cosines = centroids @ centroids.T - 2 * np.eye(len(centroids))
    nearest_neighbours = [row.argmax() for row in cosines]
    return [
        i
        for i, nearest in enumerate(nearest_neighbours)
        if languages[nearest] == languages[i]
        or shares[i] >= min(0.1, shares[nearest] / 2)
        or cosines[i, nearest] < 0.5
    ]
