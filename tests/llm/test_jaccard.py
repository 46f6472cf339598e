import itertools
import random
from fractions import Fraction

import pytest

from dockhouse.llm import jaccard
from dockhouse.llm.components import merge_labels
from dockhouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df
from tests.llm.made_up import documents, random_text


def shingle_sets(texts: list[str], config: SimilarityConfig) -> list[set]:
    sets = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - config.words + 1, 1) if words else 0)
        sets.append({tuple(words[start : start + config.words]) for start in starts})
    return sets


def reference_clusters(texts: list[str], config: SimilarityConfig) -> list[tuple]:
    sets, labels = shingle_sets(texts, config), list(range(len(texts)))
    for (a, left), (b, right) in itertools.combinations(enumerate(sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and len(left & right) >= config.threshold * len(left | right)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def groups(docs, config: SimilarityConfig = SimilarityConfig()):
    return near_duplicate_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def test_clusters_match_reference_for_randomly_edited_texts(spark):
    rng = random.Random(0)
    texts = [random_text(seed, 30 + 10 * seed) for seed in range(12)]
    for _ in range(300):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(4)))
    rng.shuffle(texts)
    assert_same_rows(
        groups(documents(spark, texts)), reference_clusters(texts, SimilarityConfig())
    )


@pytest.mark.parametrize("threshold", [Fraction(2, 3), Fraction(4, 5)])
def test_clusters_match_reference_for_small_vocabulary(spark, threshold):
    rng = random.Random(1)
    config = SimilarityConfig(1, threshold)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randrange(13)))
        for _ in range(400)
    ]
    assert_same_rows(
        groups(documents(spark, texts), config), reference_clusters(texts, config)
    )


def test_similarity_join_returns_all_matching_pairs(spark):
    rng = random.Random(3)
    config = SimilarityConfig(1, 0.7)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randrange(11))) for _ in range(200)
    ]
    sets = shingle_sets(texts, config)
    neighbors = [
        [i for i, b in enumerate(sets) if a and 10 * len(a & b) >= 7 * len(a | b)]
        for a in sets
    ]
    first_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    edges = {
        (first_ids[a], first_ids[b])
        for a, ids in enumerate(neighbors)
        for b in ids
        if first_ids[a] < first_ids[b]
    }

    pairs, members = similar_pairs(documents(spark, texts), config)
    assert_same_rows(
        pairs,
        [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges],
    )
    assert_same_rows(
        members,
        [(i, first_ids[i], max(len(ids) - 1, 0)) for i, ids in enumerate(neighbors)],
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard, "_pairs_across_groups")
    rng, text = random.Random(2), random_text(0, 150)
    docs = documents(spark, [apply_random_edits(text, rng, 1) for _ in range(3000)])
    assert rows(groups(docs).groupBy("component_id").count()) == [(0, 3000)]


def test_pages_with_shared_template_skip_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard, "_pairs_across_groups")
    texts = [
        f"{random_text(0, 104)} {random_text(seed, 9 + seed % 15)}"
        for seed in range(1, 400)
    ]
    assert_same_rows(
        groups(documents(spark, texts)), reference_clusters(texts, SimilarityConfig())
    )


def test_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    edge_cases = [
        (1, "a b c d e f g h"),
        (2, "A\tB c d e f g h  i\n"),
        (3, "a b c d e f g"),
        (None, "a b c d e f g h"),
        (4, None),
        (5, ""),
        (6, " "),
        (6, " "),
        (7, "é x"),
        (8, "É x"),
        (9, "é X"),
        (10, "twice"),
        (10, "twice"),
        (10, "another"),
        (None, "nameless"),
        (12, long_text),
        (11, f"{long_text} more"),
    ]
    expected = [
        (1, 4, 1),
        (2, 5, 1),
        (3, 3, 3),
        (None, 4, 1),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (6, 0, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 7),
        *[(10, 1, 10)] * 3,
        (None, 1, None),
        (12, 99_996, 11),
        (11, 99_997, 11),
    ]
    docs = documents(spark, edge_cases)
    assert_same_rows(groups(docs), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 5, 6, 6, 7, 8, 10, 10, None, 11)],
    )


def test_empty_input(spark):
    assert groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    edges = create_df(
        spark, "source long, target long", [(node, node + 3) for node in range(197)]
    )
    labels = merge_labels(
        spark.range(200).selectExpr("id", "id AS label"), edges, links_per_task
    )
    assert (
        labels.select("label").distinct().count()
        == labels.selectExpr("id % 3", "label").distinct().count()
        == 3
    )
