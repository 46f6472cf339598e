import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockhouse.llm.substrings import remove_repeated_substrings
from dockhouse.llm.suffix_sort import sort_strings
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, random_text


def assert_matches_brute_force(
    spark, docs: list[tuple], length: int = 200, **options
) -> None:
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            removal_mask[start : start + length] |= (
                counts[text[start : start + length]] > 1
            )
        num_spans = np.count_nonzero(np.diff(removal_mask.astype(int), prepend=0) == 1)
        expected.append(
            (
                doc_id,
                len(text),
                removal_mask.sum(),
                num_spans,
                np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
            )
        )
    result_df = remove_repeated_substrings(documents(spark, docs), length, **options)
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        expected,
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=16).map(bytes), min_size=1)
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    padded = np.array([list(string.ljust(16, b"\0")) for string in strings], np.uint8)
    order, prefix_lengths = sort_strings(
        padded, np.array([len(string) for string in strings])
    )
    sorted_strings = sorted(strings)
    assert [strings[i] for i in order] == sorted_strings
    assert prefix_lengths[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(sorted_strings, sorted_strings[1:])
    ]


@pytest.mark.parametrize(("length", "bucket_rows"), [(8, 500), (21, 40), (200, 20)])
def test_concatenated_passages_match_brute_force_across_buckets(
    spark, length, bucket_rows
):
    rng = random.Random(length)
    passages = [
        "".join(rng.choices("abé\x00", k=rng.randint(1, length // 3 + 1)))
        for _ in range(9)
    ]
    texts = ["".join(rng.choices(passages, k=rng.randrange(30))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), length, bucket_rows=bucket_rows
    )


def test_matching_context_extends_short_passage_to_min_length(spark):
    passage = random_text(0, 100, "abcdefgh")[:196]
    texts = [
        f"{random_text(seed, 3)}{passage}{random_text(-seed - 5000, 3)}"
        for seed in range(1500)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), bucket_rows=100)


def test_text_with_repeated_anchor_matches_text_with_single_occurrence(spark):
    passages = [random_text(seed, 100, "abcdefgh")[:200] for seed in range(20)]
    texts_with_repeats = [
        f"{passage}#{passage[:130]}#{passage[70:]}" for passage in passages
    ]
    assert_matches_brute_force(spark, list(enumerate(passages + texts_with_repeats)))


def test_edge_case_rows(spark):
    passage = random_text(0, 100, "abcdefgh")
    long_text = random_text(1, 40_000)
    edge_cases = [
        (None, f"<{passage[:200]}>"),
        (1, f"({passage[:200]})"),
        (1, f"[{passage[:199]}]"),
        (2, None),
        (3, ""),
        (4, random_text(2, 80)),
        (4, random_text(2, 80)),
        (5, "short"),
        (6, "short"),
        (7, "a" * 200),
        (8, "b" * 201),
        (9, f"x{'cd' * 70_000}y{'e' * 999}z"),
        (10, long_text),
        (11, long_text[62_000:66_000] + long_text[-300:]),
    ]
    assert_matches_brute_force(spark, edge_cases)


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
