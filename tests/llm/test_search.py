import numpy as np
import pytest

from dockhouse.llm.search import top_k
from tests.compare import assert_same_rows
from tests.helpers import create_df, has_cartesian_join
from tests.llm.made_up import add_clashing_columns


def create_vectors_df(spark, rows: list, element_type: str = "long"):
    return add_clashing_columns(
        create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def reference_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(lambda a, b: a * b, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 10**9])
def test_top_k_matches_brute_force_across_tiles_and_merge_levels(spark, largest):
    """Small components produce frequent ties; large ones produce scores that exceed double precision."""
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-largest, largest + 1, (300, 4)).tolist()
        )
    )
    result_df = top_k(
        create_vectors_df(spark, rows[::10]),
        create_vectors_df(spark, rows),
        5,
        block_rows=8,
        shard_rows=25,
        fan_in=3,
    )
    assert_same_rows(result_df, reference_top_k(rows[::10], rows, 5))
    assert not has_cartesian_join(result_df)


def test_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [0.5, 0.5, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, valid_rows + valid_rows[:2] + invalid_rows, "float"
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5), reference_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_inputs_and_self_matches(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(0, [1])])
    assert [
        top_k(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
    assert top_k(single_df, single_df, 5, skip_own_id=False).count() == 1
