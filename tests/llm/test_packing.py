import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockhouse.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from dockhouse.llm.packing_plan import Knapsack, plan_sequences, solve_lp_relaxation
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df
from tests.llm.made_up import add_clashing_columns


def coverage(plan: Counter, capacity: int) -> np.ndarray:
    covered = np.zeros(capacity + 1)
    for pattern, num_sequences in plan.items():
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            covered[length] += count * num_sequences
    return covered


def pack_token_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=30))
def test_lp_relaxation_and_rounded_plan_cover_histogram(counts):
    histogram = np.array([0, *counts])
    assert coverage(solve_lp_relaxation(histogram, 2), len(counts)) == pytest.approx(
        histogram, abs=1e-4
    )
    assert (
        coverage(plan_sequences(histogram), len(counts)).tolist() == histogram.tolist()
    )


def test_knapsack_matches_brute_force():
    weights = np.append(-np.inf, np.random.default_rng(0).random(7) * np.arange(1, 8))
    candidates = [
        items
        for size in range(8)
        for items in itertools.combinations_with_replacement(range(1, 8), size)
    ]
    best = [
        max(
            weights[list(items)].sum() for items in candidates if sum(items) <= capacity
        )
        for capacity in range(8)
    ]
    assert Knapsack(weights).best == pytest.approx(best)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert plan_sequences(histogram).total() == 900


def test_packing_is_contiguous_and_minimizes_sequence_count(spark):
    lengths = [
        *(
            np.random.default_rng(0).lognormal(4, 1, 2000).astype(int) % 512 + 1
        ).tolist(),
        *[37] * 1000,
    ]
    pieces = add_clashing_columns(
        create_df(spark, "length long", [(length,) for length in lengths]).repartition(
            5
        )
    )
    packed_df = pack_pieces(pieces, 512)
    assert packed_df.columns == [*pieces.columns, "sequence_id", "offset"]
    sequence_lengths = Counter()
    placements = sorted(rows(packed_df.select("sequence_id", "offset", "length")))
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id] and offset + length <= 512
        sequence_lengths[sequence_id] += length
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert sorted(sequence_lengths) == list(range(-(-sum(lengths) // 512)))


def test_splits_and_assembles_edge_case_documents(spark):
    edge_cases = [
        (None, pack_token_ids(5, 6, 7)),
        (1, None),
        (1, None),
        (2, b""),
        (3, pack_token_ids(*range(10, 18))),
    ]
    pieces = split_into_pieces(
        add_clashing_columns(create_df(spark, "doc_id long, ids binary", edge_cases)),
        4,
        end_id=1,
    )
    full_pieces = [
        (3, 0, 0, 4, pack_token_ids(10, 11, 12, 13)),
        (3, 1, 4, 4, pack_token_ids(14, 15, 16, 17)),
    ]
    full_pieces.append((None, 0, 0, 4, pack_token_ids(5, 6, 7, 1)))
    eos_pieces = [
        (*position, 1, pack_token_ids(1))
        for position in ((1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 2, 8))
    ]
    assert_same_rows(pieces, full_pieces + eos_pieces)
    assert_same_rows(
        assemble_sequences(pack_pieces(pieces, 4)).select("ids"),
        [piece[-1:] for piece in full_pieces] + [(pack_token_ids(1, 1, 1, 1),)],
    )


def test_very_long_document(spark):
    encoded = create_df(
        spark, "doc_id long, ids binary", [(0, pack_token_ids(*range(2_000_000)))]
    )
    assert (
        pack_pieces(split_into_pieces(encoded, 100, end_id=1), 100)
        .select("sequence_id")
        .distinct()
        .count()
        == 20_001
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(create_df(spark, "length long", []), 8).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length long", [(None,), (0,), (9,), (8,)]), 8)
