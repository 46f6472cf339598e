"""Bin packing over a length histogram, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences, allowing fractional configuration counts, such that every length is covered as often as it
occurs. Its size depends only on the capacity, not on the number of pieces.

It is solved by multiplicative weights, in phases, following Garg and Koenemann ("Faster and simpler
algorithms for multicommodity flow and other fractional packing problems", 2007). Each length has a
weight that decays exponentially as its demand is covered. Each phase covers another fraction of every
length's demand, using a knapsack solver to find the maximum-weight configuration containing that length.
"""

from bisect import bisect_left, insort
from collections import Counter
from math import ceil, exp

import numpy as np

# (length, number of copies) pairs, longest first.
Configuration = tuple[tuple[int, int], ...]

# Multiple phases consume lengths evenly. One phase works better when most pieces need their own sequence.
_PHASE_COUNTS = (2, 1)
_LEARNING_RATE = 0.002
# Initial weights are slightly superlinear in length, which saves short pieces for the last gaps.
_START_POWER = 1.0005
_RETRACES = 24
# Fractions of the fullest sequences to release during rounding, so that underfilled ones can be repacked.
_RESERVE_FRACTIONS = (0, 0.05, 0.15)
_EPSILON = 1e-6


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, given ``histogram[n]`` pieces of length n.

    The capacity is the histogram's last index. Tries several roundings and returns the one with the fewest
    sequences. Stops early once a plan is within one sequence of the lower bound set by the total length.
    """
    lower_bound = ceil(histogram @ np.arange(len(histogram)) / (len(histogram) - 1))
    plans = []
    for n_phases in _PHASE_COUNTS:
        solution = solve_lp_relaxation(histogram, n_phases)
        plans += [
            _round_solution(solution, histogram, reserve)
            for reserve in _RESERVE_FRACTIONS
        ]
        if min(map(Counter.total, plans)) <= lower_bound + 1:
            break
    return min(plans, key=Counter.total)


def solve_lp_relaxation(histogram: np.ndarray, n_phases: int) -> Counter[Configuration]:
    """Return fractional configuration counts that cover the histogram exactly."""
    demand = histogram.tolist()
    uncovered = histogram.tolist()
    solution = Counter()
    weights = np.where(
        histogram > 0, np.arange(len(histogram)) ** _START_POWER, -np.inf
    )
    knapsack = Knapsack(weights)
    for phases_left in reversed(range(n_phases)):
        for required_length in np.flatnonzero(histogram)[::-1].tolist():
            while (
                uncovered[required_length]
                > demand[required_length] * phases_left / n_phases + _EPSILON
            ):
                config = knapsack.heaviest_with(required_length, uncovered)
                step = min(
                    min(max(demand[n] / n_phases, copies), uncovered[n]) / copies
                    for n, copies in config
                )
                solution[config] += step
                for length, copies in config:
                    uncovered[length] -= step * copies
                    weights[length] *= exp(
                        -_LEARNING_RATE * step * copies / demand[length]
                    )
                    if uncovered[length] <= _EPSILON:
                        weights[length] = -np.inf
    return solution


class Knapsack:
    """Dynamic programming solver for the pricing problem: ``best[c]`` is the maximum weight for capacity c.

    The caller only ever decreases the weights, so a stale table remains an upper bound. Entries are
    updated lazily as searches visit them. The table is fully recomputed only when searches repeatedly
    fall short of that bound.
    """

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.best = np.zeros(len(weights))
        self._renew(len(weights) - 1)

    def heaviest_with(self, required_length: int, supply: list[float]) -> Configuration:
        """Return a configuration with ``required_length`` within one token of the maximum weight, supply permitting."""
        capacity = len(self.weights) - 1 - required_length
        for _ in range(_RETRACES):
            if self._retrace(capacity) > self.best[capacity] - 1:
                break
        else:
            self._renew(capacity)
        selected = Counter()
        weights = self.weights.copy()
        length = required_length
        capacity += required_length
        while length:
            selected[length] += 1
            capacity -= length
            if selected[length] + 1 > supply[length]:
                weights[length] = -np.inf
            length, _ = self._first_choice(capacity, weights)
        return tuple(sorted(selected.items(), reverse=True))

    def _first_choice(self, capacity: int, weights: np.ndarray) -> tuple[int, float]:
        """Return the best first length for ``capacity`` (0 if none fits) and the achievable total weight."""
        totals = weights[capacity::-1] + self.best[: capacity + 1]
        remaining = int(totals.argmax())
        return (
            (capacity - remaining, totals[remaining])
            if totals[remaining] > 0
            else (0, 0.0)
        )

    def _renew(self, max_capacity: int) -> None:
        for capacity in range(1, max_capacity + 1):
            self.best[capacity] = self._first_choice(capacity, self.weights)[1]

    def _retrace(self, capacity: int) -> float:
        """Update the entries along the best path from ``capacity`` and return the path's actual weight."""
        total = 0.0
        while True:
            length, self.best[capacity] = self._first_choice(capacity, self.weights)
            if not length:
                return total
            total = total + self.weights[length]
            capacity = capacity - length


def _used_capacity(config: Configuration) -> int:
    return sum(length * copies for length, copies in config)


def _round_solution(
    solution: Counter[Configuration], histogram: np.ndarray, reserve: float
) -> Counter[Configuration]:
    """Round the LP solution down, carrying fractional remainders forward, then pack the remaining pieces.

    A nonzero ``reserve`` releases all configurations with below-average fill, plus that fraction of the
    others, whose short pieces can then fill the gaps.
    """
    remaining = histogram.tolist()
    plan = Counter()
    carry = _EPSILON
    average_fill = histogram @ np.arange(len(histogram)) // (solution.total() or 1)
    for config, fractional_count in solution.items():
        if not reserve or _used_capacity(config) >= average_fill:
            rounded_count, carry = divmod(carry + fractional_count * (1 - reserve), 1)
            plan[config] = min(
                int(rounded_count),
                *(remaining[length] // copies for length, copies in config)
            )
            for length, copies in config:
                remaining[length] -= plan[config] * copies
    return _best_fit_decreasing(+plan, remaining)


def _best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the remaining pieces, longest first, into the smallest gaps that fit, filling equal gaps in bulk."""
    capacity = len(remaining) - 1
    gaps = sorted((capacity - _used_capacity(config), config) for config in plan)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            gap_index = bisect_left(gaps, (length,))
            free_space, config = (
                gaps[gap_index] if gap_index < len(gaps) else (capacity, ())
            )
            copies = min(free_space // length, remaining[length])
            n_sequences = remaining[length] // copies
            if config:
                n_sequences = min(n_sequences, plan[config])
                plan[config] -= n_sequences
                if not plan[config]:
                    del gaps[gap_index]
            new_config = tuple(
                sorted(
                    (Counter(dict(config)) + Counter({length: copies})).items(),
                    reverse=True,
                )
            )
            if not plan[new_config]:
                insort(gaps, (free_space - copies * length, new_config))
            plan[new_config] += n_sequences
            remaining[length] -= n_sequences * copies
    return +plan
