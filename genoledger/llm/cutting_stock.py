"""Plan sequence packing from a length histogram using the cutting-stock method (Gilmore and Gomory, 1961).

The histogram has at most one entry per length up to the capacity, so the cost does not grow with corpus size.
Patterns are sparse, and this module avoids BLAS, whose threads can hang in a process that has forked to start Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_MAX_STALLED_ITERATIONS = 40


class PackingPlan(NamedTuple):
    """A packing plan in which ``patterns`` maps each tuple of lengths to the number of sequences that use it.

    ``cuts`` maps the length of a document's final chunk to its piece lengths, for chunks that are split further.
    """

    capacity: int
    cuts: dict[int, list[int]]
    patterns: Counter[tuple[int, ...]]


def plan_packing(
    length_counts: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan from ``length_counts``, the number of chunks of each length from 1 to ``capacity``.

    If the plan exceeds the ``max_padding`` budget by more than one sequence, split the longest piece in each
    underfilled pattern and solve again.
    """
    cuts = {length: [length] for length in length_counts}
    max_sequences = (
        math.ceil(
            sum(length * count for length, count in length_counts.items())
            / capacity
            / (1 - max_padding)
        )
        + 1
    )
    while True:
        demand: Counter[int] = Counter()
        for length, count in length_counts.items():
            for piece in cuts[length]:
                demand[piece] += count
        patterns = solve_cutting_stock(demand, capacity)
        sizes_to_split = {
            max(sizes)
            for sizes in patterns
            if sum(sizes) < (1 - max_padding) * capacity
        }
        refined_cuts = {
            length: [
                *leading,
                *(_cut_to_fit(last, capacity) if last in sizes_to_split else [last]),
            ]
            for length, (*leading, last) in cuts.items()
        }
        if patterns.total() <= max_sequences or refined_cuts == cuts:
            return PackingPlan(
                capacity,
                {length: pieces for length, pieces in cuts.items() if pieces[1:]},
                patterns,
            )
        cuts = refined_cuts


def _cut_to_fit(length: int, capacity: int) -> list[int]:
    """Split off the largest power-of-two fraction of ``capacity`` that fits. Such pieces combine to fill a sequence."""
    head = next(
        part
        for shift in range(capacity.bit_length())
        if (part := capacity >> shift) <= length
    )
    return [head, length - head] if head < length else [length]


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return pattern counts that exactly satisfy the demand for every size."""
    if not demand:
        return Counter()
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes])
    patterns: Counter[tuple[int, ...]] = Counter()

    def apply_pattern(counts: np.ndarray, max_repeats: int) -> None:
        if (
            repeats := min(
                max_repeats, int((remaining[counts > 0] // counts[counts > 0]).min())
            )
        ) > 0:
            patterns[tuple(np.repeat(sizes, counts).tolist())] += repeats
            remaining[:] -= repeats * counts

    columns, amounts = solve_lp_relaxation(sizes, remaining, capacity)
    for column, amount in zip(columns, amounts):
        apply_pattern(column, int(amount + 1e-6))
    for column in columns[np.argsort(-(amounts % 1), kind="stable")]:
        if (column * sizes).sum() == capacity:
            apply_pattern(column, 1)
    while remaining.any():
        apply_pattern(
            _find_fullest_pattern(sizes, remaining, capacity), int(remaining.max())
        )
    return patterns


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (as counts per size) and fractional amounts that minimize the number of sequences.

    Uses the revised simplex method with column generation: the dual values price each size, and a knapsack subproblem
    finds patterns with negative reduced cost. Stops when the objective is within a relative ``gap`` of a lower bound,
    or improves by less than that over ``_MAX_STALLED_ITERATIONS`` pricing rounds.
    """
    # Perturb each demand by a different amount to break ties that could make the simplex method cycle.
    columns, amounts, basis_inverse = _build_greedy_basis(
        sizes, demand * (1 + 1e-6 * np.sqrt(sizes / capacity)), capacity
    )
    lower_bound = (demand * (sizes / capacity)).sum()
    objectives = [np.inf] * _MAX_STALLED_ITERATIONS
    while True:
        duals = basis_inverse.sum(axis=0)
        pattern_idx, size_idx = _solve_pricing_problem(sizes, duals, capacity)
        lower_bound = max(
            lower_bound,
            (demand * duals).sum() / np.bincount(pattern_idx, duals[size_idx]).max(),
        )
        objectives.append(amounts.sum())
        if (
            objectives[-1] <= lower_bound * (1 + gap)
            or objectives[-1] * (1 + gap) >= objectives[-1 - _MAX_STALLED_ITERATIONS]
        ):
            return columns, amounts
        for _ in range(len(sizes)):
            profits = np.bincount(pattern_idx, duals[size_idx]) - 1
            entering = profits.argmax()
            if profits[entering] < _EPSILON:
                break
            pattern = np.bincount(
                size_idx[pattern_idx == entering], minlength=len(sizes)
            )
            nonzero_idx = np.flatnonzero(pattern)
            direction = (basis_inverse[:, nonzero_idx] * pattern[nonzero_idx]).sum(
                axis=1
            )
            leaving = np.where(
                direction > 1e-7, amounts / np.maximum(direction, 1e-7), np.inf
            ).argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            amount = amounts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            amounts = np.maximum(amounts - amount * direction, 0)
            basis_inverse[leaving], amounts[leaving], columns[leaving] = (
                pivot_row,
                amount,
                pattern,
            )
            duals = duals - profits[entering] * pivot_row


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an initial simplex basis, returning its patterns, their amounts and the inverse basis matrix.

    Each pattern exhausts one size, which later patterns exclude, so the inverse can be computed by substitution.
    """
    remaining = demand.copy()
    is_available = np.ones(len(sizes), bool)
    amounts = np.zeros(len(sizes))
    columns = np.zeros((len(sizes), len(sizes)), np.int64)
    basis_inverse = np.zeros((len(sizes), len(sizes)))
    for step, pattern in enumerate(columns):
        pattern[:] = _find_fullest_pattern(sizes, is_available * capacity, capacity)
        ratios = np.where(pattern > 0, remaining / np.maximum(pattern, 1), np.inf)
        exhausted_idx, amounts[step] = ratios.argmin(), ratios.min()
        remaining, is_available[exhausted_idx] = (
            np.maximum(remaining - amounts[step] * pattern, 0),
            False,
        )
        prior_steps = np.flatnonzero(columns[:step, exhausted_idx])
        basis_inverse[step, exhausted_idx] = 1
        basis_inverse[step] -= (
            columns[prior_steps, exhausted_idx, None] * basis_inverse[prior_steps]
        ).sum(axis=0)
        basis_inverse[step] /= pattern[exhausted_idx]
    return columns, amounts, basis_inverse


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the highest-value pattern containing each size, using dynamic programming over the used capacity.

    Returns two parallel arrays holding the pattern index and size index of every piece.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for space, first_fit in enumerate(
        np.searchsorted(-sizes, -np.arange(capacity + 1)).tolist()
    ):
        if first_fit < len(sizes):
            candidate_values = best_value[space - sizes[first_fit:]] + duals[first_fit:]
            best_idx = candidate_values.argmax()
            if candidate_values[best_idx] > 0:
                best_value[space], best_item[space] = (
                    candidate_values[best_idx],
                    first_fit + best_idx,
                )
    pattern_idx = size_idx = np.arange(len(sizes))
    space, pieces = capacity - sizes, []
    while len(pattern_idx):
        pieces.append((pattern_idx, size_idx))
        has_next = best_item[space] >= 0
        pattern_idx = pattern_idx[has_next]
        size_idx = best_item[space[has_next]]
        space = space[has_next] - sizes[size_idx]
    return tuple(map(np.concatenate, zip(*pieces)))


def _find_fullest_pattern(
    sizes: np.ndarray, available_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that includes the longest available piece, preferring longer pieces.

    Solves subset sum with a bitset in which bit n is set if a total of n is reachable.
    """
    longest, *others = np.repeat(
        np.arange(len(sizes)), np.minimum(available_counts, capacity // sizes)
    ).tolist()
    reachable_sums = [1 << int(sizes[longest])]
    for size_idx in others:
        if reachable_sums[-1] >> capacity:
            break
        reachable_sums.append(
            (reachable_sums[-1] | reachable_sums[-1] << int(sizes[size_idx]))
            & ((2 << capacity) - 1)
        )
    selected = [longest]
    total = reachable_sums[-1].bit_length() - 1
    for size_idx, prev_sums in reversed(list(zip(others, reachable_sums[:-1]))):
        if not prev_sums >> total & 1:
            selected.append(size_idx)
            total -= int(sizes[size_idx])
    return np.bincount(selected, minlength=len(sizes))
