"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

The pattern is a four-state automaton, and a row's transition costs depend only on its *symbol*: its role's initial and
its fault. Each symbol is therefore a 4x4 cost matrix, and consecutive rows combine by min-plus multiplication.
Runs of identical symbols use exponentiation by squaring, and the edits are then reconstructed by divide and conquer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import add
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Penalty for a truncated row that is not deleted.
TRUNCATED_COST = 1

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

INFINITE_COST = 2**60

# The inserts needed to complete a conversation from each state, and their costs.
FINAL_EDITS = ("", INSERT * 2, INSERT, "")
FINAL_EDIT_COSTS = tuple(EDIT_COSTS[INSERT] * len(edits) for edits in FINAL_EDITS)

_KEEP_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
}

CostVector = tuple[int, ...]
CostMatrix = tuple[CostVector, ...]


class Symbol(NamedTuple):
    """The properties of a row that determine its possible edits and their costs."""

    initial: str
    is_truncated: bool
    must_go: bool

    @classmethod
    def of(cls, role: str, fault: str | None) -> Symbol:
        if fault in (BLANK, DUPLICATE):
            return cls("", False, True)
        return cls(role[:1] if role[:1] in "sua" else "", fault == TRUNCATED, False)


def get_expected_role(state: int) -> tuple[str, int]:
    """Return the only role that an inserted or relabelled row can take in ``state``, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def get_state_after_keep(state: int, role: str) -> int:
    """Return the state after a row that keeps its role."""
    return _KEEP_TRANSITIONS[state, role[:1]]


def min_plus_product(
    matrix: Sequence[Sequence[int]], suffix_costs: CostVector
) -> CostVector:
    """Return the minimum cost from each state of a transition in ``matrix`` followed by ``suffix_costs``."""
    return tuple([min(*map(add, row, suffix_costs), INFINITE_COST) for row in matrix])


def _iter_transitions(symbol: Symbol, state: int) -> Iterator[tuple[int, str, int]]:
    """Yield (cost, edits, next state) for each way to consume a row. A third insert would only repeat the first's state."""
    for n_inserts in range(3):
        base_cost = n_inserts * EDIT_COSTS[INSERT]
        edits = n_inserts * INSERT
        yield base_cost + EDIT_COSTS[DELETE], edits + DELETE, state
        if not symbol.must_go:
            base_cost += TRUNCATED_COST * symbol.is_truncated
            yield base_cost + EDIT_COSTS[REROLE], edits + REROLE, get_expected_role(
                state
            )[1]
            if (state, symbol.initial) in _KEEP_TRANSITIONS:
                yield base_cost + EDIT_COSTS[KEEP], edits + KEEP, _KEEP_TRANSITIONS[
                    state, symbol.initial
                ]
        state = get_expected_role(state)[1]


def _split_runs_into_powers(symbols: Iterable[Symbol]) -> list[tuple[Symbol, int]]:
    """Split each run of identical symbols into power-of-two lengths, as (symbol, exponent) pairs."""
    runs = ((symbol, len(list(run))) for symbol, run in groupby(symbols))
    return [
        (symbol, level)
        for symbol, n_rows in runs
        for level in range(n_rows.bit_length())
        if n_rows >> level & 1
    ]


class EditPlanner:
    """Plans edits, caching matrix powers and edit choices across conversations.

    A choice depends only on the differences between suffix costs. These take few values, so the cache hit rate is high.
    """

    def __init__(self) -> None:
        self._power, self._advance, self._unroll = map(
            lru_cache(1 << 15), (self._power, self._advance, self._unroll)
        )

    def plan(
        self,
        symbols: Iterable[Symbol],
        state: int = START,
        suffix_costs: CostVector = FINAL_EDIT_COSTS,
    ) -> tuple[str, int]:
        """Return the minimum-cost edit script and its end state, given the remaining cost from each end state.

        Ties are broken lexicographically. Inserts after the last row are not included.
        """
        steps = []
        for symbol, level in reversed(_split_runs_into_powers(symbols)):
            steps.append((symbol, level, suffix_costs))
            suffix_costs = self._advance(symbol, level, suffix_costs)
        edit_script = []
        for symbol, level, suffix_costs in reversed(steps):
            edits, state = self._unroll(symbol, level, state, suffix_costs)
            edit_script.append(edits)
        return "".join(edit_script), state

    def crossing(self, symbols: Sequence[Symbol]) -> tuple[CostMatrix, CostMatrix]:
        """Return a segment's minimum cost and its edit script's lexicographic rank for each entry and exit state."""
        columns = exit_costs = [
            tuple(0 if state == target else INFINITE_COST for state in STATES)
            for target in STATES
        ]
        for symbol, level in reversed(_split_runs_into_powers(symbols)):
            columns = [
                min_plus_product(self._power(symbol, level), column)
                for column in columns
            ]
        edit_scripts = [
            [self.plan(symbols, entry, suffix_costs)[0] for suffix_costs in exit_costs]
            for entry in STATES
        ]
        return tuple(zip(*columns)), tuple(
            tuple(map(sorted(scripts).index, scripts)) for scripts in edit_scripts
        )

    def _power(self, symbol: Symbol, level: int) -> CostMatrix:
        """Return the cost matrix for ``2 ** level`` rows with the same symbol."""
        if level:
            half = self._power(symbol, level - 1)
            return tuple(
                zip(*(min_plus_product(half, column) for column in zip(*half)))
            )
        matrix = [[INFINITE_COST] * len(STATES) for _ in STATES]
        for state in STATES:
            for cost, _, next_state in _iter_transitions(symbol, state):
                matrix[state][next_state] = min(matrix[state][next_state], cost)
        return tuple(map(tuple, matrix))

    def _advance(
        self, symbol: Symbol, level: int, suffix_costs: CostVector
    ) -> CostVector:
        costs = min_plus_product(self._power(symbol, level), suffix_costs)
        return tuple(
            cost if cost == INFINITE_COST else cost - min(costs) for cost in costs
        )

    def _unroll(
        self, symbol: Symbol, level: int, state: int, suffix_costs: CostVector
    ) -> tuple[str, int]:
        if not level:
            return min(
                (cost + suffix_costs[next_state], edits, next_state)
                for cost, edits, next_state in _iter_transitions(symbol, state)
            )[1:]
        left_edits, state = self._unroll(
            symbol, level - 1, state, self._advance(symbol, level - 1, suffix_costs)
        )
        right_edits, state = self._unroll(symbol, level - 1, state, suffix_costs)
        return left_edits + right_edits, state


def resolve_segment_boundaries(
    segment_matrices: Sequence[tuple[CostMatrix, CostMatrix]],
) -> Iterator[tuple[int, CostVector]]:
    """Yield the entry state and suffix costs for each consecutive segment of a conversation."""
    segment_suffix_costs = [FINAL_EDIT_COSTS]
    for costs, _ in reversed(segment_matrices[1:]):
        segment_suffix_costs.append(min_plus_product(costs, segment_suffix_costs[-1]))
    state = START
    for (costs, ranks), suffix_costs in zip(
        segment_matrices, reversed(segment_suffix_costs)
    ):
        yield state, tuple(cost - min(suffix_costs) for cost in suffix_costs)
        state = min(
            (costs[state][end] + suffix_costs[end], ranks[state][end], end)
            for end in STATES
        )[2]
