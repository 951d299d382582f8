"""Compute the minimum-cost edits that make the roles in a conversation alternate.

The initials of the repaired roles must match ``(s?(ua)+)?``, which is checked by a four-state
automaton. Each row is encoded as a *code*: ``s``, ``u``, ``a`` or ``o`` (other) for its role,
uppercased if its text is truncated, or ``x`` if it must be deleted. An *audit* is an edit script
with one letter per edit: ``K`` (keep), ``R`` (relabel), ``D`` (delete) or ``I`` (insert).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Indexed by state: the expected role, the next state, and the inserts needed to end a conversation.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_INSERTS = ("", "II", "I", "")

# Remaining cost to complete the conversation, indexed by state.
Costs = tuple[float, ...]
END_COSTS = tuple(EDIT_COSTS["I"] * len(inserts) for inserts in CLOSING_INSERTS)


class Path(NamedTuple):
    """An edit script with its cost and resulting ``state``. Paths sort by ``audit``."""

    audit: str
    cost: int
    state: int


def _get_transitions(code: str, state: int) -> list[Path]:
    """Return the transitions from ``state`` that consume one row.

    Insert-then-delete is omitted because it is equivalent to delete-then-insert.
    """
    transitions = [Path("D", EDIT_COSTS["D"], state)]
    penalty = TRUNCATED_COST * code.isupper()
    if code.lower() == "s" and state == START:
        transitions.append(Path("K", penalty, AFTER_SYSTEM))
    for inserts, row_state in (
        (("", state), ("I", _NEXT_STATE[state])) if code != "x" else ()
    ):
        audit = inserts + ("K" if code.lower() == _EXPECTED_ROLE[row_state][0] else "R")
        transitions.append(
            Path(
                audit, sum(map(EDIT_COSTS.get, audit)) + penalty, _NEXT_STATE[row_state]
            )
        )
    return sorted(transitions)


_TRANSITIONS = {
    code: [_get_transitions(code, state) for state in STATES] for code in "suaoSUAOx"
}


def _cost_table(codes: str, end_costs: Costs) -> list[Costs]:
    """Return the minimum remaining costs before each row, followed by ``end_costs``."""
    table = [end_costs]
    for code in reversed(codes):
        next_costs = table[-1]
        table.append(
            tuple(
                min(cost + next_costs[dst] for _, cost, dst in paths)
                for paths in _TRANSITIONS[code]
            )
        )
    return table[::-1]


def find_min_cost_paths(
    codes: str, end_costs: Costs, entry_states: Iterable[int]
) -> dict[int, Path]:
    """Return the minimum-cost path for each feasible entry state, breaking ties in ASCII order.

    The backward pass checkpoints its costs only every sqrt(n) rows. The forward pass recomputes
    the costs one block at a time and takes the first optimal transition in sort order.
    """
    block_size = math.isqrt(len(codes)) or 1
    blocks = [
        codes[start : start + block_size] for start in range(0, len(codes), block_size)
    ]
    checkpoints = [end_costs]
    for block in reversed(blocks):
        checkpoints.append(_cost_table(block, checkpoints[-1])[0])

    total_costs = checkpoints.pop()
    states = {entry: entry for entry in entry_states if total_costs[entry] < math.inf}
    audits = {entry: [] for entry in states}
    for block in blocks:
        table = _cost_table(block, checkpoints.pop())
        for entry, state in states.items():
            for code, costs, next_costs in zip(block, table, table[1:]):
                paths, min_cost = _TRANSITIONS[code][state], costs[state]
                edits, _, state = next(
                    path
                    for path in paths
                    if path.cost + next_costs[path.state] == min_cost
                )
                audits[entry].append(edits)
            states[entry] = state
    return {
        entry: Path(
            "".join(audits[entry]), int(total_costs[entry] - end_costs[state]), state
        )
        for entry, state in states.items()
    }


def crossings(codes: str) -> list[tuple[int, int, int]]:
    """Return ``(entry, exit, cost)`` for the best path between each state pair, sorted by audit.

    These tuples (at most 16) are sufficient to combine the rows with the rest of the conversation.
    """
    paths = []
    for target in STATES:
        end_costs = tuple(0 if state == target else math.inf for state in STATES)
        paths_by_entry = find_min_cost_paths(codes, end_costs, STATES)
        paths += zip(paths_by_entry.values(), paths_by_entry)
    return [(entry, path.state, path.cost) for path, entry in sorted(paths)]


def link_parts(
    parts: Sequence[Sequence[tuple[int, int, int]]],
) -> list[tuple[int, Costs]]:
    """Return each part's entry state and end costs, given the ``crossings`` of consecutive parts."""
    checkpoints = [END_COSTS]
    for transitions in reversed(parts):
        total_costs = [
            (entry, cost + checkpoints[-1][dst]) for entry, dst, cost in transitions
        ]
        checkpoints.append(
            tuple(
                min(total for entry, total in total_costs if entry == state)
                for state in STATES
            )
        )
    checkpoints.reverse()
    state, boundaries = START, []
    for transitions, costs, next_costs in zip(parts, checkpoints, checkpoints[1:]):
        boundaries.append((state, next_costs))
        state = next(
            dst
            for entry, dst, cost in transitions
            if entry == state and cost + next_costs[dst] == costs[state]
        )
    return boundaries


def apply_edits(
    audit: str, codes: str, state: int
) -> list[tuple[int | None, str | None]]:
    """Return the repaired turns as ``(source row index, new role)`` pairs.

    The index is ``None`` for inserted turns, and the role is ``None`` if it is unchanged.
    """
    turns, row_idx = [], 0
    for edit in audit:
        if edit != "D":
            turns.append(
                (
                    None if edit == "I" else row_idx,
                    None if edit == "K" else _EXPECTED_ROLE[state],
                )
            )
            state = (
                AFTER_SYSTEM
                if edit == "K" and codes[row_idx] in "sS"
                else _NEXT_STATE[state]
            )
        row_idx += edit != "I"
    return turns
