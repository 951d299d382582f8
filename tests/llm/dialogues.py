"""Reference implementation of conversation repair that searches over all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

Turn = tuple[int | None, str | None, str | None]


def reference_repair(turns: list[Turn]) -> tuple:
    """Return a conversation's (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    rows = sorted(turns, key=lambda row: [(value is not None, value) for value in row])
    defects = []
    for position, (_, role, text) in enumerate(rows):
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:position]]
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        defects.append(
            next((name for name, detected in checks.items() if detected), None)
        )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    role_codes = [(role or "")[:1] for _, role, _ in rows]
    cost, audit, lines = _find_min_cost_repair(rows, defects)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(role_codes)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _find_min_cost_repair(
    rows: list[Turn], defects: list[str | None]
) -> tuple[int, str, tuple[str, ...]]:
    """Find the minimum-cost repair with best-first search, breaking ties by audit string.

    States are deduplicated by position and last role, since the remaining edits depend on nothing else.
    """
    frontier, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, lines = heapq.heappop(frontier)
        role_codes = "".join(line[0] for line in lines)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, lines
        transitions = [(5, "I", 0, [f"{role}:"]) for role in ("user", "assistant")]
        if position < len(rows):
            _, original_role, text = rows[position]
            penalty = 5 * (defects[position] == "truncated")
            transitions.append((2, "D", 1, []))
            if defects[position] not in ("blank", "duplicate"):
                transitions.append((penalty, "K", 1, [f"{original_role}:{text}"]))
                transitions += [
                    (1 + penalty, "R", 1, [f"{role}:{text}"])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, new_lines in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*lines, *new_lines),
                ),
            )
