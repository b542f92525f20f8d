"""Minimum-cost edit scripts that make the roles in a conversation alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
There is exactly one valid role sequence per length. The turns are aligned against every length that
could still match the best cost so far, using the Wagner-Fischer algorithm restricted to the diagonal
band that this cost allows (Ukkonen, 1985). Ties go to the audit string that sorts first in ASCII.

A `pattern` has one letter per turn: s, u or a for its role, o for any other role (uppercase if the
turn is truncated), or `DISCARDED`. A `state` is the last role emitted, `START` or `END`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import product
from typing import NamedTuple

# Edit operations in ASCII order, which is also the tie-break order for equal costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

DISCARDED = "-"
START, END = "^$"
STATES = (START, "s", "u", "a", END)
VALID_TRANSITIONS = ("^$", "^s", "^u", "su", "ua", "au", "a$")

# Aligning against every length takes cubic time, so longer patterns are split into spans of this
# size and each span is aligned for every pair of states.
SPAN_TURNS = 24


class EditScript(NamedTuple):
    """A total cost and an `audit` string with one letter per edit. The smallest script is best."""

    cost: float
    audit: str


# Maps each reachable two-letter (start, end) state pair to its best edit script for a run of turns.
TransitionEdits = Mapping[str, EditScript]

_INFEASIBLE_EDITS = EditScript(math.inf, "")


def find_best_edits(pattern: str, ends: str = START + END) -> EditScript:
    """Return the best edit script for `pattern` from state `ends[0]` to state `ends[1]`."""
    retained = pattern.replace(DISCARDED, "")
    best = (
        _align(retained, ends)
        if len(retained) <= SPAN_TURNS
        else passages(retained)[ends]
    )
    audit, edits = [], iter(best.audit)
    for letter in pattern:
        audit.append(DELETE if letter == DISCARDED else next(edits))
        while audit[-1] == INSERT:
            audit.append(next(edits))
    return EditScript(
        best.cost + EDIT_COSTS[DELETE] * pattern.count(DISCARDED),
        "".join([*audit, *edits]),
    )


def passages(pattern: str) -> TransitionEdits:
    """Return the best edit script per state pair, omitting the fixed edits of discarded turns."""
    retained = pattern.replace(DISCARDED, "")
    spans = (
        retained[start : start + SPAN_TURNS]
        for start in range(0, len(retained) or 1, SPAN_TURNS)
    )
    state_pairs = ["".join(ends) for ends in product(STATES[:-1], STATES)]
    return compose_transitions(
        {ends: _align(span, ends) for ends in state_pairs} for span in spans
    )


def compose_transitions(segments: Iterable[TransitionEdits]) -> TransitionEdits:
    """Compose consecutive `segments`, starting each in the state where the previous one ended."""
    composed = {state * 2: EditScript(0, "") for state in STATES}
    for segment in segments:
        extended: dict[str, EditScript] = {}
        for ((first, middle), prefix), last in product(composed.items(), STATES):
            step = segment.get(middle + last, _INFEASIBLE_EDITS)
            candidate = EditScript(prefix.cost + step.cost, prefix.audit + step.audit)
            if candidate < extended.get(first + last, _INFEASIBLE_EDITS):
                extended[first + last] = candidate
        composed = extended
    return composed


def compress_transitions(found: TransitionEdits) -> TransitionEdits:
    """Replace each audit in `found` with two letters: an order-preserving rank and its end state.

    After `compose_transitions` on compressed segments, every second letter of an audit is
    therefore the state at the end of a segment.
    """
    ranked = enumerate(sorted(found, key=lambda ends: found[ends].audit), ord("A"))
    return {
        ends: EditScript(found[ends].cost, chr(rank) + ends[1]) for rank, ends in ranked
    }


def iter_output_turns(
    pattern: str, audit: str, state: str
) -> Iterator[tuple[int | None, str, str]]:
    """Yield (index in `pattern` or None if inserted, edit, role) per output turn of `audit`."""
    index = -1
    for edit in audit:
        index += edit != INSERT
        if edit != DELETE:
            state = pattern[index].lower() if edit == KEEP else "ua"[state == "u"]
            yield None if edit == INSERT else index, edit, state


def _align(turns: str, ends: str) -> EditScript:
    """Return the best alignment over all targets, trying lengths closest to `len(turns)` first."""
    best = _INFEASIBLE_EDITS
    # Two consecutive inserts are only useful at the end of a conversation, which bounds the length.
    for length in sorted(
        range(2 * len(turns) + 3), key=lambda n: _shift_cost(n - len(turns))
    ):
        if _shift_cost(length - len(turns)) > best.cost:
            break
        target = _build_target_roles(ends, length)
        if target is not None:
            best = min(best, _align_to_target(turns, target, ends[1] == END, best.cost))
    return best


def _build_target_roles(ends: str, length: int) -> str | None:
    """Return the unique valid sequence of `length` roles between the two states, or None."""
    first, last = ends
    for prefix in ("", "a", "s"):
        roles = (prefix + "ua" * length)[:length]
        path = first + roles + (END if last == END else "")
        if path[-1] == last and all(
            a + b in VALID_TRANSITIONS for a, b in zip(path, path[1:])
        ):
            return roles
    return None


def _shift_cost(offset: int) -> int:
    return offset * EDIT_COSTS[INSERT] if offset > 0 else -offset * EDIT_COSTS[DELETE]


def _align_to_target(
    turns: str, target: str, is_final_span: bool, max_cost: float
) -> EditScript:
    """Align `turns` to `target`. The result may be suboptimal if the optimum exceeds `max_cost`.

    The DP table stores suffix costs, so the backtrace runs forwards and can pick the smallest edit
    letter at each step. Inserts after the last turn are only allowed if `is_final_span` is set.
    """
    n_rows, n_columns = len(turns), len(target)
    band = [
        diagonal
        for diagonal in range(n_columns, -n_rows - 1, -1)
        if _shift_cost(diagonal) + _shift_cost(n_columns - n_rows - diagonal)
        <= max_cost
    ]
    table = {(n_rows, n_columns): (0, "")}

    def score_edit(
        edit: str, row: int, column: int, penalty: int = 0
    ) -> tuple[float, str]:
        return (
            table.get((row, column), _INFEASIBLE_EDITS)[0] + EDIT_COSTS[edit] + penalty,
            edit,
        )

    for row, diagonal in product(
        range(n_rows if is_final_span else n_rows - 1, -1, -1), band
    ):
        column, candidates = row + diagonal, []
        if row < n_rows and 0 <= column <= n_columns:
            candidates.append(score_edit(DELETE, row + 1, column))
        if 0 <= column < n_columns:
            letter = turns[row : row + 1]
            role = target[column]
            if role != "s":
                candidates.append(score_edit(INSERT, row, column + 1))
            if letter.lower() == role or (letter and role != "s"):
                edit = KEEP if letter.lower() == role else REROLE
                penalty = TRUNCATION_COST * letter.isupper()
                candidates.append(score_edit(edit, row + 1, column + 1, penalty))
        if candidates:
            table[row, column] = min(candidates)

    cost, _ = table.get((0, 0), _INFEASIBLE_EDITS)
    audit, row, column = "", 0, 0
    while cost < math.inf and (edit := table[row, column][1]):
        audit, row, column = (
            audit + edit,
            row + (edit != INSERT),
            column + (edit != DELETE),
        )
    return EditScript(cost, audit)
