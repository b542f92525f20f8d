"""Brute-force reference implementations of the corpus operators, based only on their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Valid role transitions, keyed by role initial; "" is the start of the conversation.
_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for every run by comparing the text with shifts of itself."""
    vocab: dict[str, int] = {}
    ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = ids[period:] == ids[:-period]
        if np.count_nonzero(matches) >= (min_repeats - 1) * period:
            boundaries = np.flatnonzero(np.diff(matches, prepend=False, append=False))
            for start, stop in boundaries.reshape(-1, 2).tolist():
                if stop - start + period >= max(min_words, min_repeats * period):
                    min_periods.setdefault((start, stop - start + period), period)
    runs = ((start, length, period) for (start, length), period in min_periods.items())
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def build_run_report(doc_id: int, words: list[str]) -> tuple:
    runs = find_runs(words)
    most_repeated = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    run_stats = (
        (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
        if runs
        else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        sha256(serialized_runs),
        sha256(collapse_runs(words, runs)),
    )


def build_conversation_reports(rows: Iterable[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        (conv_id, *build_conversation_report(turns))
        for conv_id, turns in conversations.items()
    ]


def build_conversation_report(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    seen = set()
    faults = []
    for _, role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {"blank": not stripped, "duplicate": (role, text) in seen}
        checks["truncated"] = not stripped.endswith((".", "!", "?"))
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    cost, edit_script, lines = _find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        *(cost, edit_script, sha256("\n".join(lines))),
    )


def _find_min_cost_repair(turns: list[tuple], faults: list[str | None]) -> tuple:
    """Return the cheapest (cost, edit script, lines) by dynamic programming over the last role."""

    def append_turn(
        repairs: dict, role: str, text: str, edit: str, edit_cost: int
    ) -> list[tuple]:
        return [
            (
                role[0],
                (cost + edit_cost, edit_script + edit, [*lines, f"{role}:{text}"]),
            )
            for last_role, (cost, edit_script, lines) in repairs.items()
            if role and role[0] in _ALLOWED_NEXT_ROLES[last_role]
        ]

    def expand_with_inserts(repairs: dict) -> list[dict]:
        levels = [repairs]
        for _ in range(2):
            inserted = (
                append_turn(levels[-1], role, "", "I", 2)
                for role in ("user", "assistant")
            )
            levels.append(select_best_per_role(sum(inserted, [])))
        return levels

    def select_best_per_role(candidates: list[tuple]) -> dict:
        return dict(sorted(candidates, reverse=True))

    repairs = {"": (0, "", [])}
    for (_, role, text), fault in zip(turns, faults):
        candidates, penalty = [], fault == "truncated"
        for level in expand_with_inserts(repairs):
            candidates += [
                (last_role, (repair[0] + 3, repair[1] + "D", repair[2]))
                for last_role, repair in level.items()
            ]
            if fault in (None, "truncated"):
                candidates += append_turn(level, role, text, "K", penalty)
                candidates += append_turn(level, "user", text, "R", 2 + penalty)
                candidates += append_turn(level, "assistant", text, "R", 2 + penalty)
        repairs = select_best_per_role(candidates)
    return min(
        level[last_role]
        for level in expand_with_inserts(repairs)
        for last_role in ("", "a")
        if last_role in level
    )
