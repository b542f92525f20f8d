"""Single-pass multi-pattern string matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick


class PhraseFinder:
    """An Aho-Corasick phrase matcher. Search speed is independent of the number of phrases."""

    def __init__(self, phrases: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for phrase in phrases:
            self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield `(start, end, phrase)` for every match, including overlaps, ordered by end."""
        if len(self._automaton):
            for last_index, phrase in self._automaton.iter(text):
                yield last_index + 1 - len(phrase), last_index + 1, phrase
