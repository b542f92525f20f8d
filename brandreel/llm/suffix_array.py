"""Suffix array construction by prefix doubling, which also locates repeated dyadic blocks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class RepeatedBlocks(NamedTuple):
    """Blocks of `width` symbols that are aligned to a multiple of `width` and occur more than once.

    The block at starts[i] occurs at the positions suffixes[firsts[i]:stops[i]].
    """

    width: int
    starts: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    def where(self, mask: np.ndarray) -> RepeatedBlocks:
        return RepeatedBlocks(
            self.width, self.starts[mask], self.firsts[mask], self.stops[mask]
        )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[RepeatedBlocks]]:
    """Return the suffix array of the integer `symbols` and the repeated blocks of width 1, 2, 4, ...

    Each pass doubles the compared prefix length and re-sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(symbols))
    # Tied suffixes share the index of their group's first slot as rank. The empty suffix ranks lowest.
    ranks = np.full(len(symbols) + 1, -1)
    slots = suffixes.copy()
    tied = suffixes.copy()
    keys = symbols
    width = 1
    levels = []
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        group_sizes = np.diff(group_starts, append=len(keys))
        new_ranks = np.repeat(slots[group_starts], group_sizes)
        counts = np.repeat(group_sizes, group_sizes)
        suffixes[slots], ranks[tied] = tied, new_ranks

        is_repeated = counts > 1
        blocks = np.flatnonzero(is_repeated & (tied & (width - 1) == 0))
        levels.append(
            RepeatedBlocks(
                width,
                tied[blocks],
                new_ranks[blocks],
                new_ranks[blocks] + counts[blocks],
            )
        )
        slots = slots.compress(is_repeated)
        tied = tied.compress(is_repeated)
        keys = ranks[tied] * len(ranks) + ranks[tied + width]
        width *= 2
    return suffixes, levels
