"""Detect and collapse periodic runs: spans where a word sequence repeats consecutively.

The search uses internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015). For w a
power of two, a run with a period in [w, 2w) contains a block of w words that starts at a multiple
of w and recurs one period later. Each such block is therefore searched for in the adjacent window
of start positions, using range successor queries on a wavelet tree over the suffix array. The
matches form an arithmetic progression, leaving at most two candidate periods to extend word by
word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brandreel.llm.columns import map_texts, with_struct_fields
from brandreel.llm.suffix_array import RepeatedBlocks, build_suffix_array
from brandreel.llm.wavelet_tree import WaveletTree
from brandreel.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)

# With fewer repeats, a run may end before the period of a periodic block inside it is detectable.
MIN_REPEATS = 4

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add `n_words`, `runs` (sorted by start, then period) and the `collapsed` text to `docs`.

    A run is a struct of zero-based start, length and period, all measured in words. It is a maximal
    span, meaning no adjacent word continues its smallest period, with at least `min_words` words
    and `min_repeats` full periods. Words are split on ASCII whitespace and compared exactly. Runs
    may overlap or nest, and period length is unbounded. `collapsed` drops every word that falls
    after the first period of any run and joins the remaining words with single spaces.

    Null and empty texts have no runs and collapse to ''. Duplicate rows are processed separately.
    No shuffle is needed. Even very long texts are indexed in full, at about 150 bytes per word.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"Runs need at least {MIN_REPEATS} repeats to be found reliably."
        )

    def find_runs(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        starts, stops, periods = _WordIndex(words).runs(min_words, min_repeats)
        text_indices = words.owners[starts]
        runs = to_struct_array(
            start=starts - lengths_to_offsets(words.counts)[text_indices],
            length=stops - starts,
            period=periods,
        )
        return to_struct_array(
            n_words=words.counts,
            runs=to_list_array(runs, words.tally(text_indices)),
            collapsed=_join_excluding_ranges(words, starts + periods, stops),
        )

    return with_struct_fields(docs, map_texts(find_runs, _RESULT_TYPE))


class _WordIndex:
    """A suffix array index over the concatenated words of a batch of texts.

    Each text has its own symbol range, so there are no matches across texts. The wavelet tree
    stores suffix positions relative to the start of each text, which keeps it shallow.
    """

    def __init__(self, words: TokenizedTexts):
        symbols = words.owners * len(words.vocabulary) + words.ids
        suffixes, self._levels = build_suffix_array(symbols)
        self._origins = lengths_to_offsets(words.counts)[words.owners]
        self._tree = WaveletTree((suffixes - self._origins).astype(np.int32))
        self._fenced = np.concatenate([[-1], symbols, [-2]])

    def runs(self, min_words: int, min_repeats: int) -> np.ndarray:
        """Return a 3 x n array of run starts, stops and periods, sorted by start, then period."""
        spans_by_level = [np.zeros((3, 0), np.int64)]
        for blocks in self._levels:
            # The first block of a run occurs in every period of the run except possibly the last.
            min_occurrences = max(min_repeats, min_words // (2 * blocks.width - 1)) - 1
            frequent_blocks = blocks.where(
                blocks.stops - blocks.firsts >= min_occurrences
            )
            if len(frequent_blocks.starts):
                spans_by_level.append(
                    self._extend(*self._candidates(frequent_blocks), blocks.width)
                )
        starts, stops, periods = spans = np.concatenate(spans_by_level, axis=1)
        is_long = stops - starts >= np.maximum(min_words, min_repeats * periods)
        runs = spans[:, is_long][:, np.lexsort((periods[is_long], starts[is_long]))]
        # Multiples of a run's period yield the same span, so deduplicate to the smallest period.
        _, unique_indices = np.unique(runs[0] << 32 | runs[1], return_index=True)
        return runs[:, np.sort(unique_indices)]

    def _candidates(self, blocks: RepeatedBlocks) -> tuple[np.ndarray, np.ndarray]:
        """Return block starts and candidate periods: recurrence distances below twice the width."""
        width = blocks.width
        first = self._next_occurrence(blocks, np.full(len(blocks.starts), width))
        blocks = blocks.where(first < 2 * width)
        first = first[first < 2 * width]
        second = self._next_occurrence(blocks, first + 1)
        is_periodic = self._next_occurrence(blocks, second + 1) < 2 * width
        has_two_matches = (second < 2 * width) & ~is_periodic

        # Three occurrences imply that the step is a period of the block. A longer period must align
        # the word where the block's periodicity ends with the word where the progression's ends.
        starts = blocks.starts[is_periodic]
        nearest = first[is_periodic]
        step = second[is_periodic] - nearest
        block_extent, match_extent = (
            self._agreement(pos, step, 1, 3 * width)
            for pos in (starts, starts + nearest)
        )
        aligned_periods = nearest + match_extent - block_extent
        is_valid = (
            (block_extent < 2 * width)
            & (block_extent <= match_extent)
            & ((match_extent - block_extent) % step == 0)
        )
        is_valid &= aligned_periods < 2 * width
        return (
            np.concatenate(
                [
                    blocks.starts[~is_periodic],
                    blocks.starts[has_two_matches],
                    starts[is_valid],
                ]
            ),
            np.concatenate(
                [
                    first[~is_periodic],
                    second[has_two_matches],
                    aligned_periods[is_valid],
                ]
            ),
        )

    def _next_occurrence(
        self, blocks: RepeatedBlocks, min_distances: np.ndarray
    ) -> np.ndarray:
        """Return the distance to each block's next occurrence at least `min_distances` words away.

        Distances are capped at the end of the search window, twice the block width.
        """
        distances = np.full(len(min_distances), 2 * blocks.width)
        in_window = min_distances < distances
        if in_window.any():
            _, starts, range_starts, range_stops = blocks.where(in_window)
            positions = starts - self._origins[starts]
            successors = self._tree.successor(
                range_starts, range_stops, positions + min_distances[in_window]
            )
            distances[in_window] = np.minimum(successors - positions, 2 * blocks.width)
        return distances

    def _extend(
        self, starts: np.ndarray, periods: np.ndarray, width: int
    ) -> np.ndarray:
        """Extend each chain of adjacent candidates to its maximal span (start, stop, period)."""
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        is_chain_start = (np.diff(periods, prepend=0) != 0) | (
            np.diff(starts, prepend=0) != width
        )
        chain_starts = starts[is_chain_start]
        chain_stops = starts[np.roll(is_chain_start, -1)] + width
        periods = periods[is_chain_start]
        left_extension = self._agreement(
            chain_starts - 1, periods, -1, len(self._fenced)
        )
        right_extension = self._agreement(chain_stops, periods, 1, len(self._fenced))
        return np.array(
            [
                chain_starts - left_extension,
                chain_stops + right_extension + periods,
                periods,
            ]
        )

    def _agreement(
        self, starts: np.ndarray, shifts: np.ndarray, direction: int, limit: int
    ) -> np.ndarray:
        """Return the longest common extension of `starts` and `starts + shifts`, up to `limit`."""
        lengths = np.full(len(starts), limit)
        active = np.arange(len(starts))
        num_compared = 0
        while len(active) and num_compared < limit:
            offsets = np.arange(num_compared, min(2 * num_compared + 4, limit))
            positions = starts[active, None] + 1 + direction * offsets
            shifted_symbols = self._fenced.take(
                positions + shifts[active, None], mode="clip"
            )
            mismatches = self._fenced.take(positions, mode="clip") != shifted_symbols
            has_mismatch = mismatches.any(axis=1)
            lengths[active[has_mismatch]] = (
                num_compared + mismatches.argmax(axis=1)[has_mismatch]
            )
            active = active[~has_mismatch]
            num_compared = num_compared + len(offsets)
        return lengths


def _join_excluding_ranges(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Join each text's words with spaces, excluding words in any [start, stop) range."""
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(words.ids) + 1) for bounds in (starts, stops)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    retained_words = words.vocabulary.take(words.ids[keep_mask]).cast(pa.string())
    return pc.binary_join(
        to_list_array(retained_words, words.tally(words.owners[keep_mask])), " "
    )
