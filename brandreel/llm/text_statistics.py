"""Word, symbol and repetition statistics used by the quality rules and the classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from brandreel.llm.columns import WORD_PATTERN, map_texts
from brandreel.llm.words import (
    TokenizedTexts,
    to_struct_array,
    lengths_to_offsets,
    byte_class,
)

REPEAT_WINDOW = 8
# Distinct words are counted per window of this many words. Over a whole text their ratio falls with
# length, which would make any text longer than the labelled examples look repetitive.
DISTINCT_WORD_WINDOW = 50
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTIC_FIELDS = (
    "words",
    "word_length",
    "words_per_line",
    "duplicate_line_share",
    "repeated_passage_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "short_word_share",
    "alphabetic_word_share",
    "sentence_end_share",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
)

_NOT_NEWLINE = byte_class(rb"[^\n]")


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of the `COUNT_FIELDS` of a text. All are 0 for a null or blank text.

    Words are split on ASCII whitespace, and word_chars counts their code points. n_symbols counts
    the characters #*$%&|<>. n_lines counts non-blank lines, and n_dup_lines those that duplicate an
    earlier line. n_repeat_words counts the words covered by any occurrence, including the first, of
    an 8-gram that appears more than once in the text.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return to_struct_array(**_compute_counts(texts, TokenizedTexts(texts)))

    return map_texts(compute, pa.struct(dict.fromkeys(COUNT_FIELDS, pa.int64())), text)


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of `STATISTIC_FIELDS`: the word count, and ratios that are 0 with no words."""
    return map_texts(
        _compute_statistics,
        pa.struct(dict.fromkeys(STATISTIC_FIELDS, pa.float64())),
        text,
    )


def _compute_counts(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    lines = TokenizedTexts(texts, _NOT_NEWLINE)
    has_word = pc.match_substring_regex(lines.vocabulary, WORD_PATTERN)
    n_lines = lines.total(has_word)
    text_indices, line_ids, _ = lines.distinct()
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - lines.tally(text_indices, has_word.to_numpy(zero_copy_only=False)[line_ids]),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, window_starts = words.windows(REPEAT_WINDOW)
    per_text_hashes = hashes + words.owners[window_starts].astype(np.uint64)
    _, inverse, frequencies = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = window_starts[frequencies[inverse] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return words.tally(words.owners[covered])


def _count_distinct_words_in_windows(words: TokenizedTexts) -> np.ndarray:
    positions = np.arange(len(words.ids))
    window_starts = (
        positions
        - (positions - lengths_to_offsets(words.counts)[words.owners])
        % DISTINCT_WORD_WINDOW
    )
    distinct_keys, _ = np.unique(window_starts << 32 | words.ids, return_counts=True)
    return words.tally(words.owners[distinct_keys >> 32])


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    counts = _compute_counts(texts, words)
    n_words, n_lines, n_chars = (
        np.maximum(counts[name], 1) for name in ("n_words", "n_lines", "word_chars")
    )
    text_indices, _, frequencies = words.distinct()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_indices, frequencies - 1)
    repeats_previous = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.vocabulary, pattern))

    def count_matching_chars(pattern: str) -> np.ndarray:
        return words.total(pc.count_substring_regex(words.vocabulary, pattern))

    return to_struct_array(
        words=words.counts,
        word_length=counts["word_chars"] / n_words,
        words_per_line=words.counts / n_lines,
        duplicate_line_share=counts["n_dup_lines"] / n_lines,
        repeated_passage_share=counts["n_repeat_words"] / n_words,
        distinct_word_share=_count_distinct_words_in_windows(words) / n_words,
        top_word_share=top_word_repeats / np.maximum(n_words, DISTINCT_WORD_WINDOW),
        stutter_share=words.tally(words.owners[1:][repeats_previous]) / n_words,
        short_word_share=count_matching_words(r"^\pL{1,3}[.,]?$") / n_words,
        alphabetic_word_share=count_matching_words(r"\pL") / n_words,
        sentence_end_share=count_matching_words(r"[.?]$") / n_words,
        symbols_per_word=counts["n_symbols"] / n_words,
        exclamations_per_word=count_matching_chars("!") / n_words,
        capital_share=count_matching_chars(r"\p{Lu}") / n_chars,
        digit_share=count_matching_chars(r"\d") / n_chars,
    )
