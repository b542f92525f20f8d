"""Compact MinHash fingerprints of texts, computed with built-in Spark functions only.

Each shingle is hashed once; the top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, "One permutation hashing", 2012). Empty bins are filled from non-empty ones
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017), and only a few
low bits per bin are stored (Li and König, "b-bit minwise hashing", 2010). No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.text import lower_case
from brandreel.llm.columns import WORD_PATTERN, sanitize_text

_NUM_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of `bins` * `bits` bits from shingles of `shingle_words` lowercase words.

    Fingerprints are comparable only if they were built with the same settings.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins.bit_count() != 1:
            raise ValueError("bits must be 1, 2, 4 or 8, and bins a power of two.")
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle a word."
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the fingerprint as a bit-packed array of longs, which is never null.

        A text with fewer than `shingle_words` words is treated as a single shingle. Null, empty and
        blank texts therefore share a fingerprint that is dissimilar to that of any other text.
        """
        words = F.regexp_extract_all(
            lower_case(sanitize_text(text)), F.lit(WORD_PATTERN), 0
        )
        shingles = _let(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingles
        )
        return _let(_let(F.sort_array(shingles), self._minima), self._densify_and_pack)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

        The estimate corrects for unrelated bins colliding with probability 1 / 2 ** bits. Returns
        null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_mismatched_bins(left_long: Column, right_long: Column) -> Column:
            folded = diff_bits = left_long.bitwiseXOR(right_long)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(diff_bits, shift))
            return F.bit_count(
                folded.bitwiseAND(low_bit_mask) if self.bits > 1 else folded
            )

        mismatches = F.reduce(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return _let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingles(self, word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        )
        offsets = range(self.shingle_words)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(word_hashes, start + n) for n in offsets)),
        )

    def _bin_of(self, hash_value: Column) -> Column:
        """Return the bin index, which is non-decreasing in the hash, or -1 for null."""
        top_bits = F.shiftright(hash_value, 65 - self.bins.bit_length()).cast("int")
        return F.coalesce(top_bits + self.bins // 2, F.lit(-1))

    def _step(self, sorted_hashes: Column, index: Column) -> Column:
        """Return the distance in bins between the hash at `index` and the previous one."""
        return self._bin_of(F.get(sorted_hashes, index)) - self._bin_of(
            F.get(sorted_hashes, index - 1)
        )

    def _minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda _, index: self._step(sorted_hashes, index) > 0
        )

    def _densify_and_pack(self, minima: Column) -> Column:
        def pad_empty_bins(value: Column, index: Column) -> Column:
            padding = F.array_repeat(
                F.lit(None).cast("long"), self._step(minima, index) - 1
            )
            return F.concat(padding, F.array(value))

        minima_by_bin = F.flatten(F.transform(minima, pad_empty_bins))
        return _let(
            minima_by_bin,
            lambda bins: self._pack(lambda index: self._value(index, bins, minima)),
        )

    def _value(self, index: Column, bins: Column, minima: Column) -> Column:
        """Return the bin's minimum or, if empty, that of the first non-empty bin it probes.

        Each bin has its own pseudorandom probe sequence, which is the same for all texts. After a
        few hashed probes it falls back to ranking the non-empty bins by hash, so the search is
        bounded even for a text with a single shingle.
        """
        probes = (
            F.pmod(F.hash(index, F.lit(attempt)), self.bins)
            for attempt in range(_NUM_PROBES)
        )
        ranked = F.transform(
            minima, lambda x: F.array(F.xxhash64(index, self._bin_of(x)), x)
        )
        return F.coalesce(
            *(F.get(bins, i) for i in (index, *probes)), F.array_min(ranked)[1]
        )

    def _pack(self, get_bin_value: Callable[[Column], Column]) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, index: Column) -> Column:
            # Salt with the bin index so bins densified from the same value collide independently.
            low_bits = F.xxhash64(get_bin_value(index), index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        zero = F.lit(0).cast("long")
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)),
            lambda start: F.reduce(
                F.sequence(start, start + bins_per_long - 1), zero, append_bits
            ),
        )


def with_fingerprints(
    docs: DataFrame, method: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column computed over the full text. Equal texts get equal fingerprints."""
    return docs.withColumn("fingerprint", method.fingerprint())


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(
        F.transform(fingerprint, lambda part: F.format_string("%016x", part)), ""
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
