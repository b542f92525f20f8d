"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from brandreel.llm.columns import map_texts
from brandreel.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)

# MinHash values per label. A label is a long that packs one byte (digit) from each, big-endian.
LABEL_DIGITS = 8

_INT64_LIST_TYPE = pa.list_(pa.int64())
_SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.string(), "labels": _INT64_LIST_TYPE}
)


def shingle_set(width: int) -> Column:
    """Return the distinct 64-bit hashes of the `width`-word shingles of `text`, ignoring ASCII case.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """

    def compute(texts: pa.Array) -> pa.Array:
        shingles, sizes = _compute_shingle_sets(texts, width)
        return to_list_array(shingles.view(np.int64), sizes)

    return map_texts(compute, _INT64_LIST_TYPE)


def minhash_signature(width: int, num_labels: int, seed: int) -> Column:
    """Return a struct with the size, 128-bit digest and MinHash `labels` of the `shingle_set`.

    The probability that two sets agree on a given label digit is at least their Jaccard similarity.
    """
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(0, 2**32, num_labels * LABEL_DIGITS, np.uint32) | 1

    def compute(texts: pa.Array) -> pa.Array:
        shingles, sizes = _compute_shingle_sets(texts, width)
        offsets = lengths_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_hexdigest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        digits = np.zeros((len(texts), len(multipliers)), np.uint8)
        digits[sizes > 0] = _minhash_digits(
            shingles, offsets[:-1][sizes > 0], multipliers
        )
        packed = to_list_array(
            digits.view(">i8").astype(np.int64).ravel(), np.full(len(texts), num_labels)
        )
        return to_struct_array(
            n_shingles=sizes, digest=pa.array(digests), labels=packed
        )

    return map_texts(compute, _SIGNATURE_TYPE)


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingles of each text, concatenated, and the set sizes."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingles, window_starts = words.windows(width)
    text_indices = words.owners[window_starts]
    for start, end in pairwise(lengths_to_offsets(words.tally(text_indices))):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first], words.tally(text_indices[is_first])


def _minhash_digits(
    shingles: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return one MinHash byte per set and permutation. Odd multipliers permute the 32-bit integers."""
    values = (shingles >> 32).astype(np.uint32)
    min_hashes = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    ).T
    # The high bits of a minimum are almost always 0, so mix all of its bits into the output byte.
    return (min_hashes * np.uint32(0x9E3779B1)) >> 24
