"""A fixed-size Bloom filter for key sets that are too large to broadcast directly.

Each key sets three bits in one 64-bit word, so the filter is a small table that Spark builds with
an aggregation and probes with a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words. Caps the broadcast at tens of MB regardless of the number of keys.
FILTER_WORDS = 1 << 20
# At this many keys, the false positive rate is about one in three.
MAX_FILTER_KEYS = 24 * FILTER_WORDS

_BITS_PER_KEY = 3


def mark_possible_matches(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true if `build_side` may contain the row's `keys`.

    Does not shuffle `rows`. There are no false negatives, and rows with a null key are always
    marked false. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    slot_col = f"{name}_slot"
    word_col = f"{name}_word"
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), FILTER_WORDS)
    key_mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, index) for index in range(_BITS_PER_KEY))
    )
    bloom_filter = build_side.groupBy(word_index.alias(slot_col)).agg(
        F.bit_or(key_mask).alias(word_col)
    )
    might_contain = F.col(word_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    for key in keys:
        might_contain &= F.isnotnull(key)
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col(slot_col), "left")
    return joined.withColumn(name, might_contain).drop(slot_col, word_col)


def _bit_mask(key_hash: Column, index: int) -> Column:
    """Return a single-bit mask whose position is given by the hash's `index`-th 6-bit group."""
    position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
