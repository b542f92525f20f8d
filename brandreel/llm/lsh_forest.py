"""Generate near-duplicate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by one of their MinHash labels, so those with the longest common
prefixes are adjacent. A bucket is a run of documents that share a prefix. Buckets are split on
further digits until they fit in a leaf, so the depth adapts to the density of the data. The trees
are range-partitioned, which spreads even a bucket of identical labels across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.llm.shingles import LABEL_DIGITS

# Minimum common prefix length for a candidate pair. At 40 bits, random collisions are rare.
MIN_DEPTH = 5
# A document is "crowded" if it was not compared with its whole bucket in more than this many trees.
SPARE_TREES = 2


def compute_num_trees(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of trees for a pair to share more than `SPARE_TREES` buckets.

    This fails with at most `miss_probability`. Otherwise, the pair is either emitted as a
    candidate or both of its documents are flagged as crowded.
    """
    collision_prob = similarity**MIN_DEPTH

    def compute_miss_probability(n_trees: int) -> float:
        collision_counts = range(SPARE_TREES + 1)
        return sum(
            math.comb(n_trees, n)
            * collision_prob**n
            * (1 - collision_prob) ** (n_trees - n)
            for n in collision_counts
        )

    n_trees = SPARE_TREES + 1
    while compute_miss_probability(n_trees) > miss_probability:
        n_trees += 1
    return n_trees


def find_candidate_pairs(signatures: DataFrame, leaf_size: int) -> DataFrame:
    """Return the distinct pairs a < b of (doc_id, labels) rows that are neighbors in any tree.

    Neighbors share a leaf, or are adjacent within a bucket at `MIN_DEPTH`. A row with a = b flags
    a crowded document, whose neighbors may not include all of its near duplicates.
    """
    entries = signatures.select("doc_id", F.posexplode("labels").alias("tree", "label"))
    sort_keys = ["tree", "label", F.xxhash64("doc_id", "tree")]

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, tree_ids, labels = (column.to_numpy() for column in batch.columns)
            left_ids, right_ids = (
                doc_ids[positions]
                for positions in _find_neighbour_positions(tree_ids, labels, leaf_size)
            )
            yield pa.record_batch(
                {
                    "a": np.minimum(left_ids, right_ids),
                    "b": np.maximum(left_ids, right_ids),
                }
            )

    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    pair_counts = (
        sorted_entries.mapInArrow(generate_pairs, "a long, b long")
        .groupBy("a", "b")
        .count()
    )
    return pair_counts.where(f"a < b OR count > {SPARE_TREES}").drop("count")


def estimate_jaccard(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching digits in two label arrays."""
    label_matches = " + ".join(
        f"int(((x >> {8 * digit}) & 255) = 0)" for digit in range(LABEL_DIGITS)
    )
    label_xors = f"zip_with({left}, {right}, (one, other) -> one ^ other)"
    total_matches = f"aggregate({label_xors}, 0, (n, x) -> n + {label_matches})"
    return F.expr(f"{total_matches} / ({LABEL_DIGITS} * size({left}))")


def _find_neighbour_positions(
    tree_ids: np.ndarray, labels: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of neighbors in a sorted batch; crowded entries are self-paired."""
    label_xors = (labels[1:] ^ labels[:-1]).view(np.uint64)
    next_prefix_len = sum(
        label_xors >> np.uint64(8 * digit) == 0 for digit in range(LABEL_DIGITS)
    )
    next_prefix_len[tree_ids[1:] != tree_ids[:-1]] = 0

    def assign_buckets(depth: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(next_prefix_len < depth)])

    leaf_depth = np.full(len(labels), MIN_DEPTH)
    for bucket_ids in map(assign_buckets, range(MIN_DEPTH, LABEL_DIGITS + 1)):
        leaf_depth += np.bincount(bucket_ids)[bucket_ids] > leaf_size

    # The first and last buckets may continue in another batch, so treat them as crowded.
    top_buckets = assign_buckets(MIN_DEPTH)
    crowded = np.flatnonzero(
        (leaf_depth > MIN_DEPTH) | (top_buckets == 0) | (top_buckets == top_buckets[-1])
    )
    adjacent = np.flatnonzero(next_prefix_len >= MIN_DEPTH)
    left = [crowded, adjacent]
    right = [crowded, adjacent + 1]
    prefix_len = next_prefix_len
    for distance in range(2, leaf_size):
        prefix_len = np.minimum(prefix_len[:-1], next_prefix_len[distance - 1 :])
        left.append(np.flatnonzero(prefix_len >= leaf_depth[:-distance]))
        right.append(left[-1] + distance)
    return np.concatenate(left), np.concatenate(right)
