"""Sampling and weighting of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.shingles import minhash_signature

# Default limit on the number of labelled documents used to fit a classifier.
MAX_TRAINING_ROWS = 40_000

# Two texts collide in at least one band with probability 99% if they share 85% of their shingles,
# and 6% if they share half.
_SHINGLE_WORDS, _BANDS = 5, 16


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether CRC-32(doc_id as string) modulo `num_folds` is `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return doc_id, text and binary `label` for up to `max_rows` documents, sampled by id hash.

    Drops labels other than 0 and 1, labels with no matching document, and ids with conflicting
    labels. Duplicate ids are deduplicated by keeping the lexicographically greatest text.
    """
    label = F.col(label_col).cast("double")
    valid_labels = (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .where("label IN (0, 1)")
    )
    # Pre-filter to the lowest hashes before sorting, so no single task processes a huge label set.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.where(
        sample_key * valid_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def compute_example_weights(
    sample: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return doc_id and `share` (1 / near-duplicate group size) per `sample_labelled_docs` row.

    Near-duplicates count as one example; otherwise each of their rare words would look predictive.
    Each row is grouped with the lowest doc_id that has the same label and shares a MinHash band.
    """
    bands = minhash_signature(_SHINGLE_WORDS, _BANDS, seed=0)["labels"].alias("bands")
    signatures = materialize(sample.select("doc_id", "label", bands))
    bucket_keys = ["label", "place", "band"]
    band_rows = signatures.selectExpr(
        "doc_id", "label", "posexplode(bands) AS (place, band)"
    )
    buckets = band_rows.groupBy(*bucket_keys).agg(
        *named_exprs(first="min(doc_id)", rows="count(*)")
    )
    # The sample size is capped, so all of these broadcasts are bounded too.
    matches = band_rows.join(
        F.broadcast(buckets.where("rows > 1")), bucket_keys, "left"
    )
    min_ids = materialize(
        matches.groupBy("doc_id").agg(
            *named_exprs(first="min(coalesce(first, doc_id))")
        )
    )
    grouped = min_ids.join(F.broadcast(min_ids.toDF("first", "leader")), "first")
    weights = grouped.groupBy("leader").agg(*named_exprs(share="1 / count(*)"))
    return grouped.join(F.broadcast(weights), "leader").select("doc_id", "share")
