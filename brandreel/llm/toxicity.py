"""A toxicity classifier that learns term interactions, where terms are toxic only in combination.

The terms of a text are its lowercased words and their prefixes, which let the model generalize to
inflected forms. Terms are hashed into a fixed number of buckets, and every bucket seen in the
labelled texts gets a weight and latent factors. The texts are encoded once, and a single
factorization machine is trained on the executors. Association tests against the label are used
only for feature scaling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.columns import map_texts, iter_text_slices, sanitize_text
from brandreel.llm.factorization_machine import FactorizationMachine, SparseRows
from brandreel.llm.parameter_mixing import TrainingConfig, fit_factorization_machine
from brandreel.llm.training import (
    MAX_TRAINING_ROWS,
    compute_example_weights,
    sample_labelled_docs,
)
from brandreel.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    byte_class,
    concat_ranges,
    utf8_bytes,
)
from brandreel.runtime import (
    materialize_with_metrics,
    store_as_table,
    create_scratch_dir,
)

# Caps the model at 9 MB with eight factors, regardless of vocabulary size.
NUM_BUCKETS = 1 << 18
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
STEM_LENGTHS = (4, 6)
# Thresholds for marker terms (strong toxicity indicators): the lift in toxic over clean texts, and
# the likelihood-ratio statistic, which corresponds to p of about 0.001.
MARKER_LIFT, MARKER_EVIDENCE = 4, 10.8
# Partner terms need only a weak association with toxicity, but enough examples to learn interactions.
PARTNER_EXAMPLES, PARTNER_EVIDENCE = 50, 5.0
# Partner values are scaled down in texts with more partner terms than this (three words' worth).
FULL_PARTNERS = 9
# A marker is a stronger signal in a short comment than in a page, so counts are scaled to page length.
REMARK_WORDS, PAGE_WORDS = 30, 300

# Each task returns a full model on every pass, so cap the task count and target this many bytes each.
_MAX_TASKS, _TEXT_PER_TASK = 6, 2 << 20
_WORD_BYTES = byte_class(rb"[a-z0-9\x80-\xFF]")


@dataclass(frozen=True)
class TermEncoder:
    """Encodes texts as sparse feature vectors over the sorted hash buckets in `terms`.

    Marker terms (`is_marker`) indicate toxicity on their own. Their value is log-scaled by count,
    and length normalization is capped at `PAGE_WORDS`. Partner terms (`is_partner`), such as the
    name of a group, are often harmless and have value 1 unless a text has more than `FULL_PARTNERS`
    of them. All other terms, regardless of frequency, are L2-normalized per text.
    """

    terms: np.ndarray
    is_marker: np.ndarray
    is_partner: np.ndarray

    def encode(self, texts: pa.Array) -> SparseRows:
        words = _words(texts)
        bucket_to_feature = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[self.terms] = np.arange(len(self.terms))
        text_indices, buckets, counts = _count_terms(words)
        features = bucket_to_feature.take(buckets).astype(np.intp)
        text_indices, features, counts = (
            arr.compress(features >= 0) for arr in (text_indices, features, counts)
        )

        markers = np.flatnonzero(self.is_marker.take(features))
        partners = np.flatnonzero(self.is_partner.take(features))
        sizes = words.tally(text_indices)
        n_partners = words.tally(text_indices[partners])
        n_others = np.maximum(
            sizes - n_partners - words.tally(text_indices[markers]), 1
        )
        values = np.repeat(np.float32(n_others**-0.5), sizes)
        values[partners] = (
            np.minimum(FULL_PARTNERS / n_partners[text_indices[partners]], 1) ** 0.5
        )
        lengths = words.counts.clip(REMARK_WORDS, PAGE_WORDS)[text_indices[markers]]
        values[markers] = np.log2(1 + counts[markers] * PAGE_WORDS / lengths)
        return SparseRows(lengths_to_offsets(sizes), features, values)


@dataclass(frozen=True)
class ToxicityModel:
    encoder: TermEncoder
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of at most `max_training_rows` documents labelled in `labels`.

    Every term in the examples gets a weight and `rank` latent factors; rank 0 gives a linear model.
    Near-duplicates and duplicate rows share the weight of one example. Examples are never collected
    to the driver, which holds only a few copies of the model. If the training set is empty or has
    no toxic examples, no text is predicted toxic. Other columns of either table are never read.
    """
    with create_scratch_dir(docs.sparkSession) as folder:
        store = partial(store_as_table, folder=folder)
        sample, metrics = materialize_with_metrics(
            sample_labelled_docs(docs, labels, label, max_training_rows),
            store,
            size="coalesce(sum(octet_length(text)), 0)",
        )
        weighted = sample.join(
            F.broadcast(store(compute_example_weights(sample, store))), "doc_id"
        )
        encoder, doc_frequencies = _fit_term_encoder(weighted)
        features_col = map_texts(
            lambda texts: encoder.encode(texts).pack(), pa.binary()
        )
        num_partitions = min(
            max(math.ceil(metrics["size"] / _TEXT_PER_TASK), 1), _MAX_TASKS
        )
        encoded = weighted.select("doc_id", "label", "share", features_col.alias("row"))
        examples = store(
            encoded.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")
        )
        machine = fit_factorization_machine(
            examples.coalesce(num_partitions), doc_frequencies, rank, training
        )
    return ToxicityModel(encoder, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if score >= 0.5, else 0.

    Only the text column is used. Null and empty texts score the same as a text with no known terms.
    Long texts are not truncated, and need about 30 bytes of memory per byte of text.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.machine.probabilities(model.encoder.encode(texts)))

    scored = docs.withColumn("score", map_texts(score, pa.float64()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _words(texts: pa.Array) -> TokenizedTexts:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return TokenizedTexts(pc.utf8_lower(cleaned), _WORD_BYTES)


def _count_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, count) arrays for words and stems. A short word is its own stem."""
    stems = [
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LENGTHS
    ]
    buckets = (
        _hash_to_buckets(terms, salt)
        for salt, terms in enumerate([words.vocabulary, *stems])
    )
    keys = [
        words.owners * NUM_BUCKETS + vocab_buckets.take(words.ids)
        for vocab_buckets in buckets
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return unique_keys // NUM_BUCKETS, unique_keys & (NUM_BUCKETS - 1), counts


def _hash_to_buckets(terms: pa.Array, salt: int) -> np.ndarray:
    """Bucket terms by a polynomial hash of their bytes. `salt` separates words and each stem length."""
    data, offsets = utf8_bytes(terms)
    lengths = np.diff(offsets)
    multiplier = np.uint64(HASH_MULTIPLIER)
    powers = np.full(lengths.max(initial=0), multiplier).cumprod()
    weighted = powers.take(concat_ranges(np.zeros_like(lengths), lengths)) * data
    hashes = np.add.reduceat(weighted, offsets[:-1]) + np.uint64(salt)
    return ((hashes ^ hashes >> 32) * multiplier >> 40).astype(np.int64) % NUM_BUCKETS


def _fit_term_encoder(examples: DataFrame) -> tuple[TermEncoder, np.ndarray]:
    """Return an encoder over all observed buckets, and each bucket's weighted document frequency."""

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the clean and toxic example weights per bucket. An extra bucket holds the totals."""
        counts = np.zeros((2, NUM_BUCKETS + 1))
        for batch in batches:
            for chunk in (
                batch[text_slice] for text_slice in iter_text_slices(batch["text"])
            ):
                labels = chunk["label"].to_numpy().astype(int)
                weights = chunk["share"].to_numpy()
                text_indices, buckets, _ = _count_terms(_words(chunk["text"]))
                np.add.at(
                    counts.ravel(),
                    labels[text_indices] * (NUM_BUCKETS + 1) + buckets,
                    weights[text_indices],
                )
                np.add.at(counts[:, NUM_BUCKETS], labels, weights)
        used_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "clean": counts[0, used_buckets],
                "toxic": counts[1, used_buckets],
            }
        )

    texts = examples.select("label", "share", sanitize_text().alias("text"))
    grouped = texts.mapInArrow(
        count_by_bucket, "bucket bigint, clean double, toxic double"
    ).groupBy("bucket")
    sums = (
        grouped.agg(*named_exprs(clean="sum(clean)", toxic="sum(toxic)"))
        .toArrow()
        .sort_by("bucket")
    )
    counts = np.array([sums[name].to_numpy() for name in ("clean", "toxic")]).round(9)
    (clean, toxic), (total_clean, total_toxic) = counts[:, :-1], counts[:, -1:]
    g_statistic = _likelihood_ratio(counts[:, :-1], counts[:, -1:]) * (
        toxic * total_clean > clean * total_toxic
    )
    has_high_lift = toxic * total_clean > MARKER_LIFT * clean * total_toxic
    is_marker = (g_statistic >= MARKER_EVIDENCE) & has_high_lift
    is_partner = (
        (g_statistic >= PARTNER_EVIDENCE)
        & (clean + toxic >= PARTNER_EXAMPLES)
        & ~is_marker
    )
    return (
        TermEncoder(sums["bucket"].to_numpy()[:-1], is_marker, is_partner),
        clean + toxic,
    )


def _likelihood_ratio(term_counts: np.ndarray, label_totals: np.ndarray) -> np.ndarray:
    """Return the likelihood-ratio (G-test) statistic of each term's label counts against the totals."""
    observed = np.array([term_counts, np.maximum(label_totals - term_counts, 0)])
    expected = (
        observed.sum(axis=1, keepdims=True) * label_totals / label_totals.sum(axis=0)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
