"""Score texts with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Texts are tokenized by
splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token. The vocabulary
grows with the corpus, so it stays in a table and is only accessed through joins; only the class
bigram matrix is shipped to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandreel.functions.measures import named_exprs
from brandreel.llm.columns import iter_text_slices
from brandreel.llm.exchange import BOUNDARY, FIRST_WORD_CLASS
from brandreel.llm.word_chunks import write_chunks, unpack_numbers
from brandreel.llm.word_classes import (
    cluster_words,
    to_sparse_cells,
    collect_count_matrix,
)
from brandreel.llm.words import to_binary_array, utf8_bytes
from brandreel.runtime import store_as_table, create_scratch_dir
from brandreel.sources.filesystem import escape_glob


@dataclass(frozen=True)
class ClusteringConfig:
    """Word clustering settings: the number of `classes` and of `frequent_words` to exchange singly.

    Every word is counted and assigned a class regardless of these settings. `smoothing` is added to
    each word's count, and is also the pseudo-count of the single out-of-vocabulary (OOV) token.
    """

    classes: int = 64
    frequent_words: int = 1000
    smoothing: float = 0.1

    def __post_init__(self) -> None:
        if not (FIRST_WORD_CLASS < self.classes < 256 and self.smoothing > 0):
            raise ValueError("A model needs 3 to 255 classes and a positive smoothing.")


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model with a materialized `lexicon` table of (word, count, word_class).

    `pairs` holds the class bigram counts and `types` the number of distinct words per class. Both
    arrays have one extra class for OOV words.
    """

    lexicon: DataFrame
    pairs: np.ndarray
    types: np.ndarray
    clustering: ClusteringConfig

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassBigramModel:
        """Load a model that `save` wrote to `path`. The lexicon is not collected to the driver."""
        params = spark.read.parquet(escape_glob(f"{path}/classes")).first().asDict()
        types = np.array(params.pop("types"))
        pairs = np.reshape(params.pop("pairs"), (len(types), len(types)))
        lexicon = spark.read.parquet(escape_glob(f"{path}/lexicon"))
        return cls(lexicon, pairs, types, ClusteringConfig(**params))

    def save(self, path: str) -> None:
        """Write the model to the new directory `path` so that other jobs can score texts with it.

        The classes are written last, so a partially saved model cannot be loaded.
        """
        self.lexicon.write.parquet(f"{path}/lexicon")
        counts = {"pairs": self.pairs.ravel().tolist(), "types": self.types.tolist()}
        classes_table = pa.Table.from_pylist([counts | asdict(self.clustering)])
        self.lexicon.sparkSession.createDataFrame(classes_table).write.parquet(
            f"{path}/classes"
        )

    @property
    def tokens(self) -> int:
        return int(self.pairs.sum())

    def masses(self) -> np.ndarray:
        """Return each class's smoothed count, the denominator of its emission probabilities."""
        return self.pairs.sum(axis=0) + self.clustering.smoothing * self.types

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities with Witten-Bell smoothing.

        The OOV class has no observed counts, so it gets its unigram probability after every class.
        """
        priors = self.masses() / self.masses().sum()
        if not self.tokens:
            return np.tile(priors, (len(priors), 1))
        backoff = np.append(priors[:-1], 0) / priors[:-1].sum()
        n_successors = np.maximum(np.count_nonzero(self.pairs, axis=1), 1)[:, None]
        probs = (self.pairs + n_successors * backoff) / (
            self.pairs.sum(axis=1, keepdims=True) + n_successors
        )
        probs *= 1 - priors[-1]
        probs[:, -1] = priors[-1]
        return probs


def fit_and_score(
    docs: DataFrame, held_out: Column, clustering: ClusteringConfig = ClusteringConfig()
) -> tuple[ClassBigramModel, DataFrame]:
    """Fit a model on the `docs` that are not `held_out`, and return it with scores for all rows.

    The output has doc_id, held_out, n_tokens, n_known, train_tokens, `score` (the text's log10
    probability), `base_score` (the same under a unigram model) and `perplexity`.

    A null or empty text has only the end-of-text token, and a null `held_out` is treated as false.
    Duplicate rows are each counted and scored. Ties are broken by word spelling and class number,
    so the result is independent of partitioning. With no training rows, every token is OOV and has
    probability 1. A very long text is processed in a single task, at about 100 bytes per word.
    Other columns are dropped.
    """
    labeled_docs = docs.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    label = F.struct("doc_id", "held_out")
    with create_scratch_dir(docs.sparkSession) as scratch_dir:
        train_chunks = write_chunks(
            labeled_docs.where("NOT held_out"), label, f"{scratch_dir}/training"
        )
        holdout_chunks = write_chunks(
            labeled_docs.where("held_out"), label, f"{scratch_dir}/others"
        )
        clustered_words = cluster_words(
            train_chunks, clustering.classes, clustering.frequent_words
        )
        lexicon = store_as_table(clustered_words)
        chunks = train_chunks.union(
            holdout_chunks.withColumn("chunk", F.expr("-1 - chunk"))
        )
        encoded_texts = store_as_table(
            _lookup_word_classes(chunks, lexicon, clustering)
        )
    model = _fit_class_model(
        encoded_texts.where("NOT label.held_out"), lexicon, clustering
    )
    return model, _compute_scores(encoded_texts, model)


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score `docs` with a fitted model, returning the `fit_and_score` columns except held_out."""
    with create_scratch_dir(docs.sparkSession) as scratch_dir:
        chunks = write_chunks(docs, F.struct("doc_id"), f"{scratch_dir}/chunks")
        return _compute_scores(
            store_as_table(
                _lookup_word_classes(chunks, model.lexicon, model.clustering)
            ),
            model,
        )


def _lookup_word_classes(
    chunks: DataFrame, lexicon: DataFrame, clustering: ClusteringConfig
) -> DataFrame:
    """Return each text's label, word classes (one byte each), known-word count and `log_counts`.

    `log_counts` is the sum of the log10 smoothed counts of the text's words.
    """
    chunk_vocab = chunks.selectExpr(
        "chunk", "posexplode(split(words, ' ')) AS (id, word)"
    )
    # Force a sort-merge join: words compress so well that Spark might broadcast a large lexicon.
    known_words = chunk_vocab.join(lexicon.hint("merge"), "word").drop("word")
    texts = chunks.selectExpr("chunk AS own_chunk", "ids", "lengths", "labels")
    oov_class = clustering.classes
    smoothing = clustering.smoothing

    def encode_chunk(chunk: pa.Table, words: pa.Table) -> pa.Table:
        ids, lengths = (unpack_numbers(chunk[name][0]) for name in ("ids", "lengths"))
        vocab_size = ids.max(initial=0) + 1
        counts = np.zeros(vocab_size)
        classes = np.full(vocab_size, oov_class, np.uint8)
        counts[words["id"].to_numpy()] = words["count"].to_numpy()
        classes[words["id"].to_numpy()] = words["word_class"].to_numpy()
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        token_classes = classes[ids]
        log_counts = np.bincount(
            text_indices, np.log10(counts + smoothing)[ids], len(lengths)
        )
        return pa.table(
            {
                "classes": to_binary_array(token_classes, lengths),
                "known": lengths
                - np.bincount(
                    text_indices[token_classes == oov_class], minlength=len(lengths)
                ),
                "log_counts": log_counts.astype(float),
                "label": chunk["labels"][0].values,
            }
        )

    schema = StructType.fromDDL("classes binary, known bigint, log_counts double")
    schema.add("label", chunks.schema["labels"].dataType.elementType)
    cogrouped = texts.groupBy("own_chunk").cogroup(known_words.groupBy("chunk"))
    return cogrouped.applyInArrow(encode_chunk, schema)


def _compute_bigram_indices(
    classes: pa.Array, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the class bigram ending at each token, and each text's offset."""
    values, offsets = utf8_bytes(classes)
    sequence = np.insert(values, offsets, BOUNDARY).astype(np.intp)
    return sequence[:-1] * n_classes + sequence[1:], offsets[:-1] + np.arange(
        len(classes)
    )


def _fit_class_model(
    texts: DataFrame, lexicon: DataFrame, clustering: ClusteringConfig
) -> ClassBigramModel:
    n_classes = clustering.classes + 1

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes * n_classes, np.int64)
        for classes in (batch["classes"] for batch in batches):
            for text_slice in iter_text_slices(classes):
                counts += np.bincount(
                    _compute_bigram_indices(classes[text_slice], n_classes)[0],
                    minlength=len(counts),
                )
        yield to_sparse_cells(counts)

    pairs = collect_count_matrix(
        texts.select("classes").mapInArrow(count_bigrams, "cell bigint, count bigint"),
        n_classes,
    )
    types = np.zeros(n_classes)
    for word_class, n_words in (
        lexicon.groupBy("word_class").agg(*named_exprs(words="count(*)")).collect()
    ):
        types[word_class] = n_words
    types[BOUNDARY], types[-1] = pairs.any(), 1
    return ClassBigramModel(lexicon, pairs, types, clustering)


def _compute_scores(texts: DataFrame, model: ClassBigramModel) -> DataFrame:
    class_counts = model.masses()
    smoothing = model.clustering.smoothing
    # P(token) = smoothed word count * weight of its (previous class, class) bigram.
    transition_probs = (
        model.transitions() if model.tokens else np.ones_like(model.pairs)
    )
    log_weights = np.log10(
        np.where(transition_probs > 0, transition_probs, 1)
        / np.maximum(class_counts, smoothing)
    )

    def sum_log_weights(classes: pa.Array) -> pa.Array:
        bigrams = (
            _compute_bigram_indices(classes[text_slice], len(log_weights))
            for text_slice in iter_text_slices(classes)
        )
        sums = [
            np.add.reduceat(log_weights.take(indices), starts)
            for indices, starts in bigrams
        ]
        return pa.array(np.concatenate([[], *sums]))

    n_end_tokens = model.pairs[:, BOUNDARY].sum()
    n_tokens = F.length("classes").cast("long") + 1
    log_counts = F.col("log_counts") + float(np.log10(n_end_tokens + smoothing))
    log_weight_sum = F.arrow_udf(sum_log_weights, "double").asNondeterministic()(
        "classes"
    )
    scored = texts.select(
        "label.*",
        n_tokens.alias("n_tokens"),
        (F.col("known") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * float(np.log10(class_counts.sum()))).alias(
            "base_score"
        ),
        (log_counts + log_weight_sum).alias("score"),
    )
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
