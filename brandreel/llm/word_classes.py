"""Exchange clustering for vocabularies of any size.

Reassigning a frequent word changes the best class for other words, so frequent words are exchanged
one at a time, using corpus-wide bigram counts, until convergence. All other words start in a single
class and are too rare to affect the rest. The executors assign them in parallel, each to the class
that best fits its neighbours across the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.exchange import (
    BOUNDARY,
    FIRST_WORD_CLASS,
    UNPLACED,
    count_class_bigrams,
    run_exchange_clustering,
    compute_gains_per_neighbour,
)
from brandreel.llm.word_chunks import Chunk, read_chunks, unpack_numbers, unpack_words
from brandreel.llm.words import to_binary_array, utf8_bytes

# In natural text, the n-th most frequent word has a relative frequency of about 1 / (15 n). A word
# below 1 / (32 n) is never treated as frequent.
_RARITY = 32


def cluster_words(
    chunks: DataFrame, n_classes: int, max_frequent_words: int
) -> DataFrame:
    """Return word, count and word_class for every word in `chunks`, regardless of chunk boundaries.

    The driver only holds a matrix of size `max_frequent_words` squared.
    """
    frequent_words = _find_most_frequent_words(chunks, max_frequent_words)
    texts = chunks.select(*Chunk._fields)
    bigrams = _count_frequent_bigrams(texts, frequent_words)
    classes = run_exchange_clustering(bigrams, n_classes)
    gains = compute_gains_per_neighbour(
        count_class_bigrams(bigrams, classes, n_classes)
    )
    # A word seen only once can fit a class by chance, so a size prior penalizes small classes.
    class_sizes = np.bincount(classes, minlength=n_classes).astype(float)
    class_sizes[BOUNDARY] = 0
    priors = np.rint(
        1000
        * np.log(class_sizes, out=np.full(n_classes, -np.inf), where=class_sizes > 0)
    )
    return _assign_word_classes(
        _collect_word_contexts(texts, frequent_words, classes),
        frequent_words,
        classes,
        gains,
        priors,
    )


def collect_count_matrix(cells: DataFrame, size: int) -> np.ndarray:
    """Sum `count` by `cell` (row * size + column) and collect the result as a square matrix."""
    sums = cells.groupBy("cell").agg(*named_exprs(count="sum(count)")).toArrow()
    matrix = np.zeros(size * size)
    matrix[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return matrix.reshape(size, size)


def to_sparse_cells(counts: np.ndarray) -> pa.RecordBatch:
    """Convert one task's flattened `counts` matrix to sparse rows for `collect_count_matrix`."""
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "count": counts[cells]})


def _find_most_frequent_words(chunks: DataFrame, limit: int) -> pa.Array:
    """Return the most frequent words, ties broken lexicographically, without a full word count.

    A frequent word gets at least half the minimum count from chunks where it has at least half the
    minimum relative frequency. That leaves at most 2 * `_RARITY` * `limit` words to count exactly.
    """
    min_freq, [total_tokens] = (
        1 / (_RARITY * limit),
        chunks.selectExpr("coalesce(sum(tokens), 0)").first(),
    )

    def count_words(
        predicate: Callable[[pa.Array, np.ndarray], np.ndarray], threshold: float
    ) -> pa.Table:
        def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, counts, chunk_tokens in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                words = unpack_words(words)
                counts = unpack_numbers(counts)
                word_counts = pa.record_batch({"word": words, "count": counts})
                yield word_counts.filter(
                    predicate(words, counts / chunk_tokens.as_py())
                )

        partial_counts = chunks[["words", "counts", "tokens"]].mapInArrow(
            emit_counts, "word string, count int"
        )
        totals = partial_counts.groupBy("word").agg(*named_exprs(count="sum(count)"))
        return totals.where(F.col("count") >= threshold * total_tokens).toArrow()

    candidates = count_words(lambda _, freqs: freqs >= min_freq / 2, min_freq / 2)[
        "word"
    ].combine_chunks()
    exact_counts = count_words(lambda words, _: pc.is_in(words, candidates), min_freq)
    ranked = exact_counts.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.array(ranked["word"][:limit].to_pylist(), pa.string())


def _lookup_word_indices(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's row index in the bigram matrix, or `UNPLACED` if it is not frequent."""
    indices = pc.index_in(words, frequent_words).fill_null(UNPLACED - FIRST_WORD_CLASS)
    return indices.to_numpy() + FIRST_WORD_CLASS


def _count_frequent_bigrams(texts: DataFrame, frequent_words: pa.Array) -> np.ndarray:
    size = FIRST_WORD_CLASS + len(frequent_words)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((size, size), np.int64)
        for chunk in read_chunks(batches):
            indices = _lookup_word_indices(chunk.words, frequent_words)
            current, (before, after) = indices[chunk.ids], chunk.neighbours(
                indices, BOUNDARY
            )
            counts += np.bincount(
                before * size + current, minlength=size * size
            ).reshape(size, size)
            counts[:, BOUNDARY] += np.bincount(
                current[after == BOUNDARY], minlength=size
            )
            counts[BOUNDARY, BOUNDARY] += np.count_nonzero(chunk.lengths == 0)
        yield to_sparse_cells(counts.ravel())

    return collect_count_matrix(
        texts.mapInArrow(count_bigrams, "cell bigint, count bigint"), size
    )


def _collect_word_contexts(
    texts: DataFrame, frequent_words: pa.Array, classes: np.ndarray
) -> DataFrame:
    """Return per-chunk word counts, plus both neighbour classes of each rare-word occurrence."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            word_classes = classes[
                _lookup_word_indices(chunk.words, frequent_words)
            ].astype(np.uint8)
            before, after = chunk.neighbours(word_classes, BOUNDARY)
            positions = np.flatnonzero(word_classes[chunk.ids] == UNPLACED)
            packed = (
                chunk.ids[positions].astype(np.int64) << 8 | after[positions]
            ) << 8 | before[positions]
            sorted_by_word = np.sort(packed)
            counts = np.bincount(chunk.ids)
            contexts = to_binary_array(
                sorted_by_word.astype("<u2"), 2 * counts * (word_classes == UNPLACED)
            )
            yield pa.record_batch(
                {"word": chunk.words, "count": counts, "around": contexts}
            )

    return texts.mapInArrow(
        extract_contexts, "word string, count bigint, around binary"
    )


def _assign_word_classes(
    word_contexts: DataFrame,
    frequent_words: pa.Array,
    classes: np.ndarray,
    gains: np.ndarray,
    priors: np.ndarray,
) -> DataFrame:
    n_classes = len(priors)

    def select_classes(words: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        current = classes[_lookup_word_indices(words, frequent_words)]
        best = (sums[:, 1:] + priors).argmax(axis=1)
        assigned = np.where(current == UNPLACED, best, current).astype(np.int32)
        counts = sums[:, 0].astype(np.int64)
        return pa.record_batch({"word": words, "count": counts, "word_class": assigned})

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum counts and gains per word. A batch's last word may continue in the next batch."""
        pending_word = pa.array([], pa.string())
        pending_sums = np.zeros((0, 1 + n_classes))
        for batch in batches:
            contexts, offsets = utf8_bytes(batch["around"])
            encoded = batch["word"].dictionary_encode()
            words = encoded.dictionary
            word_ids = encoded.indices.to_numpy().astype(np.int64)
            cells = np.repeat(word_ids * len(gains), np.diff(offsets)) + contexts
            cells[1::2] += n_classes
            context_counts = np.bincount(
                cells, minlength=len(words) * len(gains)
            ).reshape(len(words), -1)
            sums = np.column_stack(
                [
                    np.bincount(word_ids, batch["count"]),
                    context_counts.astype(float) @ gains,
                ]
            )
            if pending_word.equals(words[:1]):
                sums[:1] += pending_sums
            else:
                yield select_classes(pending_word, pending_sums)
            yield select_classes(words[:-1], sums[:-1])
            pending_word, pending_sums = words[-1:], sums[-1:]
        yield select_classes(pending_word, pending_sums)

    sorted_contexts = word_contexts.repartition("word").sortWithinPartitions("word")
    return sorted_contexts.mapInArrow(
        assign_partition, "word string, count bigint, word_class int"
    )
