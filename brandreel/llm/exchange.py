"""The exchange algorithm for word clustering (Martin, Liermann and Ney, 1998).

It greedily increases the log-likelihood of a class bigram model by moving one word at a time to
the class with the highest gain. Up to a constant, the log-likelihood is the sum of n ln n over the
class bigram counts, minus twice the same sum over the class unigram counts.
"""

from __future__ import annotations

import numpy as np

# Two classes are reserved: one for the start and end of a text, and one for unassigned words.
BOUNDARY, UNPLACED = 0, 1
FIRST_WORD_CLASS = 2


def run_exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each word's class at a local optimum, given the square count matrix `bigrams`.

    The first two words represent `BOUNDARY` and `UNPLACED` and are the only members of those
    classes. The rest should be sorted by descending frequency, and are initialized round-robin.
    """
    words = np.arange(len(bigrams))
    classes = FIRST_WORD_CLASS + (words - FIRST_WORD_CLASS) % (
        n_classes - FIRST_WORD_CLASS
    )
    classes[:FIRST_WORD_CLASS] = words[:FIRST_WORD_CLASS]
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    # Each move must gain more than floating-point error, which guarantees termination.
    min_gain = 1e-9 * (bigrams.sum() + 1)
    has_moved = True
    while has_moved:
        has_moved = False
        for word in words[FIRST_WORD_CLASS:]:
            current_class = classes[word]
            self_count = bigrams[word, word]
            next_counts = np.bincount(classes, bigrams[word], n_classes)
            prev_counts = np.bincount(classes, bigrams[:, word], n_classes)
            next_counts[current_class] -= self_count
            prev_counts[current_class] -= self_count
            _update_class_bigrams(
                class_bigrams, current_class, -prev_counts, -next_counts, -self_count
            )
            gains = _compute_likelihood_gains(
                class_bigrams, prev_counts, next_counts, self_count
            )
            best_class = FIRST_WORD_CLASS + gains[FIRST_WORD_CLASS:].argmax()
            if gains[best_class] > gains[current_class] + min_gain:
                classes[word], has_moved = best_class, True
            _update_class_bigrams(
                class_bigrams, classes[word], prev_counts, next_counts, self_count
            )
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into a matrix of class bigram counts."""
    one_hot = np.eye(n_classes)[classes]
    return one_hot.T @ bigrams @ one_hot


def compute_gains_per_neighbour(class_bigrams: np.ndarray) -> np.ndarray:
    """Return each class's log-likelihood gain per neighbour, for a word too rare to affect counts.

    Rows are the preceding classes and then the following classes. Values are scaled by 1000 and
    rounded to integers, so their sums are exact in any order.
    """
    smoothed = class_bigrams + 0.5
    conditional_probs = [
        smoothed / smoothed.sum(axis=0),
        smoothed.T / smoothed.sum(axis=1),
    ]
    return np.rint(1000 * np.log(np.concatenate(conditional_probs)))


def _update_class_bigrams(
    class_bigrams: np.ndarray,
    class_id: int,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += prev_counts
    class_bigrams[class_id] += next_counts
    class_bigrams[class_id, class_id] += self_count


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    prev_counts: np.ndarray,
    next_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return each class's log-likelihood gain from adding a word excluded from `class_bigrams`."""
    next_classes = np.flatnonzero(next_counts)
    prev_classes = np.flatnonzero(prev_counts)
    diagonal = class_bigrams.diagonal()
    gains = _xlogx_delta(class_bigrams[:, next_classes], next_counts[next_classes]).sum(
        axis=1
    )
    gains += _xlogx_delta(class_bigrams[prev_classes].T, prev_counts[prev_classes]).sum(
        axis=1
    )
    gains += (
        _xlogx_delta(diagonal, prev_counts + next_counts + self_count)
        - _xlogx_delta(diagonal, prev_counts)
        - _xlogx_delta(diagonal, next_counts)
    )
    return gains - 2 * _xlogx_delta(
        class_bigrams.sum(axis=1) + prev_counts, next_counts.sum() + self_count
    )


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
