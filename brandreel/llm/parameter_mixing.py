"""Train a factorization machine with iterative parameter mixing (McDonald, Hall and Mann, 2010).

In each epoch, every task trains a copy of the model on its own partition with mini-batch AdaGrad,
updating only the features present in each mini-batch. The per-task models are then averaged
feature by feature. This converges in a few epochs, where full-batch gradient descent would need
dozens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brandreel.llm.factorization_machine import FactorizationMachine, SparseRows
from brandreel.llm.words import to_binary_array

_MINI_BATCH_SIZE = 16
# Small datasets are repeated within an epoch until at least this many rows have been processed.
_MIN_ROWS = 8000


@dataclass(frozen=True)
class TrainingConfig:
    """Learning rates, L2 penalties on weights and factors, and stopping criteria.

    Training stops when an epoch reduces the loss by less than `tolerance` times the baseline loss
    (predicting the class prior), or after `max_passes` epochs. The penalties do not scale with the
    row count, so their influence shrinks as the dataset grows.
    """

    weight_rate: float = 0.3
    factor_rate: float = 0.2
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0
    tolerance: float = 0.002
    max_passes: int = 20
    seed: int = 0


def fit_factorization_machine(
    examples_df: DataFrame,
    feature_counts: np.ndarray,
    rank: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a factorization machine by minimizing log loss on a materialized `examples_df`.

    Each example has a packed `row`, a 0/1 `label` and a sample weight, `share`. `feature_counts`
    holds the total sample weight of the examples containing each feature. Every epoch scans all
    examples and collects one model per partition to the driver. Unless both classes are present,
    the model predicts a constant, which is below 0.5 unless all labels are 1.
    """
    agg_exprs = (
        "count(*)",
        "coalesce(sum(share), 0)",
        "coalesce(sum(share * label), 0)",
    )
    num_rows, total_weight, positive_weight = examples_df.selectExpr(*agg_exprs).first()
    learner = _AdaGradLearner(
        np.zeros(2 + (3 + rank) * len(feature_counts), np.float32), rank
    )
    learner.machine.bias[0] = math.log(
        (positive_weight + 0.5) / (total_weight - positive_weight + 1)
    )
    if not 0 < positive_weight < total_weight:
        return learner.machine
    rng = np.random.default_rng(config.seed)
    learner.machine.factors[:] = rng.normal(0, 0.03, (rank, len(feature_counts)))

    baseline_loss = -sum(
        w * math.log(w / total_weight)
        for w in (positive_weight, total_weight - positive_weight)
    )
    inverse_counts = np.float32(1 / feature_counts)
    repeats = math.ceil(_MIN_ROWS / num_rows)
    previous_loss = math.inf
    for seed in rng.integers(2**32, size=config.max_passes):
        learner, loss = _average_learners(
            _train_partitions(
                examples_df, learner, inverse_counts, config, repeats, seed
            ),
            rank,
        )
        if previous_loss - loss < config.tolerance * baseline_loss:
            break
        previous_loss = loss
    return learner.machine


class _AdaGradLearner:
    """A model and its AdaGrad squared-gradient accumulators, all views of one `state` array."""

    def __init__(self, state: np.ndarray, rank: int):
        num_features = (len(state) - 2) // (3 + rank)
        self.state = state
        self.by_feature = state[2 : 2 + 3 * num_features].reshape(3, num_features)
        factors = state[2 + 3 * num_features :].reshape(num_features, rank).T
        self.machine = FactorizationMachine(state[:1], self.by_feature[0], factors)

    def step(
        self,
        batch: pa.RecordBatch,
        inverse_counts: np.ndarray,
        config: TrainingConfig,
        feature_counts: np.ndarray,
    ) -> float:
        """Train on one mini-batch, update `feature_counts` in place and return the pre-update loss.

        Each feature's L2 penalty is split across its examples, so it applies once per full pass.
        """
        rows = SparseRows.unpack(batch["row"])
        model = self.machine
        labels, sample_weights = (batch[name].to_numpy() for name in ("label", "share"))
        loss, bias_grad, weight_grads, factor_grads = model.slopes(
            rows, labels, sample_weights
        )
        features = rows.features
        entry_weights = rows.spread(sample_weights)
        np.add.at(feature_counts, features, entry_weights)
        entry_weights *= inverse_counts.take(features)
        weight_grads += (
            config.weight_penalty * entry_weights * model.weights.take(features)
        )
        decay = config.factor_penalty * entry_weights[:, None]
        factor_grads += decay * model.factors.T.take(features, axis=0)

        self.state[1] += bias_grad**2
        model.bias -= config.weight_rate * bias_grad / math.sqrt(1 + self.state[1])
        step_sizes = _compute_step_sizes(
            self.by_feature[1], features, weight_grads**2, config.weight_rate
        )
        np.add.at(model.weights, features, weight_grads * step_sizes)
        squared_norms = np.einsum("ij,ij->i", factor_grads, factor_grads)
        step_sizes = _compute_step_sizes(
            self.by_feature[2], features, squared_norms, config.factor_rate
        )
        for factor_row, grads in zip(model.factors, factor_grads.T):
            np.add.at(factor_row, features, grads * step_sizes)
        return loss

    def scale(self, feature_scales: np.ndarray, bias: float) -> None:
        self.state[:2] *= bias
        self.by_feature *= feature_scales
        self.machine.factors *= feature_scales


def _compute_step_sizes(
    accumulators: np.ndarray,
    features: np.ndarray,
    squared_grads: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    np.add.at(accumulators, features, squared_grads)
    return -learning_rate / np.sqrt(0.01 + accumulators.take(features))


def _train_partitions(
    examples_df: DataFrame,
    initial_learner: _AdaGradLearner,
    inverse_counts: np.ndarray,
    config: TrainingConfig,
    repeats: int,
    seed: int,
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Train for one epoch and yield each partition's loss, learner state and feature counts."""
    # Broadcast raw bytes: an unpickled array has its own dtype object, making np.add.at 10x slower.
    broadcast = examples_df.sparkSession.sparkContext.broadcast(
        [initial_learner.state.tobytes(), inverse_counts.tobytes()]
    )
    rank = len(initial_learner.machine.factors)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, task_inverse_counts = (
            np.frombuffer(buffer, np.float32).copy() for buffer in broadcast.value
        )
        learner = _AdaGradLearner(state, rank)
        feature_counts = 0 * task_inverse_counts
        rng = np.random.default_rng(seed)
        loss = sum(
            learner.step(
                batch.take(np.array(indices)),
                task_inverse_counts,
                config,
                feature_counts,
            )
            for batch in batches
            for _ in range(repeats)
            for indices in batched(rng.permutation(len(batch)), _MINI_BATCH_SIZE)
        )
        arrays = [
            to_binary_array(array, [array.nbytes]) for array in (state, feature_counts)
        ]
        yield pa.record_batch(
            [pa.array([loss / repeats]), *arrays], ["loss", "state", "uses"]
        )

    try:
        results = examples_df.mapInArrow(
            train_partition, "loss double, state binary, uses binary"
        ).toArrow()
    finally:
        broadcast.destroy()
    for loss, *arrays in zip(*results.columns):
        yield loss.as_py(), *(
            np.frombuffer(array.as_buffer(), np.float32).copy() for array in arrays
        )


def _average_learners(
    results: Iterable[tuple[float, np.ndarray, np.ndarray]], rank: int
) -> tuple[_AdaGradLearner, float]:
    """Return the average of the task learners, weighted by feature count, and their total loss."""
    losses, states, feature_counts = zip(*results)
    total_counts = sum(feature_counts)
    for state, task_counts in zip(states, feature_counts):
        _AdaGradLearner(state, rank).scale(
            task_counts / total_counts, bias=1 / len(states)
        )
    return _AdaGradLearner(sum(states), rank), sum(losses)
