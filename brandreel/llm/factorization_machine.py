"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a low-dimensional latent vector, and each pair of features in a
row contributes the dot product of their vectors. This captures interactions between features that
have no effect individually, at a cost linear in the number of features in the row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from brandreel.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

# A packed entry is an int32 feature index followed by a float32 value.
_ENTRY_BYTES = 8


class SparseRows(NamedTuple):
    """A CSR matrix: row i holds the `features` and `values` in bounds[i]:bounds[i + 1]."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> SparseRows:
        data, byte_offsets = utf8_bytes(packed)
        features = data.view(np.int32)[::2]
        values = data.view(np.float32)[1::2]
        return cls(
            byte_offsets // _ENTRY_BYTES, features.astype(np.intp), values.copy()
        )

    def pack(self) -> pa.Array:
        """Serialize each row to one binary value."""
        columns = [
            self.features.astype(np.int32),
            self.values.astype(np.float32).view(np.int32),
        ]
        return to_binary_array(
            np.column_stack(columns).ravel(), np.diff(self.bounds) * _ENTRY_BYTES
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which holds one scalar or vector per entry, within each row."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        row_sums = np.zeros((len(self.bounds) - 1, *entry_values.shape[1:]))
        row_sums[nonempty_rows] = np.add.reduceat(
            entry_values, self.bounds[nonempty_rows]
        )
        return row_sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value in `row_values` once per entry of that row."""
        return np.repeat(
            row_values.astype(self.values.dtype), np.diff(self.bounds), axis=0
        )


@dataclass
class FactorizationMachine:
    """Model parameters: `bias` (1,), `weights` (n_features,) and `factors` (rank, n_features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self._margins(rows)[0] / 2)) / 2

    def slopes(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Return the weighted log loss, bias gradient, and per-entry weight and factor gradients."""
        margins, factor_sums, scaled_factors = self._margins(rows)
        errors = sample_weights * ((1 + np.tanh(margins / 2)) / 2 - labels)
        weight_grads = rows.spread(errors) * rows.values
        factor_grads = rows.spread(factor_sums) - scaled_factors
        factor_grads *= weight_grads[:, None]
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        return loss, errors.sum(), weight_grads, factor_grads

    def _margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The pairwise interactions sum to (square of the sum - sum of the squares) / 2.
        scaled_factors = self.factors.T.take(rows.features, axis=0)
        scaled_factors *= rows.values[:, None]
        factor_sums = rows.totals(scaled_factors)
        squared_norms = np.einsum("ij,ij->i", scaled_factors, scaled_factors)
        unary_terms = rows.totals(
            self.weights.take(rows.features) * rows.values - squared_norms / 2
        )
        return (
            self.bias + unary_terms + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
            scaled_factors,
        )
