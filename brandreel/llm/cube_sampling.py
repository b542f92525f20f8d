"""Balanced sampling by the cube method (Deville and Tillé, "Efficient balanced sampling", 2004).

The flight phase rounds inclusion probabilities to 0 or 1 while preserving the expected count and
the expected total size. Only the landing phase, which rounds the few remaining units, can relax
either constraint.
"""

from __future__ import annotations

import numpy as np

# The landing phase enumerates all roundings of this many of the largest units and of smaller ones.
LARGE_LANDING_UNITS, SMALL_LANDING_UNITS = 8, 6

_EPSILON = 1e-9


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two inclusion probabilities to 0 or 1, preserving the expected totals.

    Each step moves along a direction in the null space of the constraints until a probability
    reaches 0 or 1. The sign of the step is drawn so that every probability keeps its expected value.
    The largest undecided unit is the pivot of each step, so the units left over are small.
    """
    probs = probs.astype(float)
    units = np.argsort(-sizes, kind="stable")
    while len(units := units[_is_fractional(probs[units])]) > 1:
        active_probs = probs[units]
        direction = _find_null_direction(sizes[units], active_probs)
        if direction is None:
            units = units[1:]
            continue
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = direction / active_probs
        step_up = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        step_down = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        probs[units] += direction * (
            step_up if rng.random() * (step_up + step_down) < step_down else -step_down
        )
    return np.where(_is_fractional(probs), probs, np.abs(np.rint(probs)))


def draw_balanced_sample(
    sizes: np.ndarray,
    probs: np.ndarray,
    rng: np.random.Generator,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Return a 0/1 indicator per unit, within `tolerance` of the expected total size if possible.

    Runs one flight phase and one landing phase. The total size takes priority over the count, so a
    unit too large for the landing phase to offset is rounded first, and its rounding error is
    redistributed over all other units.
    """
    probs = probs.astype(float)
    units = np.argsort(-sizes, kind="stable")
    while len(units := units[_is_fractional(probs[units])]) > len(
        landing_units := _select_landing_units(units)
    ):
        if (
            min(_compute_rounding_errors(sizes[landing_units], probs[landing_units]))
            <= tolerance
        ):
            break
        probs[units] = _round_largest(sizes[units], probs[units])
    flight_units = np.setdiff1d(units, landing_units)
    probs[flight_units] = run_flight_phase(
        sizes[flight_units], probs[flight_units], rng
    )
    return _run_landing_phase(sizes, probs, rng, tolerance)


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return np.abs(probs - 0.5) < 0.5 - _EPSILON


def _find_null_direction(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray | None:
    """Return the smallest null-space direction that increases the first (largest) unit by 1.

    Units with probabilities near 0 or 1 change least. Returns None if the other units all have the
    same smaller size, because no such direction exists.
    """
    other_sizes = sizes[1:]
    variances = probs[1:] * (1 - probs[1:])
    weights = variances / variances.sum()
    if other_sizes[0] != other_sizes[-1]:
        mean = weights @ other_sizes
        deviations = other_sizes - mean
        weights = weights * (
            1 + (sizes[0] - mean) * deviations / (weights @ deviations**2)
        )
    elif sizes[0] != other_sizes[0]:
        return None
    return np.concatenate([[1.0], -weights])


def _select_landing_units(sorted_units: np.ndarray) -> np.ndarray:
    """Reserve units for the landing phase: large ones for range and smaller ones for precision."""
    largest, remaining = np.split(sorted_units, [LARGE_LANDING_UNITS])
    indices = np.linspace(0, len(remaining), SMALL_LANDING_UNITS + 2)[1:-1].astype(int)
    return np.concatenate(
        [largest, remaining[indices] if len(remaining) > len(indices) else remaining]
    )


def _compute_rounding_errors(
    sizes: np.ndarray, probs: np.ndarray
) -> tuple[float, float]:
    """Return the size error other units cannot offset if the first rounds to 0, and to 1."""
    expected_size = sizes @ probs
    return expected_size - sizes[1:].sum(), sizes[0] - expected_size


def _round_largest(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    rounded = float(np.argmin(_compute_rounding_errors(sizes, probs)))
    other_probs = probs[1:]
    max_deltas = 1 - rounded - other_probs
    scale = abs(sizes[0] * (probs[0] - rounded)) / max(
        abs(sizes[1:] @ max_deltas), _EPSILON
    )
    return np.concatenate([[rounded], other_probs + min(scale, 1) * max_deltas])


def _run_landing_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator, tolerance: float
) -> np.ndarray:
    """Draw a rounding, weighted by `probs`, from those with least size error, then count error."""
    units = np.flatnonzero(_is_fractional(probs))
    size_errors = np.zeros(1)
    count_errors = np.zeros(1)
    weights = np.ones(1)
    for size, prob in zip(sizes[units], probs[units]):
        size_errors = np.concatenate(
            [size_errors - size * prob, size_errors + size * (1 - prob)]
        )
        count_errors = np.concatenate([count_errors - prob, count_errors + 1 - prob])
        weights = np.concatenate([weights * (1 - prob), weights * prob])
    for errors, allowed_error in (
        (np.abs(size_errors), tolerance),
        (np.abs(count_errors), 0.999),
    ):
        weights *= errors <= max(allowed_error, errors[weights > 0].min() + 1e-6)
    sample = np.rint(probs).astype(np.int64)
    sample[units] = (
        rng.choice(len(weights), p=weights / weights.sum()) >> np.arange(len(units)) & 1
    )
    return sample
