"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch for sets.

Each element generates an exponentially distributed value for every register. A register stores the
minimum on a negated logarithmic scale, truncated to 16 bits, so a union is the element-wise maximum.
"""

import numpy as np

from citeloom.llm.arrays import mix64

BASE, RATE, MAX_REGISTER = 1.001, 20, 2**16 - 1

_GRID_POINTS = 129


def sketch_sets(
    elements: np.ndarray, bounds: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes. Empty sets produce all zeros.

    Each element draws ascending points with exponential spacings, assigning each to a random
    register. It stops once its points exceed all of its set's minima, which for a large set is
    usually after the first draw.
    """
    sizes = np.diff(bounds)
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws, n_draws := n_draws + 1 + n_draws // 3, dtype=np.uint64
        )
        bits = mix64(elements + draw_indices[:, None] * 0x9E3779B97F4A7C15)
        points = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        points *= -1 / (RATE * n_registers)
        for row in points:
            row += last_points
            last_points = row
        register_indices = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (register_indices + set_ids * n_registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, MAX_REGISTER).astype(
        "<u2"
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, size_fraction: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood Jaccard estimate and its log-likelihood ratio.

    The likelihood uses the counts of greater, smaller and equal registers, and `size_fraction`, the
    left set's size divided by the sum of both sizes. The ratio compares the estimate with
    `threshold` and is zero unless the estimate is below it. A pair that meets the threshold reaches
    a log-likelihood ratio of e about once in exp(e) times.
    """
    left_fraction = size_fraction[:, None]
    max_jaccard = np.minimum(
        left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
    )
    grid = np.hstack(
        [
            max_jaccard * np.linspace(0, 1, _GRID_POINTS),
            np.minimum(max_jaccard, threshold),
        ]
    )

    def compute_prob_greater(fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (fraction - (1 - fraction) * grid) * (1 - BASE) / BASE
        ) / np.log(BASE)

    p_greater = compute_prob_greater(left_fraction)
    p_smaller = compute_prob_greater(1 - left_fraction)
    outcomes = (
        (left > right, p_greater),
        (left < right, p_smaller),
        (left == right, 1 - p_greater - p_smaller),
    )
    log_likelihood = sum(
        observed.sum(axis=1, keepdims=True) * np.log(np.maximum(probability, 1e-300))
        for observed, probability in outcomes
    )
    estimate = grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]
    return estimate, (log_likelihood.max(axis=1) - log_likelihood[:, -1]) * (
        estimate < threshold
    )
