"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element generates an ascending series of exponentially spaced points, each assigned to a random
register. A register stores the negated logarithm of its minimum point, truncated to an integer. The
fraction of equal registers in two sketches approximates the Jaccard similarity of their sets, and
their element-wise maximum is the sketch of the union.
"""

from __future__ import annotations

import numpy as np

from dimwright.llm.arrays import mix64

REGISTER_TYPE = np.dtype("<u2")

# The paper's settings for two-byte registers, which suit sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0

_ELEMENT_BATCH_SIZE = 2**16
_STREAM_STEP = np.uint64(0xD1B54A32D192ED03)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise into the sketches of the set unions."""
    return np.maximum(left, right)


def _compute_registers(
    elements: np.ndarray, set_ids: np.ndarray, n_registers: int
) -> np.ndarray:
    minima = np.full((set_ids[-1] + 1, n_registers), np.inf)
    last_points, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_idx = np.arange(n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64)
        n_draws += len(draw_idx)
        bits = mix64(elements + draw_idx[:, None] * _STREAM_STEP)
        spacings = np.log(2.0**40 / ((bits >> 24).view(np.int64) + 0.5)) / (
            RATE * n_registers
        )
        points = last_points + spacings.cumsum(axis=0)
        register = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(), (set_ids * n_registers + register).ravel(), points.ravel()
        )
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, 2**16 - 1)
        .astype(REGISTER_TYPE)
    )


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set from flattened 64-bit hashes. Empty sets get zeros."""
    sketches = np.zeros((len(sizes), n_registers), REGISTER_TYPE)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        first_set = set_ids[start]
        registers = _compute_registers(
            elements[batch], set_ids[batch] - first_set, n_registers
        )
        rows = slice(first_set, first_set + len(registers))
        sketches[rows] = merge(sketches[rows], registers)
    return sketches


def compute_band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers together with its band index."""
    bands = sketches.reshape(len(sketches), -1, band_size)
    keys = mix64(np.arange(bands.shape[1]))
    for register in range(band_size):
        keys = mix64(keys + bands[:, :, register])
    return keys.view(np.int64)


def estimate_jaccard(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise maximum-likelihood Jaccard estimates for a small number of non-empty sets.

    If u and v are two sets' fractions of their combined size, a register of the first is greater
    with probability u - vJ, and less with probability v - uJ. With a base this close to 1, the
    likelihood of the observed counts is maximized at the lower root of a quadratic.
    """
    n_registers = sketches.shape[1]
    n_greater = np.count_nonzero(sketches[:, None] > sketches, axis=2)
    u = sizes[:, None] / (sizes[:, None] + sizes)
    v, n_less = u.T, n_greater.T
    u_term = u**2 * (n_registers - n_greater)
    v_term = v**2 * (n_registers - n_less)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * n_greater * n_less * (u * v) ** 2
    )
    return (u_term + v_term - sqrt_discriminant) / (2 * n_registers * u * v)
