"""HyperMinHash (Yu and Weber, 2017): MinHash with each minimum stored like a 16-bit floating-point number.

The top bits of a hash select its bucket. Each register encodes the smallest remainder in its bucket as
the number of leading zeros (6 bits) and the 10 bits after the leading one. Zero means empty.
"""

from __future__ import annotations

import math

import numpy as np

from changetide.llm.shingles import mix64

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Number of remainder bits that a double can represent exactly.
_FRACTION_BITS = 53
_SCALES = 2.0 ** -np.arange(1, _FRACTION_BITS + 1)

# Fixed per-bucket probe order, used to fill empty buckets.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=1)
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Hashes must be sorted within each set."""
    n_sets = len(offsets) - 1
    slots = np.repeat(np.arange(n_sets) * BUCKETS, np.diff(offsets)) + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    remainders = (hashes[min_indices] << BUCKET_BITS) >> (64 - _FRACTION_BITS)
    fractions, bit_lengths = np.frexp(np.maximum(remainders, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = np.zeros(n_sets * BUCKETS, "<u2")
    registers[slots[min_indices]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(n_sets, BUCKETS)


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty set to each of ``others``, corrected for chance collisions."""
    matches = np.count_nonzero((others == registers) & (registers != 0), axis=1)
    occupied = np.count_nonzero(others | registers, axis=1)
    return (matches - expected_collisions(size, other_sizes)) / occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match between two disjoint sets due to rounding.

    A bucket's minimum is approximately exponential, with the set's load per bucket as its rate. The sum
    runs over the leading-zero counts, each of which divides its range into ``2**MANTISSA_BITS`` cells.
    """
    distinct_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    load = size / BUCKETS
    other_loads = distinct_sizes / BUCKETS
    tail_probs = np.exp(-np.outer(load + other_loads, _SCALES))
    cells = (tail_probs - tail_probs**2) @ (_SCALES / 2**MANTISSA_BITS)
    return (BUCKETS * load * other_loads / (load + other_loads) * cells)[inverse]


def standard_error(similarity: float) -> float:
    return math.sqrt(similarity * (1 - similarity) / BUCKETS)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the most registers per LSH band that keep false negatives at ``similarity`` within ``miss_rate``."""
    widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    )
    return max(widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit key for each band of each non-empty sketch. Different bands get different keys."""
    n_bands = BUCKETS // width
    banded = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), n_bands, width
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = mix64(keys + banded[:, :, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty registers from non-empty ones. Otherwise all short texts would collide on their empty bands."""
    filled = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for attempt in range(BUCKETS):
        if not len(rows):
            break
        filled[rows, buckets] = probed = registers[
            rows, _DENSIFICATION_ORDER[buckets, attempt]
        ]
        rows = rows[probed == 0]
        buckets = buckets[probed == 0]
    return filled
