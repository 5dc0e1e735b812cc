"""Deterministic random number generation.

Each draw is a hash of a seed and the row key, so it is reproducible across runs, partitionings and
task retries. Draws with different seeds are independent.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, cols

# A Poisson(1) draw exceeds this with probability below 1e-10.
MAX_POISSON_WEIGHT = 12
# Constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MULTIPLIER_2 = 0x94D049BB133111EB


def random_bits(seed: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single ``bigint`` key never collide."""
    return F.xxhash64(F.lit(seed), *cols(key_cols))


def random_fraction(seed: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, *key_cols), 11) / float(2**53)


def random_index(size: Column | int, seed: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform integer in ``[0, size)``."""
    return F.pmod(random_bits(seed, *key_cols), F.lit(size))


def poisson_weight(seed: str, *key_cols: ColumnOrName) -> Column:
    """Return the row's bootstrap weight: a Poisson(1) count of its occurrences in the resample."""
    uniform = random_fraction(seed, *key_cols)
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_WEIGHT)
    )
    return F.coalesce(
        *[F.when(uniform < cutoff, count) for count, cutoff in enumerate(cdf)],
        F.lit(MAX_POISSON_WEIGHT),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values. Runs on executors."""
    values = (values ^ (values >> 30)) * _MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MULTIPLIER_2
    return values ^ (values >> 31)


def poisson_counts(mean: float, bits: np.ndarray) -> np.ndarray:
    """Convert uniform unsigned 64-bit values to Poisson draws using inverse transform sampling."""
    half_width = 8 * math.sqrt(mean) + MAX_POISSON_WEIGHT
    support = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    log_masses = np.log(mean / np.maximum(support, 1)).cumsum()
    cumulative = np.exp(log_masses - log_masses.max()).cumsum()
    cdf = cumulative[:-1] / cumulative[-1]
    uniforms = bits / 2.0**64
    # Few rows are resampled more than twice, so use much faster comparisons and binary search only the tail.
    offsets = (uniforms >= cdf[0]).astype(np.int64) + (uniforms >= cdf[1])
    tail_idx = np.nonzero(uniforms >= cdf[2])
    offsets[tail_idx] = np.searchsorted(cdf, uniforms[tail_idx], "right")
    return support[0] + offsets
