"""Deterministic pseudo-random sampling.

Each draw is a hash of the seed, a salt and the row key. Unlike ``rand(seed)``, it does not depend
on partitioning, so a row gets the same value across task retries, reruns and table sizes.
Draws with different salts are independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwise.functions import ColumnOrName

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def uniform_random(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def uniform_index(draw: Column, size: Column | int) -> Column:
    """Map a uniform draw in [0, 1) to a uniform integer from 0 to ``size - 1``."""
    return floor(draw * size)


def weighted_choice(draw: Column, weights: Mapping[object, float]) -> Column:
    """Map a uniform draw to a key of ``weights``, with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    *leading, last = (value for value, weight in weights.items() if weight > 0)
    cutoffs = accumulate(weights[value] / total for value in leading)
    branches = [
        when(draw < cutoff, lit(value)) for value, cutoff in zip(leading, cutoffs)
    ]
    return coalesce(*branches, lit(last))
