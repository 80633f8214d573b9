"""Repeatable randomness from keys.

``rand(seed)`` depends on how rows happen to be partitioned, so it gives a
different answer after a repartition or a lost executor.  Every random draw
here is instead a hash of ``(seed, key, ...)``: the same seed gives the
same draw on any cluster layout, and recomputing a lost partition
reproduces it exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def hash64(seed: int, *cols) -> Column:
    """Signed 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *_cols(cols))


def hash32(seed: int, *cols) -> Column:
    """Unsigned 32-bit hash (0 .. 2^32-1) as ``bigint``, used for ordering."""
    return F.shiftrightunsigned(hash64(seed, *cols), 32)


def uniform(seed: int, *cols) -> Column:
    """A draw from U(0, 1), open at both ends, from 53 hash bits."""
    bits = F.shiftrightunsigned(hash64(seed, *cols), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def normal(seed: int, *cols) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, *cols, F.lit(1))
    u2 = uniform(seed, *cols, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
