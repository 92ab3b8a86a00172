"""Reproducible sampling keyed on row identity rather than on partition layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform_from(identity: Sequence[Column], seed: int) -> Column:
    """A number in [0, 1) derived from a seeded 64-bit hash of ``identity``.

    The top 53 bits of the hash become the mantissa, so equal identities and
    seeds give equal numbers on any executor and in any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bernoulli_keep(identity: Sequence[Column], fraction: float, seed: int) -> Column:
    """True for a row kept by a Bernoulli draw with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return uniform_from(identity, seed) < F.lit(fraction)
