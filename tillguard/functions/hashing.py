"""Seeded, partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows fall into partitions, so a re-run on a
different cluster would draw different rows.  These draws hash the row's
own values with the seed instead, so the same seed always gives the same
draw for the same row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def row_hash(seed: int, cols, salt: str = "") -> Column:
    """64-bit hash of the seed, a salt naming the draw, and the given columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c
                                                       for c in cols])


def unit_draw(seed: int, cols, salt: str = "") -> Column:
    """A uniform draw in [0, 1) from the row's values: the low 53 bits of the
    row hash divided by 2^53."""
    h = row_hash(seed, cols, salt)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(float(1 << 53))


def int_between(seed: int, cols, salt: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi], both inclusive."""
    u = unit_draw(seed, cols, salt)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("long")


def cents_between(seed: int, cols, salt: str, lo: float, hi: float) -> Column:
    """A uniform amount in [lo, hi] on a whole-cent grid (2 decimals)."""
    lo_c, hi_c = int(round(lo * 100)), int(round(hi * 100))
    return int_between(seed, cols, salt, lo_c, hi_c).cast("double") / F.lit(100.0)
