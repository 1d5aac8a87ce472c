"""Numeric helpers: clipping raw samples and range tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_to_int(value: Column | str, lo: int, hi: int) -> Column:
    """Clip a double to [lo, hi], then truncate toward zero to INT.

    Clipping first keeps huge values from overflowing. NULL and NaN stay NULL
    (``least``/``greatest`` would otherwise turn them into a bound); infinities
    give the matching bound.
    """
    c = _col(value).cast("double")
    clipped = F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c))
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("int")).otherwise(clipped.cast("int"))


def outside(value: Column | str, lo: Column | int | None, hi: Column | int | None) -> Column:
    """True when a non-null value lies outside [lo, hi] inclusive; never NULL.

    A NULL value or a NULL bound gives False.
    """
    v = _col(value)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    known = v.isNotNull() & lo_c.isNotNull() & hi_c.isNotNull()
    return F.when(known, (v < lo_c) | (v > hi_c)).otherwise(F.lit(False))
