"""Running aggregates in arrival order per key, safe under key skew.

A plain ``Window.partitionBy(machine).orderBy(seq)`` sends every reading of a
machine to one task; a machine that sends a third of all readings would then
sort a third of the data alone. These helpers cut each key's order column
into fixed blocks (``order div block_size``). The window runs per
(key, block), so a window partition never holds more than ``block_size``
rows. The contribution of earlier blocks comes from a per-block summary (one
row per key and block), whose own running aggregate is a window over rows
that are ``block_size`` times fewer, joined back on (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of order values (and so rows) that one window partition holds.
DEFAULT_BLOCK_SIZE = 1 << 20

_BLK = "_blk"


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` is 'max' or 'sum' (count: sum of 1).

    ``inclusive`` decides whether the current row takes part.
    """

    out: str
    kind: str
    value: str | None = None
    inclusive: bool = True


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn(_BLK, F.floor(F.col(order) / F.lit(block_size)).cast("long"))


def _value(p: Prefix):
    return F.lit(1) if p.value is None else F.col(p.value)


def blocked_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    prefixes: Sequence[Prefix],
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add running 'max' / 'sum' aggregates over rows of the same key ordered by ``order``.

    ``order`` must be unique within a key. Exclusive 'max' is NULL when no
    earlier row has a non-null value; 'sum' counts from zero. Rows whose key
    is NULL get only the part from their own block (a NULL key matches no
    block summary), so callers filter them out or discard their result.
    """
    keys = list(keys)
    d = _with_block(df, order, block_size)
    within = Window.partitionBy(*keys, _BLK).orderBy(order)
    summary_aggs = []
    for p in prefixes:
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if p.inclusive else -1)
        fn = F.max if p.kind == "max" else F.sum
        d = d.withColumn(f"_in_{p.out}", fn(_value(p)).over(frame))
        summary_aggs.append(fn(_value(p)).alias(f"_blk_{p.out}"))
    summary = _with_block(df, order, block_size).groupBy(*keys, _BLK).agg(*summary_aggs)
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        _BLK,
        *[(F.max if p.kind == "max" else F.sum)(f"_blk_{p.out}").over(before).alias(f"_pre_{p.out}") for p in prefixes],
    )
    d = d.join(summary, [*keys, _BLK], "left")
    for p in prefixes:
        inside, pre = F.col(f"_in_{p.out}"), F.col(f"_pre_{p.out}")
        if p.kind == "max":
            combined = F.greatest(inside, pre)
        else:
            combined = F.coalesce(inside, F.lit(0)) + F.coalesce(pre, F.lit(0))
        d = d.withColumn(p.out, combined).drop(f"_in_{p.out}", f"_pre_{p.out}")
    return d.drop(_BLK)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    block_size: int = DEFAULT_BLOCK_SIZE,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<col>``: the value of ``col`` in the previous row of the same key.

    The previous row of a block's first row is the last row of the key's
    nearest earlier non-empty block. ``<prefix>exists`` is False only for the
    key's first row, which tells it apart from a previous row holding NULL.
    Keys must be non-null.
    """
    keys, cols = list(keys), list(cols)
    d = _with_block(df, order, block_size)
    within = Window.partitionBy(*keys, _BLK).orderBy(order)
    d = d.withColumn("_rn", F.row_number().over(within))
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(within))
    last = (
        _with_block(df, order, block_size)
        .groupBy(*keys, _BLK)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last"))
    )
    by_block = Window.partitionBy(*keys).orderBy(_BLK)
    last = last.select(*keys, _BLK, F.lag("_last").over(by_block).alias("_prev_last"))
    d = d.join(last, [*keys, _BLK], "left")
    first = F.col("_rn") == 1
    for c in cols:
        d = d.withColumn(f"{prefix}{c}", F.when(first, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")))
    d = d.withColumn(f"{prefix}exists", ~first | F.col("_prev_last").isNotNull())
    return d.drop(_BLK, "_rn", "_prev_last", *[f"_lag_{c}" for c in cols])
