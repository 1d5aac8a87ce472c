"""Data-quality checks on readings and the quality scorecards built from them.

Each check adds one non-null boolean column that is true when the row fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.config import DEFAULT_BOUNDS, READING_FIELDS, Bounds
from spindle.functions.numeric import outside
from spindle.operators.ordered import DEFAULT_BLOCK_SIZE, Prefix, blocked_prefix

CHECK_FLAGS = ("fails_null_timestamp", "fails_null_values", "fails_range", "fails_sequence", "fails_duplicate")


def check_null_timestamps(df: DataFrame) -> DataFrame:
    """Flag a missing (or unparseable, when parsed leniently) event time."""
    return df.withColumn("fails_null_timestamp", F.col("timestamp").isNull())


def check_null_values(df: DataFrame, cols: Sequence[str] = ("machine_id", "rpm", "bearing_temperature")) -> DataFrame:
    """Flag a missing machine id or metric; an empty id is not missing."""
    missing = F.lit(False)
    for c in cols:
        missing = missing | F.col(c).isNull()
    return df.withColumn("fails_null_values", missing)


def check_ranges(df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Flag a non-null metric outside its inclusive bounds; NULL passes."""
    failing = F.lit(False)
    for name, (lo, hi) in bounds.as_dict().items():
        failing = failing | outside(name, lo, hi)
    return df.withColumn("fails_range", failing)


def check_sequence(
    df: DataFrame,
    key: str = "machine_id",
    order: str = "seq",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Flag a reading older than one of the same machine that arrived before it.

    ``prior_max`` is the largest non-null event time among the machine's
    earlier arrivals. Equal times pass; a NULL time, machine or prior_max
    passes.
    """
    ranked = blocked_prefix(df, [key], order, [Prefix("prior_max", "max", "timestamp", inclusive=False)], block_size)
    prior = F.when(F.col(key).isNotNull(), F.col("prior_max"))
    out = ranked.withColumn("prior_max", prior)
    return out.withColumn("fails_sequence", F.coalesce(F.col("timestamp") < F.col("prior_max"), F.lit(False)))


def check_duplicates(df: DataFrame, keys: Sequence[str] = READING_FIELDS, order: str = "seq", drop: bool = False) -> DataFrame:
    """Flag repeats of a reading; the earliest arrival of each is the original.

    With ``drop`` the repeats are removed instead (the rows keep all columns).

    Readings are equal when all ``keys`` are equal with NULLs counting as equal.
    The first arrival per group is found by an aggregate (combined map-side)
    and joined back null-safely; a group of copies that holds a large share of
    the rows is split across tasks by adaptive skew-join handling instead of
    landing in one window partition.
    """
    keys = list(keys)
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = df.join(firsts, cond, "left")
    repeat = F.coalesce(F.col(order) != F.col("_first"), F.lit(False))
    flagged = joined.withColumn("fails_duplicate", repeat).drop("_first", *[f"_k_{k}" for k in keys])
    return flagged.filter(~F.col("fails_duplicate")).drop("fails_duplicate") if drop else flagged


def drop_duplicate_readings(df: DataFrame, keys: Sequence[str] = READING_FIELDS, order: str = "seq") -> DataFrame:
    """One row per distinct reading, carrying the lowest ``order`` of its group."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.min(order).alias(order)).select(order, *keys)


def quality_flags(readings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """All five check flags on every reading."""
    out = check_null_values(check_null_timestamps(readings))
    out = check_ranges(out, bounds)
    out = check_sequence(out, block_size=block_size)
    return check_duplicates(out)


def _score_aggs(total_name: str) -> list:
    failed_any = F.lit(False)
    for f in CHECK_FLAGS:
        failed_any = failed_any | F.col(f)
    passing = F.count_if(~failed_any)
    return [
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(F.col(f)).alias(f"q{i}_failures") for i, f in enumerate(CHECK_FLAGS, start=1)],
        passing.alias("passing"),
        F.count_if(F.col("fails_null_timestamp") | F.col("fails_null_values")).alias("null_records"),
        F.count_if(F.col("fails_duplicate")).alias("duplicates"),
    ]


def _score(total: str):
    return F.when(F.col(total) > 0, F.lit(100.0) * F.col("passing") / F.col(total))


def quality_report(flags: DataFrame) -> DataFrame:
    """One row: totals, null records, duplicates, failures per check and the score."""
    agg = flags.agg(*_score_aggs("total_records"))
    return agg.select(
        "total_records",
        "null_records",
        "duplicates",
        *[f"q{i}_failures" for i in range(1, 6)],
        "passing",
        _score("total_records").alias("quality_score"),
    )


def quality_report_by(flags: DataFrame, groups: Sequence) -> DataFrame:
    """The scorecard per group (NULL forms its own group)."""
    agg = flags.groupBy(*groups).agg(*_score_aggs("records"))
    return agg.select(
        *agg.columns[: len(groups)],
        "records",
        *[f"q{i}_failures" for i in range(1, 6)],
        "passing",
        _score("records").alias("quality_score"),
    )
