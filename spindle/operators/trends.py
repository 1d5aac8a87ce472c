"""Mean and peak speed and temperature of machines over event-time windows.

Windows of all lengths are put together from quarter-hour slots. A slot keeps
sums and counts, so readings that arrive later are added to it without
reading the earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_MINUTES = 15
# Windows start every slot; a long one spans several.
LONG_WINDOW_MINUTES = 60

_SUMS = ["readings", "temperature_sum", "temperature_count", "rpm_sum", "rpm_count"]
_PEAKS = ["max_temperature", "max_rpm"]


def slot_measures(readings: DataFrame) -> DataFrame:
    """Additive measures per ``machine_id`` and ``slot_start``; readings without machine or time are left out."""
    seconds = SLOT_MINUTES * 60
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / seconds) * seconds)
    timed = readings.where("machine_id is not null and timestamp is not null")
    return timed.groupBy("machine_id", slot.alias("slot_start")).agg(
        F.count("*").alias("readings"),
        F.sum("bearing_temperature").alias("temperature_sum"),
        F.count("bearing_temperature").alias("temperature_count"),
        F.sum("rpm").alias("rpm_sum"),
        F.count("rpm").alias("rpm_count"),
        F.max("bearing_temperature").alias("max_temperature"),
        F.max("rpm").alias("max_rpm"),
        F.max("timestamp").alias("latest"),
    )


def with_windows(slots: DataFrame) -> DataFrame:
    """Repeat each slot for the windows that it lies in: one short, several long."""
    starts = [(SLOT_MINUTES, 0)] + [(LONG_WINDOW_MINUTES, back) for back in range(0, LONG_WINDOW_MINUTES, SLOT_MINUTES)]
    windows = F.array(
        *[
            F.struct(
                F.lit(minutes).alias("window_minutes"),
                (F.col("slot_start") - F.expr(f"INTERVAL {back} MINUTES")).alias("window_start"),
                (F.col("slot_start") + F.expr(f"INTERVAL {minutes - back} MINUTES")).alias("window_end"),
            )
            for minutes, back in starts
        ]
    )
    return slots.select("*", F.inline(windows))


def window_sums(parts: DataFrame) -> DataFrame:
    """Add up the measures of each machine's windows, which ``parts`` may hold in several rows."""
    grouped = parts.groupBy("machine_id", "window_minutes", "window_start", "window_end")
    return grouped.agg(*[F.sum(c).alias(c) for c in _SUMS], *[F.max(c).alias(c) for c in _PEAKS])


def window_trends(slots: DataFrame) -> DataFrame:
    """One row per machine and window with a reading: counts, means and peaks; ``slots`` may hold a slot in parts."""
    return window_means(window_sums(with_windows(slots)))


def window_means(summed: DataFrame) -> DataFrame:
    """Counts, means and peaks from the added measures of windows."""

    def mean(name: str):
        return F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum") / F.col(f"{name}_count"))

    return summed.select(
        "machine_id",
        "window_minutes",
        "window_start",
        "window_end",
        "readings",
        mean("temperature").alias("mean_temperature"),
        "max_temperature",
        mean("rpm").alias("mean_rpm"),
        "max_rpm",
    )
