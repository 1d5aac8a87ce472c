"""How hot each machine's bearing normally runs at its speed, and readings outside that band."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.config import DEFAULT_BOUNDS, Bounds
from spindle.operators.dimensions import dimension_join
from spindle.session import materialize

# Shares of normal readings below and above the band.
TAILS = (0.025, 0.975)
# Readings of average behaviour that a machine starts with, before its own count.
PRIOR_READINGS = 1.0


def flag_unusual_heat(readings: DataFrame, cutoff: dt.datetime | str, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Readings from ``cutoff`` on with the temperatures to expect, ``normal_low`` to ``normal_high``.

    What is normal is learned from the readings before ``cutoff``: how much a
    bearing warms up with speed, the same for all machines; how much hotter or
    cooler each machine runs than others at that speed; and how far readings
    stray from the two. A machine without earlier readings counts as average.
    If no machine has any, everything within ``bounds`` is normal.

    Readings without machine or event time, or with values outside ``bounds``,
    take no part.
    """
    (slowest, fastest), (coldest, hottest) = bounds.rpm, bounds.bearing_temperature
    valid = F.col("rpm").between(slowest, fastest) & F.col("bearing_temperature").between(coldest, hottest)
    usable = readings.where(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull() & valid)
    is_past = F.col("timestamp") < F.lit(cutoff).cast("timestamp")
    past, wanted = usable.where(is_past), usable.where(~is_past)

    machines = past.groupBy("machine_id").agg(
        F.count("*").alias("n"),
        F.avg("rpm").alias("speed"),
        F.avg("bearing_temperature").alias("heat"),
        F.covar_pop("rpm", "bearing_temperature").alias("together"),
        F.var_pop("rpm").alias("alone"),
    )
    machines = materialize(machines)
    # Compared within machines only, so that hot machines that also run fast don't count as an effect of speed.
    slope = machines.agg(F.try_divide(F.sum(F.col("n") * F.col("together")), F.sum(F.col("n") * F.col("alone")))).first()[0] or 0.0
    at_rest = F.col("heat") - slope * F.col("speed")
    average = machines.agg(F.try_divide(F.sum(F.col("n") * at_rest), F.sum("n"))).first()[0]
    if average is None:
        return _flagged(wanted, F.lit(float(coldest)), F.lit(float(hottest)))
    hotter = (at_rest - average) * F.col("n") / (F.col("n") + PRIOR_READINGS)
    own = machines.select("machine_id", hotter.alias("hotter"))
    expected = average + slope * F.col("rpm") + F.coalesce("hotter", F.lit(0.0))
    strayed = dimension_join(past, own, "machine_id").select((F.col("bearing_temperature") - expected).alias("away"))
    low, high = strayed.agg(F.percentile_approx("away", list(TAILS), 10_000)).first()[0]
    return _flagged(dimension_join(wanted, own, "machine_id"), expected + low, expected + high).drop("hotter")


def _flagged(readings: DataFrame, low, high) -> DataFrame:
    banded = readings.withColumns({"normal_low": low, "normal_high": high})
    return banded.withColumn("is_anomaly", ~F.col("bearing_temperature").between(F.col("normal_low"), F.col("normal_high")))
