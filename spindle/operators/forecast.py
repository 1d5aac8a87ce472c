"""Forecast of days with CRITICAL readings, learned from earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import materialize

# Days of average behaviour that a machine starts with, before its own count.
PRIOR_DAYS = 2.0
FEATURES = ["usual", "recent", "today", "warnings", "volume", "volume_if_usual"]


def machine_days(graded: DataFrame) -> DataFrame:
    """One row per machine and event date with readings: how many, by level, and whether the next day is CRITICAL."""
    timed = graded.where("machine_id is not null and timestamp is not null")
    days = timed.groupBy("machine_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("anomaly_level") == "CRITICAL").alias("critical"),
        F.count_if(F.col("anomaly_level") == "WARNING").alias("warning"),
    )
    following = Window.partitionBy("machine_id").orderBy("event_date")
    next_day = (F.lead("event_date").over(following) == F.date_add("event_date", 1)) & (F.lead("critical").over(following) > 0)
    return days.withColumn("critical_next_day", F.coalesce(next_day, F.lit(False)))


def forecast_critical_days(graded: DataFrame, cutoff: dt.date) -> DataFrame:
    """The chance of a CRITICAL reading on the next day, per machine and day from ``cutoff`` to the last day but one.

    A logistic regression is fitted on machine days whose next day lies before
    ``cutoff``. Its inputs are the machine's days up to the day itself: how
    often it was CRITICAL so far and lately, today's levels and how much it
    sends. Without both outcomes to learn from, the forecast is their share.
    """
    days = materialize(machine_days(graded))
    last = days.agg(F.max("event_date")).first()[0]
    known = F.col("event_date") < F.lit(cutoff - dt.timedelta(days=1))
    share, cases = days.where(known).agg(F.avg(F.col("critical_next_day").cast("double")), F.count_distinct("critical_next_day")).first()
    share = share or 0.0
    so_far = Window.partitionBy("machine_id").orderBy("event_date")
    lately = so_far.rowsBetween(-2, 0)
    was_critical = (F.col("critical") > 0).cast("double")

    def rate(window: Window):
        return (F.sum(was_critical).over(window) + PRIOR_DAYS * share) / (F.count("*").over(window) + PRIOR_DAYS)

    described = days.withColumns(
        {
            "usual": rate(so_far),
            "recent": rate(lately),
            "today": F.log1p("critical"),
            "warnings": F.log1p("warning"),
            "volume": F.log1p(F.avg("readings").over(so_far)),
        }
    ).withColumn("volume_if_usual", F.col("volume") * F.col("usual"))
    wanted = described.where((F.col("event_date") >= F.lit(cutoff)) & (F.col("event_date") < F.lit(last)))
    if cases < 2:
        return wanted.select("machine_id", "event_date", F.lit(share).alias("critical_probability"), "critical_next_day")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = vectors.transform(described.where(known).withColumn("label", F.col("critical_next_day").cast("double")))
    model = LogisticRegression(regParam=0.001).fit(examples)
    chance = vector_to_array("probability")[1]
    return model.transform(vectors.transform(wanted)).select("machine_id", "event_date", chance.alias("critical_probability"), "critical_next_day")
