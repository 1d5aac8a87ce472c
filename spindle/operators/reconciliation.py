"""Comparing a log with a fresh grading of its topic, and repairing it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ("machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level")


def _changed(left: str, right: str, name: str) -> Column:
    return ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))


def _by_seq(graded: DataFrame, log: DataFrame) -> DataFrame:
    """``seq`` with its graded message ``m`` and each of its log rows ``l``; either is NULL where it is missing."""
    messages = graded.select("seq", F.struct(*COMPARED).alias("m"))
    rows = log.select("seq", F.struct("id", "processed_at", *COMPARED).alias("l"))
    return messages.join(rows, "seq", "full")


def reconcile_log(graded: DataFrame, log: DataFrame) -> DataFrame:
    """Readings that the log lost, wrote more than once, stored differently or has without a message.

    ``changed_columns`` names the columns in which at least one of the log
    rows differs from the message. A log that holds exactly the graded
    messages gives no rows.
    """
    both = F.col("m").isNotNull() & F.col("l").isNotNull()
    differs = [F.bool_or(both & _changed("m", "l", c)).alias(f"changed_{c}") for c in COMPARED]
    found = _by_seq(graded, log).groupBy("seq").agg(F.bool_or(F.col("m").isNotNull()).alias("in_topic"), F.count("l").alias("log_rows"), *differs)
    names = F.concat_ws(",", *[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in COMPARED])
    found = found.withColumn("changed_columns", F.when(names != "", names))
    return found.where("not in_topic or log_rows != 1 or changed_columns is not null").select("seq", "in_topic", "log_rows", "changed_columns")


def repair_log(graded: DataFrame, log: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """The log as it should be: one row per ``seq`` of either table, as graded from its message.

    The log row with the lowest id lends its id and processing time, and its
    values where the message is gone. Readings that the log lost are added
    under new ids. ``repair`` says what was done: added, corrected or kept.
    """
    limits = log.agg(F.max("id"), F.min("seq")).first()
    lowest = min(limits[1] or 0, graded.agg(F.min("seq")).first()[0] or 0)
    first = _by_seq(graded, log).groupBy("seq").agg(F.first("m").alias("m"), F.min_by("l", "l.id").alias("l"))
    new_id = F.col("seq") + F.lit((limits[0] or 0) + 1 - lowest)
    time = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    lost, gone = F.col("l").isNull(), F.col("m").isNull()
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | _changed("m", "l", c)
    return first.select(
        F.coalesce("l.id", new_id).alias("id"),
        "seq",
        *[F.when(gone, F.col(f"l.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in COMPARED[:4]],
        F.when(lost, time).otherwise(F.col("l.processed_at")).alias("processed_at"),
        F.when(gone, F.col("l.anomaly_level")).otherwise(F.col("m.anomaly_level")).alias("anomaly_level"),
        F.when(lost, "added").when(~gone & differs, "corrected").otherwise("kept").alias("repair"),
    )
