"""Counts, daily and hourly reports, sketches and payload repeats over readings.

All of these are grouped aggregates that Spark combines map-side before the
shuffle, so a hot machine or payload costs one partial row per task, not a
hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentile sketch accuracy: rank error at most 1 / accuracy of a group's rows
# (0.1%, ten times inside a 1% requirement), with per-group buffers kept small.
DEFAULT_PERCENTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DEFAULT_DISTINCT_RSD = 0.01


def record_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("record_count"))


def level_counts() -> list:
    lv = F.col("anomaly_level")
    return [
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lv == "NORMAL").alias("normal_count"),
        F.count_if(lv == "WARNING").alias("warning_count"),
        F.count_if(lv == "CRITICAL").alias("critical_count"),
    ]


def machine_alert_summary(graded: DataFrame) -> DataFrame:
    """Each machine's readings by level; NULL machine ids form one group."""
    return graded.groupBy("machine_id").agg(*level_counts())


def hourly_level_counts(graded: DataFrame) -> DataFrame:
    """Readings per machine, event hour and level; rows without a time are left out."""
    timed = graded.filter(F.col("timestamp").isNotNull())
    return timed.groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(*level_counts())


def machine_daily_report(graded: DataFrame) -> DataFrame:
    """Per machine and event day: readings, mean and peak metrics, warnings, criticals."""
    known = graded.filter(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull())
    lv = F.col("anomaly_level")
    return known.groupBy("machine_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("rpm").alias("mean_rpm"),
        F.max("rpm").alias("max_rpm"),
        F.avg("bearing_temperature").alias("mean_temperature"),
        F.max("bearing_temperature").alias("max_temperature"),
        F.count_if(lv == "WARNING").alias("warnings"),
        F.count_if(lv == "CRITICAL").alias("criticals"),
    )


def approx_rpm_quantiles(readings: DataFrame, accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """Per machine: exact count and sketched median, 95th and 99th percentile rpm."""
    known = readings.filter(F.col("machine_id").isNotNull() & F.col("rpm").isNotNull())
    agg = known.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("rpm", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "machine_id",
        "readings",
        F.col("_q")[0].alias("rpm_p50"),
        F.col("_q")[1].alias("rpm_p95"),
        F.col("_q")[2].alias("rpm_p99"),
    )


def approx_distinct_machines_per_day(readings: DataFrame, rsd: float = DEFAULT_DISTINCT_RSD) -> DataFrame:
    """Per event day: exact message count and a HyperLogLog++ estimate of distinct machines."""
    known = readings.filter(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull())
    return known.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("machine_id", rsd).alias("distinct_machines"),
    )


def approx_ingest_latency_quantiles(readings: DataFrame, accuracy: int = DEFAULT_PERCENTILE_ACCURACY) -> DataFrame:
    """Per topic partition: sketched median and 99th percentile broker delay, exact max."""
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    timed = readings.filter(F.col("timestamp").isNotNull()).withColumn("delay_seconds", delay)
    agg = timed.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay_seconds", [0.5, 0.99], accuracy).alias("_q"),
        F.max("delay_seconds").alias("max_seconds"),
    )
    return agg.select(
        "kafka_partition",
        "messages",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p99_seconds"),
        "max_seconds",
    )


def replayed_message_report(messages: DataFrame) -> DataFrame:
    """Payloads (compared byte for byte) that arrived in two or more messages."""
    present = messages.filter(F.col("value").isNotNull())
    agg = present.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.countDistinct("kafka_partition").alias("partitions"),
    )
    return agg.filter(F.col("copies") >= 2)
