"""Jobs that plan maintenance: escalations, silent machines, forecasts and feeds that disagree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators.forecast import forecast_critical_days
from spindle.operators.heat import flag_unusual_heat
from spindle.operators.incidents import alert_escalations
from spindle.operators.notifications import COOLDOWN, choose_notifications
from spindle.operators.readings import filter_alerts
from spindle.plans.common import graded, readings, with_readings
from spindle.plans.samples import sensor_samples_to_log
from spindle.sources.files import read_table


def alert_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Where a machine went from WARNING to CRITICAL within an hour."""
    return alert_escalations(graded(spark, folder, messaged=False))


ALERT_ESCALATION_SQL = with_readings(
    """, alerts AS (
  SELECT *, row_number() OVER w AS place FROM graded
  WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL AND anomaly_level <> 'NORMAL'
  WINDOW w AS (PARTITION BY machine_id ORDER BY "timestamp", anomaly_level = 'CRITICAL', seq)
),
critical AS (
  SELECT *, coalesce(lag(place) OVER (PARTITION BY machine_id ORDER BY place), 0) AS previous
  FROM alerts WHERE anomaly_level = 'CRITICAL'
)
SELECT c.machine_id, arg_min(w.seq, w.place) AS warning_seq, min(w."timestamp") AS warning_at, c.seq AS critical_seq,
       any_value(c."timestamp") AS critical_at, epoch(any_value(c."timestamp") - min(w."timestamp"))::BIGINT AS seconds_to_critical,
       any_value(c.rpm) AS critical_rpm, any_value(c.bearing_temperature) AS critical_temperature
FROM critical c JOIN alerts w ON w.machine_id = c.machine_id AND w.place > c.previous AND w.place < c.place
     AND w."timestamp" >= c."timestamp" - INTERVAL 3600 SECONDS
GROUP BY c.machine_id, c.seq"""
)


def machine_silence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long every registered machine has been silent, and what it sent after it was retired."""
    parsed = readings(spark, folder, keep=("seq", "kafka_timestamp"))
    newest = read_table(spark, folder, "sensor_messages").agg(F.max("kafka_timestamp")).first()[0]
    registry = read_table(spark, folder, "machines").select("machine_id", "retired_at")
    # Counted per machine and event time first, so a busy machine's readings never meet in one task.
    counts = parsed.where("machine_id is not null").groupBy("machine_id", "timestamp")
    counts = counts.agg(F.count("*").alias("readings"), F.max("kafka_timestamp").alias("last_arrival"))
    late = F.coalesce(F.col("timestamp") > F.col("retired_at"), F.lit(False))
    sent = counts.join(registry, "machine_id").groupBy("machine_id").agg(
        F.sum("readings").alias("readings"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum(F.when(late, F.col("readings")).otherwise(0)).alias("after"),
    )
    silent = F.floor((F.unix_micros(F.lit(newest).cast("timestamp")) - F.unix_micros("last_arrival")) / 1_000_000)
    return registry.join(sent, "machine_id", "left").select(
        "machine_id",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_arrival",
        silent.cast("long").alias("silent_seconds"),
        "retired_at",
        F.coalesce("after", F.lit(0)).alias("readings_after_retirement"),
    )


MACHINE_SILENCE_REPORT_SQL = with_readings(
    """SELECT m.machine_id, count(r.seq) AS readings, max(r.kafka_timestamp) AS last_arrival,
       floor((epoch_us((SELECT max(kafka_timestamp) FROM sensor_messages)) - epoch_us(max(r.kafka_timestamp))) / 1000000)::BIGINT AS silent_seconds,
       any_value(m.retired_at) AS retired_at, count(*) FILTER (WHERE r."timestamp" > m.retired_at) AS readings_after_retirement
FROM machines m LEFT JOIN readings r ON r.machine_id = m.machine_id
GROUP BY m.machine_id"""
)


def _hourly(rows: DataFrame, feed: str) -> DataFrame:
    timed = rows.where("machine_id is not null and timestamp is not null")
    return timed.groupBy("machine_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count("*").alias(f"{feed}_readings"),
        F.avg("rpm").alias(f"{feed}_mean_rpm"),
        F.avg("bearing_temperature").alias(f"{feed}_mean_temperature"),
        F.count_if(F.col("anomaly_level").isin("WARNING", "CRITICAL")).alias(f"{feed}_alerts"),
    )


def feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The topic and the gateway samples per machine and hour, hours that only one of them has included."""
    topic = _hourly(graded(spark, folder, messaged=False), "topic")
    both = topic.join(_hourly(sensor_samples_to_log(spark, folder), "sample"), ["machine_id", "hour_start"], "full")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).alias(name)

    return both.select(
        "machine_id",
        "hour_start",
        count("topic_readings"),
        count("sample_readings"),
        "topic_mean_rpm",
        "sample_mean_rpm",
        (F.col("topic_mean_rpm") - F.col("sample_mean_rpm")).alias("rpm_difference"),
        "topic_mean_temperature",
        "sample_mean_temperature",
        (F.col("topic_mean_temperature") - F.col("sample_mean_temperature")).alias("temperature_difference"),
        count("topic_alerts"),
        count("sample_alerts"),
    )


def critical_day_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 3, 22)) -> DataFrame:
    """How likely each machine has a CRITICAL reading on the next day, from ``cutoff`` on."""
    return forecast_critical_days(graded(spark, folder, messaged=False), cutoff)


def alert_notifications(spark: SparkSession, folder: str, cooldown: dt.timedelta = COOLDOWN) -> DataFrame:
    """The alerts to send to the crew: a machine that stays abnormal is reported once per cooldown, a worsening at once."""
    alerts = filter_alerts(graded(spark, folder, keep=("seq", "kafka_timestamp")))
    return choose_notifications(alerts, cooldown).select(
        "seq",
        "machine_id",
        F.col("kafka_timestamp").alias("arrived_at"),
        "rpm",
        "bearing_temperature",
        "timestamp",
        "anomaly_level",
        "alert_message",
        "suppressed",
    )


def machine_anomaly_detection(spark: SparkSession, folder: str, cutoff: str = "2026-03-22 00:00:00") -> DataFrame:
    """Readings from ``cutoff`` on, flagged if the bearing is hotter or cooler than usual for the machine and its speed."""
    flagged = flag_unusual_heat(readings(spark, folder, reused=True), cutoff)
    return flagged.select("seq", "machine_id", "timestamp", "rpm", "bearing_temperature", "normal_low", "normal_high", "is_anomaly")
