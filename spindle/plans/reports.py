"""Report jobs over the graded readings topic: counts, sequences, sketches, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import aggregates as agg
from spindle.operators import sequences as seqs
from spindle.operators.log_table import latest_status
from spindle.plans.common import graded, messages, readings, with_readings


def machine_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's readings counted by level."""
    return agg.machine_alert_summary(graded(spark, folder, messaged=False))


def hourly_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per machine, event hour and level, for the monitoring dashboard."""
    return agg.hourly_level_counts(graded(spark, folder, messaged=False))


def machine_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine and event day: readings, mean and peak metrics, warnings and criticals."""
    return agg.machine_daily_report(graded(spark, folder, messaged=False))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """The readings at which a machine's level changes from its previous reading."""
    return seqs.level_transitions(graded(spark, folder, messaged=False, reused=True))


def critical_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's runs of consecutive CRITICAL readings, as maintenance incidents."""
    return seqs.critical_episodes(graded(spark, folder, messaged=False, reused=True))


def machine_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's most recently arrived reading and level (batch form)."""
    return latest_status(graded(spark, folder, messaged=False))


def approx_rpm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median, 95th and 99th percentile speed per machine."""
    return agg.approx_rpm_quantiles(readings(spark, folder, lenient=False))


def approx_distinct_machines_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched number of distinct machines reporting per event day."""
    return agg.approx_distinct_machines_per_day(readings(spark, folder))


def approx_ingest_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median and 99th percentile event-to-broker delay per topic partition."""
    return agg.approx_ingest_latency_quantiles(readings(spark, folder, keep=("seq", "kafka_partition", "kafka_timestamp")))


def replayed_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that arrived more than once, with copies, seq range and partitions."""
    return agg.replayed_message_report(messages(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges missing from each topic partition."""
    return seqs.offset_gap_report(messages(spark, folder))


_LEVEL_COUNTS = (
    "count(*) AS readings, count(*) FILTER (WHERE anomaly_level = 'NORMAL') AS normal_count, "
    "count(*) FILTER (WHERE anomaly_level = 'WARNING') AS warning_count, "
    "count(*) FILTER (WHERE anomaly_level = 'CRITICAL') AS critical_count"
)

MACHINE_ALERT_SUMMARY_SQL = with_readings(f"SELECT machine_id, {_LEVEL_COUNTS} FROM graded GROUP BY machine_id")

HOURLY_LEVEL_COUNTS_SQL = with_readings(
    f"SELECT machine_id, date_trunc('hour', \"timestamp\") AS hour_start, {_LEVEL_COUNTS} "
    'FROM graded WHERE "timestamp" IS NOT NULL GROUP BY 1, 2'
)

MACHINE_DAILY_REPORT_SQL = with_readings(
    'SELECT machine_id, CAST("timestamp" AS DATE) AS event_date, count(*) AS readings, avg(rpm) AS mean_rpm, '
    "max(rpm) AS max_rpm, avg(bearing_temperature) AS mean_temperature, max(bearing_temperature) AS max_temperature, "
    "count(*) FILTER (WHERE anomaly_level = 'WARNING') AS warnings, "
    "count(*) FILTER (WHERE anomaly_level = 'CRITICAL') AS criticals "
    'FROM graded WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2'
)

LEVEL_TRANSITIONS_SQL = with_readings(
    """SELECT seq, machine_id, "timestamp", previous_level, anomaly_level FROM (
  SELECT seq, machine_id, "timestamp", anomaly_level,
         lag(anomaly_level) OVER (PARTITION BY machine_id ORDER BY seq) AS previous_level,
         row_number() OVER (PARTITION BY machine_id ORDER BY seq) AS rn
  FROM graded WHERE machine_id IS NOT NULL)
WHERE rn = 1 OR previous_level IS DISTINCT FROM anomaly_level"""
)

CRITICAL_EPISODES_SQL = with_readings(
    """SELECT machine_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS readings,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       max(rpm) AS max_rpm, max(bearing_temperature) AS max_temperature
FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY seq)
            - row_number() OVER (PARTITION BY machine_id, anomaly_level = 'CRITICAL' ORDER BY seq) AS island
  FROM graded WHERE machine_id IS NOT NULL)
WHERE anomaly_level = 'CRITICAL'
GROUP BY machine_id, island"""
)

MACHINE_LATEST_STATUS_SQL = with_readings(
    """SELECT machine_id, max(seq) AS last_seq,
       arg_max_null(rpm, seq) AS rpm, arg_max_null(bearing_temperature, seq) AS bearing_temperature,
       arg_max_null("timestamp", seq) AS "timestamp", arg_max_null(anomaly_level, seq) AS anomaly_level,
       count(*) AS readings
FROM graded WHERE machine_id IS NOT NULL GROUP BY machine_id"""
)

REPLAYED_MESSAGE_REPORT_SQL = """
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT kafka_partition) AS partitions
FROM sensor_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

OFFSET_GAP_REPORT_SQL = """
SELECT kafka_partition, prev + 1 AS gap_start, kafka_offset - 1 AS gap_end, kafka_offset - prev - 1 AS missing_count
FROM (SELECT kafka_partition, kafka_offset,
             lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS prev
      FROM sensor_messages)
WHERE kafka_offset > prev + 1"""
