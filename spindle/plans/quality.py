"""Data-quality jobs over the readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import quality as q
from spindle.operators.sequences import late_arrival_report as late_report
from spindle.plans.common import readings, with_readings


def check_null_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings whose event time is missing or malformed."""
    return q.check_null_timestamps(readings(spark, folder)).select("seq", "timestamp", "fails_null_timestamp")


def check_null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings missing a machine id, speed or bearing temperature."""
    out = q.check_null_values(readings(spark, folder))
    return out.select("seq", "machine_id", "rpm", "bearing_temperature", "fails_null_values")


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings with speed outside 0..5000 or temperature outside 55..120."""
    return q.check_ranges(readings(spark, folder)).select("seq", "rpm", "bearing_temperature", "fails_range")


def check_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings older than an earlier arrival of the same machine, with that machine's prior maximum time."""
    out = q.check_sequence(readings(spark, folder, reused=True))
    return out.select("seq", "machine_id", "timestamp", "prior_max", "fails_sequence")


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag repeats of a reading; the first arrival of each reading passes."""
    out = q.check_duplicates(readings(spark, folder, reused=True))
    return out.select("seq", "machine_id", "rpm", "bearing_temperature", "timestamp", "fails_duplicate")


def drop_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct reading, carrying its first arrival."""
    return q.drop_duplicate_readings(readings(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row quality scorecard of the whole topic."""
    return q.quality_report(q.quality_flags(readings(spark, folder, reused=True)))


def quality_report_by_machine_day(spark: SparkSession, folder: str) -> DataFrame:
    """The quality scorecard per machine and event day, flags computed over the whole topic."""
    flags = q.quality_flags(readings(spark, folder, reused=True))
    return q.quality_report_by(flags, ["machine_id", F.to_date("timestamp").alias("event_date")])


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: how many readings arrived out of event-time order, and the worst lateness."""
    return late_report(q.check_sequence(readings(spark, folder, reused=True)))


CHECK_NULL_TIMESTAMPS_SQL = with_readings(
    'SELECT seq, "timestamp", "timestamp" IS NULL AS fails_null_timestamp FROM readings'
)

CHECK_NULL_VALUES_SQL = with_readings(
    "SELECT seq, machine_id, rpm, bearing_temperature, "
    "(machine_id IS NULL OR rpm IS NULL OR bearing_temperature IS NULL) AS fails_null_values FROM readings"
)

CHECK_RANGES_SQL = with_readings(
    "SELECT seq, rpm, bearing_temperature, "
    "coalesce(rpm NOT BETWEEN 0 AND 5000, false) OR coalesce(bearing_temperature NOT BETWEEN 55 AND 120, false) "
    "AS fails_range FROM readings"
)

# Brute force: the prior maximum as a correlated aggregate over every earlier reading of the machine.
_PRIOR = """
seqd AS (
  SELECT r.seq, r.machine_id, r."timestamp",
         CASE WHEN r.machine_id IS NULL THEN NULL ELSE
           (SELECT max(p."timestamp") FROM readings p WHERE p.machine_id = r.machine_id AND p.seq < r.seq) END AS prior_max
  FROM readings r
),
seqf AS (
  SELECT *, coalesce("timestamp" < prior_max, false) AS fails_sequence FROM seqd
)"""

CHECK_SEQUENCE_SQL = with_readings(
    f", {_PRIOR.strip()}\nSELECT seq, machine_id, \"timestamp\", prior_max, fails_sequence FROM seqf"
)

_DUPS = """
dups AS (
  SELECT r.*, r.seq <> min(r.seq) OVER (PARTITION BY r.machine_id, r.rpm, r.bearing_temperature, r."timestamp")
         AS fails_duplicate
  FROM readings r
)"""

CHECK_DUPLICATES_SQL = with_readings(
    f", {_DUPS.strip()}\nSELECT seq, machine_id, rpm, bearing_temperature, \"timestamp\", fails_duplicate FROM dups"
)

DROP_DUPLICATE_READINGS_SQL = with_readings(
    'SELECT min(seq) AS seq, machine_id, rpm, bearing_temperature, "timestamp" FROM readings '
    'GROUP BY machine_id, rpm, bearing_temperature, "timestamp"'
)

_FLAGS = f"""
{_PRIOR.strip()},
{_DUPS.strip()},
flags AS (
  SELECT d.seq, d.machine_id, d."timestamp",
         d."timestamp" IS NULL AS f1,
         (d.machine_id IS NULL OR d.rpm IS NULL OR d.bearing_temperature IS NULL) AS f2,
         coalesce(d.rpm NOT BETWEEN 0 AND 5000, false) OR coalesce(d.bearing_temperature NOT BETWEEN 55 AND 120, false) AS f3,
         s.fails_sequence AS f4,
         d.fails_duplicate AS f5
  FROM dups d JOIN seqf s USING (seq)
)"""

_SCORE = """count(*) FILTER (WHERE f1) AS q1_failures, count(*) FILTER (WHERE f2) AS q2_failures,
       count(*) FILTER (WHERE f3) AS q3_failures, count(*) FILTER (WHERE f4) AS q4_failures,
       count(*) FILTER (WHERE f5) AS q5_failures,
       count(*) FILTER (WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5)) AS passing"""

QUALITY_REPORT_SQL = with_readings(
    f""", {_FLAGS.strip()}
SELECT total_records, null_records, duplicates, q1_failures, q2_failures, q3_failures, q4_failures, q5_failures,
       passing, CASE WHEN total_records > 0 THEN 100.0 * passing / total_records END AS quality_score
FROM (SELECT count(*) AS total_records, count(*) FILTER (WHERE f1 OR f2) AS null_records,
             count(*) FILTER (WHERE f5) AS duplicates, {_SCORE} FROM flags)"""
)

QUALITY_REPORT_BY_MACHINE_DAY_SQL = with_readings(
    f""", {_FLAGS.strip()}
SELECT machine_id, event_date, records, q1_failures, q2_failures, q3_failures, q4_failures, q5_failures, passing,
       100.0 * passing / records AS quality_score
FROM (SELECT machine_id, CAST("timestamp" AS DATE) AS event_date, count(*) AS records, {_SCORE}
      FROM flags GROUP BY 1, 2)"""
)

LATE_ARRIVAL_REPORT_SQL = with_readings(
    f""", {_PRIOR.strip()}
SELECT machine_id, count(*) AS readings, count(*) FILTER (WHERE fails_sequence) AS late_readings,
       max(CASE WHEN fails_sequence THEN epoch(prior_max) - epoch("timestamp") END)::BIGINT AS max_lateness_seconds,
       count(*) FILTER (WHERE fails_sequence) / count(*) AS late_share
FROM seqf WHERE machine_id IS NOT NULL GROUP BY machine_id"""
)
