"""Table loading shared by the jobs, and the SQL statements the tests compare them with.

The ``*_SQL`` constants state, in DuckDB SQL over views named after the
tables, what a job returns. They are independent statements of the rules
(JSON typing, time pattern, grading) used to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators.readings import graded_readings, parse_event_time, parse_readings
from spindle.session import materialize, prepare
from spindle.sources.files import read_table

# Processing time stamped by the batch jobs that take a fixed ``now``.
RUN_TIME = "2026-03-30 00:00:00"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_messages", spread_on="seq")


def readings(spark: SparkSession, folder: str, lenient: bool = True, keep=("seq",), reused: bool = False) -> DataFrame:
    """Parsed readings; times parsed leniently unless ``lenient`` is False (then left as text).

    ``reused`` materializes them once for jobs that read them in several branches.
    """
    parsed = parse_readings(messages(spark, folder), keep=keep)
    out = parse_event_time(parsed, strict=False) if lenient else parsed
    return materialize(out) if reused else out


def graded(spark: SparkSession, folder: str, keep=("seq",), messaged: bool = True, reused: bool = False) -> DataFrame:
    """Readings parsed leniently, graded and (by default) messaged; see ``readings`` for ``reused``."""
    out = graded_readings(messages(spark, folder), strict=False, keep=keep, messaged=messaged)
    return materialize(out) if reused else out


# DuckDB: payload text, or NULL when the bytes are not valid UTF-8 (such payloads are never JSON objects).
_MESSAGE_TEXT = "TRY(decode(value))"


def _int_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(j, {path}) AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string(j, {path}) AS INTEGER) END"
    )


def _text_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END"
    )


def _wire_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


# Parsed readings: one row per message, JSON typed as the reading schema, time text kept.
PARSED_READINGS_CTE = f"""
msg AS (
  SELECT seq, kafka_partition, kafka_offset, kafka_timestamp, {_MESSAGE_TEXT} AS txt FROM sensor_messages
),
obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM msg
),
parsed AS (
  SELECT seq, kafka_partition, kafka_offset, kafka_timestamp,
         {_text_field('machine_id')} AS machine_id,
         {_int_field('rpm')} AS rpm,
         {_int_field('bearing_temperature')} AS bearing_temperature,
         {_text_field('timestamp')} AS ts_text
  FROM obj
),
readings AS (
  SELECT seq, kafka_partition, kafka_offset, kafka_timestamp, machine_id, rpm, bearing_temperature,
         {_wire_time('ts_text')} AS "timestamp"
  FROM parsed
),
graded AS (
  SELECT *,
         CASE WHEN coalesce(rpm >= 3500 OR bearing_temperature >= 90, false) THEN 'CRITICAL'
              WHEN coalesce(rpm >= 3000 OR bearing_temperature >= 85, false) THEN 'WARNING'
              ELSE 'NORMAL' END AS anomaly_level
  FROM readings
),
messaged AS (
  SELECT *,
         concat_ws(' | ',
                   CASE anomaly_level WHEN 'CRITICAL' THEN '🚨 KRİTİK UYARI'
                                      WHEN 'WARNING' THEN '⚠️ UYARI: Bakım Yaklaşıyor'
                                      ELSE '✅ NORMAL' END,
                   machine_id) AS alert_message
  FROM graded
)"""


def with_readings(body: str) -> str:
    """A DuckDB statement over the parsed / graded reading CTEs."""
    return f"WITH {PARSED_READINGS_CTE}\n{body}"
