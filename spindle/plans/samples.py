"""Jobs over raw gateway samples and the foreign-schema vehicle topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.codec import json_value, wire_time
from spindle.operators.readings import clamp_readings, graded_readings, parse_event_time, parse_readings, stamp_processed_at, threshold_filter
from spindle.schemas import READING_COLUMNS, VEHICLE_SCHEMA
from spindle.session import prepare, work_dir
from spindle.sources.files import read_table
from spindle.sources.kafka import kafka_publish

# Vehicles faster than this (km/h) are kept by the speed filter.
SPEED_LIMIT = 120

# Topic the readings are published to.
READINGS_TOPIC = "sensor_telemetry"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "sensor_samples", spread_on="sample_id")


def clamp_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Raw samples with metrics clipped to their bounds and truncated to INT."""
    clamped = clamp_readings(_samples(spark, folder))
    return clamped.select("sample_id", "machine_id", "sampled_at", "rpm", "bearing_temperature")


def export_messages(samples: DataFrame) -> DataFrame:
    """Samples as keyed reading messages: clamped metrics, wire time, JSON value."""
    clamped = clamp_readings(samples).withColumn("timestamp", wire_time("sampled_at"))
    return clamped.select(
        "sample_id",
        F.col("machine_id").cast("binary").alias("key"),
        json_value("machine_id", "rpm", "bearing_temperature", "timestamp").alias("value"),
        "rpm",
        "bearing_temperature",
        "timestamp",
    )


def sample_export_to_topic(
    spark: SparkSession,
    folder: str,
    servers: str | None = None,
    topic: str = READINGS_TOPIC,
) -> DataFrame:
    """Gateway samples as keyed reading messages, published to the readings topic when a broker is given.

    Publishing asks for acknowledgement from all replicas and retries a
    failed send 3 times. Without ``servers`` the messages are returned only.
    """
    messages = export_messages(_samples(spark, folder))
    if servers:
        kafka_publish(messages, servers, topic, acks="all", retries=3, key="key", value="value")
    return messages


def sensor_samples_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Gateway samples encoded as messages, graded like those of the topic and appended to a log table."""
    messages = export_messages(_samples(spark, folder)).select("sample_id", "value")
    graded = stamp_processed_at(graded_readings(messages, strict=True, keep=("sample_id",)))
    log = work_dir(spark, "sample-log")
    columns = ["sample_id", *READING_COLUMNS, "processed_at", "anomaly_level", "alert_message"]
    graded.select(*columns).write.mode("append").parquet(log)
    return spark.read.schema(graded.select(*columns).schema).parquet(log)


def vehicle_speed_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle records read with their own schema, kept when speed is above the limit."""
    prepare(spark)
    parsed = parse_readings(read_table(spark, folder, "vehicle_messages", spread_on="seq"), schema=VEHICLE_SCHEMA)
    timed = parse_event_time(parsed, strict=False)
    return threshold_filter(timed, "hiz", SPEED_LIMIT)


CLAMP_SAMPLES_SQL = """
SELECT sample_id, machine_id, sampled_at,
       CASE WHEN rpm IS NULL OR isnan(rpm) THEN NULL ELSE trunc(greatest(0.0, least(5000.0, rpm)))::INTEGER END AS rpm,
       CASE WHEN bearing_temperature IS NULL OR isnan(bearing_temperature) THEN NULL
            ELSE trunc(greatest(55.0, least(120.0, bearing_temperature)))::INTEGER END AS bearing_temperature
FROM sensor_samples"""

VEHICLE_SPEED_FILTER_SQL = """
WITH obj AS (
  SELECT seq, CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
                   THEN CAST(TRY(decode(value)) AS JSON) END AS j
  FROM vehicle_messages
),
parsed AS (
  SELECT seq,
         CASE WHEN json_type(j, '$.arac_id') = 'VARCHAR' THEN json_extract_string(j, '$.arac_id')
              WHEN json_type(j, '$.arac_id') IS NULL OR json_type(j, '$.arac_id') = 'NULL' THEN NULL
              ELSE CAST(json_extract(j, '$.arac_id') AS VARCHAR) END AS arac_id,
         CASE WHEN json_type(j, '$.hiz') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(j, '$.hiz') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.hiz') AS INTEGER) END AS hiz,
         CASE WHEN json_type(j, '$.motor_sicakligi') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(j, '$.motor_sicakligi') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.motor_sicakligi') AS INTEGER) END AS motor_sicakligi,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp')
              WHEN json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL' THEN NULL
              ELSE CAST(json_extract(j, '$.timestamp') AS VARCHAR) END AS ts_text
  FROM obj
)
SELECT seq, arac_id, hiz, motor_sicakligi,
       CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS "timestamp"
FROM parsed WHERE hiz > 120"""
