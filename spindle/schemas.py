"""Fixed schemas of messages, readings and the maintenance log."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# JSON payload of one reading. All fields are nullable; keys match case-sensitively.
READING_SCHEMA = StructType(
    [
        StructField("machine_id", StringType(), True),
        StructField("rpm", IntegerType(), True),
        StructField("bearing_temperature", IntegerType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

# JSON payload of the vehicle topic: vehicle id, speed, engine temperature, time.
VEHICLE_SCHEMA = StructType(
    [
        StructField("arac_id", StringType(), True),
        StructField("hiz", IntegerType(), True),
        StructField("motor_sicakligi", IntegerType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

# A landed topic message: the envelope plus the raw key and value bytes.
MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("topic", StringType(), True),
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("kafka_timestamp", TimestampType(), True),
        StructField("msg_key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)

VEHICLE_MESSAGE_SCHEMA = StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "msg_key"])

# Maintenance log as the stream writer stores it.
LOG_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("machine_id", StringType(), True),
        StructField("rpm", IntegerType(), True),
        StructField("bearing_temperature", IntegerType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("processed_at", TimestampType(), True),
        StructField("anomaly_level", StringType(), True),
        StructField("alert_message", StringType(), True),
        StructField("batch_id", LongType(), True),
        StructField("run_id", StringType(), True),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The log table's own columns, without the writer's run and batch.
LOG_ROW_SCHEMA = StructType(LOG_SCHEMA.fields[:8])

# Backfilled log files: graded readings keyed by seq, partitioned by day and level.
BACKFILL_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("id", LongType(), True),
        StructField("machine_id", StringType(), True),
        StructField("rpm", IntegerType(), True),
        StructField("bearing_temperature", IntegerType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("processed_at", TimestampType(), True),
        StructField("alert_message", StringType(), True),
        StructField("event_date", DateType(), True),
        StructField("anomaly_level", StringType(), True),
    ]
)

READING_COLUMNS = ["machine_id", "rpm", "bearing_temperature", "timestamp"]
