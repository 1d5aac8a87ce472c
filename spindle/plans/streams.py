"""Streaming jobs over the readings topic, landed as Parquet message files.

Each job runs its stream with an available-now trigger, so it drains the
messages present and ends, and returns what its sinks wrote, read back.
Sinks and checkpoints live in a new folder under the checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spindle.operators.aggregates import hourly_level_counts
from spindle.operators.log_table import violation_tests, violations_column
from spindle.operators.readings import filter_alerts, parse_event_time, parse_readings
from spindle.plans.common import with_readings
from spindle.session import prepare, stream_partitions, work_dir
from spindle.schemas import MESSAGE_SCHEMA
from spindle.sources.files import land_messages, message_file_stream, read_table, read_written
from spindle.sources.kafka import kafka_source
from spindle.streaming.dedupe import NewReadingsSink
from spindle.streaming.merge import KeyedMergeSink, read_merged
from spindle.streaming.pipeline import graded_stream, log_rows, run_pipeline
from spindle.streaming.state import STATUS_SCHEMA, SequenceCheckSink, status_updates
from spindle.streaming.trends import TrendSink, all_windows
from spindle.streaming.writer import BatchWriter, ConsoleBatchSink, ParquetBatchSink, PartialAggregateSink, sum_partials

TOPIC_TABLE = "sensor_messages.parquet"
READINGS_TOPIC = "sensor_telemetry"
# Most messages that a micro-batch takes unless a job is told otherwise.
MAX_PER_TRIGGER = 1_000_000

LOG_OUTPUT = ["id", "machine_id", "rpm", "bearing_temperature", "timestamp", "processed_at", "anomaly_level", "alert_message"]
STREAM_LOG_COLUMNS = ["seq", *LOG_OUTPUT[1:]]


def replay_log_columns() -> list:
    """Columns of the replay-safe writer's log: each message with the batch that wrote it."""
    batch_id = F.col("batch_id").cast("long").alias("batch_id")
    return ["seq", batch_id, "machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level", "alert_message"]


def topic_stream(
    spark: SparkSession,
    folder: str,
    servers: str | None = None,
    topic: str = READINGS_TOPIC,
    max_per_trigger: int = MAX_PER_TRIGGER,
    starting: str = "earliest",
    fail_on_loss: bool = False,
) -> DataFrame:
    """The readings topic as a stream of at most ``max_per_trigger`` messages per micro-batch.

    With ``servers`` the topic is read from Kafka, from position ``starting``,
    with ``seq`` derived from partition and offset. Otherwise the topic table
    landed in ``folder`` is read from its start; a table with more messages is
    first landed again in smaller files, because a stream takes whole files.
    A micro-batch is then as many files as the session has cores, so that all
    cores read and parse it without a shuffle. A single file is hashed on
    ``seq`` over the session's parallelism instead.
    """
    prepare(spark)
    if servers:
        return kafka_source(spark, servers, topic, starting=starting, fail_on_loss=fail_on_loss, max_per_trigger=max_per_trigger)
    table = read_table(spark, folder, TOPIC_TABLE.removesuffix(".parquet"), MESSAGE_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    if table.count() <= max_per_trigger:
        return message_file_stream(spark, folder, TOPIC_TABLE, fail_on_loss=fail_on_loss).repartition(cores, "seq")
    landing, files = work_dir(spark, "landing"), min(cores, max_per_trigger)
    land_messages(table, landing, max_per_trigger // files)
    return message_file_stream(spark, landing, max_files_per_trigger=files, fail_on_loss=fail_on_loss)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _read_written(path: str, written: DataFrame) -> DataFrame:
    """What a sink wrote of ``written``; no rows if it never got any."""
    schema = StructType([*written.schema.fields, StructField("batch_id", LongType())])
    return read_written(written.sparkSession, path, schema)


def read_message_stream(
    spark: SparkSession,
    folder: str,
    servers: str | None = None,
    max_per_trigger: int = MAX_PER_TRIGGER,
    starting: str = "earliest",
    fail_on_loss: bool = False,
) -> DataFrame:
    """Every message delivered once with its envelope; offset gaps do not stop it unless ``fail_on_loss``."""
    root = work_dir(spark, "message-stream")
    stream = topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger, starting=starting, fail_on_loss=fail_on_loss)
    run_pipeline(stream, {"messages": BatchWriter(ParquetBatchSink(f"{root}/messages"))}, f"{root}/_checkpoints")
    return _read(spark, f"{root}/messages").drop("batch_id")


def log_stream_job(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    strict: bool,
    sinks=("log", "console"),
    retries: int = 0,
    on_written=None,
) -> None:
    """Grade the stream and fan it out to the named sinks ('log' and/or 'console').

    Every sink writes each micro-batch into its own batch folder, so a run
    restarted on the same ``root`` resumes from the checkpoint and a replayed
    batch replaces its earlier write.
    """
    graded = log_rows(graded_stream(stream, strict=strict))
    writers = {}
    for name in sinks:
        if name == "console":
            writers[name] = BatchWriter(ConsoleBatchSink(100, False, copy_to=f"{root}/{name}"), name=name)
        else:
            writers[name] = BatchWriter(ParquetBatchSink(f"{root}/{name}"), retries=retries, on_written=on_written, name=name)
    run_pipeline(graded, writers, f"{root}/_checkpoints")


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed topic files (any names) as a stream, spread over the session's parallelism."""
    prepare(spark)
    stream = message_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    return stream.repartition(spark.sparkContext.defaultParallelism, "seq")


def log_output(spark: SparkSession, root: str) -> DataFrame:
    """The log written by ``log_stream_job`` under ``root``."""
    return _read(spark, f"{root}/log")


def sequence_stream_job(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the out-of-order check over ``stream`` into ``root``, with per-machine state; return all rows so far.

    The check runs per micro-batch on the JVM (``SequenceCheckSink``): blocked
    windows inside the batch plus a state table of each machine's latest time,
    so no machine's rows are gathered into one task however large a batch is.
    """
    parsed = parse_event_time(parse_readings(stream), strict=False)
    out = f"{root}/sequence"
    sink = BatchWriter(SequenceCheckSink(out, f"{root}/_state/sequence"), name="sequence")
    run_pipeline(parsed, {"sequence": sink}, f"{root}/_checkpoints")
    return _read(spark, out).select("seq", "machine_id", "timestamp", "prior_max", "fails_sequence")


def telemetry_stream_to_log(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """The log stream in strict mode: strict times, every row to the log and the console.

    A malformed time string fails the stream with a time-parse error, which
    this call raises after stopping both queries.
    """
    root = work_dir(spark, "stream-to-log")
    log_stream_job(spark, topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), root, strict=True)
    return _read(spark, f"{root}/log").select(*LOG_OUTPUT)


def telemetry_stream_restart(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """The log stream with lenient times, written idempotently by batch id from a checkpoint."""
    root = work_dir(spark, "stream-restart")
    log_stream_job(spark, topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), root, strict=False, sinks=("log",))
    return _read(spark, f"{root}/log").select(*STREAM_LOG_COLUMNS)


def idempotent_batch_writer(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """The log stream through the retrying writer that replaces a replayed batch."""
    root = work_dir(spark, "idempotent-writer")
    log_stream_job(spark, topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), root, strict=False, sinks=("log",), retries=3)
    out = _read(spark, f"{root}/log")
    return out.select(*replay_log_columns())


def fanout_stream_sinks(
    spark: SparkSession,
    folder: str,
    servers: str | None = None,
    max_per_trigger: int = MAX_PER_TRIGGER,
    sinks: Sequence[str] = ("log", "console"),
) -> DataFrame:
    """The graded stream to several named sinks at once; one row per sink and message."""
    root = work_dir(spark, "fanout")
    log_stream_job(spark, topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), root, strict=False, sinks=sinks)
    parts = [
        _read(spark, f"{root}/{name}").select(
            F.lit(name).alias("sink"), "seq", "machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level", "alert_message"
        )
        for name in sinks
    ]
    return reduce(DataFrame.unionByName, parts)


def alert_stream_to_sink(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """Only WARNING and CRITICAL readings, streamed to an alerts table."""
    root = work_dir(spark, "alert-stream")
    alerts = filter_alerts(graded_stream(topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), strict=False))
    run_pipeline(alerts, {"alerts": BatchWriter(ParquetBatchSink(f"{root}/alerts"), name="alerts")}, f"{root}/_checkpoints")
    return _read_written(f"{root}/alerts", alerts).select(
        "seq", "machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level", "alert_message"
    )


def quarantine_routes(graded: DataFrame) -> DataFrame:
    """Route rows: contract-valid rows to the log, others to quarantine with reason and raw text."""
    tests = violation_tests(with_level=False)
    reason = violations_column(tests)
    routed = graded.withColumn("reason", reason)
    return routed.withColumn("routed_to", F.when(F.col("reason").isNull(), F.lit("log")).otherwise(F.lit("quarantine"))).withColumn(
        "raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value"))
    )


class QuarantineSink:
    """Writes a micro-batch's valid rows to the log and the rest to quarantine, both by batch id."""

    def __init__(self, root: str):
        self.log = ParquetBatchSink(f"{root}/log")
        self.quarantine = ParquetBatchSink(f"{root}/quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.log(batch.filter(F.col("routed_to") == "log").drop("raw_value", "reason"), batch_id)
        self.quarantine(batch.filter(F.col("routed_to") == "quarantine"), batch_id)


def telemetry_stream_quarantine(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """The log stream that routes contract-breaking rows to a quarantine instead of failing."""
    root = work_dir(spark, "stream-quarantine")
    stream = topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger).withColumn("raw_value", F.make_valid_utf8(F.col("value").cast("string")))
    graded = graded_stream(stream, strict=False, keep=("seq", "raw_value"))
    routed = quarantine_routes(graded)
    run_pipeline(routed, {"routed": BatchWriter(QuarantineSink(root), name="routed")}, f"{root}/_checkpoints")
    cols = ["seq", "machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level", "alert_message"]
    log = _read_written(f"{root}/log", routed).select(
        *cols, F.lit("log").alias("routed_to"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("raw_value")
    )
    quarantine = _read_written(f"{root}/quarantine", routed).select(*cols, "routed_to", "reason", "raw_value")
    return log.unionByName(quarantine)


def stream_sequence_check(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """Out-of-order readings flagged on the stream with per-machine state."""
    return sequence_stream_job(spark, topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), work_dir(spark, "stream-sequence"))


DELIVERY_COLUMNS = ["seq", "kafka_partition", "kafka_offset"]


def deliver_capped(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 1) -> str:
    """Drain the landed messages in bounded micro-batches, resuming from ``root``'s checkpoint.

    Each call is one run of the stream: it picks up where the previous run on
    the same ``root`` stopped, delivers at most ``max_files_per_trigger``
    files per micro-batch and records the delivering batch id of every
    message. Returns the folder of delivered rows.
    """
    prepare(spark)
    stream = message_file_stream(spark, landing, max_files_per_trigger=max_files_per_trigger).select(*DELIVERY_COLUMNS)
    out = f"{root}/delivered"
    run_pipeline(stream, {"delivered": BatchWriter(ParquetBatchSink(out), name="delivered")}, f"{root}/_checkpoints")
    return out


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered by ``deliver_capped`` runs on ``root``, with their batch id."""
    return _read(spark, f"{root}/delivered").select(*DELIVERY_COLUMNS, F.col("batch_id").cast("long"))


READ_MESSAGE_STREAM_SQL = (
    "SELECT seq, topic, kafka_partition, kafka_offset, kafka_timestamp, msg_key, value FROM sensor_messages"
)

ALERT_STREAM_TO_SINK_SQL = with_readings(
    'SELECT seq, machine_id, rpm, bearing_temperature, "timestamp", anomaly_level, alert_message FROM messaged '
    "WHERE anomaly_level IN ('WARNING', 'CRITICAL')"
)

FANOUT_STREAM_SINKS_SQL = with_readings(
    """SELECT sink, seq, machine_id, rpm, bearing_temperature, "timestamp", anomaly_level, alert_message
FROM messaged, (VALUES ('log'), ('console')) AS sinks(sink)"""
)


def run_keyed_merge(stream: DataFrame, root: str, name: str, keys, schema) -> DataFrame:
    """Run an update-mode aggregation stream into a keyed, versioned table; return its latest version."""
    table = f"{root}/{name}"
    sink = BatchWriter(KeyedMergeSink(table, keys, schema), name=name)
    writer = (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    with stream_partitions(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_merged(stream.sparkSession, table, schema)


def machine_latest_status(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """Each machine's latest reading and level, merged into the status table batch by batch."""
    root = work_dir(spark, "latest-status")
    graded = graded_stream(topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), strict=False)
    return run_keyed_merge(status_updates(graded), root, "status", ["machine_id"], STATUS_SCHEMA)


def hourly_level_counts_stream(spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER) -> DataFrame:
    """Hourly level counts kept current from the stream; late readings count in their own hour.

    Each micro-batch writes its own partial counts; the report sums them.
    """
    root = work_dir(spark, "hourly-counts")
    graded = graded_stream(topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger), strict=False)
    sink = BatchWriter(PartialAggregateSink(f"{root}/hourly", hourly_level_counts), name="hourly")
    run_pipeline(graded, {"hourly": sink}, f"{root}/_checkpoints")
    measures = ["readings", "normal_count", "warning_count", "critical_count"]
    return sum_partials(spark, f"{root}/hourly", ["machine_id", "hour_start"], measures, hourly_level_counts(graded).schema)


def temperature_trend_job(stream: DataFrame, root: str, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Report machine trends from ``stream`` into ``root`` as windows end; return all windows so far.

    ``streaming.trends.reported_windows`` reads the reports while the job runs.
    """
    parsed = parse_event_time(parse_readings(stream), strict=False)
    run_pipeline(parsed, {"trend": BatchWriter(TrendSink(root, delay), name="trend")}, f"{root}/_checkpoints")
    return all_windows(stream.sparkSession, root)


def machine_temperature_trend(
    spark: SparkSession,
    folder: str,
    servers: str | None = None,
    max_per_trigger: int = MAX_PER_TRIGGER,
    delay: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Mean and peak temperature and speed per machine over quarter hours and sliding hours, as early warning."""
    stream = topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger)
    return temperature_trend_job(stream, work_dir(spark, "temperature-trend"), delay)


MACHINE_TEMPERATURE_TREND_SQL = with_readings(
    """SELECT machine_id, minutes AS window_minutes, date_trunc('hour', "timestamp") + to_minutes(quarter * 15 - back) AS window_start,
       count(*) AS readings, avg(bearing_temperature) AS mean_temperature, max(bearing_temperature) AS max_temperature,
       avg(rpm) AS mean_rpm, max(rpm) AS max_rpm
FROM (SELECT *, CAST(floor(minute("timestamp") / 15) AS INTEGER) AS quarter FROM readings WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL),
     (VALUES (15, 0), (60, 0), (60, 15), (60, 30), (60, 45)) AS w(minutes, back)
GROUP BY 1, 2, 3"""
)


def deduplicated_log_job(stream: DataFrame, root: str) -> DataFrame:
    """Log each reading of ``stream`` once into ``root``, across micro-batches and restarts; return the log."""
    graded = graded_stream(stream, strict=False)
    run_pipeline(graded, {"log": BatchWriter(NewReadingsSink(f"{root}/log"), name="log")}, f"{root}/_checkpoints")
    return _read_written(f"{root}/log", graded).select(*STREAM_LOG_COLUMNS)


def telemetry_stream_deduplicated(
    spark: SparkSession, folder: str, servers: str | None = None, max_per_trigger: int = MAX_PER_TRIGGER
) -> DataFrame:
    """The log stream without repeats: a reading is logged when it first arrives, however late, and never again."""
    stream = topic_stream(spark, folder, servers=servers, max_per_trigger=max_per_trigger)
    return deduplicated_log_job(stream, work_dir(spark, "stream-deduplicated"))
