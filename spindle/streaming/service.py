"""The log stream as a service that runs until an operator stops it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.schemas import MESSAGE_SCHEMA
from spindle.session import prepare
from spindle.sources.files import message_file_stream, read_written
from spindle.sources.kafka import kafka_source
from spindle.streaming.pipeline import graded_stream, log_rows, run_pipeline, start_sink
from spindle.streaming.writer import BatchWriter, ConsoleBatchSink, ParquetBatchSink


class TelemetryService:
    """Grades and logs readings as they arrive, and shows them on the console.

    ``root`` holds the log and the checkpoints. A service that is started
    again on the same ``root`` goes on where the last one stopped, and a
    micro-batch that was interrupted is written again in its place, so every
    message is logged once.

    Messages come from the Kafka topic ``topic`` of ``servers``, or else from
    the files of ``landing``, one per micro-batch; ``land_messages`` makes
    files of at most ``max_per_trigger`` messages. ``starting`` matters at the
    first start only: "latest" skips the messages that are there already.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        servers: str | None = None,
        topic: str = "sensor_telemetry",
        starting: str = "latest",
        fail_on_loss: bool = False,
        max_per_trigger: int = 100_000,
        interval: str = "10 seconds",
    ):
        prepare(spark)
        if servers:
            messages = kafka_source(spark, servers, topic, starting=starting, fail_on_loss=fail_on_loss, max_per_trigger=max_per_trigger)
        else:
            messages = message_file_stream(spark, landing, max_files_per_trigger=1, fail_on_loss=fail_on_loss)
            messages = messages.where(F.col("seq") > self._skipped(spark, root, landing, starting))
            messages = messages.repartition(spark.sparkContext.defaultParallelism, "seq")
        self.graded = log_rows(graded_stream(messages, strict=False))
        self.sinks = {
            "log": BatchWriter(ParquetBatchSink(f"{root}/log"), name="log"),
            "console": BatchWriter(ConsoleBatchSink(100, False), name="console"),
        }
        self.checkpoints = f"{root}/_checkpoints"
        self.interval = interval
        self.queries: list = []

    @staticmethod
    def _skipped(spark: SparkSession, root: str, landing: str, starting: str) -> int:
        """The highest ``seq`` that the first start left out, remembered for later starts."""
        path = f"{root}/_start"
        known = read_written(spark, path, spark.createDataFrame([], "seq long").schema).first()
        if known is None:
            highest = read_written(spark, landing, MESSAGE_SCHEMA).agg(F.max("seq")).first()[0] if starting == "latest" else None
            known = (-1 if highest is None else highest,)
            spark.createDataFrame([known], "seq long").write.mode("overwrite").parquet(path)
        return known[0]

    def run(self) -> None:
        """Run until interrupted or until a query fails; then stop every query."""
        run_pipeline(self.graded, self.sinks, self.checkpoints, available_now=False, processing_time=self.interval)

    def start(self) -> TelemetryService:
        """Run in the background, until ``stop``."""
        for name, sink in self.sinks.items():
            self.queries.append(start_sink(self.graded, name, sink, f"{self.checkpoints}/{name}", available_now=False, processing_time=self.interval))
        return self

    def catch_up(self) -> None:
        """Wait until everything that has arrived is logged; raises a failed query's error."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self.queries = []

    def __enter__(self) -> TelemetryService:
        return self.start()

    def __exit__(self, *_) -> None:
        self.stop()


def logged_messages(spark: SparkSession, root: str) -> DataFrame:
    """The service's log: one row per message with the micro-batch that wrote it."""
    columns = ["machine_id", "rpm", "bearing_temperature", "timestamp", "processed_at", "anomaly_level", "alert_message"]
    return spark.read.parquet(f"{root}/log").select("seq", F.col("batch_id").cast("long").alias("batch_id"), *columns)
