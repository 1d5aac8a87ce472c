"""Window trends reported while the stream runs, and corrected when late readings arrive.

Each micro-batch adds its slot measures to a stored table. A window is
reported once the newest event time has passed its end by the allowed delay;
a reading that comes later still changes it. Measures add up, so the correction
holds only what is new, and a batch costs no more however long the stream has run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from spindle.operators.trends import LONG_WINDOW_MINUTES, slot_measures, window_means, window_sums, window_trends, with_windows
from spindle.schemas import READING_SCHEMA
from spindle.sources.files import read_written
from spindle.streaming.merge import previous_version
from spindle.streaming.writer import ParquetBatchSink

_PROGRESS = StructType([StructField("newest", TimestampType())])


class TrendSink:
    """``foreachBatch`` sink: stores slot measures and writes the windows that are due and what is added to earlier ones.

    Everything is written by batch id, so a replayed batch replaces its output.
    """

    def __init__(self, root: str, delay: dt.timedelta):
        self.slots = f"{root}/slots"
        self.progress = f"{root}/progress"
        self.reports = ParquetBatchSink(f"{root}/reports")
        self.delay = delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = slot_measures(batch).withColumns({"slot_date": F.to_date("slot_start"), "batch_id": F.lit(batch_id).cast("long")}).cache()
        try:
            latest = added.agg(F.max("latest")).first()[0]
            if latest is None:
                return
            # Folders by day, so windows that become due read only their own days.
            writer = added.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("slot_date", "batch_id").parquet(self.slots)
            self._report(spark, added, latest.astimezone(dt.timezone.utc), batch_id)
        finally:
            added.unpersist()

    def _report(self, spark: SparkSession, added: DataFrame, latest: dt.datetime, batch_id: int) -> None:
        previous = previous_version(spark, self.progress, _PROGRESS, batch_id)
        row = None if previous is None else previous.first()
        before = row.newest.astimezone(dt.timezone.utc) if row else None
        newest = latest if before is None else max(before, latest)
        due = newest - self.delay
        if before is None:
            parts = with_windows(added).where(F.col("window_end") <= F.lit(due))
        else:
            was_due = before - self.delay
            # Windows reported before only gain what this batch adds; those that are due now need all their slots.
            parts = with_windows(added).where(F.col("window_end") <= F.lit(was_due))
            if due > was_due:
                since = was_due - dt.timedelta(minutes=LONG_WINDOW_MINUTES)
                slots = spark.read.schema(added.schema).parquet(self.slots).where(F.col("batch_id") <= batch_id)
                slots = slots.where(F.col("slot_date").between(F.lit(since.date()), F.lit(due.date())))
                slots = slots.where((F.col("slot_start") >= F.lit(since)) & (F.col("slot_start") < F.lit(due)))
                parts = parts.unionByName(with_windows(slots).where((F.col("window_end") > F.lit(was_due)) & (F.col("window_end") <= F.lit(due))))
        self.reports(window_sums(parts), batch_id)
        spark.createDataFrame([(newest,)], _PROGRESS).write.mode("overwrite").parquet(f"{self.progress}/version={batch_id}")


def reported_windows(spark: SparkSession, root: str) -> DataFrame:
    """The windows reported so far, with all corrections."""
    return window_means(window_sums(spark.read.parquet(f"{root}/reports"))).drop("window_end")


def all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every window with a reading, those not yet due included."""
    readings = StructType([*(READING_SCHEMA[c] for c in ("machine_id", "rpm", "bearing_temperature")), StructField("timestamp", TimestampType())])
    return window_trends(read_written(spark, f"{root}/slots", slot_measures(spark.createDataFrame([], readings)).schema)).drop("window_end")
