"""Stateful stream operators that carry per-machine state across micro-batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from spindle.operators.log_table import latest_status
from spindle.operators.ordered import DEFAULT_BLOCK_SIZE
from spindle.operators.quality import check_sequence
from spindle.streaming.merge import previous_version
from spindle.streaming.writer import ParquetBatchSink

SEQUENCE_OUTPUT = "seq long, machine_id string, ts_us long, prior_us double, fails_sequence boolean"
SEQUENCE_STATE = "max_us long"


def stream_sequence_check(readings: DataFrame) -> DataFrame:
    """Out-of-order readings on a stream, comparing with all earlier micro-batches.

    State per machine is its largest event time so far, kept in the query's
    checkpointed state store. Each machine's rows of one micro-batch are
    ordered by ``seq`` inside the group function; a micro-batch is bounded by
    the source's per-trigger cap. Rows with a NULL machine never fail and
    keep no state. Times cross into Python as epoch microseconds, which
    avoids per-group timestamp conversion. The group function is defined
    here so that it is shipped to the Python workers by value.
    """

    def _sequence_group(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        """One machine's rows of one micro-batch, against its latest event time so far.

        Times are epoch microseconds (exact in float64 for this era), NaN for
        NULL; the state holds the largest time seen, as a long. Rows without a
        machine form their own group, which never fails and keeps no state.
        """
        batch = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable").reset_index(drop=True)
        us = pd.to_numeric(batch["ts_us"], errors="coerce").astype("float64")
        if key[0] is None:
            before = pd.Series(np.nan, index=batch.index)
            fails = pd.Series(False, index=batch.index)
        else:
            prior = float(state.get[0]) if state.exists else np.nan
            before = np.fmax(us.cummax().ffill().shift(1), prior)
            fails = (us < before).fillna(False).astype(bool)
            latest = np.fmax(us.max(), prior)
            if not np.isnan(latest):
                state.update((int(latest),))
        yield pd.DataFrame(
            {
                "seq": batch["seq"].astype("int64"),
                "machine_id": batch["machine_id"],
                "ts_us": batch["ts_us"],
                "prior_us": before,
                "fails_sequence": fails,
            }
        )

    checked = (
        readings.select("seq", "machine_id", F.unix_micros("timestamp").alias("ts_us"))
        .groupBy("machine_id")
        .applyInPandasWithState(_sequence_group, SEQUENCE_OUTPUT, SEQUENCE_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    return checked.select(
        "seq",
        "machine_id",
        F.timestamp_micros("ts_us").alias("timestamp"),
        F.timestamp_micros(F.col("prior_us").cast("long")).alias("prior_max"),
        "fails_sequence",
    )


STATUS_SCHEMA = StructType(
    [
        StructField("machine_id", StringType(), True),
        StructField("last_seq", LongType(), True),
        StructField("rpm", IntegerType(), True),
        StructField("bearing_temperature", IntegerType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("anomaly_level", StringType(), True),
        StructField("readings", LongType(), True),
    ]
)


def status_updates(graded: DataFrame) -> DataFrame:
    """Per machine: the reading with the highest seq so far and the count of readings.

    As a streaming aggregation in update mode, each micro-batch emits the
    current row of every machine it touched; state holds one row per machine.
    """
    return latest_status(graded)


def stream_drop_duplicates(readings: DataFrame, within: str = "2 days", keys=("machine_id", "rpm", "bearing_temperature", "timestamp")) -> DataFrame:
    """Drop repeats of a reading on a stream, remembering readings for ``within`` of event time.

    State holds each distinct reading until the watermark passes it, so it
    stays bounded; a repeat that arrives later than ``within`` behind the
    newest event time, or whose reading is older than the watermark, is not
    recognised (late readings older than the watermark are dropped by the
    watermark itself). Copies are identical in every reading field; which
    copy's ``seq`` survives a micro-batch that holds several is unspecified.
    Readings without an event time cannot be watermarked and pass unchanged,
    through a second branch over the same micro-batch.
    """
    timed = readings.filter(F.col("timestamp").isNotNull())
    deduped = timed.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(list(keys))
    return deduped.unionByName(readings.filter(F.col("timestamp").isNull()))


LATEST_TIME_SCHEMA = StructType(
    [StructField("machine_id", StringType(), True), StructField("max_ts", TimestampType(), True)]
)


class SequenceCheckSink:
    """``foreachBatch`` form of the out-of-order check, all on the JVM and bounded under skew.

    Each micro-batch runs the batch check (blocked windows, so a hot machine
    never lands in one task), then raises every prior maximum to the
    machine's latest time from earlier batches, read from a state table of
    one row per machine. The flagged rows are written by batch id first, then
    the new state as version ``<batch id>``; a batch replayed after a crash
    reads the same previous version and rewrites both.
    """

    def __init__(self, out: str, state_root: str, block_size: int = DEFAULT_BLOCK_SIZE):
        self.rows = ParquetBatchSink(out)
        self.state_root = state_root
        self.block_size = block_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = previous_version(spark, self.state_root, LATEST_TIME_SCHEMA, batch_id)
        checked = check_sequence(batch, block_size=self.block_size)
        if earlier is not None:
            checked = checked.join(earlier, "machine_id", "left").withColumn(
                "prior_max", F.when(F.col("machine_id").isNotNull(), F.greatest("prior_max", "max_ts"))
            )
        flagged = checked.withColumn("fails_sequence", F.coalesce(F.col("timestamp") < F.col("prior_max"), F.lit(False)))
        self.rows(flagged.select("seq", "machine_id", "timestamp", "prior_max", "fails_sequence"), batch_id)
        latest = batch.filter(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy("machine_id").agg(
            F.max("timestamp").alias("max_ts")
        )
        if earlier is not None:
            latest = earlier.unionByName(latest).groupBy("machine_id").agg(F.max("max_ts").alias("max_ts"))
        latest.write.mode("overwrite").parquet(f"{self.state_root}/version={batch_id}")
