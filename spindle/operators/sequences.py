"""Per-machine ordered analyses: level changes, critical episodes, lateness, offset gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.ordered import DEFAULT_BLOCK_SIZE, Prefix, blocked_prefix, previous_row


def level_transitions(graded: DataFrame, key: str = "machine_id", order: str = "seq", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Readings whose level differs from the machine's previous reading.

    Each machine's first reading is included with ``previous_level`` NULL.
    """
    keyed = graded.filter(F.col(key).isNotNull())
    prev = previous_row(keyed, [key], order, ["anomaly_level"], block_size)
    changed = ~F.col("prev_exists") | ~F.col("prev_anomaly_level").eqNullSafe(F.col("anomaly_level"))
    return prev.filter(changed).select(
        order,
        key,
        "timestamp",
        F.col("prev_anomaly_level").alias("previous_level"),
        "anomaly_level",
    )


def critical_episodes(graded: DataFrame, key: str = "machine_id", order: str = "seq", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Maximal runs of a machine's consecutive CRITICAL readings, with span and peaks.

    Within a run, the machine's running row count and running CRITICAL count
    both rise by one per reading, so their difference is constant and
    identifies the run; the runs are then ordinary groups.
    """
    keyed = graded.filter(F.col(key).isNotNull()).withColumn(
        "_crit", (F.col("anomaly_level") == "CRITICAL").cast("long")
    )
    counted = blocked_prefix(keyed, [key], order, [Prefix("_n_all", "sum"), Prefix("_n_crit", "sum", "_crit")], block_size)
    runs = counted.filter(F.col("_crit") == 1).withColumn("_run", F.col("_n_all") - F.col("_n_crit"))
    return runs.groupBy(key, "_run").agg(
        F.min(order).alias("start_seq"),
        F.max(order).alias("end_seq"),
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("rpm").alias("max_rpm"),
        F.max("bearing_temperature").alias("max_temperature"),
    ).drop("_run")


def late_arrival_report(checked: DataFrame, key: str = "machine_id") -> DataFrame:
    """Per machine: readings, out-of-order readings, worst lateness and late share."""
    lateness = F.unix_seconds(F.col("prior_max")) - F.unix_seconds(F.col("timestamp"))
    agg = checked.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("fails_sequence")).alias("late_readings"),
        F.max(F.when(F.col("fails_sequence"), lateness)).alias("max_lateness_seconds"),
    )
    return agg.withColumn("late_share", F.col("late_readings") / F.col("readings"))


def offset_gap_report(messages: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Offset ranges missing between consecutive present offsets of each partition."""
    offsets = messages.select("kafka_partition", "kafka_offset")
    prev = blocked_prefix(
        offsets, ["kafka_partition"], "kafka_offset", [Prefix("_prev", "max", "kafka_offset", inclusive=False)], block_size
    )
    gaps = prev.filter(F.col("kafka_offset") > F.col("_prev") + 1)
    return gaps.select(
        "kafka_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("kafka_offset") - 1).alias("gap_end"),
        (F.col("kafka_offset") - F.col("_prev") - 1).alias("missing_count"),
    )
