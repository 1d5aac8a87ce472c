"""Escalations from WARNING to CRITICAL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A warning counts for this long.
ESCALATION_SECONDS = 3600
# Length of the time blocks that a machine's readings are split into.
BLOCK_SECONDS = 6 * 3600


def alert_escalations(graded: DataFrame, within: int = ESCALATION_SECONDS, block: int = BLOCK_SECONDS) -> DataFrame:
    """CRITICAL readings with the first WARNING that led up to them.

    A warning leads up to the machine's next CRITICAL reading, if that comes
    at most ``within`` seconds later. At equal times warnings come first, then
    lower ``seq``.

    A machine's readings are matched in blocks of time, each with the alerts
    of the last ``within`` seconds before it, so that a busy machine is spread
    over many tasks: neither an older warning nor an older CRITICAL reading
    can matter.
    """
    alerts = graded.where("machine_id is not null and timestamp is not null and anomaly_level in ('WARNING', 'CRITICAL')")
    seconds = F.unix_seconds("timestamp")
    blocks = F.array_distinct(F.array(F.floor(seconds / block), F.floor((seconds + within) / block)))
    placed = alerts.withColumn("at", seconds).withColumn("block", F.explode(blocks))
    critical = F.col("anomaly_level") == "CRITICAL"
    order = Window.partitionBy("machine_id", "block").orderBy("at", F.when(critical, 1).otherwise(0), "seq")
    # Warnings and the CRITICAL reading that ends their run share the number of CRITICAL readings before them.
    run = F.count_if(critical).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - critical.cast("int")
    ended = F.max(F.when(critical, F.col("at"))).over(Window.partitionBy("machine_id", "block", "run"))
    leading = placed.withColumn("run", run).withColumn("ended", ended).where(F.col("at") >= F.col("ended") - within)
    found = leading.groupBy("machine_id", "block", "run").agg(
        F.min(F.when(~critical, F.struct("timestamp", "seq"))).alias("w"),
        F.max(F.when(critical, F.struct("timestamp", "seq", "rpm", "bearing_temperature"))).alias("c"),
    )
    # A CRITICAL reading also appears as context of the next block, where its warnings may be missing.
    own = found.where(F.col("w").isNotNull() & (F.floor(F.unix_seconds("c.timestamp") / block) == F.col("block")))
    return own.select(
        "machine_id",
        F.col("w.seq").alias("warning_seq"),
        F.col("w.timestamp").alias("warning_at"),
        F.col("c.seq").alias("critical_seq"),
        F.col("c.timestamp").alias("critical_at"),
        (F.unix_seconds("c.timestamp") - F.unix_seconds("w.timestamp")).alias("seconds_to_critical"),
        F.col("c.rpm").alias("critical_rpm"),
        F.col("c.bearing_temperature").alias("critical_temperature"),
    )
