"""Alerts worth sending: none that repeats what the crew was told shortly before."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import materialize

COOLDOWN = dt.timedelta(minutes=30)
# Length of the stretches of time that a machine's alerts are split into, in cooldowns.
STRETCH = 8


def choose_notifications(alerts: DataFrame, cooldown: dt.timedelta = COOLDOWN) -> DataFrame:
    """The alerts to send, each with the number of its machine's alerts held back until the next one sent.

    ``alerts`` are readings graded WARNING or CRITICAL, taken by arrival
    (``kafka_timestamp``, then ``seq``). One is held back if less than
    ``cooldown`` earlier an alert of its level or a higher one was sent for its
    machine; readings without a machine id count as one machine. Without a
    cooldown every alert is sent.

    Only CRITICAL alerts can hold back CRITICAL ones, so those are chosen
    first, and then the warnings among those that no CRITICAL alert covers.
    """
    wait = cooldown // dt.timedelta(microseconds=1)
    if wait <= 0:
        return alerts.withColumn("suppressed", F.lit(0).cast("long"))
    machine = F.coalesce(F.concat(F.lit("="), "machine_id"), F.lit(""))
    placed = materialize(alerts.withColumns({"machine": machine, "at": F.unix_micros("kafka_timestamp")}))
    is_critical = F.col("anomaly_level") == "CRITICAL"
    critical = materialize(_spaced(placed.where(is_critical), wait))
    uncovered = _last_sent(placed.where(~is_critical), critical, wait).where("last is null")
    sent = materialize(critical.unionByName(_spaced(uncovered, wait)))
    told = _last_sent(placed, sent, wait)
    held_back = told.groupBy(F.col("last.seq").alias("seq")).agg((F.count("*") - 1).alias("suppressed"))
    return told.where("last.seq = seq").join(held_back, "seq").select(*alerts.columns, "suppressed")


def _last_sent(alerts: DataFrame, sent: DataFrame, wait: int) -> DataFrame:
    """Add ``last``: the machine's latest alert in ``sent`` up to this one and less than ``wait`` earlier, or NULL.

    In a stretch of ``wait`` a machine has at most one sent alert per level,
    so a stretch and the one before it offer four to choose from.
    """
    stretch = F.floor(F.col("at") / wait)
    recent = sent.select("machine", F.struct("at", "seq").alias("sent"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    recent = recent.groupBy("machine", "stretch").agg(F.collect_list("sent").alias("sent"))
    known = alerts.withColumn("stretch", stretch).join(recent, ["machine", "stretch"], "left")
    near = F.filter("sent", lambda s: (s <= F.struct("at", "seq")) & (s["at"] > F.col("at") - wait))
    return known.withColumn("last", F.array_max(near)).drop("stretch", "sent")


def _spaced(alerts: DataFrame, wait: int) -> DataFrame:
    """Each machine's first alert, and after each one taken the next that is at least ``wait`` later.

    Every choice depends on the one before, yet a busy machine is spread over
    many tasks: each stretch of time first works out where its choices end for
    every alert that they may begin with. One pass over these short lists
    tells from when on each stretch may choose.
    """
    length = wait * STRETCH
    times = alerts.groupBy("machine", "at").agg(F.min("seq").alias("seq")).withColumn("stretch", F.floor(F.col("at") / length))
    times = materialize(times)

    def outcomes(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        at = np.sort(group["at"].to_numpy())
        following = np.searchsorted(at, at + wait)
        last = np.where(following < len(at), following, np.arange(len(at)))
        while (last[last] != last).any():
            last = last[last]
        # An earlier choice delays this stretch's first one by less than ``wait``.
        begins = np.searchsorted(at, key[1].as_py() * length + wait) + 1
        begin, end = at[:begins], at[last[:begins]]
        differs = np.append(end[1:] != end[:-1], True)
        return pa.table({"machine": [key[0].as_py()], "stretch": [key[1].as_py()], "begin": [begin[differs]], "end": [end[differs]]})

    def entries(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group, free, result = group.sort_by("stretch"), np.iinfo(np.int64).min, []
        for begin, end in zip(group["begin"], group["end"]):
            result.append(free)
            place = np.searchsorted(begin.values.to_numpy(), free)
            if place < len(begin):
                free = end[int(place)].as_py() + wait
        return pa.table({"machine": group["machine"], "stretch": group["stretch"], "free": pa.array(result, pa.int64())})

    def choose(times: pa.Table, entry: pa.Table) -> pa.Table:
        times = times.sort_by("at")
        at, chosen = times["at"].to_numpy(), []
        place = np.searchsorted(at, entry["free"][0].as_py())
        while place < len(at):
            chosen.append(int(place))
            place = np.searchsorted(at, at[place] + wait)
        return times.select(["machine", "at", "seq"]).take(pa.array(chosen, pa.int64()))

    groups = times.groupBy("machine", "stretch")
    ends = groups.applyInArrow(outcomes, "machine string, stretch long, begin array<long>, end array<long>")
    starts = ends.groupBy("machine").applyInArrow(entries, "machine string, stretch long, free long")
    return groups.cogroup(starts.groupBy("machine", "stretch")).applyInArrow(choose, "machine string, at long, seq long")
