"""Escalations, forecasts, log repair, the log table and its lookup copy, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spindle.operators.forecast import forecast_critical_days
from spindle.operators.incidents import alert_escalations
from spindle.operators.reconciliation import reconcile_log, repair_log
from spindle.plans.maintenance import feed_comparison
from spindle.plans.samples import clamp_samples, sensor_samples_to_log
from spindle.schemas import LOG_SCHEMA
from spindle.sources.lookup_log import LookupLog

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
GRADED = "seq long, machine_id string, rpm int, bearing_temperature int, timestamp timestamp, anomaly_level string"
LOGGED = f"id long, processed_at timestamp, {GRADED}"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("block", [3600, 6 * 3600])
def test_escalations(spark, block):
    rows = [
        (1, "A", 3000, 60, at(0), "WARNING"),  # more than an hour before the CRITICAL reading
        (2, "A", 3000, 60, at(100), "WARNING"),  # the first that counts, exactly an hour before
        (3, "A", 3000, 60, at(200), "WARNING"),
        (4, "A", 1000, 60, at(300), "NORMAL"),
        (6, "A", 3600, 91, at(3700), "CRITICAL"),
        (7, "A", 3600, 92, at(3700), "CRITICAL"),  # no warning since the last one
        (9, "A", 3000, 60, at(3800), "WARNING"),
        (8, "A", 3600, 93, at(3800), "CRITICAL"),  # at equal times the warning comes first
        (10, "B", 3000, 60, at(3800), "WARNING"),  # another machine
        (11, None, 3600, 60, at(3900), "CRITICAL"),
        (12, "B", 3600, 60, None, "CRITICAL"),
    ]
    found = alert_escalations(spark.createDataFrame(rows, GRADED), block=block).collect()
    assert sorted((r.machine_id, r.warning_seq, r.critical_seq, r.seconds_to_critical, r.critical_rpm, r.critical_temperature) for r in found) == [
        ("A", 2, 6, 3600, 3600, 91),
        ("A", 9, 8, 0, 3600, 93),
    ]


@pytest.fixture
def topic_and_log(spark):
    graded = [(i, "A", 100 * i, 60, at(i), "NORMAL") for i in range(1, 6)] + [(6, None, None, None, None, "NORMAL")]
    log = [
        (10, at(50), 1, "A", 100, 60, at(1), "NORMAL"),  # right
        (11, at(50), 2, "A", 200, 60, at(2), "NORMAL"),
        (12, at(51), 2, "A", 200, 60, at(2), "NORMAL"),  # written twice
        (13, at(51), 3, "a", 300, None, at(3), "WARNING"),  # stored differently
        (14, at(51), 9, "Z", 900, 60, at(9), "NORMAL"),  # its message is gone
        (15, at(51), 6, None, None, None, None, "NORMAL"),
    ]
    return spark.createDataFrame(graded, GRADED), spark.createDataFrame(log, LOGGED)


def test_reconciliation(topic_and_log):
    found = {tuple(r) for r in reconcile_log(*topic_and_log).collect()}
    assert found == {
        (2, True, 2, None),
        (3, True, 1, "machine_id,bearing_temperature,anomaly_level"),
        (4, True, 0, None),
        (5, True, 0, None),
        (9, False, 1, None),
    }


def test_a_repaired_log_needs_no_repair(topic_and_log):
    graded, log = topic_and_log
    repaired = repair_log(graded, log, now="2026-04-01 00:00:00")
    rows = {r.seq: r for r in repaired.collect()}
    assert {s: r.repair for s, r in rows.items()} == {1: "kept", 2: "kept", 3: "corrected", 4: "added", 5: "added", 6: "kept", 9: "kept"}
    assert [rows[s].id for s in (1, 2, 3, 6, 9)] == [10, 11, 13, 15, 14]
    assert len({r.id for r in rows.values()}) == 7 and min(rows[4].id, rows[5].id) > 15
    assert (rows[3].machine_id, rows[3].bearing_temperature, rows[9].machine_id) == ("A", 60, "Z")
    assert [tuple(r) for r in reconcile_log(graded, repaired).collect()] == [(9, False, 1, None)]
    assert {r.repair for r in repair_log(graded, repaired).collect()} == {"kept"}
    assert {r.repair for r in repair_log(graded, log.where("false")).collect()} == {"added"}


def test_the_lookup_copy_follows_the_log(spark, tmp_path):
    source = str(tmp_path / "log")

    def write(ids, mode, level="WARNING"):
        rows = [(i, f"M{i % 3}", 1, 1, at(i * 86400) if i % 5 else None, at(0), level, "", 0, "run") for i in ids]
        spark.createDataFrame(rows, LOG_SCHEMA).write.mode(mode).parquet(source)

    def ids(df):
        return sorted(r.id for r in df.select("id").collect())

    write(range(10), "overwrite")
    assert ids(LookupLog(spark, source).refresh()) == list(range(10))
    write(range(10, 14), "append", level="")
    copy = LookupLog(spark, source).refresh()
    assert ids(copy) == list(range(14))
    assert copy.where("id >= 10").select("anomaly_level").distinct().collect() == [("",)]
    assert len(copy.inputFiles()) == len(LookupLog(spark, source).refresh().inputFiles())  # nothing is copied again
    plan = copy.where("event_date = '2026-03-04' and level = 'WARNING'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    write(range(20, 23), "overwrite")
    assert ids(LookupLog(spark, source).refresh()) == [20, 21, 22]


def test_forecasts_learn_which_machines_fail(spark):
    # Made-up fleet: every third machine is CRITICAL on most days.
    rows = []
    for machine in range(60):
        for day in range(20):
            bad = machine % 3 == 0 and (machine + day) % 7 != 0
            rows.append((len(rows), f"M{machine}", 1, 1, at(day * 86400 + 5), "CRITICAL" if bad else "NORMAL"))
    graded = spark.createDataFrame(rows, GRADED)
    cutoff = dt.date(2026, 3, 14)
    found = forecast_critical_days(graded, cutoff).collect()
    assert {r.event_date for r in found} == {cutoff + dt.timedelta(days=d) for d in range(7)}
    truth = {(r[1], r[4].date()): r[5] == "CRITICAL" for r in rows}
    assert all(r.critical_next_day == truth[r.machine_id, r.event_date + dt.timedelta(days=1)] for r in found)
    share = 2 / 7
    wrong = sum((r.critical_probability - r.critical_next_day) ** 2 for r in found)
    assert wrong < 0.5 * sum((share - r.critical_next_day) ** 2 for r in found)
    # Later readings change no forecast, and one outcome alone is no lesson.
    early = forecast_critical_days(graded.where(F.col("timestamp") < F.lit(at(15 * 86400))), cutoff).collect()
    later = {(r.machine_id, r.event_date): r.critical_probability for r in found}
    assert early and all(r.critical_probability == pytest.approx(later[r.machine_id, r.event_date]) for r in early)
    assert {r.critical_probability for r in forecast_critical_days(graded.where("anomaly_level = 'NORMAL'"), cutoff).collect()} == {0.0}
    assert forecast_critical_days(graded.where("false"), cutoff).collect() == []


def test_samples_take_the_path_of_the_topic(spark, data_root):
    folder = f"{data_root}/odd"
    log, clamped = sensor_samples_to_log(spark, folder), clamp_samples(spark, folder)
    seconds = F.date_trunc("second", "sampled_at").alias("timestamp")
    same = ["sample_id", "machine_id", "rpm", "bearing_temperature", "timestamp"]
    expected = clamped.withColumn("timestamp", seconds).select(*same)
    assert log.select(*same).exceptAll(expected).isEmpty() and log.count() == expected.count()
    compared = feed_comparison(spark, folder)
    timed = log.where("machine_id is not null and timestamp is not null").count()
    assert compared.agg(F.sum("sample_readings")).first()[0] == timed
    assert not compared.where("topic_readings = 0").isEmpty() and not compared.where("sample_readings = 0").isEmpty()
    assert compared.select("machine_id", "hour_start").distinct().count() == compared.count()
