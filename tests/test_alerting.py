"""Alerts chosen for sending and unusual heat, on made-up readings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spindle.operators.heat import flag_unusual_heat
from spindle.operators.notifications import choose_notifications
from spindle.plans.maintenance import alert_notifications, machine_anomaly_detection

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ALERTS = "seq long, machine_id string, kafka_timestamp timestamp, anomaly_level string"
READINGS = "seq long, machine_id string, timestamp timestamp, rpm int, bearing_temperature int"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def sent_one_by_one(rows: list[tuple], cooldown: dt.timedelta) -> dict[int, int]:
    """seq to held-back alerts, by going through all alerts in order."""
    sent, last = {}, {}
    for seq, machine, time, level in sorted(rows, key=lambda r: (r[2], r[0])):
        levels = ["CRITICAL"] if level == "CRITICAL" else ["WARNING", "CRITICAL"]
        if any((machine, x) in last and time - last[machine, x] < cooldown for x in levels):
            sent[last[machine]] += 1
        else:
            sent[seq] = 0
            last[machine, level], last[machine] = time, seq
    return sent


def test_a_worsening_is_sent_and_a_repeat_is_not(spark):
    rows = [
        (1, "A", at(0), "WARNING"),
        (2, "A", at(60), "WARNING"),
        (3, "A", at(120), "CRITICAL"),
        (4, "A", at(1800), "WARNING"),  # the first warning is over, the CRITICAL alert is not
        (5, "A", at(1919.999), "CRITICAL"),
        (6, "A", at(1920), "WARNING"),
        (7, "A", at(1920), "CRITICAL"),
        (8, None, at(0), "WARNING"),
        (9, None, at(1), "WARNING"),
        (10, "", at(1), "WARNING"),
    ]
    found = choose_notifications(spark.createDataFrame(rows, ALERTS))
    assert {r.seq: r.suppressed for r in found.collect()} == {1: 1, 3: 2, 6: 0, 7: 0, 8: 1, 10: 0}


@pytest.mark.parametrize("minutes", [0, 1, 30, 600])
def test_chosen_alerts_equal_those_found_one_by_one(spark, minutes):
    rng = random.Random(minutes)
    rows = []
    for seq in range(4000):
        machine = rng.choice(["busy"] * 6 + ["b", "c", None])
        # Many alerts share a time, and some machines are silent for hours.
        time = at(60 * rng.randrange(3000)) if machine != "b" else at(rng.choice([0, 90_000]) + rng.random() * 4000)
        rows.append((seq, machine, time, rng.choice(["WARNING"] * 4 + ["CRITICAL"])))
    cooldown = dt.timedelta(minutes=minutes)
    found = choose_notifications(spark.createDataFrame(rows, ALERTS), cooldown).collect()
    assert {r.seq: r.suppressed for r in found} == sent_one_by_one(rows, cooldown)


def test_heat_is_judged_by_machine_and_speed(spark):
    rng = random.Random(1)
    usual = {"cool": 60, "warm": 80}
    rows = []
    for seq in range(2000):
        machine, rpm = rng.choice(list(usual)), rng.randrange(0, 3000)
        rows.append((seq, machine, at(seq), rpm, round(usual[machine] + rpm / 300 + rng.uniform(-2, 2))))
    later = [
        (5000, "cool", at(9000), 1500, 65),
        (5001, "cool", at(9000), 1500, 85),  # normal for the other machine
        (5002, "warm", at(9000), 1500, 85),
        (5003, "warm", at(9000), 0, 88),  # normal at full speed
        (5004, "warm", at(9000), 2900, 88),
        (5005, "new", at(9000), 1500, 75),
        (5006, None, at(9000), 1500, 75),
        (5007, "cool", None, 1500, 75),
        (5008, "cool", at(9000), 1500, 200),
    ]
    table = spark.createDataFrame(rows + later, READINGS)
    found = {r.seq: r for r in flag_unusual_heat(table, at(8000)).collect()}
    assert {s: r.is_anomaly for s, r in found.items()} == {5000: False, 5001: True, 5002: False, 5003: True, 5004: False, 5005: False}
    assert all(r.normal_high - r.normal_low < 6 for r in found.values())
    untaught = flag_unusual_heat(table, at(-1)).collect()
    assert len(untaught) == 2006 and {(r.normal_low, r.normal_high, r.is_anomaly) for r in untaught} == {(55.0, 120.0, False)}
    assert flag_unusual_heat(table.where("false"), at(0)).collect() == []


def test_bands_are_worth_more_than_one_for_all(spark, data_root):
    folder, cutoff = f"{data_root}/sf0.01", "2026-03-22 00:00:00"
    found = machine_anomaly_detection(spark, folder, cutoff)
    past = machine_anomaly_detection(spark, folder, "2026-01-01 00:00:00").where(F.col("timestamp") < cutoff)
    low, high = past.agg(F.percentile("bearing_temperature", [0.025, 0.975])).first()[0]

    def penalty(low, high):
        heat = F.col("bearing_temperature")
        return F.avg(high - low + 40 * F.greatest(low - heat, heat - high, F.lit(0)))

    own, shared = found.agg(penalty(F.col("normal_low"), F.col("normal_high")), penalty(F.lit(low), F.lit(high))).first()
    assert own < 0.75 * shared
