"""Streams that report while they run, log readings once, or run until stopped. All messages are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spindle.operators.quality import drop_duplicate_readings
from spindle.operators.readings import parse_event_time, parse_readings
from spindle.plans.streams import deduplicated_log_job, temperature_trend_job
from spindle.schemas import MESSAGE_SCHEMA
from spindle.sources.files import land_messages, message_file_stream
from spindle.streaming.service import TelemetryService, logged_messages
from spindle.streaming.trends import reported_windows
from tests.test_streaming import START, build_messages


def message(seq: int, machine: str | None, minute: float, rpm: int | None = 1000, temperature: int | None = 70):
    time = (START + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    value = json.dumps({"machine_id": machine, "rpm": rpm, "bearing_temperature": temperature, "timestamp": time})
    return (seq, "readings", 0, seq, START, None, value.encode())


def landed(spark, folder, rows, max_rows=2):
    land_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), str(folder), max_rows)
    return message_file_stream(spark, str(folder), max_files_per_trigger=1)


def windows(df):
    found = {}
    for r in df.collect():
        start = (r.window_start.astimezone(dt.timezone.utc) - START).total_seconds() / 60
        found[r.machine_id, r.window_minutes, start] = (r.readings, r.mean_temperature, r.max_temperature, r.mean_rpm, r.max_rpm)
    return found


def test_trends_are_reported_when_due_and_corrected_later(spark, tmp_path):
    topic, root = tmp_path / "topic", str(tmp_path / "job")
    hour = dt.timedelta(hours=1)
    first = [message(1, "A", 0, 1000, 70), message(2, "A", 14, 2000, None), message(3, None, 5), message(4, "A", 90, None, 80)]
    temperature_trend_job(landed(spark, topic, first), root, hour)
    # The newest time is 90 minutes, so windows that end by minute 30 are due.
    due = windows(reported_windows(spark, root))
    assert due == {
        ("A", 15, 0): (2, 70.0, 70, 1500.0, 2000),
        ("A", 60, -45): (2, 70.0, 70, 1500.0, 2000),
        ("A", 60, -30): (2, 70.0, 70, 1500.0, 2000),
    }
    late = [message(5, "A", 1, 3000, 90), message(6, "B", 2, None, None)]
    every = windows(temperature_trend_job(landed(spark, topic, late), root, hour))
    corrected = windows(reported_windows(spark, root))
    assert corrected["A", 15, 0] == every["A", 15, 0] == (3, 80.0, 90, 2000.0, 3000)
    assert corrected["B", 60, -45] == (1, None, None, None, None)
    assert ("A", 60, 45) not in corrected and every["A", 60, 45] == (1, 80.0, 80, None, None)
    assert len(every) == 5 + 5 + 5  # one slot is one short and four long windows


def test_a_late_reading_adds_only_itself_to_the_reports(spark, tmp_path):
    topic, root = tmp_path / "topic", str(tmp_path / "job")
    temperature_trend_job(landed(spark, topic, [message(i, "A", i) for i in range(100)], 100), root, dt.timedelta(0))
    temperature_trend_job(landed(spark, topic, [message(100, "A", 2)], 100), root, dt.timedelta(0))
    added = spark.read.parquet(f"{root}/reports").where("batch_id = 1").collect()
    assert {r.readings for r in added} == {1} and len(added) == 5
    assert windows(reported_windows(spark, root))["A", 15, 0][0] == 16


def test_messages_land_in_few_files_whatever_the_session(spark, tmp_path):
    rows = spark.createDataFrame([message(i, "A", i) for i in range(400)], MESSAGE_SCHEMA)
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        land_messages(rows, str(tmp_path / "topic"), 100)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.shuffle.partitions", before[1])
    assert 4 <= len(list((tmp_path / "topic").glob("*.parquet"))) <= 12
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 400


@pytest.mark.parametrize("max_rows", [5, 1000])
def test_each_reading_is_logged_once(spark, tmp_path, max_rows):
    rows = build_messages(60)
    again = [(r[0] + 1000, *r[1:]) for r in rows]
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    parsed = parse_event_time(parse_readings(batch), strict=False)
    expected = {r.seq for r in drop_duplicate_readings(parsed).collect()}
    topic, root = tmp_path / "topic", str(tmp_path / "job")
    log = deduplicated_log_job(landed(spark, topic, rows, max_rows), root)
    assert sorted(r.seq for r in log.collect()) == sorted(expected)
    log = deduplicated_log_job(landed(spark, topic, again, max_rows), root)
    assert sorted(r.seq for r in log.collect()) == sorted(expected)


def test_the_service_logs_what_arrives_until_it_is_stopped(spark, tmp_path, capfd):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "service")
    rows = build_messages(48)
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    land_messages(batch.where("seq < 10"), topic, 4)

    def service(cap):
        return TelemetryService(spark, root, topic, max_per_trigger=cap, interval="0 seconds")

    with service(4) as running:
        running.catch_up()
        land_messages(batch.where("seq >= 10 and seq < 30"), topic, 4)
        running.catch_up()
        assert all(q.isActive for q in running.queries)
    assert not spark.streams.active
    land_messages(batch.where("seq >= 30"), topic, 7)
    with service(7) as running:
        running.catch_up()
    log = logged_messages(spark, root)
    # What was there before the first start is skipped.
    assert sorted(r.seq for r in log.collect()) == list(range(10, 49))
    sizes = log.groupBy("batch_id").agg(F.count("*").alias("n"), F.min("seq").alias("s")).collect()
    assert max(r.n for r in sizes if r.s < 30) <= 4 and max(r.n for r in sizes) <= 7
    assert "anomaly_level" in capfd.readouterr().out
