"""Registered jobs without reference SQL, against brute force over the same tables, and stream jobs."""

import bisect
import collections
import json
import math
from datetime import timezone

import duckdb
import pytest

from spindle.plans import reports, samples, streams
from spindle.plans.quality import CHECK_SEQUENCE_SQL
from tests.reference import assert_matches, duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _raw(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT seq, value FROM '{folder}/sensor_messages.parquet'").fetchall()


def test_sample_export_round_trip(spark, folder):
    out = samples.sample_export_to_topic(spark, folder).collect()
    clamped = samples.clamp_samples(spark, folder).collect()
    assert len(out) == len(clamped)
    for r in out:
        doc = json.loads(bytes(r.value).decode("utf-8"))
        assert doc.get("rpm") == r.rpm and doc.get("bearing_temperature") == r.bearing_temperature
        assert doc.get("timestamp") == r.timestamp
        key = None if r.key is None else bytes(r.key).decode("utf-8")
        assert key == doc.get("machine_id")
        for metric, (lo, hi) in (("rpm", (0, 5000)), ("bearing_temperature", (55, 120))):
            assert doc.get(metric) is None or lo <= doc[metric] <= hi


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(request, data_root):
    return f"{data_root}/{request.param}"


def test_read_message_stream(spark, small):
    assert_matches(streams.read_message_stream(spark, small), small, streams.READ_MESSAGE_STREAM_SQL)


def test_alert_stream(spark, small):
    assert_matches(streams.alert_stream_to_sink(spark, small), small, streams.ALERT_STREAM_TO_SINK_SQL)


def test_fanout_stream(spark, small):
    assert_matches(streams.fanout_stream_sinks(spark, small), small, streams.FANOUT_STREAM_SINKS_SQL)


def test_stream_sequence_job(spark, small):
    assert_matches(streams.stream_sequence_check(spark, small), small, CHECK_SEQUENCE_SQL)


def test_restart_job_log_is_exactly_once(spark, small):
    log = streams.telemetry_stream_restart(spark, small)
    expected = duckdb_rows(small, streams.ALERT_STREAM_TO_SINK_SQL.replace("WHERE anomaly_level IN ('WARNING', 'CRITICAL')", ""))
    assert log.count() == len(expected) == log.select("seq").distinct().count()
    assert log.select("processed_at").distinct().count() == 1


def test_quarantine_job_raw_values(spark, small):
    out = streams.telemetry_stream_quarantine(spark, small).collect()
    raw = dict(_raw(small))
    assert len(out) == len(raw)
    for r in out:
        if r.routed_to == "quarantine":
            value = raw[r.seq]
            assert r.raw_value == (None if value is None else bytes(value).decode("utf-8", "replace"))
            assert r.reason
        else:
            assert r.reason is None and r.raw_value is None and r.machine_id is not None


def test_strict_stream_fails_on_bad_time(spark, small):
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        streams.telemetry_stream_to_log(spark, small)
