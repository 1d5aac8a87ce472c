"""Edge cases of parsing, time, grading, messages, encoding, clamping and status lines."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindle.config import Bounds
from spindle.operators import readings as ops

GRADING_CASES = [
    (2999, 84, "NORMAL"),
    (3000, 84, "WARNING"),
    (2999, 85, "WARNING"),
    (3499, 89, "WARNING"),
    (3500, 55, "CRITICAL"),
    (0, 90, "CRITICAL"),
    (3000, 90, "CRITICAL"),
    (9000, 200, "CRITICAL"),
    (-1, 0, "NORMAL"),
    (None, 90, "CRITICAL"),
    (3000, None, "WARNING"),
    (None, None, "NORMAL"),
]


def test_grading_thresholds(spark):
    df = spark.createDataFrame(
        [(i, r, t) for i, (r, t, _) in enumerate(GRADING_CASES)], "seq long, rpm int, bearing_temperature int"
    )
    got = {r.seq: r.anomaly_level for r in ops.classify_anomaly(df).collect()}
    assert [got[i] for i in range(len(GRADING_CASES))] == [c[2] for c in GRADING_CASES]


def _messages(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "seq long, value binary")


def test_malformed_payloads(spark):
    good = b'{"machine_id":"CNC-01","rpm":3150,"bearing_temperature":87,"timestamp":"2026-04-02 21:11:28"}'
    payloads = [
        good,
        b'{"machine_id":"CNC-01","rpm":3150,"bearing_temperature":87,"timestamp":"2026-04-02 21:11:28","x":1}',
        b'{"machine_id":"CNC-01","RPM":3150,"bearing_temperature":87,"timestamp":"2026-04-02 21:11:28"}',
        b'{"machine_id":"CNC-01","rpm":1.5,"bearing_temperature":87}',
        b'{"machine_id":"CNC-01","rpm":"1","bearing_temperature":87}',
        b'{"machine_id":"CNC-01","rpm":3000000000,"bearing_temperature":87}',
        b'{"machine_id":7,"rpm":1,"bearing_temperature":87}',
        b'{"machine_id":"CNC-01"',
        b"sensor offline",
        b'[{"machine_id":"A"}]',
        b"{}",
        b"null",
        b"",
        None,
        b"\xff\xfe\x00garbage",
    ]
    rows = ops.parse_readings(_messages(spark, payloads)).orderBy("seq").collect()
    assert len(rows) == len(payloads)
    assert (rows[0].machine_id, rows[0].rpm, rows[0].bearing_temperature, rows[0].timestamp) == (
        "CNC-01", 3150, 87, "2026-04-02 21:11:28"
    )
    assert rows[1].rpm == 3150
    assert rows[2].rpm is None and rows[2].machine_id == "CNC-01"
    assert [rows[i].rpm for i in (3, 4, 5)] == [None, None, None]
    assert all(rows[i].bearing_temperature == 87 for i in (3, 4, 5))
    assert rows[6].machine_id == "7"
    for r in rows[7:]:
        assert (r.machine_id, r.rpm, r.bearing_temperature, r.timestamp) == (None, None, None, None)


BAD_TIMES = ["2026-01-02T03:04:05", "2026-01-02 03:04:05.123", "2026-1-2 3:04:05", "2026-02-30 00:00:00", "", " 2026-01-02 03:04:05"]


def test_lenient_times_give_null(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["2026-01-02 03:04:05", None, *BAD_TIMES])], "seq long, timestamp string")
    got = [r.timestamp for r in ops.parse_event_time(df, strict=False).orderBy("seq").collect()]
    assert got[0] == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (1 + len(BAD_TIMES))


@pytest.mark.parametrize("bad", BAD_TIMES)
def test_strict_times_fail(spark, bad):
    df = spark.createDataFrame([(0, "2026-01-02 03:04:05"), (1, bad)], "seq long, timestamp string")
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        ops.parse_event_time(df, strict=True).collect()


def test_alert_text(spark):
    df = spark.createDataFrame(
        [(0, "CNC-01", "CRITICAL"), (1, "M 2", "WARNING"), (2, None, "NORMAL"), (3, "", "WARNING"), (4, "x", "odd")],
        "seq long, machine_id string, anomaly_level string",
    )
    got = [r.alert_message for r in ops.alert_message(df).orderBy("seq").collect()]
    assert got == [
        "\U0001f6a8 KRİTİK UYARI | CNC-01",
        "⚠️ UYARI: Bakım Yaklaşıyor | M 2",
        "✅ NORMAL",
        "⚠️ UYARI: Bakım Yaklaşıyor | ",
        "✅ NORMAL | x",
    ]


def test_status_line(spark):
    df = spark.createDataFrame(
        [(7, "CNC-01", 3150, 87, "WARNING"), (123456, None, None, None, "NORMAL"), (1, "A", 12345, 1000, "other")],
        "seq long, machine_id string, rpm int, bearing_temperature int, anomaly_level string",
    )
    got = [r.line for r in ops.status_line(df).orderBy("seq").collect()]
    assert got == [
        "❓ [00001] A | RPM: 12345 | Bearing: 1000°C | Status: other",
        "⚠️ [00007] CNC-01 | RPM: 3150 | Bearing:  87°C | Status: WARNING",
        "✅ [123456] null | RPM: null | Bearing: null°C | Status: NORMAL",
    ]


def test_clamp_edges_and_idempotence(spark):
    values = [float("nan"), float("inf"), float("-inf"), None, 1e20, -3.7, 4999.99, 3150.5]
    df = spark.createDataFrame([(v, v) for v in values], "rpm double, bearing_temperature double")
    once = ops.clamp_readings(df)
    got = [(r.rpm, r.bearing_temperature) for r in once.collect()]
    assert got == [(None, None), (5000, 120), (0, 55), (None, None), (5000, 120), (0, 55), (4999, 120), (3150, 120)]
    twice = ops.clamp_readings(once.select(F.col("rpm").cast("double"), F.col("bearing_temperature").cast("double")))
    assert [(r.rpm, r.bearing_temperature) for r in twice.collect()] == got


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=12)),
            st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
            st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
            st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_encode_then_parse_round_trip(spark, rows):
    rows = [(m, r, t, ts.replace(microsecond=0) if ts else None) for m, r, t, ts in rows]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "seq long, machine_id string, rpm int, bearing_temperature int, timestamp timestamp",
    )
    back = ops.parse_event_time(ops.parse_readings(ops.encode_readings(df)), strict=False)
    got = [tuple(r)[1:] for r in back.orderBy("seq").collect()]
    assert got == rows


@settings(max_examples=20, deadline=None)
@given(st.integers(-100, 10_000), st.integers(-100, 300), st.integers(0, 2000), st.integers(0, 100))
def test_raising_a_metric_never_lowers_the_level(spark, rpm, temp, d_rpm, d_temp):
    order = {"NORMAL": 0, "WARNING": 1, "CRITICAL": 2}
    df = spark.createDataFrame([(0, rpm, temp), (1, rpm + d_rpm, temp + d_temp)], "seq long, rpm int, bearing_temperature int")
    levels = [r.anomaly_level for r in ops.classify_anomaly(df).orderBy("seq").collect()]
    assert order[levels[1]] >= order[levels[0]]


def test_threshold_filter_drops_null(spark):
    df = spark.createDataFrame([(0, 150), (1, 120), (2, None), (3, 121)], "seq long, hiz int")
    assert [r.seq for r in ops.threshold_filter(df, "hiz", 120).orderBy("seq").collect()] == [0, 3]


def test_bounds_are_parameters(spark):
    df = spark.createDataFrame([(10.0, 10.0)], "rpm double, bearing_temperature double")
    r = ops.clamp_readings(df, Bounds(rpm=(20, 30), bearing_temperature=(0, 5))).collect()[0]
    assert (r.rpm, r.bearing_temperature) == (20, 5)
    assert not math.isnan(r.rpm)


@pytest.mark.parametrize(
    "payload",
    [
        '{"machine_id":"M","rpm":1} tail',
        '{"machine_id":"M"}{"machine_id":"N"}',
        '{"machine_id":"M"},{"machine_id":"N"}',
        '{"machine_id":"M"}]',
        '{"machine_id":"M"}],[{"machine_id":"N"}',
        '{"machine_id":"M"} // note',
        '{"machine_id":"M","rpm":NaN}',
        '{"machine_id":NaN,"rpm":1}',
        '[{"machine_id":"M"}]',
        "null",
        "",
    ],
)
def test_only_one_json_object_is_a_reading(spark, payload):
    message = spark.createDataFrame([(1, payload.encode())], "seq long, value binary")
    assert [tuple(r) for r in ops.parse_readings(message).collect()] == [(1, None, None, None, None)]


def test_each_message_is_parsed_once(spark):
    messages = spark.range(1).select(F.col("id").alias("seq"), F.col("id").cast("string").cast("binary").alias("value"))
    alerts = ops.filter_alerts(ops.classify_anomaly(ops.parse_readings(messages)))
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
