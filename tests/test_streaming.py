"""Streams over small landed message files: batches, restarts, replays, caps, state."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spindle.operators.quality import check_sequence
from spindle.operators.readings import graded_readings, parse_event_time, parse_readings
from spindle.streaming.state import stream_sequence_check

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def build_messages(n=48):
    """Readings of three machines, with late, repeated, malformed and empty messages mixed in."""
    rows = []
    for i in range(n):
        machine = ["M-1", "M-2", "M-3"][i % 3]
        event = START + dt.timedelta(minutes=i)
        if i % 7 == 3:
            event -= dt.timedelta(hours=2)
        payload = {"machine_id": machine, "rpm": 2800 + 40 * (i % 20), "bearing_temperature": 70 + (i % 25), "timestamp": event.strftime("%Y-%m-%d %H:%M:%S")}
        value = json.dumps(payload).encode()
        if i % 11 == 5:
            value = b"sensor offline"
        if i % 13 == 6:
            value = None
        if i % 17 == 8:
            value = json.dumps({**payload, "timestamp": "2026-03-02T00:00:00"}).encode()
        if i % 19 == 9:
            value = json.dumps({**payload, "machine_id": "M" * 60}).encode()
        rows.append((i, "readings", i % 2, 1000 + i // 2, START + dt.timedelta(minutes=i, seconds=1), machine.encode(), value))
    rows.append((n, "readings", 0, 5000, START + dt.timedelta(hours=9), b"M-1", rows[0][6]))
    return rows


def land(folder, rows, files):
    """Write rows as ``files`` Parquet files in seq order, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // files)
    schema = pa.schema(
        [("seq", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
         ("kafka_timestamp", pa.timestamp("us", tz="UTC")), ("msg_key", pa.binary()), ("value", pa.binary())]
    )
    existing = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    for k in range(files):
        part = rows[k * size:(k + 1) * size]
        if not part:
            continue
        cols = list(zip(*part))
        table = pa.table([pa.array(c, type=schema.field(j).type) for j, c in enumerate(cols)], schema=schema)
        path = os.path.join(folder, f"part-{existing + k:04d}.parquet")
        pq.write_table(table, path)
        t = 1_700_000_000 + existing + k
        os.utime(path, (t, t))


def _expected(spark, rows):
    from spindle.schemas import MESSAGE_SCHEMA

    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return graded_readings(batch, strict=False).select("seq", "machine_id", "rpm", "bearing_temperature", "timestamp", "anomaly_level", "alert_message")


def _log(spark, path):
    return spark.read.parquet(path)


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sequence_state_survives_a_batch_that_wrote_nothing(spark, tmp_path):
    from spindle.streaming.state import SequenceCheckSink

    schema = "seq long, machine_id string, timestamp timestamp"
    sink = SequenceCheckSink(str(tmp_path / "rows"), str(tmp_path / "state"))
    first = spark.createDataFrame([(1, "A", dt.datetime(2026, 3, 2, 10)), (2, "B", dt.datetime(2026, 3, 2, 9))], schema)
    later = spark.createDataFrame([(5, "A", dt.datetime(2026, 3, 2, 8)), (6, "B", dt.datetime(2026, 3, 2, 9)), (7, None, None)], schema)
    sink(first, 0)
    sink(later, 2)
    got = {r.seq: (r.prior_max, r.fails_sequence) for r in spark.read.parquet(str(tmp_path / "rows")).collect()}
    assert got[5] == (dt.datetime(2026, 3, 2, 10), True)
    assert got[6] == (dt.datetime(2026, 3, 2, 9), False)
    assert got[7] == (None, False)
