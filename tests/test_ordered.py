"""Blocked ordered windows against brute-force Python over small built inputs."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from spindle.operators.ordered import Prefix, blocked_prefix, previous_row
from spindle.operators.quality import check_sequence
from spindle.operators.sequences import critical_episodes, level_transitions, offset_gap_report

BLOCK = 4


def _rows(n=120, seed=7):
    rng = random.Random(seed)
    out = []
    seq = 0
    for _ in range(n):
        seq += rng.choice([1, 1, 2, 5])
        machine = rng.choice(["A", "A", "A", "B", "C", None])
        ts = None if rng.random() < 0.1 else dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rng.randint(0, 50))
        level = rng.choice(["NORMAL", "WARNING", "CRITICAL", "CRITICAL"])
        out.append((seq, machine, ts, level, rng.randint(0, 5000), rng.randint(55, 120)))
    return out


SCHEMA = "seq long, machine_id string, timestamp timestamp, anomaly_level string, rpm int, bearing_temperature int"


def test_blocked_prefix_matches_brute_force(spark):
    rows = [r for r in _rows() if r[1] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    out = blocked_prefix(
        df,
        ["machine_id"],
        "seq",
        [Prefix("before", "max", "timestamp", inclusive=False), Prefix("n", "sum"), Prefix("upto", "max", "rpm")],
        block_size=BLOCK,
    )
    got = {r.seq: (r.before, r.n, r.upto) for r in out.collect()}
    for seq, m, *_ in rows:
        earlier = [r for r in rows if r[1] == m and r[0] < seq]
        upto = [r for r in rows if r[1] == m and r[0] <= seq]
        times = [r[2] for r in earlier if r[2] is not None]
        assert got[seq] == (max(times) if times else None, len(upto), max(r[4] for r in upto))


def test_previous_row_matches_brute_force(spark):
    rows = [r for r in _rows(seed=3) if r[1] is not None]
    out = previous_row(spark.createDataFrame(rows, SCHEMA), ["machine_id"], "seq", ["anomaly_level"], block_size=BLOCK)
    got = {r.seq: (r.prev_exists, r.prev_anomaly_level) for r in out.collect()}
    for seq, m, *_ in rows:
        earlier = [r for r in rows if r[1] == m and r[0] < seq]
        assert got[seq] == ((True, earlier[-1][3]) if earlier else (False, None))


def test_check_sequence_small_blocks(spark):
    rows = _rows(seed=11)
    out = check_sequence(spark.createDataFrame(rows, SCHEMA), block_size=BLOCK)
    got = {r.seq: (r.prior_max, r.fails_sequence) for r in out.collect()}
    assert len(got) == len(rows)
    for seq, m, ts, *_ in rows:
        times = [r[2] for r in rows if m is not None and r[1] == m and r[0] < seq and r[2] is not None]
        prior = max(times) if times else None
        fails = bool(ts is not None and prior is not None and ts < prior)
        assert got[seq] == (prior, fails)


def test_level_transitions_and_episodes(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    trans = {r.seq: (r.previous_level, r.anomaly_level) for r in level_transitions(df, block_size=BLOCK).collect()}
    expected_trans, expected_eps = {}, set()
    for m in {r[1] for r in rows if r[1] is not None}:
        mine = [r for r in rows if r[1] == m]
        prev = None
        run = []
        for i, r in enumerate(mine):
            if i == 0 or r[3] != prev:
                expected_trans[r[0]] = (prev if i else None, r[3])
            prev = r[3]
            if r[3] == "CRITICAL":
                run.append(r)
            if run and (r[3] != "CRITICAL" or i == len(mine) - 1):
                expected_eps.add((m, run[0][0], run[-1][0], len(run)))
                run = []
    assert trans == expected_trans
    eps = {(r.machine_id, r.start_seq, r.end_seq, r.readings) for r in critical_episodes(df, block_size=BLOCK).collect()}
    assert eps == expected_eps


def test_offset_gaps(spark):
    offsets = [(0, 5), (0, 6), (0, 9), (0, 10), (0, 20), (1, 100), (1, 101), (1, 103), (2, 7)]
    df = spark.createDataFrame(offsets, "kafka_partition int, kafka_offset long")
    got = sorted(tuple(r) for r in offset_gap_report(df, block_size=BLOCK).collect())
    assert got == [(0, 7, 8, 2), (0, 11, 19, 9), (1, 102, 102, 1)]


def test_check_duplicates_flag_and_drop(spark):
    from spindle.operators.quality import check_duplicates, drop_duplicate_readings

    rows = [
        (1, "A", 1, 2, None),
        (2, "A", 1, 2, None),
        (3, None, None, None, None),
        (4, None, None, None, None),
        (5, "A", 1, 3, None),
        (6, "a", 1, 2, None),
    ]
    df = spark.createDataFrame(rows, "seq long, machine_id string, rpm int, bearing_temperature int, timestamp timestamp")
    flags = {r.seq: r.fails_duplicate for r in check_duplicates(df).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False}
    kept = sorted(r.seq for r in check_duplicates(df, drop=True).collect())
    assert kept == [1, 3, 5, 6] == sorted(r.seq for r in drop_duplicate_readings(df).collect())


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 6),
            st.sampled_from(["A", "B", None]),
            st.one_of(st.none(), st.integers(0, 40)),
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 2, 3, 7, 1 << 20]),
)
def test_sequence_check_equals_brute_force_for_any_block_size(spark, steps, block):
    rows, seq = [], 0
    for gap, machine, minute in steps:
        seq += gap
        ts = None if minute is None else dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)
        rows.append((seq, machine, ts, "NORMAL", 0, 60))
    out = check_sequence(spark.createDataFrame(rows, SCHEMA), block_size=block)
    got = {r.seq: (r.prior_max, r.fails_sequence) for r in out.collect()}
    for s, m, ts, *_ in rows:
        times = [r[2] for r in rows if m is not None and r[1] == m and r[0] < s and r[2] is not None]
        prior = max(times) if times else None
        assert got[s] == (prior, bool(ts is not None and prior is not None and ts < prior))
