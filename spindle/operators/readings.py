"""Operators on readings: decode, parse, time, grade, message, encode, clamp.

Each takes and returns a DataFrame and is made of narrow column expressions,
so a chain of them compiles to one projection that runs inside whole-stage
code generation, unchanged in batch and streaming plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from spindle.config import (
    ALERT_LEVELS,
    DEFAULT_BOUNDS,
    DEFAULT_PREFIXES,
    DEFAULT_RULES,
    WIRE_TIME_FORMAT,
    AlertPrefixes,
    Bounds,
    GradingRules,
)
from spindle.functions.codec import event_time, json_value, parse_json, utf8_text, wire_time
from spindle.functions.grading import alert_text, anomaly_level, status_text
from spindle.functions.numeric import clamp_to_int
from spindle.schemas import READING_SCHEMA


def _present(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [n for n in names if n in df.columns]


def decode_payload(df: DataFrame, col: str = "value", out: str = "value_text", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Message bytes to UTF-8 text, dropping the rest of the envelope except ``keep``."""
    return df.select(*_present(df, keep), utf8_text(col).alias(out))


def parse_readings(
    df: DataFrame,
    schema: StructType = READING_SCHEMA,
    col: str = "value",
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """Parse each payload against a fixed schema and flatten it; no row is dropped.

    ``col`` may hold bytes (decoded as UTF-8 first) or text. Bad input gives
    NULL fields, never a lost row.
    """
    source = df.schema[col].dataType
    text = utf8_text(col) if isinstance(source, BinaryType) else F.col(col)
    # Flattening through a generator (inline of a one-element array) parses each
    # payload exactly once: the optimizer cannot push later filters on the
    # parsed fields below a generator, whereas through a plain projection it
    # would inline one JSON parse per referenced field into the filter.
    return df.select(*_present(df, keep), F.inline(F.array(parse_json(text, schema))))


def parse_event_time(df: DataFrame, col: str = "timestamp", fmt: str = WIRE_TIME_FORMAT, strict: bool = True) -> DataFrame:
    """Replace the time string with a timestamp.

    Strict mode fails the job on a malformed non-null string, so bad input
    stops the log rather than entering it; lenient mode gives NULL instead.
    """
    return df.withColumn(col, event_time(col, strict=strict, fmt=fmt))


def stamp_processed_at(df: DataFrame, now: dt.datetime | str | None = None, col: str = "processed_at") -> DataFrame:
    """Add the processing time: ``now`` when given, else the time of the batch run.

    ``current_timestamp()`` is evaluated once per query, so every row of one
    micro-batch or batch run gets the same value.
    """
    value = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(col, value)


def classify_anomaly(df: DataFrame, rules: GradingRules = DEFAULT_RULES, out: str = "anomaly_level") -> DataFrame:
    """Grade each reading CRITICAL, WARNING or NORMAL."""
    return df.withColumn(out, anomaly_level("rpm", "bearing_temperature", rules))


def alert_message(df: DataFrame, prefixes: AlertPrefixes = DEFAULT_PREFIXES, out: str = "alert_message") -> DataFrame:
    """Attach the alert text: level prefix, ' | ', machine id."""
    return df.withColumn(out, alert_text("anomaly_level", "machine_id", prefixes))


def filter_alerts(df: DataFrame, levels: Sequence[str] = ALERT_LEVELS) -> DataFrame:
    """Keep readings whose level is one of ``levels`` (exact match)."""
    return df.filter(F.col("anomaly_level").isin(list(levels)))


def encode_readings(df: DataFrame, keep: Sequence[str] = ("seq",), out: str = "value") -> DataFrame:
    """Serialise readings to UTF-8 JSON message values in the wire time format.

    Keys are machine_id, rpm, bearing_temperature, timestamp in that order;
    NULL fields are omitted.
    """
    ts = F.col("timestamp")
    if dict(df.dtypes).get("timestamp") != "string":
        ts = wire_time("timestamp")
    return df.select(
        *_present(df, keep),
        json_value("machine_id", "rpm", "bearing_temperature", ts.alias("timestamp")).alias(out),
    )


def clamp_readings(df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Clip raw float metrics to their bounds and truncate them to INT."""
    out = df
    for name, (lo, hi) in bounds.as_dict().items():
        out = out.withColumn(name, clamp_to_int(name, lo, hi))
    return out


def status_line(df: DataFrame, counter: str = "seq", out: str = "line") -> DataFrame:
    """Operator-facing status line per graded reading."""
    return df.withColumn(out, status_text(counter, "machine_id", "rpm", "bearing_temperature", "anomaly_level"))


def threshold_filter(df: DataFrame, col: str, above: int | float) -> DataFrame:
    """Keep rows whose ``col`` is strictly above ``above``; NULL is dropped."""
    return df.filter(F.col(col) > F.lit(above))


def graded_readings(
    messages: DataFrame,
    strict: bool = False,
    rules: GradingRules = DEFAULT_RULES,
    prefixes: AlertPrefixes = DEFAULT_PREFIXES,
    keep: Sequence[str] = ("seq",),
    messaged: bool = True,
) -> DataFrame:
    """Parse, time, grade and (optionally) message every message of a topic."""
    out = parse_event_time(parse_readings(messages, keep=keep), strict=strict)
    out = classify_anomaly(out, rules)
    return alert_message(out, prefixes) if messaged else out
