"""Run a reference SQL statement in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_messages", "vehicle_messages", "sensor_samples", "machines", "machine_types", "maintenance_log", "line_messages", "line_log")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: type(v).__name__ == "date").any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return df


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.assign(
        **{c: df[c].map(lambda v: "nan" if isinstance(v, float) and math.isnan(v) else repr(v)) for c in df.columns}
    )
    return df.loc[keys.sort_values(list(df.columns)).index].reset_index(drop=True)


def differences(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order); else a description."""
    if len(actual.columns) == len(expected.columns):
        expected = expected.set_axis(list(actual.columns), axis=1)
    else:
        return f"columns {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows vs {len(expected)}"
    a, b = _sorted(_normalise(actual)), _sorted(_normalise(expected))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").astype(float)
            yf = pd.to_numeric(y, errors="coerce").astype(float)
            bad = ~((xf.isna() & yf.isna()) | (np.abs(xf - yf) <= rel * np.maximum(1, np.abs(yf))))
        else:
            bad = ~((x.isna() & y.isna()) | (x.astype(object) == y.astype(object)))
        if bad.any():
            i = bad.idxmax()
            return f"column {c}: {x[i]!r} vs {y[i]!r} ({int(bad.sum())} rows)"
    return None


def assert_matches(df, folder: str, sql: str) -> None:
    problem = differences(df.toPandas(), duckdb_rows(folder, sql))
    assert problem is None, problem
