"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["loan_records", "institutions", "filing_batches"]
NULL = "\x00null"


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).df()


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def _timestamp_text(v) -> str:
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return str(v)


def _canon(pdf: pd.DataFrame) -> tuple[pd.DataFrame, list[str]]:
    """Columns as comparable values: numbers as floats, everything else as text; null marked."""
    out = pd.DataFrame(index=range(len(pdf)))
    numeric = []
    for c in pdf.columns:
        s = pdf[c].reset_index(drop=True)
        values = s.dropna()
        sample = values.iloc[0] if len(values) else None
        if isinstance(sample, (bool, np.bool_)):
            out[c] = s.map(lambda v: NULL if v is None or (isinstance(v, float) and np.isnan(v)) else str(bool(v)))
        elif isinstance(sample, (int, float, np.integer, np.floating)) or \
                (len(values) == 0 and pd.api.types.is_numeric_dtype(s)):
            out[c] = pd.to_numeric(s, errors="coerce").astype(float)
            numeric.append(c)
        elif isinstance(sample, (dt.date, pd.Timestamp)) or pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: NULL if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
                           else _timestamp_text(v))
        else:
            out[c] = s.map(lambda v: NULL if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return out, numeric


def _sorted(pdf: pd.DataFrame, numeric: list[str]) -> pd.DataFrame:
    keys = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        keys[c] = pdf[c].round(6).map(lambda v: NULL if np.isnan(v) else repr(v)) if c in numeric else pdf[c]
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return pdf.loc[order].reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-6):
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, na = _canon(got)
    b, nb = _canon(expected.astype(object).where(pd.notna(expected), None))
    numeric = sorted(set(na) | set(nb))
    for c in numeric:
        a[c] = pd.to_numeric(a[c], errors="coerce").astype(float)
        b[c] = pd.to_numeric(b[c], errors="coerce").astype(float)
    a, b = _sorted(a, numeric), _sorted(b, numeric)
    for c in a.columns:
        if c in numeric:
            x, y = a[c].to_numpy(), b[c].to_numpy()
            same = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= tol * np.maximum(1.0, np.abs(y)))
            bad = np.flatnonzero(~same)
        else:
            bad = np.flatnonzero(a[c].to_numpy() != b[c].to_numpy())
        assert len(bad) == 0, (c, a.iloc[bad[:3]].to_dict("records"), b.iloc[bad[:3]].to_dict("records"))
