"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("booking_messages", "send_log", "producer_batches", "room_catalog", "members", "demand_slots")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else repr(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    return a == b


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert that ``spark_df`` and ``sql`` give the same multiset of rows."""
    left = spark_rows(spark_df)
    right = duckdb_result(data_dir, sql)
    cols = list(left.columns)
    assert list(right.columns) == cols, (cols, list(right.columns))
    lrows = sorted(_rows(left, cols), key=_key)
    rrows = sorted(_rows(right, cols), key=_key)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} duckdb {len(rrows)}"
    for a, b in zip(lrows, rrows):
        for x, y, c in zip(a, b, cols):
            assert _close(x, y, rel), f"column {c}: spark {a} duckdb {b}"
    return len(lrows)
