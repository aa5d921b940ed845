"""Compare a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["instruments", "trade_frames", "trade_topic", "trade_archive", "aml_alerts", "audit_log",
          "alert_requests", "analyst_questions", "model_responses", "order_accounts", "account_wallets", "trade_reviews"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.6g}")
                 for v in row)


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """Assert equal column names and equal multisets of rows (floats within ``rel``)."""
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    spark_rows.sort(key=_key)
    duck_rows.sort(key=_key)
    for a, b in zip(spark_rows, duck_rows):
        assert len(a) == len(b)
        for x, y, n in zip(a, b, names):
            assert _close(x, y, rel), (n, x, y, a, b)
