"""Order-free comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("delivery_history", "shipment_requests", "forecast_log", "decision_requests",
          "outcome_reports", "model_versions", "scored_holdout")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> list:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return df.collect()


def diff(spark_df, con, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the first difference."""
    rel = con.sql(sql)
    ref_cols = list(rel.columns)
    got_cols = list(spark_df.columns)
    if ref_cols != got_cols:
        return f"columns differ: spark {got_cols} vs sql {ref_cols}"
    got = normalized(spark_df.collect(), digits)
    ref = normalized(rel.fetchall(), digits)
    if len(got) != len(ref):
        return f"row counts differ: spark {len(got)} vs sql {len(ref)}"
    for a, b in zip(got, ref):
        if a != b:
            return f"first differing row: spark {a} vs sql {b}"
    return None
