"""Row-multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "portal_bids", "listing_pages", "bid_files", "file_texts", "web_pages", "fetch_log", "done_keys",
    "notices_staging", "notices_live", "notice_files_staging", "notice_files_live", "blob_store",
    "rfp_pages", "json_records",
]


def norm(v):
    """A comparable, hashable form of one value (timestamps as naive UTC text)."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def diff(spark_df, con, sql: str) -> str | None:
    """None when both results hold the same rows (as multisets), else a short description."""
    rel = con.sql(sql)
    cols = rel.columns
    want = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.select(*cols).collect())
    if want == got:
        return None
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return f"{sum(want.values())} wanted, {sum(got.values())} got; missing {missing}; extra {extra}"
