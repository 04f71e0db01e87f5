"""Comparing a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_messages", "offset_commits", "event_store", "landed_lines", "producer_runs"]


def data_dir(scale: str) -> str:
    """The folder of one scale (e.g. 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_reference(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, bool):
        return v
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when the DataFrame equals the reference result as a multiset, else a report."""
    cols, ref = run_reference(sql, folder)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return f"columns missing: {missing} (have {spark_df.columns})"
    got = normalise(spark_rows(spark_df, cols))
    want = normalise(ref)
    if got == want:
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    lost = list((w - g).elements())[:limit]
    return f"rows {len(got)} vs {len(want)}; unexpected {extra}; missing {lost}"
