"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import duckdb

TABLE_RE = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", re.IGNORECASE)


def canonical(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(canonical(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return canonical(v.item())
    return v


def duckdb_rows(sql: str, sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = {m.lower() for m in TABLE_RE.findall(sql)}
    for name in names:
        path = f"{sf_dir}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.Error:
            pass
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [canonical(r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [canonical(r) for r in df.collect()]


def diff(spark_df, sql: str, sf_dir: str, limit: int = 5):
    """None when equal as multisets (same columns), else a description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(sql, sf_dir)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(srows)} vs sql {len(drows)}; "
            f"only in spark {only_s}; only in sql {only_d}")
