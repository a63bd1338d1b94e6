"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["production", "snapshots", "preventives", "equipment", "swap_defaults", "run_history", "file_manifest"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", f)
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        out.append((kind, round(val, 6) if kind == "n" and math.isfinite(val) else val))
    return out


def _close(a, b, rel=1e-6, absol=1e-6):
    ka, va = _norm(a)
    kb, vb = _norm(b)
    if ka == "n" and kb == "n":
        if isinstance(va, str) or isinstance(vb, str):
            return va == vb
        if math.isinf(va) or math.isinf(vb):
            return va == vb
        return abs(va - vb) <= max(absol, rel * max(abs(va), abs(vb)))
    return (ka, va) == (kb, vb)


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the two results agree as multisets)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    idx = [dcols.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_raw]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        bad = [c for c, a, b in zip(cols, g, w) if not _close(a, b)]
        if bad:
            problems.append(f"{bad}: spark={g} duck={w}")
            if len(problems) >= max_report:
                break
    return problems
