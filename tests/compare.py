"""Comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["gov_registry", "erp_export", "event_roster", "activity_extract", "purchase_orders",
          "vendor_snapshots", "category_aliases", "quality_rules", "feed_sources"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        f = float(v)
        return ("num", f)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "num":
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v[1]) if isinstance(v, tuple) and v[0] == "num" else str(v))
                 for v in row)


def _round_key(row):
    out = []
    for v in row:
        if isinstance(v, tuple) and v[0] == "num":
            out.append((1, f"{v[1]:.6g}"))
        else:
            out.append((0, "") if v is None else (2, str(v)))
    return tuple(out)


def rows_match(spark_rows: list, duck_rows: list, ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists: as ordered lists or as multisets, numbers with tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_round_key), sorted(b, key=_round_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n  spark  {x}\n  duckdb {y}"
    return True, ""
