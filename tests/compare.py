"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("netflows", "captures", "flow_scores", "run_metrics", "infections")


def duck_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(df, table_dir: str, sql: str, check_columns: bool = True) -> int:
    """Assert ``df`` and the SQL give the same bag of rows; return the row count."""
    cols, expected = duck_rows(table_dir, sql)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)


def bag(df) -> list[tuple]:
    """Rows of ``df`` as a sorted list of normalised tuples (NaN made comparable)."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def dealt_before_aggregation(df, column: str) -> bool:
    """Whether rows of every file scan that reads ``column`` are exchanged before a first aggregation of them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [k for k, line in enumerate(lines) if "Scan " in line and f"{column}#" in line]
    steps = [next(s for line in reversed(lines[:k]) for s in ("Exchange", "Aggregate") if s in line) for k in scans]
    return bool(steps) and set(steps) == {"Exchange"}
