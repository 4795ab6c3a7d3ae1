"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trail_features", "feature_collections", "trail_edits", "trail_requests",
          "grid_cells", "forecast_docs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, cols) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def as_multiset(rows, digits: int = 6) -> list:
    """Rows normalised and sorted on a coarse float rounding, for pairing."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in r))


def assert_same(spark_df, sql: str, root: str, digits: int = 4) -> None:
    """The Spark rows equal the DuckDB rows as multisets, floats rounded."""
    cols = spark_df.columns
    got = _exact_sorted(rows_of(spark_df, cols), digits)
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = _exact_sorted([tuple(r[i] for i in idx) for r in want_rows], digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _exact_sorted(rows, digits):
    """Sort rows on rounded floats but keep the unrounded values for comparison."""
    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0)
                     for x in (_norm(v, digits) for v in r))
    clean = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(clean, key=key)
