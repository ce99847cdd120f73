"""Compare a Spark result with a DuckDB query stating the expected rows over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "sheet_rows", "sheet_cells", "workbook_files", "typology_channels", "value_remaps",
    "header_aliases", "month_codes",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _coarse(v):
    """Sort key: floats rounded to 6 significant digits, None first."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "NaN")
        return (2, float(f"{v:.6g}") + 0.0)
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    return (4, str(v)) if not isinstance(v, (int, bool)) else (2, float(v))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()], names


def same_rows(expected, got, cols, rel: float = 1e-9):
    """Multiset equality with a relative tolerance on doubles; returns a message or None."""
    e = sorted((tuple(r[c] for c in cols) for r in expected), key=lambda t: [_coarse(v) for v in t])
    g = sorted((tuple(r[c] for c in cols) for r in got), key=lambda t: [_coarse(v) for v in t])
    if len(e) != len(g):
        return f"row count: expected {len(e)}, got {len(g)}; first expected {e[:3]}, got {g[:3]}"
    for a, b in zip(e, g):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            return f"row differs:\n expected {a}\n got      {b}"
    return None


def assert_same(df, folder: str, sql: str, columns=None, rel: float = 1e-9):
    expected, names = sql_rows(folder, sql)
    got = [r.asDict() for r in df.collect()]
    cols = list(columns or df.columns)
    assert set(cols) <= set(names), (cols, names)
    msg = same_rows(expected, got, cols, rel)
    if msg:
        raise AssertionError(msg)
    return len(got)
