"""Helpers for comparing query results in tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

from yearpanel.sources.tables import PANEL_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            if math.isnan(v):
                return (1, "nan")
            return (2, f"{v:.9e}")
        if isinstance(v, tuple):
            return (3, tuple(k(x) for x in v))
        return (4, str(v))

    return tuple(k(v) for v in row)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Rows equal as multisets (or as sequences when ``ordered``), doubles to
    a relative tolerance and NaN equal to NaN."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _same(x, y, rel), f"row {i} differs:\n  got      {x}\n  expected {y}"


def duckdb_rows(root: str, sql: str):
    """Run reference SQL over the panel tables under ``root`` as DuckDB views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PANEL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def first_shuffle_is_dealt(frame) -> bool:
    """True when rows are dealt into a fixed number of parts before any aggregate sees them:
    in the printed plan, which has the last step first, no aggregate is below that shuffle."""
    _, found, below = plan_text(frame, "simple").rpartition("REPARTITION_BY_NUM")
    return bool(found) and "Aggregate" not in below.split("BroadcastExchange")[0]
