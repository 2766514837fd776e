"""Order-independent comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("manifests", "readings_raw", "archives", "saved_params")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    quoted = ", ".join('"' + c.replace('"', '""') + '"' for c in columns)
    return con.execute(f"SELECT {quoted} FROM ({sql}) AS q").fetchall()


def assert_same_rows(spark_rows, other_rows, digits: int = 6):
    a, b = normalize(spark_rows, digits), normalize(other_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"results differ: {sum(a.values())} vs {sum(b.values())} rows\n"
            f"only in query: {only_a}\nonly in reference: {only_b}"
        )


def _close(a, b, tol: float) -> bool:
    # Normalise without rounding: rounding both sides can split values that straddle a digit.
    a, b = _norm(a, 17), _norm(b, 17)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_keyed_close(got: list[dict], want: list[dict], key, tol: float = 1e-9):
    """Rows match one to one by key, and every column of `want` agrees within a relative tol."""
    key = [key] if isinstance(key, str) else list(key)
    g = {tuple(_norm(r[k], 12) for k in key): r for r in got}
    w = {tuple(_norm(r[k], 12) for k in key): r for r in want}
    assert len(g) == len(got), "query returned a key twice"
    missing, extra = set(w) - set(g), set(g) - set(w)
    assert not missing and not extra, f"keys differ: missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c, v in wr.items():
            if not _close(gr[c], v, tol):
                bad.append((k, c, gr[c], v))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
