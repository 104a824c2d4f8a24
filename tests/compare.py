"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", float(f"{v[1]:.9g}"))
    if isinstance(v, tuple) and v and v[0] in ("l", "d"):
        return (v[0], tuple(_coarse(x) for x in v[1]))
    return v


def _key(row):
    return repr(tuple(_coarse(v) for v in row))


def _close(a, b, rel=1e-9):
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == b[0] and a[0] in ("l", "d") and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "d" and b[0] == "d":
        return False
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and a and a[0] == b[0] == "kv":
        return a[1] == b[1] and _close(a[2], b[2], rel)
    return False


def rows_of(spark_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in spark_rows]


def assert_same_rows(got, expected, columns, rel=1e-9):
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]} (columns {columns})"
