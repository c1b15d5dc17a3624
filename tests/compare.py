"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual, expected, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when they match)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != expected {len(e)}")
        sa, se = set(map(repr, a)), set(map(repr, e))
        problems += [f"extra {x}" for x in sorted(sa - se)[:limit]]
        problems += [f"missing {x}" for x in sorted(se - sa)[:limit]]
        return problems
    for ra, re_ in zip(a, e):
        if not _close(ra, re_):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
