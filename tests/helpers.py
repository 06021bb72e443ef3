"""Row comparison for tests: multisets of rows, doubles within a relative tolerance."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual, expected, tol: float = 1e-6):
    a = sorted((tuple(norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y)), f"{x} != {y}"


def physical_plan(df, mode: str | None = None) -> str:
    """The physical plan text that ``explain()`` prints (``mode='formatted'`` for scan details)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode) if mode else df.explain()
    return out.getvalue()
