"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a = sorted((tuple(r) for r in actual), key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{label}: {x} != {y}"
