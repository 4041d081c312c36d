"""Result comparison helpers: multisets of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= REL_TOL * max(abs(a), abs(b), 1.0)
    if isinstance(a, float) != isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return close(float(a), float(b))
        return False
    return _norm(a) == _norm(b)


def rows_close(r1, r2) -> bool:
    return len(r1) == len(r2) and all(close(a, b) for a, b in zip(r1, r2))


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Rows equal as multisets (or lists when ``ordered``), floats within 1e-9."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert rows_close(a, e), f"row {i}: {a} != {e}"
        return
    def key(r):
        return tuple(_norm(v) for v in r)

    ca, ce = Counter(map(key, actual)), Counter(map(key, expected))
    if ca == ce:
        return
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    # fall back to pairwise tolerance matching for rounding at the 9th digit
    pool = list(expected)
    for a in actual:
        for i, e in enumerate(pool):
            if rows_close(a, e):
                pool.pop(i)
                break
        else:
            raise AssertionError(f"unexpected row {a}; missing e.g. {missing}; extra e.g. {extra}")
    assert not pool, f"missing rows e.g. {pool[:5]}"
