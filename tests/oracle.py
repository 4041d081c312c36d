"""Plain-Python statements of the ingest rules, used as brute-force oracles.

They follow the rules record by record with the standard ``json`` module
(which reads NaN and Infinity and keeps the last of repeated keys) and are
only ever run on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

# The heat index's coefficients for 1, T, H, TH, T², H², T²H, TH² and T²H², and the upper bounds of warning levels 0 to 4.
HEAT_INDEX_COEFFICIENTS = (-8.78469475556, 1.61139411, 2.33854883889, -0.14611605, -0.012308094,
                           -0.0164248277778, 0.002211732, 0.00072546, -0.000003582)
WARNING_BOUNDS = (27, 32, 39, 51, 58)


def heat(t, h):
    if t is None or h is None:
        return None
    if h < 40 or t < 27 or t > 66:
        return float(t)
    c = HEAT_INDEX_COEFFICIENTS
    return (c[0] + c[1] * t + c[2] * h + c[3] * t * h + c[4] * (t * t) + c[5] * (h * h)
            + c[6] * (t * t) * h + c[7] * t * (h * h) + c[8] * (t * t) * (h * h))


def level(f):
    if f is None:
        return None
    for n, bound in enumerate(WARNING_BOUNDS):
        if f <= bound:
            return n
    return len(WARNING_BOUNDS)


def parse(payload: bytes | None):
    """(True, value) for readable JSON, else (False, None)."""
    if payload is None:
        return False, None
    try:
        text = bytes(payload).decode("utf-8")
        return True, json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return False, None


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def raw_reason(payload):
    ok, v = parse(payload)
    if not ok:
        return "unreadable", None
    if not isinstance(v, dict):
        return "not_object", v
    if v.get("temperature") is None or v.get("humidity") is None:
        return "missing_field", v
    if not (is_number(v["temperature"]) and is_number(v["humidity"])):
        return "wrong_type", v
    return None, v


_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
FIELDS = ["location", "temperature", "humidity", "feels_like_temperature",
          "warning_level", "time_id", "date_id"]


def _good_date(s) -> bool:
    if not isinstance(s, str) or not _DATE.match(s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def enriched_reason(payload):
    ok, v = parse(payload)
    if not ok:
        return "unreadable", None
    if not isinstance(v, dict):
        return "not_object", v
    if any(f not in v for f in FIELDS):
        return "missing_field", v
    checks = {
        "location": lambda x: isinstance(x, str),
        "time_id": lambda x: isinstance(x, str),
        "temperature": is_number,
        "humidity": is_number,
        "feels_like_temperature": is_number,
        "warning_level": lambda x: isinstance(x, int) and not isinstance(x, bool) and -2**31 <= x < 2**31,
        "date_id": _good_date,
    }
    if not all(v[f] is None or test(v[f]) for f, test in checks.items()):
        return "wrong_type", v
    return None, v


def utc_keys(ts: dt.datetime):
    u = ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts
    return u.date(), u.strftime("%H:%M:00")


def same_json(a, b, rel=1e-9) -> bool:
    if is_number(a) and is_number(b):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y, rel) for x, y in zip(a, b))
    return type(a) is type(b) and a == b
