"""Calendar-day and minute-of-day keys of a timestamp, read in UTC.

The keys are computed from the instant's epoch microseconds, so they do not
depend on the session time zone, and both come from the same instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60 * 1_000_000
_MINUTES_PER_DAY = 24 * 60
_MICROS_PER_DAY = _MINUTES_PER_DAY * _MICROS_PER_MINUTE


def _micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c.cast("timestamp"))


def date_key(ts: Column | str) -> Column:
    """UTC calendar day of the instant, as a DATE."""
    micros = _micros(ts)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # Whole numbers throughout: as a double, a late instant would round to the next day.
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(_MICROS_PER_DAY)).cast("int"))


def time_key(ts: Column | str) -> Column:
    """UTC hour and minute of the instant as ``HH:MM:00``; seconds are truncated."""
    minute_of_day = F.floor(F.pmod(_micros(ts), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_MINUTE))
    return F.format_string(
        "%02d:%02d:00",
        F.floor(minute_of_day / 60).cast("int"),
        (minute_of_day % 60).cast("int"),
    )
