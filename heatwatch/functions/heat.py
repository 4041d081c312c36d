"""Heat index (feels-like temperature) and the six-step heat warning level.

Both are plain Column expressions, so they run inside whole-stage codegen in
batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the nine-term heat-index polynomial in degrees Celsius and
# percent humidity, in term order: constant, T, H, T*H, T^2, H^2, T^2*H,
# T*H^2, T^2*H^2.
HEAT_INDEX_COEFFICIENTS = (
    -8.78469475556, 1.61139411, 2.33854883889, -0.14611605, -0.012308094,
    -0.0164248277778, 2.211732e-3, 7.2546e-4, -3.582e-6,
)

# The polynomial is applied only for humidity >= 40 and 27 <= T <= 66 (°C).
MIN_HUMIDITY = 40.0
MIN_TEMPERATURE = 27.0
MAX_TEMPERATURE = 66.0

# Upper bounds (inclusive) of warning levels 0 to 4; anything above, and NaN,
# is level 5.
WARNING_BOUNDS = (27.0, 32.0, 39.0, 51.0, 58.0)


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def heat_index(temperature: Column | str, humidity: Column | str) -> Column:
    """Feels-like temperature in °C; humidity in percent, never rescaled.

    Returns the temperature unchanged when humidity < 40, T < 27 or T > 66
    (comparisons with NaN are false, so NaN humidity keeps T and NaN T gives
    NaN through the polynomial).  Nothing is rounded or clamped.  NULL in
    either input gives NULL.
    """
    t = _as_column(temperature)
    h = _as_column(humidity)
    c1, c2, c3, c4, c5, c6, c7, c8, c9 = (F.lit(c) for c in HEAT_INDEX_COEFFICIENTS)
    polynomial = (
        c1 + c2 * t + c3 * h + c4 * t * h + c5 * (t * t) + c6 * (h * h)
        + c7 * (t * t) * h + c8 * t * (h * h) + c9 * (t * t) * (h * h)
    )
    outside = (h < MIN_HUMIDITY) | (t < MIN_TEMPERATURE) | (t > MAX_TEMPERATURE)
    return (
        F.when(t.isNull() | h.isNull(), F.lit(None).cast("double"))
        .when(outside, t.cast("double"))
        .otherwise(polynomial)
    )


def warning_level(feels_like: Column | str) -> Column:
    """Heat warning level 0-5 from right-closed bands of the feels-like value.

    NaN and +Infinity fall through to 5; NULL stays NULL.
    """
    f = _as_column(feels_like)
    level = F.when(f.isNull(), F.lit(None).cast("int"))
    for n, bound in enumerate(WARNING_BOUNDS):
        level = level.when(f <= bound, F.lit(n))
    return level.otherwise(F.lit(len(WARNING_BOUNDS)))
