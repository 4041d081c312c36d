"""Latest reading per location name ("current conditions") and its displays.

"Latest" means the highest fact id, not the latest date and time.  The
latest id per name is found with a hash aggregate (one row per name), and the
chosen rows are fetched with a semi-join on (name, id), so no sort of the
history is needed.  The aggregate has at most one row per registry name, so
when the caller passes the location registry and it passes the broadcast size
check, the aggregate is broadcast on that bound, without computing it ahead
of time; otherwise the semi-join is a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.star import first_location_per_name, fits_in_broadcast


def whole_percent(h: Column) -> Column:
    """Humidity truncated toward zero to an integer; NULL for NULL, NaN or out of range."""
    return F.when(F.isnan(h), F.lit(None).cast("int")).otherwise(h.try_cast("int"))


def latest_rows(joined: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """One joined row per non-null location name: the one with the highest id
    (any one of them when ids tie).  ``locations`` is the registry the names
    come from; it bounds the size of the per-name table."""
    named = joined.where(F.col("location_name").isNotNull())
    latest = named.groupBy("location_name").agg(F.max("id").alias("id"))
    if locations is not None and fits_in_broadcast(locations):
        latest = F.broadcast(latest)
    chosen = named.join(latest, ["location_name", "id"], "left_semi")
    return chosen.dropDuplicates(["location_name"])


def current_conditions(joined: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Latest reading per location name with integer humidity and warning."""
    return latest_rows(joined, locations).select(
        "location_name", "id", "temperature", "feels_like_temperature",
        whole_percent(F.col("humidity")).alias("humidity"),
        "warning_level", "warning_text", "date_id", "time_id",
    )


def current_warning(joined: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Warning level and text of each location name's latest reading."""
    return latest_rows(joined, locations).select("location_name", "warning_level", "warning_text")


# A double needs at most 17 digits, so from 1e-4 up at most 20 decimals.
_MAX_DIGITS, _MAX_DECIMALS = 17, 20


def _first_exact(d: Column, formats: list[str]) -> Column:
    """The first of the spellings that reads back as ``d``."""
    texts = [F.format_string(f, d) for f in formats]
    return F.coalesce(*[F.when(text.try_cast("double") == d, text) for text in texts])


def shortest_decimal(x: Column) -> Column:
    """Shortest text that reads back as the same double.

    Zero and magnitudes from 1e-4 to below 1e16 are plain decimals with at least
    one digit after the point (``23.45``, ``-5.0``), others have an exponent
    (``1e-05``, ``1.25e-20``).  ``nan``, ``inf`` and ``-inf`` stand for the rest.
    """
    d = x.cast("double")
    size = F.abs(d)
    plain = _first_exact(d, [f"%.{places}f" for places in range(1, _MAX_DECIMALS + 1)])
    with_exponent = _first_exact(d, [f"%.{places}e" for places in range(_MAX_DIGITS)])
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d), "nan")
        .when(size == float("inf"), F.when(d > 0, "inf").otherwise("-inf"))
        .when((size == 0) | (size >= 1e-4) & (size < 1e16), plain)
        .otherwise(with_exponent)
    )


def current_conditions_display(conditions: DataFrame) -> DataFrame:
    """Current conditions as display texts with units, unrounded."""
    return conditions.select(
        "location_name",
        F.concat(shortest_decimal(F.col("temperature")), F.lit("°C")).alias("temperature_text"),
        F.concat(shortest_decimal(F.col("feels_like_temperature")), F.lit("°C")).alias("feels_like_text"),
        F.concat(F.col("humidity").cast("string"), F.lit("%")).alias("humidity_text"),
        "warning_text",
    )


def location_overview(locations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every catalogued name with its lookup coordinates and current conditions
    (NULL conditions for a name without joined readings)."""
    coords = first_location_per_name(locations)
    now = conditions.select("location_name", "temperature", "feels_like_temperature",
                            "humidity", "warning_text")
    return coords.join(now, "location_name", "left").select(
        "location_name", "latitude", "longtitude", "temperature",
        "feels_like_temperature", "humidity", "warning_text")
