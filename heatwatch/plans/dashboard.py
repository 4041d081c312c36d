"""One dashboard refresh: every panel of the page as a lazy DataFrame.

The page shows a location picker (catalog), the chosen location's coordinates
(lookup), its current conditions and warning, the hourly chart of one day and
the daily chart of the last 31 days.  Each panel is its own plan over the same
star join: date filters prune the fact scan and only aggregates leave the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.operators import conditions, rollups, star
from heatwatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Panels:
    catalog: DataFrame
    lookup: DataFrame
    current: DataFrame
    daily_chart: DataFrame
    period_chart: DataFrame


def refresh(wh: Warehouse, name: str | None, day, as_of) -> Panels:
    """Recompute every panel for location ``name`` on ``day`` and the 31 days to ``as_of``."""
    joined = star.star_join(wh)
    mine = joined.where(F.col("location_name") == F.lit(name))
    return Panels(
        catalog=star.location_catalog(wh.locations),
        lookup=star.location_lookup(wh.locations, name),
        current=conditions.current_conditions(mine, wh.locations),
        daily_chart=rollups.rollup(mine, "hour", day=day),
        period_chart=rollups.last_days(mine, as_of),
    )


_LONG = ["panel", "location_name", "label", "latitude", "longtitude",
         "temperature", "feels_like_temperature", "humidity", "warning_text"]


def _long(df: DataFrame, panel: str, label=None) -> DataFrame:
    cols = []
    for c in _LONG:
        if c == "panel":
            cols.append(F.lit(panel).alias(c))
        elif c == "label":
            cols.append((label if label is not None else F.lit(None).cast("string")).alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast("string" if c in ("location_name", "warning_text") else "double").alias(c))
        else:
            cols.append(F.lit(None).cast("string" if c in ("location_name", "warning_text") else "double").alias(c))
    return df.select(*cols)


def panels_as_table(p: Panels) -> DataFrame:
    """All panels stacked in one long table with a ``panel`` column."""
    return (
        _long(p.catalog, "catalog")
        .unionByName(_long(p.lookup, "lookup"))
        .unionByName(_long(p.current, "current", F.col("id").cast("string")))
        .unionByName(_long(p.daily_chart, "daily_chart", F.col("hour").cast("string")))
        .unionByName(_long(p.period_chart, "period_chart", F.col("label")))
    )
