"""Star join of the fact table with its four dimensions, and the row filters
the dashboard applies to the joined history.

Dimensions are broadcast after their size is checked (they are registries and
calendars that do not grow with the readings); a dimension above the limit is
joined with a regular shuffle join instead.  Filters on ``date_id`` and
``location_name`` are pushed by Catalyst to the fact scan and the dimension
scan respectively.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.schemas import HISTORY_COLUMNS
from heatwatch.sources.warehouse import Warehouse

# Largest dimension, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_in_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``
    (left to a shuffle join)."""
    return F.broadcast(df) if fits_in_broadcast(df, max_rows) else df


def bounded_broadcasts(dims: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """``bounded_broadcast`` of several tables, whose sizes one job checks."""
    counts = [df.limit(max_rows + 1).agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n")) for i, df in enumerate(dims)]
    fits = {row["i"]: row["n"] <= max_rows for row in reduce(DataFrame.unionAll, counts).collect()}
    return [F.broadcast(df) if fits[i] else df for i, df in enumerate(dims)]


def star_join(wh: Warehouse, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join of facts with locations, times, dates and warnings.

    Keys match exactly (NULL never matches); a fact row missing any dimension
    drops out and a dimension key stored twice repeats the fact row.  Output
    columns are ``HISTORY_COLUMNS``.
    """
    locations, times, dates, warnings = bounded_broadcasts(
        [wh.locations, wh.times, wh.dates, wh.warnings], max_broadcast_rows)
    joined = (
        wh.facts.join(locations, "location_id").join(times, "time_id")
        .join(dates, "date_id").join(warnings, "warning_level")
    )
    return joined.select(*HISTORY_COLUMNS)


def orphan_facts(wh: Warehouse, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Fact rows the star join drops, with one flag per failing lookup."""

    def keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
        distinct = dim.select(key).where(F.col(key).isNotNull()).distinct()
        return bounded_broadcast(distinct.withColumn(flag, F.lit(False)), max_broadcast_rows)

    flagged = (
        wh.facts.select("id", "location_id", "time_id", "date_id", "warning_level")
        .join(keys(wh.locations, "location_id", "location_missing"), "location_id", "left")
        .join(keys(wh.times, "time_id", "time_missing"), "time_id", "left")
        .join(keys(wh.dates, "date_id", "date_missing"), "date_id", "left")
        .join(keys(wh.warnings, "warning_level", "warning_missing"), "warning_level", "left")
    )
    flags = ["location_missing", "time_missing", "date_missing", "warning_missing"]
    out = flagged.select("id", *[F.coalesce(F.col(f), F.lit(True)).alias(f) for f in flags])
    return out.where(F.col("location_missing") | F.col("time_missing")
                     | F.col("date_missing") | F.col("warning_missing"))


def _as_date(d) -> Column:
    return F.to_date(F.lit(str(d))) if d is not None else F.current_date()


def filter_day(joined: DataFrame, day=None) -> DataFrame:
    """Joined readings of one calendar day (default: today)."""
    return joined.where(F.col("date_id") == _as_date(day))


def filter_period(joined: DataFrame, start=None, end=None) -> DataFrame:
    """Joined readings with ``start <= date_id <= end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date_id") >= _as_date(start))
    if end is not None:
        cond = cond & (F.col("date_id") <= _as_date(end))
    return joined.where(cond)


def complete_rows(columns: list[str], dtypes: dict[str, str]) -> Column:
    """True when none of ``columns`` is NULL and no floating one is NaN."""
    cond = F.lit(True)
    for c in columns:
        test = F.col(c).isNotNull()
        if dtypes.get(c) in ("double", "float"):
            test = test & ~F.isnan(F.col(c))
        cond = cond & test
    return cond


def drop_incomplete(joined: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Joined readings with no NULL and no NaN in any history column."""
    columns = columns or [c for c in HISTORY_COLUMNS if c in joined.columns]
    return joined.where(complete_rows(columns, dict(joined.dtypes)))


def location_history(joined: DataFrame, name: str | None, every_location: bool = False) -> DataFrame:
    """One location name's whole joined history, in insertion (id) order.

    Stations sharing the name are merged.  No row has the name None;
    ``every_location`` keeps all rows instead.
    """
    rows = joined if every_location else joined.where(F.col("location_name") == F.lit(name))
    return rows.orderBy("id")


def location_catalog(locations: DataFrame) -> DataFrame:
    """Every registry row's name and coordinates, as stored."""
    return locations.select("location_name", "latitude", "longtitude")


DEFAULT_LOCATION = "Frankfurt"



def _lookup_order() -> list:
    return [F.col(c).asc_nulls_last() for c in ("location_id", "latitude", "longtitude")]


def location_lookup(locations: DataFrame, name: str | None = None) -> DataFrame:
    """Coordinates of the first registry row named ``name`` (default Frankfurt),
    by smallest location_id, latitude, longtitude (nulls last); at most one row."""
    name = DEFAULT_LOCATION if name is None else name
    return (
        locations.where(F.col("location_name") == F.lit(name))
        .orderBy(*_lookup_order()).limit(1)
        .select("location_name", "latitude", "longtitude")
    )


def first_location_per_name(locations: DataFrame) -> DataFrame:
    """For every non-null name, the coordinates ``location_lookup`` returns."""
    key = F.struct(
        F.col("location_id").isNull(), F.col("location_id"),
        F.col("latitude").isNull(), F.col("latitude"),
        F.col("longtitude").isNull(), F.col("longtitude"),
    )
    return (
        locations.where(F.col("location_name").isNotNull())
        .groupBy("location_name")
        .agg(F.min_by(F.struct("latitude", "longtitude"), key).alias("_c"))
        .select("location_name", "_c.latitude", "_c.longtitude")
    )


def busiest_location_name(wh: Warehouse) -> str | None:
    """Name of the station whose location_id has the most fact rows.

    Ties go to the smallest location_id, and a code registered twice to its
    first name in lookup order.  Only one aggregated row reaches the driver.
    None when there are no readings or the station is not registered.
    """
    counts = wh.facts.where(F.col("location_id").isNotNull()).groupBy("location_id").count()
    top = counts.orderBy(F.col("count").desc(), F.col("location_id")).limit(1)
    named = top.join(wh.locations, "location_id").orderBy(*_lookup_order()).limit(1)
    row = named.select("location_name").first()
    return row["location_name"] if row else None
