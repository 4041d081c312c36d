"""Time-bucket means of the three metrics per location name.

Each grain groups the joined readings by ``location_name`` and its calendar
keys and takes the plain mean of temperature, feels-like and humidity over the
raw rows of the bucket (never a mean of finer means).  The aggregation plans
as a partial hash aggregate before the shuffle, so a hot station only ships
one partial row per bucket and input split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.star import drop_incomplete, filter_day, filter_period
from heatwatch.schemas import METRICS


@dataclass(frozen=True)
class Grain:
    keys: tuple[str, ...]
    label_separator: str | None


GRAINS = {
    "minute": Grain(("hour", "minute"), ":"),
    "hour": Grain(("hour",), None),
    "day": Grain(("year", "month", "day"), "-"),
    "month": Grain(("year", "month"), "-"),
    "year": Grain(("year",), None),
}

# Grains charted for one day; the others are charted over a date range.
DAILY_GRAINS = ("minute", "hour")


def grain_of(name: str) -> Grain:
    try:
        return GRAINS[name]
    except KeyError:
        raise ValueError(f"unknown grain {name!r}; expected one of {sorted(GRAINS)}") from None


def bucket_label(grain: Grain) -> Column | None:
    """Unpadded bucket label such as ``9:5``, ``2025-1-5`` or ``2025-1``."""
    if grain.label_separator is None:
        return None
    return F.concat_ws(grain.label_separator, *[F.col(k).cast("string") for k in grain.keys])


def _finite(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def bucket_means(rows: DataFrame, grain_name: str, extra_keys: tuple[str, ...] = (),
                 skip_missing: bool = False, with_label: bool = True,
                 ordered: bool = True) -> DataFrame:
    """Group ``rows`` by location name, ``extra_keys`` and the grain's keys.

    With ``skip_missing`` each mean ignores NULL and NaN values of its own
    column and buckets where a mean has no values are dropped; otherwise the
    rows are expected to be complete already.
    """
    grain = grain_of(grain_name)
    keys = ["location_name", *extra_keys, *grain.keys]
    if skip_missing:
        aggs = [F.avg(_finite(m)).alias(m) for m in METRICS]
    else:
        aggs = [F.avg(m).alias(m) for m in METRICS]
    out = rows.where(F.col("location_name").isNotNull()).groupBy(*keys).agg(*aggs)
    if skip_missing:
        out = out.where(F.col(METRICS[0]).isNotNull() & F.col(METRICS[1]).isNotNull()
                        & F.col(METRICS[2]).isNotNull())
    label = bucket_label(grain) if with_label else None
    cols = [*keys] + ([label.alias("label")] if label is not None else []) + METRICS
    out = out.select(*cols)
    return out.orderBy(*keys) if ordered else out


def rollup(joined: DataFrame, grain: str, day=None, start=None, end=None,
           drop_incomplete_rows: bool = True) -> DataFrame:
    """Dashboard rollup of the joined readings.

    Minute and hour grains cover one ``day`` (default today); day, month and
    year grains cover ``start..end`` inclusive (open when a bound is None).
    Rows with NULL or NaN in any history column are dropped first unless
    ``drop_incomplete_rows`` is False, in which case each mean skips its own
    missing values (the dashboard's shipped whole-history charts).
    """
    grain_of(grain)
    if grain in DAILY_GRAINS:
        rows = filter_day(joined, day)
    else:
        rows = filter_period(joined, start, end)
    if drop_incomplete_rows:
        return bucket_means(drop_incomplete(rows), grain)
    return bucket_means(rows, grain, skip_missing=True)


def last_days(joined: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily rollup over the ``days + 1`` dates ending on ``as_of`` (default today)."""
    end = F.to_date(F.lit(str(as_of))) if as_of is not None else F.current_date()
    rows = joined.where((F.col("date_id") >= F.date_sub(end, days)) & (F.col("date_id") <= end))
    return bucket_means(drop_incomplete(rows), "day")


def select_series(rollup_df: DataFrame, temperature: bool = True, feels_like: bool = True,
                  humidity: bool = True, display_names: bool = True) -> DataFrame:
    """Keep the shown metric series of a rollup, renamed for display
    (first letter upper-case, rest lower-case); key columns keep their names."""
    shown = {"temperature": temperature, "feels_like_temperature": feels_like, "humidity": humidity}
    out = rollup_df.drop(*[m for m, keep in shown.items() if not keep])
    if display_names:
        out = out.withColumnsRenamed({m: m.capitalize() for m, keep in shown.items() if keep})
    return out
