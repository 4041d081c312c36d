"""An hourly archive that takes the place of old readings, and charts from both.

The archive holds counts and sums, so that its hours can be added to those of remaining facts and to each other.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.operators.rollups import DAILY_GRAINS, bucket_label, grain_of
from heatwatch.operators.star import bounded_broadcast, bounded_broadcasts, complete_rows, drop_incomplete, filter_day, filter_period, star_join
from heatwatch.schemas import FACT_COLUMNS, METRICS
from heatwatch.sources.warehouse import Warehouse

ARCHIVE_KEYS = ["location_name", "date_id", "hour"]
SUMS = {metric: f"{metric}_sum" for metric in METRICS}
ARCHIVE_SCHEMA = ", ".join(["location_name string, date_id date, hour int, readings long", *(f"{s} double" for s in SUMS.values())])


def _hourly(joined: DataFrame) -> DataFrame:
    return joined.groupBy(*ARCHIVE_KEYS).agg(F.count(F.lit(1)).alias("readings"), *(F.sum(m).alias(s) for m, s in SUMS.items()))


def merged(archive: DataFrame) -> DataFrame:
    """One row per location name, day and hour of several archives put together."""
    return archive.groupBy(*ARCHIVE_KEYS).agg(*(F.sum(c).alias(c) for c in ["readings", *SUMS.values()]))


def with_means(archive: DataFrame) -> DataFrame:
    """The archive with each hour's means in place of its sums."""
    return archive.select(*ARCHIVE_KEYS, "readings", *((F.col(s) / F.col("readings")).alias(m) for m, s in SUMS.items()))


def archivable(wh: Warehouse, before: str) -> DataFrame:
    """The fact table with a flag ``archived``: whether the archive can stand for the row.

    That is so for a row dated before ``before`` that joins all dimensions, has no value missing in any joined row, and is
    not the latest reading of any location name.  Each dimension tells for a key whether all its rows are
    complete, so the flag needs no shuffle of facts.
    """
    old = F.col("date_id") < F.to_date(F.lit(str(before)))
    names = star_join(wh).where(F.col("location_name").isNotNull())
    # At most one id for each name of the registry.
    latest = names.groupBy("location_name").agg(F.max("id").alias("id")).select("id", F.lit(True).alias("_latest")).distinct()

    def complete_keys(dimension: DataFrame, key: str) -> DataFrame:
        complete = complete_rows(dimension.columns, dict(dimension.dtypes))
        return dimension.groupBy(key).agg(F.bool_and(complete).alias(f"_{key}"))

    keys = {"location_id": wh.locations, "time_id": wh.times, "date_id": wh.dates, "warning_level": wh.warnings}
    flagged = wh.facts
    for key, known in zip(keys, bounded_broadcasts([complete_keys(d, k) for k, d in keys.items()])):
        flagged = flagged.join(known, key, "left")
    flagged = flagged.join(bounded_broadcast(latest), "id", "left")
    complete = complete_rows(FACT_COLUMNS, dict(wh.facts.dtypes))
    for key in keys:
        complete = complete & F.coalesce(F.col(f"_{key}"), F.lit(False))
    return flagged.select(*FACT_COLUMNS, F.coalesce(old & complete & F.col("_latest").isNull(), F.lit(False)).alias("archived"))


def archived_hours(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """The archive's rows for ``facts``, which are to leave the fact table."""
    return _hourly(star_join(replace(wh, facts=facts)))


def chart(wh: Warehouse, archive: DataFrame, grain: str, day=None, start=None, end=None) -> DataFrame:
    """The rollup of all readings, from the archive and the facts that remain in ``wh``.

    Takes and returns the same as ``rollups.rollup`` with incomplete readings dropped, for all grains but minutes.
    """
    told = grain_of(grain)
    if grain == "minute":
        raise ValueError("the archive has no minutes")

    def chosen(rows: DataFrame) -> DataFrame:
        return filter_day(rows, day) if grain in DAILY_GRAINS else filter_period(rows, start, end)

    hours = merged(chosen(archive).unionByName(_hourly(drop_incomplete(chosen(star_join(wh))))))
    calendar = wh.dates.select("date_id", "year", "month", "day").dropDuplicates(["date_id"])
    keys = ["location_name", *told.keys]
    sums = hours.join(bounded_broadcast(calendar), "date_id").groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ["readings", *SUMS.values()]))
    label = bucket_label(told)
    means = [(F.col(s) / F.col("readings")).alias(m) for m, s in SUMS.items()]
    return sums.select(*keys, *([] if label is None else [label.alias("label")]), *means).orderBy(*keys)
